"""Shard documents by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard contains the documents whose hashes start with its prefix. Only buckets over the byte limit are split on the
next bit, so as the corpus grows, every shard within the limit keeps its id and its documents. A `shard_id` is the
prefix with a leading 1 bit: the root bucket is 1, and shard n splits into 2n and 2n + 1.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from roadplume.llm import corpus
from roadplume.runtime import broadcast_if_small

SHARD_BYTES = 16 * 2**20
HASH_BITS = 62
# Each pass over the document sizes resolves this many more levels, starting from the depth of evenly sized shards.
_BITS_PER_PASS = 4


def document_hash() -> Column:
    """Hash doc_id and text, adding a leading 1 bit. Duplicate texts with different ids are hashed independently."""
    return (
        shiftrightunsigned(xxhash64("doc_id", corpus.text_or_empty()), 64 - HASH_BITS)
        + 2**HASH_BITS
    )


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per non-empty shard: shard_id, depth (prefix length in bits), n_docs, n_bytes, oversized.

    Sizes are in UTF-8 bytes of text (0 for null), and `max_bytes` is inclusive. A single document, or a set of rows
    with the same doc_id and text, cannot be split; if it exceeds the limit, it gets its own shard, flagged as
    `oversized`.
    """
    doc_sizes = docs.select(
        document_hash().alias("hash"),
        octet_length(corpus.text_or_empty()).alias("n_bytes"),
    )
    unassigned, metrics = corpus.materialize_with_metrics(
        doc_sizes, bytes=F.sum("n_bytes")
    )
    balanced_depth = math.ceil(math.log2(max(1, (metrics["bytes"] or 0) / max_bytes)))
    min_depth = 0
    max_depth = min(balanced_depth + _BITS_PER_PASS, HASH_BITS)
    directory = None
    while True:
        buckets = _aggregate_buckets(unassigned, min_depth, max_depth).withColumn(
            "splits", (col("n_bytes") > max_bytes) & (col("lowest") < col("highest"))
        )
        is_unresolved = col("splits") & (col("depth") == max_depth)
        buckets, metrics = corpus.materialize_with_metrics(
            buckets, open=count_if(is_unresolved)
        )
        parents = buckets.filter("splits").select(col("shard_id").alias("parent"))
        with_parents = buckets.join(
            parents, shiftright("shard_id", 1) == col("parent"), "left"
        )
        shards = with_parents.filter(
            ~col("splits") & (col("parent").isNotNull() | (col("depth") == min_depth))
        )
        directory = shards if directory is None else directory.unionAll(shards)
        if not metrics["open"]:
            is_oversized = (col("n_bytes") > max_bytes).alias("oversized")
            return directory.select(
                "shard_id", "depth", "n_docs", "n_bytes", is_oversized
            )
        bucket_id = shiftright("hash", HASH_BITS - max_depth)
        unassigned = corpus.store(
            corpus.filter_by_keys(
                unassigned,
                bucket_id,
                buckets.filter(is_unresolved).select("shard_id"),
                True,
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, HASH_BITS)


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each row's `shard_id` from the directory, replacing any existing column with that name.

    The `shard_id` is null for a new document whose bucket was empty when the directory was built.
    """
    entries, metrics = corpus.materialize_with_metrics(
        directory.select("shard_id", "depth"), depth=F.min("depth")
    )
    entries = broadcast_if_small(entries, metrics["rows"])
    # Use the prefix at the minimum depth as the join key, then filter the few entries per key by their full prefix.
    min_depth = metrics["depth"] or 0
    join_condition = expr(f"""
        shiftright(hash, {HASH_BITS - min_depth}) = shiftright(shard_id, depth - {min_depth})
        AND shiftright(hash, {HASH_BITS} - depth) = shard_id""")
    hashed = docs.drop("shard_id").select(
        struct("*").alias("document"), document_hash().alias("hash")
    )
    return hashed.join(entries, join_condition, "left").select("document.*", "shard_id")


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard to `folder`/shards, then the directory to `folder`/directory; read both back.

    Neither output path may already exist.
    """
    reader = docs.sparkSession.read
    directory = corpus.store(build_directory(docs, max_bytes))
    assigned = assign_shards(docs, directory)
    assigned.repartition("shard_id").write.partitionBy("shard_id").parquet(
        f"{folder}/shards", compression="zstd"
    )
    directory.write.parquet(f"{folder}/directory")
    shards = reader.schema(assigned.schema).parquet(f"{folder}/shards")
    return shards, reader.schema(directory.schema).parquet(f"{folder}/directory")


def _aggregate_buckets(
    doc_sizes: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Aggregate counts, sizes and min/max hashes for the non-empty buckets from `min_depth` through `max_depth`."""
    leaf_buckets = doc_sizes.groupBy(
        shiftright("hash", HASH_BITS - max_depth).alias("cell")
    ).agg(
        count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    levels = leaf_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    return levels.groupBy(
        expr(f"shiftright(cell, {max_depth} - depth) AS shard_id"), "depth"
    ).agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
