"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

If two sets meet the threshold, their first m common shingles lie in prefixes that are m - 1 longer than the standard
ones. Each text chooses its own m, and a pair is verified only if its prefix overlap reaches the smaller of the two.

Text pairs are never materialized as rows. Similar texts are grouped into blocks of bounded size, the prefix join
generates candidate block pairs, and one task filters and verifies a block pair and returns one row per linked text.
This spreads a large group of near duplicates over many tasks. Exact duplicates are joined only once.

Counting the links in a group of near duplicates takes time proportional to the number of links. When only clusters
are needed, the group is first linked through one of its blocks, and later comparisons within a cluster are skipped.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadplume.llm import corpus
from roadplume.llm.batches import indices_within_groups
from roadplume.llm.shingles import build_ordered_shingle_sets
from roadplume.operators.components import find_local_roots, with_component
from roadplume.runtime import broadcast_if_small

BLOCK_TEXTS = 512
_BLOCK_SHINGLES = 2**17
_MATRIX_COLUMNS = 4096
_ROW_OVERHEAD_BYTES = 64


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by similarity, returning doc_id, n_shingles, component_id and, if `count_links`, n_links.

    Each document is the set of its `shingle_words`-word shingles, with A to Z lowercased; a shorter text is a single
    shingle. Two documents are linked if their Jaccard similarity is at least `threshold`. `component_id` is the
    smallest doc_id in the connected component, and `n_links` counts the other directly linked rows, including
    duplicates. A document without words has an empty set and no links. A null doc_id is used as the `component_id`
    only if the cluster has no non-null doc_id.
    """
    clusters = _assign_clusters(docs, shingle_words, threshold, count_links)
    return clusters.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from `cluster_similar_documents`.

    The row with the smallest doc_id is kept. Ties are broken by the smallest text digest, then arbitrarily.
    Rows without words are always kept.
    """
    clusters = _assign_clusters(
        docs, shingle_words, threshold, count_links=False
    ).filter(col("n_links") > 0)
    key_counts = corpus.store(
        clusters.groupBy(struct("doc_id", "digest").alias("key"), "is_leader").count()
    )
    key = struct("doc_id", corpus.text_digest().alias("digest"))
    duplicate_keys = key_counts.filter(~col("is_leader") | (col("count") > 1))
    tied_leaders = corpus.filter_by_keys(
        docs, key, duplicate_keys.filter("is_leader").select("key"), listed=True
    )
    unique_docs = corpus.filter_by_keys(
        docs, key, duplicate_keys.select("key"), listed=False
    )
    return unique_docs.unionAll(tied_leaders.dropDuplicates(["doc_id", "text"]))


def _assign_clusters(
    docs: DataFrame, shingle_words: int, min_similarity: float, count_links: bool
) -> DataFrame:
    """Assign each row to a cluster. Without `count_links`, `n_links` only indicates whether the row has any links."""
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word."
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    distinct_texts = docs.groupBy(corpus.text_or_empty().alias("text")).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    with_ids = distinct_texts.withColumns(
        {"digest": corpus.text_digest(), "node": monotonically_increasing_id()}
    )
    texts, metrics = corpus.materialize_with_metrics(
        with_ids, bytes=F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)
    )
    shingle_sets = corpus.store(
        build_ordered_shingle_sets(
            texts, metrics["bytes"] or 0, shingle_words, threshold
        )
    )

    members = corpus.store(
        shingle_sets.dropna().join(texts.select("node", "copies"), "node")
    )
    links = _links(
        members.withColumn("settled", lit(None).cast("long")), threshold, count_links
    )
    degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = (
        texts.drop("text")
        .join(shingle_sets.select("node", "size"), "node")
        .join(degrees, "node", "left")
    )
    nodes = corpus.store(_with_cluster(nodes, links))

    leader = F.min(
        struct(isnull("first_id").alias("unnamed"), "first_id", "digest")
    ).alias("leader")
    leaders = corpus.materialize_lookup(
        nodes.filter(col("partners") > 0).groupBy("component").agg(leader)
    )
    clusters = corpus.store(nodes.join(leaders, "component", "left"))
    has_words = col("size") > 0
    cluster_id = when(has_words, coalesce("leader.first_id", "first_id")).otherwise(
        col("doc_id")
    )
    is_leader = col("doc_id").eqNullSafe(cluster_id) & (
        coalesce("leader.digest", "digest") == col("digest")
    )
    links_per_row = when(
        has_words, col("copies") - 1 + coalesce("partners", lit(0))
    ).otherwise(0)
    clustered_docs = docs.select("doc_id", corpus.text_digest().alias("digest")).join(
        clusters, "digest", "left"
    )
    return clustered_docs.withColumns(
        {
            "n_shingles": col("size"),
            "component_id": cluster_id,
            "n_links": links_per_row,
            "is_leader": is_leader,
        }
    )


def _with_cluster(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return with_component(nodes, "node", links.selectExpr("node AS a", "root AS b"))


def _links(members: DataFrame, threshold: Fraction, count_links: bool) -> DataFrame:
    """Find links between similar texts, in the output schema of `_verify_candidates`.

    Texts with the same `settled` value are known to be in the same cluster and are not compared.
    """
    blocked, num_large_families = _with_block(members)
    if count_links or not num_large_families:
        return _verify_candidates(
            _find_candidate_block_pairs(blocked, threshold), blocked, threshold
        )
    multi_block = blocked.filter(col("blocks") > 1)
    first_block = xxhash64("family", lit(0).cast("long")).alias("a")
    seed_links = _verify_candidates(
        multi_block.select(first_block, col("block").alias("b")).distinct(),
        multi_block,
        threshold,
    )
    clustered = corpus.store(_with_cluster(members.drop("settled"), seed_links))
    large_clusters = (
        clustered.groupBy("component").count().filter(col("count") > BLOCK_TEXTS // 8)
    )
    clustered = clustered.join(
        corpus.materialize_lookup(
            large_clusters.withColumn("settled", col("component"))
        ),
        "component",
        "left",
    )
    blocked, _ = _with_block(
        clustered.withColumn("family", coalesce("settled", "family"))
    )
    return seed_links.unionByName(
        _verify_candidates(
            _find_candidate_block_pairs(blocked, threshold), blocked, threshold
        )
    )


def _with_block(members: DataFrame) -> tuple[DataFrame, int]:
    """Split each `family` into blocks of bounded size. Also return the number of families with multiple blocks."""
    num_blocks = ceil(
        greatest(count("*") / BLOCK_TEXTS, F.sum("size") / _BLOCK_SHINGLES)
    ).alias("blocks")
    large_families, metrics = corpus.materialize_with_metrics(
        members.groupBy("family").agg(num_blocks).filter(col("blocks") > 1)
    )
    block_id = xxhash64("family", pmod(xxhash64("node"), "blocks"))
    blocked = members.join(
        broadcast_if_small(large_families, metrics["rows"]), "family", "left"
    ).withColumn("block", block_id)
    return blocked, metrics["rows"]


def _find_candidate_block_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the block pairs (`a`, `b`) with enough prefix overlap between sets of compatible sizes."""
    shingle = explode(F.slice("shingles", 1, col("prefix"))).alias("shingle")
    postings = (
        members.select("*", shingle)
        .groupBy("shingle", "block", "settled")
        .agg(
            count("*").alias("texts"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.min("matches").alias("matches"),
        )
    )
    postings = corpus.store(postings.withColumn("party", coalesce("settled", "block")))
    self_pairs = (
        postings.filter("texts > 1 AND settled IS NULL")
        .selectExpr("block AS a", "block AS b")
        .distinct()
    )

    # Join each posting to the other groups (`party`) with its shingle first, to avoid pairs within a known cluster.
    shingle_groups = corpus.materialize_for_shuffle_join(
        postings.selectExpr("shingle", "party AS other").distinct()
    )
    join_condition = expr(
        f"""
        a.shingle = b.shingle AND a.other = b.party
        AND a.largest * {threshold.denominator} >= b.smallest * {threshold.numerator}
        AND b.largest * {threshold.denominator} >= a.smallest * {threshold.numerator}"""
    )
    return (
        postings.join(shingle_groups, "shingle")
        .filter("party < other")
        .alias("a")
        .join(postings.alias("b"), join_condition)
        .groupBy(col("a.block").alias("a"), col("b.block").alias("b"))
        .agg(expr("count(*) >= min(least(a.matches, b.matches)) AS enough"))
        .filter("enough")
        .select("a", "b")
        .unionByName(self_pairs)
    )


def _verify_candidates(
    block_pairs: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify each block pair, returning `node`, local cluster `root` and link count (`partners`) per linked text."""
    texts = collect_list(
        struct("node", "copies", "size", "prefix", "matches", "shingles")
    )
    blocks = corpus.store(members.groupBy("block").agg(texts.alias("texts")))
    joined_pairs = (
        corpus.store(block_pairs)
        .join(blocks.toDF("a", "left"), "a")
        .join(blocks.toDF("b", "right"), "b")
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                _link_blocks(_Block.of(left.values), _Block.of(right.values), threshold)
                for left, right in zip(batch["left"], batch["right"])
            ]
            yield pa.record_batch(list(np.hstack(links)), ["node", "root", "partners"])

    return corpus.store(
        joined_pairs.select("left", "right").mapInArrow(
            verify_batches, "node long, root long, partners long"
        )
    )


class _Block(NamedTuple):
    """A columnar block of texts. The first four fields have one entry per text, the rest one per (text, shingle)."""

    node: np.ndarray
    copies: np.ndarray
    size: np.ndarray
    matches: np.ndarray
    shingle: np.ndarray
    owner: np.ndarray
    in_prefix: np.ndarray

    @classmethod
    def of(cls, texts: pa.StructArray) -> "_Block":
        shingles = texts.field("shingles")
        counts = np.diff(shingles.offsets.to_numpy())
        text_idx = np.repeat(np.arange(len(texts)), counts)
        in_prefix = (
            indices_within_groups(counts) < texts.field("prefix").to_numpy()[text_idx]
        )
        text_fields = (
            texts.field(name).to_numpy()
            for name in ("node", "copies", "size", "matches")
        )
        return cls(*text_fields, shingles.flatten().to_numpy(), text_idx, in_prefix)


def _link_blocks(left: _Block, right: _Block, threshold: Fraction) -> np.ndarray:
    prefix_overlap = _count_shared_shingles(
        left, left.in_prefix, right, right.in_prefix
    )
    min_prefix_overlap = np.minimum.outer(left.matches, right.matches)
    candidates = (prefix_overlap >= min_prefix_overlap) & (
        left.node[:, None] != right.node
    )
    if not candidates.any():
        return np.empty((3, 0), np.int64)
    overlap = _count_shared_shingles(
        left,
        candidates.any(axis=1)[left.owner],
        right,
        candidates.any(axis=0)[right.owner],
    )
    union_size = np.add.outer(left.size, right.size) - overlap
    adjacency = candidates & (
        overlap * threshold.denominator >= union_size * threshold.numerator
    )

    rows, columns = np.nonzero(adjacency)
    nodes = left.node
    degrees = adjacency @ right.copies
    if left.node[0] != right.node[0]:
        columns += len(nodes)
        nodes = np.append(nodes, right.node)
        degrees = np.append(degrees, left.copies @ adjacency)
    return np.stack(
        [nodes, nodes[find_local_roots(len(nodes), rows, columns)], degrees]
    )[:, degrees > 0]


def _count_shared_shingles(
    left: _Block, left_mask: np.ndarray, right: _Block, right_mask: np.ndarray
) -> np.ndarray:
    """Count the selected shingles that each left text shares with each right text."""
    overlaps = np.zeros((len(left.node), len(right.node)), np.int64)
    row_indices = left.owner[left_mask], right.owner[right_mask]
    vocabulary, codes = np.unique(
        np.append(left.shingle[left_mask], right.shingle[right_mask]),
        return_inverse=True,
    )
    col_indices = codes[: len(row_indices[0])], codes[len(row_indices[0]) :]
    is_shared = np.logical_and(
        *(np.bincount(indices, minlength=len(vocabulary)) for indices in col_indices)
    )
    code_to_col = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    num_cols = int(is_shared.sum())
    col_indices = [code_to_col[indices] for indices in col_indices]
    for start in range(0, num_cols, _MATRIX_COLUMNS):
        matrices = [
            np.zeros((num_texts, min(_MATRIX_COLUMNS, num_cols - start)), np.float32)
            for num_texts in overlaps.shape
        ]
        for matrix, rows, columns in zip(matrices, row_indices, col_indices):
            in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
