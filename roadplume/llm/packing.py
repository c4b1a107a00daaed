"""Pack documents into training sequences using cutting-stock column generation.

Only documents longer than a sequence are split, and only at multiples of the capacity. Spark counts the chunks of each
length, a linear program over that histogram chooses which lengths share a sequence, and the chunks of each length
are assigned to the planned slots in rank order.

    sequences = assemble_sequences(assign_chunks_to_sequences(chunk_documents(docs, tokenizer_path)))
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from roadplume.llm.batches import (
    arrow_schema,
    sizes_to_offsets,
    buffer_to_strings,
    map_text_batches,
    cache_per_worker,
    indices_within_groups,
)
from roadplume.llm.corpus import store, materialize_lookup, text_or_empty
from roadplume.llm.cutting_stock import Pattern, plan_patterns
from roadplume.llm.token_ids import TokenEncoder

SEQUENCE_LENGTH = 1024


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into the fewest chunks of at most `capacity` tokens.

    Returns doc_id, start (the chunk's token offset in the document), length, doc_tokens and ids (little-endian uint32).
    Null or empty text produces the single token `eos_id`. Duplicate rows produce duplicate chunks.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        TokenEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, doc_offsets = get_encoder().encode(batch["text"])
        doc_tokens = np.diff(doc_offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = indices_within_groups(chunk_counts) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": buffer_to_strings(
                np.insert(token_ids, doc_offsets[1:], eos_id).view(np.uint8),
                sizes_to_offsets(lengths) * 4,
            ),
        }

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_text_batches(
        texts,
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks that have doc_id, start and a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing `sequence_id` and `offset` columns are
    overwritten; all others are preserved. Chunks of equal length are ranked by a hash, then by doc_id and start;
    remaining ties are broken arbitrarily.
    """
    spark = chunks.sparkSession
    # Salt the ranking with one bucket per shuffle partition, so a common length does not become a hot key.
    salt = pmod(
        xxhash64("piece"), lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    chunk_structs = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), "length"
    )
    salted_chunks = store(chunk_structs.withColumn("part", salt))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    bucket_counts = materialize_lookup(
        salted_chunks.groupBy("length", "part")
        .count()
        .withColumn("earlier", bucket_offset)
    )

    demand = dict(
        bucket_counts.groupBy("length").agg(F.sum("count")).take(capacity + 1)
    )
    if not set(demand) <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    placements = _build_placement_table(spark, plan_patterns(demand, capacity))

    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "part").orderBy("piece.doc_id", "piece.start")
    )
    ranked_chunks = salted_chunks.withColumn("in_part", rank_in_bucket).join(
        bucket_counts, ["length", "part"]
    )
    slot_index = col("earlier") + col("in_part") - 1 - col("first_rank")
    candidate_placements = ranked_chunks.join(
        broadcast(placements), "length"
    ).withColumn("place", slot_index)
    return candidate_placements.filter(expr("place >= 0 AND place < places")).select(
        "piece.*",
        expr("first_sequence + place DIV per_sequence").alias("sequence_id"),
        expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and its chunks' doc_ids and lengths in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_ids = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    columns = {
        "ids": padded_ids,
        "doc_ids": col("pieces.doc_id"),
        "lengths": col("pieces.length"),
    }
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .withColumns(columns)
        .drop("pieces")
    )


def _build_placement_table(
    spark: SparkSession, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Map each chunk length and rank range to sequences and offsets. The row count is bounded by the capacity alone."""
    schema = arrow_schema(
        "length long, first_rank long, places long, per_sequence long, first_sequence long, first_offset long"
    )
    rows, next_rank, first_sequence = [], {}, 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank = next_rank.get(length, 0)
            rows.append(
                dict(
                    zip(
                        schema.names,
                        (
                            length,
                            rank,
                            count * n_sequences,
                            count,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] = rank + count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
