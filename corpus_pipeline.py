"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output and writes its result as Parquet to the shared checkpoint
directory, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadplume.llm import (
    decontamination,
    packing,
    quality,
    queries,
    secret_scan,
    similarity_join,
)
from roadplume.llm.corpus import store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or outliers in their peer group."""
    return quality.drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest ID per cluster."""
    return similarity_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in `text` and recompute `n_chars`, which is null for null text. No rows are dropped."""
    redacted = secret_scan.redact_secrets(
        docs, queries.train_default_secret_model(docs)
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 1024, returning one row per chunk with its IDs for `assemble_sequences`.

    Null or empty text produces only the end-of-document token.
    """
    return packing.assign_chunks_to_sequences(queries.checksummed_pieces(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`. Only packing drops extra columns; empty input returns no rows."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
