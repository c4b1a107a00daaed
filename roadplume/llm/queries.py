"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and `benchmark`
(item_id, text). Where an operator returns text or token ids, its query returns their digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from roadplume.llm import (
    decontamination,
    language,
    packing,
    quality,
    repeats,
    secret_scan,
    sharding,
    similarity_join,
    token_counts,
    toxicity,
)
from roadplume.llm.corpus import materialize_lookup, text_or_empty
from roadplume.llm.secret_findings import generate_synthetic_findings
from roadplume.llm.token_ids import get_tokenizer_path
from roadplume.runtime import scratch_path


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Flag a deterministic 25% holdout split that is excluded from training. A null doc_id is never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def train_default_secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Train a secret classifier on synthetic findings, using a dictionary built from the corpus."""
    dictionary = secret_scan.build_corpus_dictionary(docs)
    return secret_scan.train_secret_model(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 1024 byte-level BPE tokens and checksum each chunk's token ids."""
    chunks = packing.chunk_documents(docs, get_tokenizer_path("byte_bpe_50k.json"))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return one row per chunk."""
    return packing.assign_chunks_to_sequences(
        checksummed_pieces(read_table(spark, folder)).drop("ids")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the base rules and the outlier test."""
    return quality.evaluate_quality(read_table(spark, folder))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return removal statistics per document."""
    return repeats.remove_duplicate_substrings(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's best segmentation over a 32,000-token vocabulary."""
    return token_counts.count_tokens(
        read_table(spark, folder), get_tokenizer_path("piece_bpe_32k.model")
    )


def shard_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shards of at most 16 MiB and return each document's stored shard assignment."""
    shards, directory = sharding.write_shards(
        read_table(spark, folder), scratch_path(spark, "shards")
    )
    shard_stats = directory.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    stored_docs = shards.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "shard_id",
    )
    return stored_docs.join(materialize_lookup(shard_stats), "shard_id").select(
        "doc_id", "n_bytes", *shard_stats.columns
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. Conflicting training labels resolve to toxic."""
    docs = read_table(spark, folder)
    labels = read_table(spark, folder, "labels")
    train_labels = materialize_lookup(
        labels.filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    model = toxicity.train_toxicity_model(
        docs.select("doc_id", "text").join(train_labels, "doc_id")
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", predicted, "passages"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the locations of the secrets in each document and the digest of its redacted text."""
    docs = read_table(spark, folder)
    scanned = secret_scan.scan_secrets(docs, train_default_secret_model(docs))
    return scanned.withColumn("redacted_sha256", sha2("text", 256)).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return decontamination.find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return similarity_join.cluster_similar_documents(
        read_table(spark, folder), shingle_words=3, threshold=0.9
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. `rejected` flags predictions whose margin is too small to be reliable."""
    docs = read_table(spark, folder)
    predictions = language.identify_language(
        docs, language.train_dictionaries(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out(),
        col("closest").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )
