"""Quality filtering: reject documents whose statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from roadplume.functions.arrays import bind, map_adjacent_pairs
from roadplume.llm import corpus
from roadplume.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Maps each statistic, transformed to roughly stabilise its variance, to its smallest meaningful difference.
_RESOLUTIONS = {
    "ln(word_chars / n_words)": 0.1,
    "ln(n_distinct_words) / ln(n_words)": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_digits / word_chars))": 0.15,
    "asin(sqrt(n_punctuation / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.3,
    "asin(sqrt(n_repeat_words / n_words))": 0.3,
}


def evaluate_quality(
    docs: DataFrame,
    false_positive_rate: float = 1e-6,
    support_fraction: float = 0.6,
    min_group_size: int = 50,
) -> DataFrame:
    """Return doc_id, the `BASE_STATISTICS`, base_failed, kept and the Mahalanobis `distance` for each document.

    A document fails the base rules if it has under 20 words (including missing text) or over 30% of its words are in
    repeated 8-word windows. Any other document is kept if its distance from the robust centre of its `lang` and
    `source` is at or below the threshold that a Gaussian vector would exceed with probability `false_positive_rate`.

    Null is treated as a regular language or source. Documents with identical statistics, such as duplicates, count once
    in the fit. Groups with fewer than `min_group_size` documents fall back from source to language to the whole corpus.
    If the corpus is also too small, only the base rules apply. `distance` is null where it is not used.
    """
    return _compute_quality_results(
        docs, false_positive_rate, support_fraction, min_group_size
    ).drop("row_key")


def drop_low_quality(
    docs: DataFrame,
    false_positive_rate: float = 1e-6,
    support_fraction: float = 0.6,
    min_group_size: int = 50,
) -> DataFrame:
    """Drop the rows rejected by `evaluate_quality`, preserving all input columns."""
    rejected = _compute_quality_results(
        docs, false_positive_rate, support_fraction, min_group_size
    ).filter(~col("kept"))
    return corpus.filter_by_keys(
        docs, _row_key(), rejected.select("row_key"), listed=False
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of word, line and character counts for a text."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN))

    def build_counts(words: Column, non_blank_lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(non_blank_lines)
            - size(array_distinct(non_blank_lines)),
            "n_repeat_words": bind(
                corpus.window_hashes(words, REPEAT_WINDOW),
                _count_words_in_repeated_windows,
            ),
            "n_lines": size(non_blank_lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit(r"\p{Nd}")),
            "n_punctuation": regexp_count(text, lit(r"\p{Punct}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(
        corpus.matches(text, corpus.WORD_PATTERN),
        lambda words: bind(lines, lambda bound_lines: build_counts(words, bound_lines)),
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(windows, index - 1)["hash"], get(windows, index + 1)["hash"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = map_adjacent_pairs(
            starts,
            lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(REPEAT_WINDOW), lambda acc, x: acc + x)

    sorted_windows = sort_array(
        transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
    )
    has_duplicates = size(array_distinct(hashes)) < size(hashes)
    return when(
        has_duplicates,
        bind(bind(sorted_windows, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _source_group_key() -> Column:
    return xxhash64(lit("source"), isnull("lang"), "lang", "source")


def _row_key() -> Column:
    """Build a join key such that rows with equal keys get the same result, even if doc_id is null or duplicated."""
    return struct("doc_id", xxhash64(_source_group_key(), "text").alias("content"))


def _compute_quality_results(
    docs: DataFrame,
    false_positive_rate: float,
    support_fraction: float,
    min_group_size: int,
) -> DataFrame:
    doc_stats = docs.select(
        _row_key().alias("row_key"),
        _source_group_key().alias("source_group"),
        xxhash64(lit("language"), "lang").alias("language_group"),
        inline(array(text_statistics(corpus.text_or_empty()))),
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    vector = when(~base_failed, array(*map(expr, _RESOLUTIONS)))
    doc_features = corpus.store(doc_stats).withColumns(
        {"base_failed": base_failed, "vector": vector}
    )

    vectors = (
        doc_features.filter(~base_failed)
        .select("source_group", "language_group", "vector")
        .distinct()
    )
    vectors, metrics = corpus.materialize_with_metrics(vectors)
    peer_groups = corpus.store(
        _assign_peer_groups(vectors, metrics["rows"], min_group_size)
    )
    group_keys = array("source_group", "language_group", lit(0))
    group_vectors = vectors.select(explode(group_keys).alias("group"), "vector")
    training_vectors = corpus.store(
        group_vectors.join(
            corpus.materialize_lookup(peer_groups.select("group").distinct()), "group"
        )
    )
    models = fit_robust_covariance(
        training_vectors, list(_RESOLUTIONS.values()), support_fraction
    )

    scored_docs = doc_features.join(
        corpus.materialize_lookup(peer_groups.join(models, "group"), "centre"),
        "source_group",
        "left",
    )
    scored_docs = scored_docs.withColumn(
        "distance", sqrt(F.abs(squared_mahalanobis_distance()))
    )
    max_distance = (
        chi_square_quantile(1 - false_positive_rate, len(_RESOLUTIONS)) ** 0.5
    )
    passes_quality = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    return scored_docs.select(
        "row_key.doc_id",
        *BASE_STATISTICS,
        "base_failed",
        passes_quality.alias("kept"),
        "distance",
        "row_key",
    )


def _assign_peer_groups(
    vectors: DataFrame, corpus_size: int, min_group_size: int
) -> DataFrame:
    """Map each `source_group` to the most specific `group` that is large enough. Group 0 is the whole corpus."""
    source_counts = vectors.groupBy("language_group", "source_group").agg(
        F.count("*").alias("in_source")
    )
    language_counts = source_counts.groupBy("language_group").agg(
        F.sum("in_source").alias("in_language")
    )
    group = (
        when(col("in_source") >= min_group_size, col("source_group"))
        .when(col("in_language") >= min_group_size, col("language_group"))
        .when(lit(corpus_size >= min_group_size), 0)
    )
    return (
        source_counts.join(language_counts, "language_group")
        .select("source_group", group.alias("group"))
        .dropna()
    )
