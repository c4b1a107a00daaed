"""Detect and redact secrets: a high-recall regex finds candidates and a random forest filters out false positives."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
)

from roadplume.functions.arrays import bind
from roadplume.llm import corpus
from roadplume.llm.forest import MAX_FEATURE_VALUE, Forest, train_forest

REDACTED = "[SECRET]"

# Match a value of at least 8 characters after "=" or ":", or any run of at least 16 characters typical of keys.
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:][ \t]{0,2}["']?)[!-~&&[^"'=:,;<>()\[\]{}]]{8,}+"""
_LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}+"
CANDIDATE_PATTERN = rf"""(?<![A-Za-z0-9])(?:{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})(?:={{1,2}}+(?![ ]?["']?[\w+/]))?"""

_CONTEXT_CHARS = 48
_SHORTEST_WORD, _LONGEST_WORD = 3, 10

# Keywords that indicate a credential, a non-secret random value or an example, followed by path components that
# usually indicate fake credentials or real ones, respectively.
_SECRET_WORDS = "secret|token|passw|pwd|key|auth|bearer|credential"
_NON_SECRET_WORDS = r"sha\d|md5|hash|checksum|digest|commit|revision|integrity|etag|uuid|(?<![a-z])id(?![a-z])|version"
_EXAMPLE_WORDS = "example(?!\\.)|sample|dummy|fake|placeholder"
_EXAMPLE_PATHS = (
    r"(?<![a-z])(tests?|fixtures?|examples?|samples?|mocks?|docs?|lock)(?![a-z])"
)
_SETTINGS_PATHS = r"(?<![a-z])(env|conf|config|settings|secrets?|credentials|deploy|properties|ini|ya?ml)(?![a-z])"

# Words common in identifiers and placeholders, which a natural-language corpus may lack.
CODE_WORDS = """access account address api application auth base buffer build cache change class client code config
    connection content context count create data default delete element environ error event example factory field file
    format get handler header here host index input insert instance item key length list load local manager message
    method model name node number object option output page password path process read replace request response result
    secret server service session set size source state status string table test text time token type update user
    value version view write your""".split()


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to compute its word-coverage feature."""

    dictionary: list[str]
    forest: Forest


def build_corpus_dictionary(docs: DataFrame, size: int = 2000) -> list[str]:
    """Return `CODE_WORDS` plus the top `size` lowercase ASCII words by document frequency (ties alphabetically)."""
    words = corpus.matches(
        corpus.text_or_empty(),
        rf"(?<!\p{{L}})[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?!\p{{L}})",
    )
    counts = (
        docs.select(explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return sorted(
        {row.word for row in counts.orderBy(desc("count"), "word").take(size)}.union(
            CODE_WORDS
        )
    )


def train_secret_model(findings: DataFrame, dictionary: list[str]) -> SecretModel:
    """Train on labelled findings with columns path, value, before and after (its context) and boolean is_secret.

    Rows with a null value or label are dropped; other nulls are treated as empty strings. A model trained on no
    findings classifies nothing as a secret.
    """
    text_columns = [
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    ]
    labelled = findings.dropna(subset=["value", "is_secret"])
    examples = labelled.select(
        _extract_features(*text_columns, dictionary).alias("features"),
        col("is_secret").alias("label"),
    )
    return SecretModel(dictionary, train_forest(examples))


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return doc_id, n_candidates, n_secrets, `secrets` and the redacted `text` for each document.

    A secret is a candidate that scores at least `threshold`. `secrets` lists the start (0-based character offset),
    length and score of each one, never its value. `path_col` names the nullable column holding the document's source
    path. Null text has no candidates and stays null.
    """
    scanned = docs.select(
        "doc_id", inline(array(_build_scan_column(model, path_col, threshold)))
    )
    return scanned.select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        "text",
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Redact `text` as in `scan_secrets`, preserving all rows and columns. Does not shuffle."""
    return docs.withColumn(
        "text", _build_scan_column(model, path_col, threshold)["text"]
    )


def _build_scan_column(model: SecretModel, path_col: str, threshold: float) -> Column:
    """Build the scan result struct. Splitting into alternating gaps and candidates keeps steps linear in text size."""
    path = coalesce(col(path_col), lit(""))

    def score_candidates(candidates: Column, gaps: Column) -> Column:
        def predict_score(value: Column, index: Column) -> Column:
            before = right(
                concat_ws("", get(candidates, index - 1), gaps[index]),
                lit(_CONTEXT_CHARS),
            )
            after = left(gaps[index + 1], lit(_CONTEXT_CHARS))
            return model.forest.probability(
                bind(
                    before,
                    lambda bound_before: _extract_features(
                        value, bound_before, after, path, model.dictionary
                    ),
                )
            )

        return bind(
            transform(candidates, predict_score),
            lambda scores: build_result(candidates, gaps, scores),
        )

    def build_result(candidates: Column, gaps: Column, scores: Column) -> Column:
        def build_finding(end: Column, index: Column) -> Column:
            length = F.length(candidates[index])
            return struct(
                (end - length).alias("start"),
                length.alias("length"),
                scores[index].alias("score"),
            )

        def redact_segment(value: Column, index: Column) -> Column:
            return concat(
                when(scores[index] >= threshold, REDACTED).otherwise(value),
                gaps[index + 1],
            )

        ends = _prefix_sums(
            transform(
                candidates, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
        )
        return struct(
            F.size(candidates).alias("n_candidates"),
            F.filter(
                transform(ends, build_finding),
                lambda finding: finding["score"] >= threshold,
            ).alias("secrets"),
            concat(gaps[0], concat_ws("", transform(candidates, redact_segment))).alias(
                "text"
            ),
        )

    def split_and_score(candidates: Column) -> Column:
        gaps = when(F.size(candidates) > 0, split("text", CANDIDATE_PATTERN)).otherwise(
            array("text")
        )
        return bind(gaps, lambda bound_gaps: score_candidates(candidates, bound_gaps))

    return bind(
        corpus.matches(corpus.text_or_empty(), CANDIDATE_PATTERN), split_and_score
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes over the array."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    def accumulate(bound_values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(F.size(bound_values) + 1).cast("int")),
            bound_values,
            add_shifted,
        )

    return bind(values, accumulate)


def _extract_features(
    value: Column, before: Column, after: Column, path: Column, dictionary: list[str]
) -> Column:
    length = F.length(value)

    def quantize_ratio(count: Column) -> Column:
        return F.round(count * 20 / greatest(length, lit(1)))

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(words: str) -> Column:
        return before.rlike(rf"(?i)(?:{words})[\w-]{{0,16}}\W{{1,6}}$")

    features = [
        length / 2,
        quantize_ratio(count_matches("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")),
        quantize_ratio(count_matches("[0-9]")),
        quantize_ratio(count_matches("[A-Z]")),
        quantize_ratio(count_matches("[^A-Za-z0-9]")),
        F.size(array_distinct(split(value, ""))),
        value.rlike("^[0-9A-Fa-f]++$"),
        quantize_ratio(
            bind(
                lower(value),
                lambda lowercased: _dictionary_coverage(lowercased, dictionary),
            )
        ),
        path.rlike(f"(?i){_EXAMPLE_PATHS}"),
        path.rlike(f"(?i){_SETTINGS_PATHS}"),
        is_preceded_by(_SECRET_WORDS),
        is_preceded_by(_NON_SECRET_WORDS),
        before.rlike(r"""[=:]\s*["']?$"""),
        concat_ws(" ", before, after).rlike(f"(?i){_EXAMPLE_WORDS}"),
    ]
    return array(
        *(least(feature.cast("int"), lit(MAX_FEATURE_VALUE)) for feature in features)
    )


def _dictionary_coverage(value: Column, dictionary: list[str]) -> Column:
    """Count the characters in `value` that are covered by at least one dictionary word."""
    word_lengths = sequence(lit(_SHORTEST_WORD), lit(_LONGEST_WORD))

    def longest_match_length(window: Column) -> Column:
        prefixes = transform(word_lengths, lambda length: substring(window, 1, length))
        return F.length(
            array_max(F.filter(prefixes, lambda prefix: prefix.isin(dictionary)))
        )

    def update_coverage(acc: Column, match_length: Column) -> Column:
        remaining = greatest(acc["reach"] - 1, match_length, lit(0))
        return struct(
            remaining.alias("reach"),
            (acc["covered"] + (remaining > 0).cast("int")).alias("covered"),
        )

    windows = regexp_extract_all(value, lit(f"(?s)(?=(.{{1,{_LONGEST_WORD}}}))."), 1)
    initial = struct(lit(0).alias("reach"), lit(0).alias("covered"))
    return aggregate(
        transform(windows, longest_match_length), initial, update_coverage
    )["covered"]
