"""Detect toxic passages as maximal scoring segments of word log-odds, and estimate a toxicity probability.

Words are scored by their log-odds between toxic and clean documents, smoothed with a Dirichlet prior. One linear scan
finds all maximal segments of a text (Ruzzo and Tompa, 1999). In clean text, the top segment score follows an extreme
value distribution that shifts with text length (Karlin and Altschul, 1990). This gives each segment a p-value, so
documents are not penalised for their length. Logistic regression maps the combined evidence to a probability.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    pmod,
    split,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
)

from roadplume.functions.arrays import bind, array_sum
from roadplume.llm import corpus
from roadplume.llm.batches import (
    sizes_to_offsets,
    normalize_letters,
    map_text_batches,
    cache_per_worker,
    split_words,
)

# Words are also matched by prefix, to catch rare inflections of an insult. A trailing space marks a whole word.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_PRIOR_OCCURRENCES = 3.0
_MIN_LOG_ODDS = 2.0
# Minimum penalty for a word outside the lexicon, so that passages do not extend indefinitely.
_MIN_PENALTY = 0.01
_NUM_FOLDS = 5
_PRIOR_TOXIC_RATE = 0.05

_SEGMENTS_SCHEMA = "array<struct<first_word: long, n_words: long, log_odds: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of significant words and stems, and the background score for all other words."""

    terms: list[str]
    log_odds: list[float]
    background: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration parameters.

    Clean text is expected to have `rate` * exp(-`decay` * s) segments above score s per word. A text without segments
    is toxic with probability `floor`; `intercept` and `slope` define the logistic curve for all other texts.
    """

    lexicon: Lexicon
    rate: float
    decay: float
    floor: float
    intercept: float
    slope: float


def train_toxicity_model(
    labelled: DataFrame, max_documents: int = 50_000, max_terms: int = 100_000
) -> ToxicityModel:
    """Train a model on the `text` and `toxic` columns (1 or 0; rows with other labels are ignored).

    At most `max_documents` rows are sampled by hash, and the lexicon holds the `max_terms` most significant terms.
    Exact duplicates and most near duplicates count once. Calibration is fitted on out-of-fold scores.
    If there are no significant terms or no labelled rows, all texts get the same score.
    """
    examples = _prepare_training_examples(labelled, max_documents)
    *fold_lexicons, lexicon = _build_fold_lexicons(examples, max_terms)
    scanned = corpus.store(
        _scan_documents(
            examples.select(col("toxic").alias("doc_id"), "text", "fold"), fold_lexicons
        )
    )
    scanned = scanned.withColumnRenamed("doc_id", "toxic")

    # Peaks-over-threshold fit, smoothed with one pseudo-observation at the theoretical value for exact log-odds.
    excess = array_sum(
        transform("segments", lambda segment: segment["log_odds"] - _MIN_LOG_ODDS)
    )
    clean_stats = scanned.filter(col("toxic") == 0).agg(
        F.sum("n_words"), F.sum(F.size("segments")), F.sum(excess)
    )
    num_words, num_peaks, total_excess = (
        1 + (value or 0) for value in clean_stats.first()
    )
    decay = num_peaks / total_excess
    rate = num_peaks / num_words * math.exp(decay * _MIN_LOG_ODDS)

    evidence_bin = F.round(_evidence_score(_with_p_values(rate, decay)), 2).alias(
        "evidence"
    )
    histogram = np.reshape(
        sorted(scanned.groupBy(evidence_bin).agg(count("*"), F.sum("toxic")).collect()),
        (-1, 3),
    )
    _, no_evidence_count, no_evidence_toxic_count = (
        histogram[histogram[:, 0] == 0].sum(axis=0).tolist()
    )
    floor = (no_evidence_toxic_count + _PRIOR_TOXIC_RATE) / (no_evidence_count + 1)
    return ToxicityModel(
        lexicon,
        rate,
        decay,
        floor,
        *_fit_logistic_regression(histogram[histogram[:, 0] > 0]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return doc_id, `score` (toxicity probability) and the significant `passages` for each document.

    A passage has first_word (a zero-based index over runs of letters), n_words, log_odds and p_value. Ties between
    segments go to the shorter one. Null or empty text gets the same score as any text with no lexicon matches.
    """
    texts = docs.select(
        "doc_id",
        make_valid_utf8(corpus.text_or_empty()).alias("text"),
        lit(0).alias("fold"),
    )
    segments = _with_p_values(model.rate, model.decay)
    probability = 1 / (
        1 + exp(-model.intercept - model.slope * _evidence_score(segments))
    )
    score = greatest(lit(model.floor), when(F.size("segments") > 0, probability))
    passages = F.filter(segments, lambda segment: segment["p_value"] <= significance)
    return _scan_documents(texts, [model.lexicon]).select(
        "doc_id", score.alias("score"), passages.alias("passages")
    )


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (start position, length, score), in linear time.

    `positive_steps` yields each position with a positive score, and the cumulative score before and after it.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    for last, low, high in positive_steps:
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            first, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, low, high, prev_idx))
    return [
        (first, last - first + 1, high - low) for first, last, low, high, _ in stack
    ]


def _prepare_training_examples(labelled: DataFrame, max_documents: int) -> DataFrame:
    """Sample documents and deduplicate by label and MinHash, returning normalised `text`, `toxic` and `fold`."""
    valid_docs = labelled.filter(col("toxic").isin(0, 1))
    valid_docs = valid_docs.select(
        col("toxic").cast("long"), corpus.text_or_empty().alias("text")
    )
    valid_docs = corpus.store(valid_docs.withColumn("draw", corpus.uniform("text")))
    sample_keys = valid_docs.select("draw", "toxic").distinct()
    # Prefilter before finding the cutoff, so no task sorts more than a small multiple of `max_documents` rows.
    candidate_keys = sample_keys.filter(
        col("draw") * sample_keys.count() < 2 * max_documents + 100
    )
    cutoff = candidate_keys.orderBy("draw").offset(max_documents).first()
    sample = valid_docs.filter(col("draw") < (cutoff.draw if cutoff else 1.0))
    sample = sample.withColumn("text", make_valid_utf8("text"))

    normalised = map_text_batches(
        sample,
        lambda batch: {
            "toxic": batch["toxic"],
            "text": normalize_letters(batch["text"]),
        },
        "toxic long, text string",
    )
    min_hash = array_min(
        bind(split("text", " "), lambda words: corpus.window_hashes(words, 5))
    )
    dedup_groups = normalised.groupBy(
        coalesce(min_hash, xxhash64("text")).alias("family"), "toxic"
    )
    fold = pmod(xxhash64("family"), lit(_NUM_FOLDS)).cast("int")
    return corpus.store(
        dedup_groups.agg(F.min("text").alias("text")).select(
            "text", "toxic", fold.alias("fold")
        )
    )


def _build_fold_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Build one lexicon with each fold held out, then one from all folds. Each word counts once per document."""
    cell = col("toxic") * _NUM_FOLDS + col("fold")
    count_cols = [f"cell_{i}" for i in range(2 * _NUM_FOLDS)]
    words = explode(array_remove(array_distinct(split("text", " ")), "")).alias("word")
    per_word = examples.select(cell.alias("cell"), words).groupBy("word")
    word_counts = per_word.agg(
        *(count_if(col("cell") == i).alias(name) for i, name in enumerate(count_cols))
    )
    word_counts, totals = corpus.materialize_with_metrics(
        word_counts, **{name: F.sum(name) for name in count_cols}
    )
    totals = np.array([totals[name] or 0 for name in count_cols], float).reshape(
        2, _NUM_FOLDS
    )
    if not totals.sum(axis=1).all():
        return [Lexicon([], [], -_MIN_PENALTY)] * (_NUM_FOLDS + 1)

    padded = concat("word", lit(" "))
    term = explode(
        array_distinct(
            array(padded, *(substring(padded, 1, size) for size in _STEM_LENGTHS))
        )
    )
    term_counts = (
        word_counts.withColumn("term", term)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    toxic_count = sum(map(col, count_cols[_NUM_FOLDS:]))
    occurrences = sum(map(col, count_cols))
    expected = occurrences * float(totals[1].sum() / totals.sum())
    residual = (toxic_count - expected) / sqrt(expected + _PRIOR_OCCURRENCES)
    top_terms = (
        term_counts.filter((toxic_count >= 2) & (toxic_count > expected))
        .orderBy(residual.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy()
    counts = np.array(
        [top_terms[name].to_numpy() for name in count_cols], float
    ).reshape(2, _NUM_FOLDS, len(terms))
    train_masks = [
        np.arange(_NUM_FOLDS) != held_out for held_out in range(_NUM_FOLDS + 1)
    ]
    return [
        _build_lexicon(
            terms, counts[:, mask].sum(axis=1), totals[:, mask].sum(axis=1) + 1
        )
        for mask in train_masks
    ]


def _build_lexicon(
    terms: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Build a lexicon from term counts in clean and toxic text. The prior assumes equal term rates in both classes."""
    class_priors = (totals / totals.sum())[:, None]
    log_clean, log_toxic = np.log(
        (counts + _PRIOR_OCCURRENCES * class_priors) / class_priors
    )
    expected = np.maximum(counts.sum(axis=0), 1) * class_priors
    deviance = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    # Correct for multiple testing: among n neutral terms, the largest deviance is about 2 ln n by chance alone.
    is_significant = (log_toxic - log_clean >= _MIN_LOG_ODDS) & (
        deviance >= 2 * math.log(len(terms) + 1)
    )
    whole_word_mask = is_significant & np.array(
        [term.endswith(" ") for term in terms], bool
    )
    background_clean, background_toxic = np.log1p(
        -counts[:, whole_word_mask].sum(axis=1) / totals
    )
    background = min(background_toxic - background_clean, -_MIN_PENALTY)
    return Lexicon(
        terms[is_significant].tolist(),
        (log_toxic - log_clean)[is_significant].tolist(),
        float(background),
    )


def _scan_documents(texts: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Return doc_id, n_words and the maximal `segments` for each row, using the lexicon indexed by its `fold`."""

    def build_lookup_tables(*lexicon_data: tuple) -> list[tuple[pa.Array, np.ndarray]]:
        return [
            (pa.array(terms, pa.string()), np.array(scores))
            for terms, scores in lexicon_data
        ]

    lexicon_data = [
        (lexicon.terms, [*lexicon.log_odds, lexicon.background]) for lexicon in lexicons
    ]
    get_tables = cache_per_worker(
        texts.sparkSession, build_lookup_tables, *lexicon_data
    )

    def scan_batch(batch: pa.RecordBatch) -> dict:
        vocabulary, codes, counts = split_words(normalize_letters(batch["text"]))
        padded = pc.binary_join_element_wise(vocabulary.cast(pa.string()), "", " ")
        lookup_keys = pa.concat_arrays(
            [
                padded,
                *(pc.utf8_slice_codeunits(padded, 0, size) for size in _STEM_LENGTHS),
            ]
        )
        by_fold = [
            scores[pc.index_in(lookup_keys, terms).fill_null(-1).to_numpy()]
            for terms, scores in get_tables()
        ]
        word_scores = np.reshape(
            by_fold, (len(by_fold), len(_STEM_LENGTHS) + 1, len(vocabulary))
        ).max(axis=1)
        scores = word_scores[np.repeat(batch["fold"].to_numpy(), counts), codes]
        segments = [
            _segments_from_scores(scores[start:stop])
            for start, stop in pairwise(sizes_to_offsets(counts).tolist())
        ]
        return {"doc_id": batch["doc_id"], "n_words": counts, "segments": segments}

    return map_text_batches(
        texts, scan_batch, f"doc_id long, n_words long, segments {_SEGMENTS_SCHEMA}"
    )


def _segments_from_scores(scores: np.ndarray) -> list[tuple[int, int, float]]:
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return []
    cumsum = np.cumsum(scores)[positive_idx]
    return find_maximal_segments(
        zip(
            positive_idx.tolist(),
            (cumsum - scores[positive_idx]).tolist(),
            cumsum.tolist(),
        )
    )


def _with_p_values(rate: float, decay: float) -> Column:
    """Add `p_value` to each segment: the probability that clean text of this length scores at least as high."""

    def add_p_value(segment: Column) -> Column:
        expected = rate * col("n_words") * exp(-decay * segment["log_odds"])
        return segment.withField("p_value", -expm1(-expected))

    return transform("segments", add_p_value)


def _evidence_score(segments: Column) -> Column:
    """Combine a document's segment p-values into one score: log(1 + sum(-log(p)))."""
    return log1p(
        array_sum(
            transform(
                segments,
                lambda segment: -log(greatest(segment["p_value"], lit(1e-300))),
            )
        )
    )


def _fit_logistic_regression(histogram: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope to (evidence, document count, toxic count) rows. A weak prior makes the fit unique."""
    evidence, doc_counts, toxic_counts = histogram.T
    design = np.stack([np.ones_like(evidence), evidence])
    prior = np.array([-3.0, 2.0])
    reg_param = 0.1
    # Scale steps by an upper bound on the Hessian so they cannot overshoot, even when the classes are separable.
    preconditioner = np.linalg.inv(
        (design * doc_counts / 4) @ design.T + reg_param * np.eye(2)
    )
    weights = prior.copy()
    for _ in range(5000):
        predicted = doc_counts * (1 + np.tanh(weights @ design / 2)) / 2
        weights += preconditioner @ (
            design @ (toxic_counts - predicted) - reg_param * (weights - prior)
        )
    return float(weights[0]), float(weights[1])
