import re
from collections import Counter

import numpy as np
import pytest

from roadplume.llm import quality
from roadplume.llm.covariance import chi_square_quantile, fit_robust_covariance
from tests.builders import table
from tests.compare import assert_rows
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    collect_corpus_rows,
    prose,
    uses_python_udf,
    split_words,
)


def reference_quality_stats(text: str | None) -> tuple:
    words = split_words(text or "")
    lines = list(filter(split_words, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def shouted(seed) -> str:
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return "!! ".join(prose(seed, 120).upper().split())


def test_base_statistics_match_reference(spark):
    phrase = " ".join("abcdefghijkl")
    filler = " ".join(f"w{n}" for n in range(56))
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx \nx\r\nx",
        "<a|b> #1 & 5%",
        f"{phrase} {filler} {phrase}",
    ]
    texts += [
        f"{phrase} {filler[3:]} {phrase}",
        prose(1, 19),
        prose(1, 20),
        f"{prose(2, 300)}\n{prose(2, 40)}",
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    verdicts_df = quality.evaluate_quality(documents(spark, rows))
    expected = [
        (doc_id, *(stats := reference_quality_stats(text)), not stats[-1], None)
        for doc_id, text, *_ in rows
    ]
    assert_rows(verdicts_df, expected)
    assert not uses_python_udf(verdicts_df)


def test_outliers_are_detected_per_source(spark):
    clean_rows = make_document_rows(prose(n, 25 + 7 * n) for n in range(70))
    uppercase_rows = make_document_rows(
        map(shouted, range(60)), 1000, source="shouting"
    )
    small_source_rows = make_document_rows([prose("small", 200)], 2000, source="small")
    outliers = [
        *make_document_rows([shouted("copied")] * 80, 3000),
        (0, " | ".join(prose("menu", 80).split()), "en", "web"),
        (None, "### ".join(prose("signs", 80).split()), "en", "small"),
        (4000, prose("quiet", 150), "en", "shouting"),
    ]
    valid_edge_cases = [
        row for row in make_edge_case_rows() if not reference_quality_stats(row[1])[-1]
    ]
    filtered_df = quality.drop_low_quality(
        documents(
            spark,
            clean_rows
            + uppercase_rows
            + small_source_rows
            + outliers
            + make_edge_case_rows(),
        )
    )
    assert_rows(
        collect_corpus_rows(filtered_df),
        clean_rows + uppercase_rows + small_source_rows + valid_edge_cases,
    )


def test_robust_covariance_ignores_outlier_cluster(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -2], covariance, 1400),
            rng.normal([9, -6], 0.7, (600, 2)),
        ]
    )
    rows = [(group, (point * group).tolist()) for group in (1, 2) for point in points]
    models = fit_robust_covariance(
        table(spark, rows, "group long, vector array<double>"), [1e-3, 1e-3]
    ).collect()
    assert len(models) == 2
    for model in models:
        assert np.array(model.centre) / model.group == pytest.approx([5, -2], abs=0.1)
        assert np.linalg.inv(model.precision) / model.group**2 == pytest.approx(
            covariance, abs=0.15
        )


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 2, 8)] == pytest.approx(
        [5.024, 7.378, 17.535], 1e-4
    )
