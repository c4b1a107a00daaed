import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadplume.llm import toxicity
from tests.builders import table
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    prose,
)

# Made-up words used as placeholders for insults.
INSULTS = ["grumpkin", "blightwort", "snarlface", "snarlfoot", "snarlfin"]
LABELLED_SCHEMA = "text string, toxic int"


def find_max_scoring_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring positive segment (shortest on ties), then recurse to its left and right."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
        if sum(scores[start:end]) > 0
    ]
    if not spans:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best_segment = (offset + start, end - start, sum(scores[start:end]))
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best_segment,
        *find_max_scoring_segments(scores[end:], offset + end),
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=16))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert toxicity.find_maximal_segments(positive_steps) == find_max_scoring_segments(
        scores
    )


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, 150).split()
    for position in rng.sample(range(150), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(n, 150), 0) for n in range(200)] + [
        (insulting(n), 1) for n in range(200, 230)
    ]
    dirty_rows = [(insulting(300), 1)] * 100 + [
        (None, 0),
        ("", 0),
        (insulting(301), None),
        (insulting(302), 7),
    ]
    return toxicity.train_toxicity_model(
        table(spark, rows + dirty_rows, LABELLED_SCHEMA)
    )


def test_classifies_unseen_documents(spark, model):
    clean_rows = (
        make_document_rows((prose(-n, 150) for n in range(1, 100)), 100)
        + make_edge_case_rows()
    )
    rows = make_document_rows(map(insulting, range(400, 430))) + clean_rows
    scored_rows = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.3} == set(range(30))


def test_locates_toxic_passages_in_long_text_with_unseen_inflection(spark, model):
    words = prose("long", 20_000).split()
    words[100:103], words[19_990:19_994] = INSULTS[:3], [
        "GRUMPKIN!",
        "and",
        "snarlfest,",
        "blightwort",
    ]
    (row,) = toxicity.score_toxicity(
        documents(spark, make_document_rows([" ".join(words)])), model
    ).collect()
    assert [(passage.first_word, passage.n_words) for passage in row.passages] == [
        (100, 3),
        (19_990, 4),
    ]
    assert row.score > 0.5


def test_training_sample_is_capped_and_single_class_gives_constant_score(spark):
    rows = [(prose(n, 150), 0) for n in range(50)] + [
        (insulting(n), 1) for n in range(50, 60)
    ]
    single_class_model = toxicity.train_toxicity_model(
        table(spark, rows, LABELLED_SCHEMA), max_documents=1
    )
    assert not single_class_model.lexicon.terms
    assert (
        len(
            {
                row.score
                for row in toxicity.score_toxicity(
                    documents(spark, make_edge_case_rows()), single_class_model
                ).collect()
            }
        )
        == 1
    )
