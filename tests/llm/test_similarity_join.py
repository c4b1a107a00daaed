import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from roadplume.llm import shingles, similarity_join
from tests.compare import assert_rows
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    collect_corpus_rows,
    prose,
    split_words,
)


def brute_force_similarity_classes(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    tokenized_texts = [
        split_words((row[1] or "").encode().lower().decode()) for row in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= threshold * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                clusters[a] | clusters[b],
            )
            for i in merged:
                clusters[i] = merged
    cluster_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingle_set), *cluster_info)
        for row, shingle_set, *cluster_info in zip(
            rows, shingle_sets, cluster_ids, link_counts
        )
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicate clusters and chains, small-vocabulary texts, and pairs exactly at a Jaccard threshold."""
    rng, texts = random.Random(2), []
    for group, (n_copies, length) in enumerate(
        [(70, 120), (12, 40), (12, 600), (6, 12)]
    ):
        words = prose(group, length).split()
        for _ in range(n_copies):
            edited = words if group == 2 else list(words)
            for _ in range(rng.randrange(6)):
                position = rng.randrange(len(edited))
                edited[position : position + rng.randrange(2)] = [
                    f"edit{rng.randrange(20)}"
                ]
            texts.append(" ".join(edited))
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(60)]
    texts += [
        " ".join(f"w{n}" for n in range(length)) for length in (8, 9, 11, 12, 20, 22)
    ]
    return [
        *texts,
        "Same\tWords",
        "same words ",
        "ÄB c",
        "äb c",
        *[prose("copied", 50)] * 40,
        prose("no id", 80),
    ]


@pytest.mark.parametrize(
    "width, threshold, count_links",
    [(3, "0.9", True), (5, "0.8", True), (2, "0.5", True), (3, "0.9", False)],
)
def test_clusters_match_brute_force(spark, monkeypatch, width, threshold, count_links):
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(shingles, "PARCEL_BYTES", 50_000)
    rows = (
        make_document_rows(make_near_duplicate_texts())
        + make_edge_case_rows()
        + [(9100, prose("long", 29_000), "en", "web")]
    )
    clusters_df = similarity_join.cluster_similar_documents(
        documents(spark, rows), width, float(threshold), count_links
    )
    assert_rows(
        clusters_df,
        [
            row[: 3 + count_links]
            for row in brute_force_similarity_classes(rows, width, Fraction(threshold))
        ],
    )


def test_prefix_is_extended_while_additional_shingles_are_low_cost():
    assert (
        shingles.choose_required_matches(
            np.array([1.0] * 40), shortest_prefix=10, size=400
        )
        > 4
    )
    assert (
        shingles.choose_required_matches(
            np.array([1.0] * 11 + [5000.0] * 29), shortest_prefix=10, size=400
        )
        == 2
    )
    assert (
        shingles.choose_required_matches(
            np.array([1.0] * 10 + [5000.0] * 30), shortest_prefix=10, size=400
        )
        == 1
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = prose("group", 200)
    cluster = [
        (5, f"{text} more", "en", "web"),
        (3, text, "en", "web"),
        (4, text, "de", "web"),
        (None, text, None, None),
    ]
    rows = [*cluster, *make_edge_case_rows(), (9002, "", "en", "web")]
    expected = [
        cluster[1],
        *dict.fromkeys(make_edge_case_rows()),
        (9002, "", "en", "web"),
    ]
    assert_rows(
        collect_corpus_rows(
            similarity_join.drop_near_duplicates(documents(spark, rows))
        ),
        expected,
    )
