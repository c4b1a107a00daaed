"""Tests for the queries and the pipeline on the supplied tables, edge-case rows and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from roadplume.llm import queries
from roadplume.llm.corpus import store
from roadplume.llm.token_ids import get_tokenizer_path
from tests.builders import table
from tests.compare import assert_rows
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    collect_corpus_rows,
    prose,
)
from tests.llm.test_quality import reference_quality_stats, shouted
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_similarity_join import brute_force_similarity_classes

QUERIES = [
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.removed_repeats,
    queries.unigram_token_counts,
    queries.shard_contents,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.benchmark_leaks,
    queries.similar_documents,
    queries.predicted_languages,
]


def run_all(spark, jobs: list, data_dir: str) -> dict:
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                jobs,
                pool.map(lambda job: job(spark.newSession(), data_dir).collect(), jobs),
            )
        )


@pytest.fixture(scope="module")
def results(spark, folders):
    return run_all(spark, QUERIES, folders["sf0.01"])


@pytest.fixture(scope="module")
def supplied(folders):
    def read_rows(name: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in pq.read_table(f"{folders['sf0.01']}/{name}.parquet").to_pylist()
        ]

    return {name: read_rows(name) for name in ("documents", "labels", "benchmark")}


@pytest.mark.parametrize("query", QUERIES[1:])
def test_query_returns_one_row_per_document(results, supplied, query):
    assert sorted(row.doc_id for row in results[query]) == sorted(
        row[0] for row in supplied["documents"]
    )


def test_packed_chunks_have_valid_checksums_and_low_padding(results, supplied):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    chunks = results[queries.packed_pieces]
    token_ids = {
        row[0]: np.array([*tokenizer.encode(row[1]).ids, 0], "<u4")
        for row in supplied["documents"]
    }
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == sum(map(len, token_ids.values()))
    assert sum(row.length for row in chunks) > 0.99 * 1024 * len(
        {row.sequence_id for row in chunks}
    )


def test_quality_verdicts_match_labels(results, supplied):
    verdicts = {row.doc_id: row for row in results[queries.quality_verdicts]}
    assert all(
        verdicts[row[0]][1:7] == reference_quality_stats(row[1])
        for row in supplied["documents"]
    )
    confusion = Counter(
        (label, verdicts[doc_id].kept)
        for doc_id, label, _ in supplied["labels"]
        if not verdicts[doc_id].base_failed
    )
    assert confusion[1, False] == confusion[0, True] == 0 < confusion[0, False]


def test_removed_repeats_match_reference(results, supplied):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_remove_repeats(
            supplied["documents"], 200
        )
    ]
    assert_rows(results[queries.removed_repeats], expected)


def test_similar_documents_match_brute_force(results, supplied):
    assert_rows(
        results[queries.similar_documents],
        brute_force_similarity_classes(supplied["documents"], 3, Fraction(9, 10)),
    )


def test_held_out_toxicity_f1_meets_threshold(results, supplied):
    scores = {row.doc_id: row for row in results[queries.toxicity_scores]}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    confusion = Counter(
        (label, scores[doc_id].predicted)
        for doc_id, _, label in supplied["labels"]
        if scores[doc_id].held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_held_out_language_accuracy_meets_threshold(results, supplied):
    languages = {row[0]: row[2] for row in supplied["documents"]}
    is_correct = [
        row.lang_pred == languages[row.doc_id]
        for row in results[queries.predicted_languages]
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98


def test_secret_and_contamination_flags_match_substring_search(results, supplied):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalpha, text.casefold()))

    ids_with_secrets = {
        row[0] for row in supplied["documents"] if 'token = "' in row[1].lower()
    }
    assert {
        row.doc_id for row in results[queries.secret_findings] if row.n_secrets
    } == ids_with_secrets
    items = [normalize(text) for _, text in supplied["benchmark"]]
    texts = {row[0]: normalize(row[1]) for row in supplied["documents"]}
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert {
        row.doc_id for row in results[queries.benchmark_leaks] if row.contaminated
    } == contaminated_ids


def test_empty_tables_give_empty_results(spark, folders, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{folders['sf0.001']}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert not any(
        run_all(spark, [corpus_pipeline.run, *QUERIES], str(tmp_path)).values()
    )


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    item = prose("item", 40)
    clean_rows = make_document_rows(prose(n, 60 + n) for n in range(80))
    table(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    # Fake password, used only for testing.
    exposed, redacted = (
        f"{prose('login', 90)} password={value} end"
        for value in ("9d41c07be52f846a30", "[SECRET]")
    )
    dirty_rows = make_document_rows(
        [
            shouted(1),
            f"{clean_rows[70][1]} more",
            f"{prose('host', 90)} {item}",
            exposed,
        ],
        100,
    )
    rows = clean_rows + dirty_rows + make_edge_case_rows()
    after_quality = [
        row for row in rows if row[0] != 100 and not reference_quality_stats(row[1])[-1]
    ]
    after_dedup = [row for row in dict.fromkeys(after_quality) if row[0] != 101]
    after_decontamination = [row for row in after_dedup if row[0] != 102]
    after_redaction = [
        (103, redacted, *row[2:]) if row[0] == 103 else row
        for row in after_decontamination
    ]

    docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters,
        [after_quality, after_dedup, after_decontamination, after_redaction],
        strict=True,
    ):
        result_df = store(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        assert_rows(collect_corpus_rows(result_df), expected)
        docs_df = result_df
    assert docs_df.filter("n_chars = length(text)").count() == len(after_redaction)
    assert_rows(
        pack(spark, docs_df, str(tmp_path)).filter("start = 0").select("doc_id"),
        [row[:1] for row in after_redaction],
    )
