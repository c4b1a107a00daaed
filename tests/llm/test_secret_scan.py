import random
import string

import pytest
from pyspark.sql.functions import col

from roadplume.llm import secret_scan
from roadplume.llm.forest import train_forest
from roadplume.llm.queries import train_default_secret_model
from tests.builders import table
from tests.compare import assert_rows
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    collect_corpus_rows,
    prose,
    uses_python_udf,
)

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
BASE32 = string.ascii_uppercase + "234567"

# Templates for fake credentials and similar-looking non-secrets, as (before, prefix, alphabet, length, after).
SECRETS = [
    ('token = "', "", HEX, 40, '"'),
    ('TOKEN = "', "", HEX.upper(), 40, '"'),
    ("password=", "", HEX, 18, ""),
    ("my_service_secret_key=", "", ALPHANUMERIC, 40, ""),
    ("", "AKIA", BASE32, 16, ""),
    ("", "ghp_", ALPHANUMERIC, 36, ""),
]
NON_SECRETS = [
    ("commit ", "", HEX, 40, ""),
    ("sha256: ", "", HEX, 64, ""),
    ("", "", string.digits, 16, ""),
    ("api_key = ", "your_api_key_here", "", 0, ""),
    ("", "ConnectionManagerFactory", "", 0, ""),
    ("", "theronanreheingthat", "", 0, ""),
    ("https:", "//example.org/page/", string.digits, 3, ""),
]


def make_documents_with_values(
    templates: list[tuple], start_id: int
) -> list[tuple[int, str, str, str]]:
    """Generate documents from the templates as (doc_id, text before the value, value, text after the value)."""
    rng = random.Random(start_id)
    return [
        (
            n,
            f"{prose(n, 30, 'fr')} 😀 {before}",
            prefix + "".join(rng.choices(alphabet, k=length)),
            f"{after} {prose(n, 9)}",
        )
        for n, (before, prefix, alphabet, length, after) in enumerate(
            templates * 15, start_id
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_default_secret_model(
        documents(
            spark,
            make_document_rows(prose(n, 300) for n in range(60))
            + make_edge_case_rows(),
        )
    )


def test_scan_detects_unseen_credentials_and_ignores_non_secrets(spark, model):
    secrets = make_documents_with_values(SECRETS, 0)
    non_secrets = make_documents_with_values(NON_SECRETS, 1000)
    rows = [
        (doc_id, "".join(parts), "en", None) for doc_id, *parts in secrets + non_secrets
    ]
    scanned_df = secret_scan.scan_secrets(documents(spark, rows), model)
    actual = {row.doc_id: row for row in scanned_df.collect()}
    assert not uses_python_udf(scanned_df)
    for doc_id, before, value, after in secrets:
        assert [(secret.start, secret.length) for secret in actual[doc_id].secrets] == [
            (len(before), len(value))
        ], value
        assert actual[doc_id].text == before + secret_scan.REDACTED + after
    for doc_id, *parts in non_secrets:
        assert actual[doc_id].n_candidates and actual[doc_id].text == "".join(parts)


def test_redaction_preserves_all_rows_and_handles_thousands_of_findings(spark, model):
    # Fake credential, used only for testing.
    line = 'token = "3f9a1c07be52d846a90c7e1b5d23f8640ac79e15"\n'
    docs_df = documents(
        spark, make_document_rows([line * 3000, "A" * 50_000]) + make_edge_case_rows()
    )
    expected = (
        make_document_rows([f'token = "{secret_scan.REDACTED}"\n' * 3000, "A" * 50_000])
        + make_edge_case_rows()
    )
    assert_rows(
        collect_corpus_rows(secret_scan.redact_secrets(docs_df, model)), expected
    )
    starts = (
        secret_scan.scan_secrets(docs_df.filter("doc_id = 0"), model)
        .select("secrets.start")
        .first()
        .start
    )
    assert starts == list(range(9, 3000 * len(line), len(line)))


def test_model_learns_path_feature_from_triaged_findings(spark):
    values = [value for _, _, value, _ in make_documents_with_values(SECRETS[:1], 0)]
    findings = [
        (path, "token=", value, None, path is None)
        for value in values
        for path in ("tests/a.py", None)
    ]
    schema = "path string, before string, value string, after string, is_secret boolean"
    trained_model = secret_scan.train_secret_model(
        table(spark, [*findings, (None,) * 5], schema), ["word"]
    )
    rows = [
        (1, f"token={values[0]}", "en", "tests/b.py"),
        (2, f"token={values[0]}", "en", "src/b.py"),
    ]
    scanned_df = secret_scan.scan_secrets(documents(spark, rows), trained_model)
    assert_rows(scanned_df.select("doc_id", "n_secrets"), [(1, 0), (2, 1)])


def test_forest_learns_xor_and_predicts_zero_without_training_data(spark):
    rng = random.Random(0)
    points = [[rng.randrange(32) for _ in range(4)] for _ in range(2500)]
    rows = [(point, (point[0] > 10) != (point[1] > 20)) for point in points]
    schema = "features array<int>, label boolean"
    train_df = table(spark, rows[:2000], schema)
    test_df = table(spark, rows[2000:], schema)
    is_correct = (train_forest(train_df).probability(col("features")) >= 0.5) == col(
        "label"
    )
    assert test_df.filter(is_correct).count() >= 475
    untrained_probability = train_forest(train_df.limit(0), depth=1).probability(
        col("features")
    )
    assert test_df.filter(untrained_probability != 0).isEmpty()
