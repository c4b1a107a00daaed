import pytest

from roadplume.llm import language
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    prose,
)

LANGUAGES = ("de", "en", "fr")


def make_training_rows() -> list[tuple]:
    rows = [
        (n, prose(n, 100, lang), lang, "web") for n in range(60) for lang in LANGUAGES
    ]
    return (
        rows
        + [(0, prose("copied", 100), "en", "web")] * 200
        + make_edge_case_rows()
        + [(1, "123", "digits", "web")]
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    return language.train_dictionaries(
        documents(spark, make_training_rows()), excerpts=40
    )


def test_dictionaries_are_bounded_and_ignore_duplicates_and_row_order(
    spark, dictionaries
):
    assert sorted(dictionaries) == [*LANGUAGES, "xx"]
    assert all(len(content.decode()) <= 40 * 513 for content in dictionaries.values())
    reordered = list(dict.fromkeys(make_training_rows()))[::-1]
    assert (
        language.train_dictionaries(documents(spark, reordered), excerpts=40)
        == dictionaries
    )


def test_identifies_dominant_language_of_unseen_texts(spark, dictionaries):
    cases = [
        (prose(f"new {n}", n, lang), lang) for n in (15, 60, 900) for lang in LANGUAGES
    ]
    cases.append((prose("loud", 60, "de").upper().replace(" ", "!! "), "de"))
    cases.append((prose(1, 2000) + prose(1, 9000, "fr"), "fr"))
    rows = make_document_rows((text for text, _ in cases), lang="misleading")
    predictions = (
        language.identify_language(documents(spark, rows), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.language for row in predictions] == [lang for _, lang in cases]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    rows = [*make_edge_case_rows(), (1, "12 + 3 😀", "en", "web")]
    predictions = language.identify_language(
        documents(spark, rows), dictionaries
    ).collect()
    assert len(predictions) == len(rows)
    undetermined = {
        row.doc_id: row.score for row in predictions if row.closest == "und"
    }
    assert undetermined == dict.fromkeys([1, 9001, 9002, 9003, None], 0)


def test_language_is_undetermined_on_tie_or_without_dictionaries(spark, dictionaries):
    docs = documents(spark, make_document_rows([prose("tie", 50)]))
    identical_dictionaries = dict.fromkeys(["first", "another"], dictionaries["en"])
    assert language.identify_language(docs, identical_dictionaries).first() == (
        0,
        "first",
        0.5,
        0.0,
        True,
        "und",
    )
    assert language.identify_language(docs, {"en": dictionaries["en"]}).first() == (
        0,
        "en",
        1.0,
        1.0,
        False,
        "en",
    )
    assert language.identify_language(docs, {}).first() == (
        0,
        "und",
        0.0,
        0.0,
        True,
        "und",
    )
