import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from roadplume.llm import decontamination
from roadplume.runtime import BROADCAST_LIMIT_CONF_KEY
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

# Synthetic benchmark questions written for these tests.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and meets {1} there. {1} then walks {3} {4} more. "
    "How far has {0} got if the {2} {4} count twice?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 5, "miles")
PASSAGE = prose("item", 60)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "What is the cube root of 27?"),
]
BENCHMARK_ITEMS += [(4, None), (5, "12 + 7"), (None, "")]

CONTAMINATED_TEXTS = {
    ORIGINAL_QUESTION: (1, 0),
    ORIGINAL_QUESTION.upper().replace(" ", "!! "): (1, 0),
    ORIGINAL_QUESTION.lower(): (1, 0),
    QUESTION_TEMPLATE.format("Dana", "Émile", "1,200.5", "seven", "km"): (1, 10),
    QUESTION_TEMPLATE.format("Dana", "Eli", 2, 4, "feet")
    + " "
    + QUESTION_TEMPLATE.format("Alice", "Bob", 8, 5, "miles"): (1, 2),
    " ".join(PASSAGE.split()[10:45]): (2, 0),
    " ".join([*PASSAGE.split()[:30], "with an aside", *PASSAGE.split()[30:]]): (2, 0),
    "what is the cube root of 64": (3, 1),
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Dana", "Eli", 2, 4, "km")
    .replace("Eli then", "Finn then")
    .replace("has Dana", "has Gus"),
    QUESTION_TEMPLATE.format("Dana", "Eli", 2, 4, "km").replace("the 2 km", "the 9 km"),
    QUESTION_TEMPLATE.format("Dana", "Dana", 2, 4, "km"),
    " ".join(PASSAGE.split()[:10]),
    "13 + 9",
]


def make_corpus() -> tuple[list[tuple], list[tuple]]:
    def wrap_in_documents(texts, start_id: int) -> list[tuple]:
        padded_texts = (
            f"{prose(text, 3000 if text == ORIGINAL_QUESTION else 40)} {text} {prose(1, 9)}"
            for text in texts
        )
        return make_document_rows(padded_texts, start_id)

    return (
        wrap_in_documents(CONTAMINATED_TEXTS, 0),
        wrap_in_documents(CLEAN_TEXTS, 100) + make_edge_case_rows(),
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_detects_copies_and_consistent_substitutions(spark, configure, broadcast_limit):
    configure({BROADCAST_LIMIT_CONF_KEY: broadcast_limit})
    contaminated, clean = make_corpus()
    benchmark = table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    actual = decontamination.find_contamination(
        documents(spark, contaminated + clean), benchmark
    )
    expected = [
        (doc_id, True, 1, *match)
        for doc_id, match in enumerate(CONTAMINATED_TEXTS.values())
    ]
    assert_rows(
        actual.drop("coverage"),
        expected + [(row[0], False, 0, None, None) for row in clean],
    )
    assert not uses_python_udf(actual)


def test_drop_contaminated_filters_by_text_regardless_of_id(spark):
    contaminated, clean = make_corpus()
    contaminated += [
        (None, ORIGINAL_QUESTION, None, None),
        (9008, ORIGINAL_QUESTION, "en", "web"),
        contaminated[1],
    ]
    benchmark = table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    assert_rows(
        collect_corpus_rows(
            decontamination.drop_contaminated(
                documents(spark, contaminated + clean), benchmark
            )
        ),
        clean,
    )
    assert decontamination.drop_contaminated(
        documents(spark, contaminated), benchmark.limit(0)
    ).count() == len(contaminated)


COMMON_PREFIX = "which of the following statements is most likely to be true about"


def make_items_with_prefix(spark, prefix: str):
    return table(
        spark,
        [(n, f"{prefix} {prose(n, 30).lower()}") for n in range(40)],
        "item_id long, text string",
    )


def test_common_phrase_alone_produces_no_candidate_pairs(spark):
    texts = [f"{COMMON_PREFIX} cats {prose(f'other {n}', 30)}" for n in range(60)] + [
        f"{COMMON_PREFIX} {prose(5, 30).lower()}"
    ]
    docs = documents(spark, make_document_rows(texts))
    benchmark = make_items_with_prefix(spark, COMMON_PREFIX)
    shared_windows = decontamination._find_shared_windows(
        docs, benchmark, col("covered") >= 20
    )
    assert_rows(
        shared_windows.groupBy("item.item_id").agg(
            count_distinct("digest"), F.min("item_start")
        ),
        [(5, 1, 1)],
    )


@pytest.mark.parametrize("stock_items", [0, 8, 1000])
def test_shared_phrases_count_towards_coverage_regardless_of_frequency(
    spark, monkeypatch, stock_items
):
    monkeypatch.setattr(decontamination, "STOCK_ITEMS", stock_items)
    instruction = prose("instruction", 25).lower()
    excerpt = " ".join(prose(5, 30).lower().split()[10:19])
    benchmark = make_items_with_prefix(spark, COMMON_PREFIX).unionAll(
        make_items_with_prefix(spark, instruction)
    )
    docs = documents(
        spark,
        make_document_rows(
            [
                COMMON_PREFIX,
                excerpt,
                f"{COMMON_PREFIX} {prose('aside', 20)} {excerpt}",
                instruction,
            ]
        ),
    )
    actual = decontamination.find_contamination(docs, benchmark).select(
        "doc_id", "n_items", "item_id", "coverage"
    )
    assert_rows(
        actual,
        [
            (0, 0, None, None),
            (1, 0, None, None),
            (2, 1, 5, 21 / 42),
            (3, 40, 0, 25 / 55),
        ],
    )
