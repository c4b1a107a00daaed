"""Small test corpora. All text is synthetic."""

import random
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ber keit ach zu pf ü ä ver lich".split(),
    "fr": "eau oi que é è aux ç elle ier ment ou ai".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor block closest component content copies count digest document draw fold group hash ids key kept
    length listed_key n_bytes n_words node offset origin part piece row_key score secrets start text_hash toxic vector
    word""".split()

split_words = partial(re.findall, r"[^\x20\x09-\x0D]+")


def prose(seed, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(f"{seed}-{lang}")
    parts = []
    starts_sentence = True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES[lang], k=rng.choice([1, 2, 2, 3, 3, 4])))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [82, 8, 7, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and a duplicate ID."""
    return [
        (9001, None, "en", "web"),
        (9002, "", "en", "web"),
        (9003, " \t\n\r\x0b\x0c ", None, None),
        (9004, "one", "en", None),
        (9005, prose("no language", 80), None, "web"),
        (None, prose("no id", 80), "en", "web"),
        (None, None, None, None),
        (9006, prose("long", 30_000), "en", "web"),
        *[(9007, prose("repeated row", 90), "en", "web")] * 3,
        (9008, prose("shared id, first", 70), "en", "web"),
        (9008, prose("shared id, second", 70), "en", "web"),
        (-5, "Ünïcödé 😀 中文 text with\x00odd\x1fspaces İß " * 3, "xx", "web"),
    ]


def make_document_rows(
    texts, start_id: int = 0, lang: str = "en", source: str = "web"
) -> list[tuple]:
    return [(start_id + index, text, lang, source) for index, text in enumerate(texts)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition corpus with extra columns whose names collide with the operators' internal columns."""
    return (
        table(spark, rows, SCHEMA)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def collect_corpus_rows(docs: DataFrame) -> list[tuple]:
    """Collect the rows of a filtered corpus, asserting that its extra columns are unchanged."""
    rows = docs.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [(row.doc_id, row.text, row.lang, row.source) for row in rows]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
