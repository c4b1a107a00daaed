import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadplume.llm import repeats
from roadplume.llm.batches import strings_to_buffer
from roadplume.llm.run_length_index import RunLengthIndex, build_suffix_array
from tests.compare import assert_rows
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    prose,
)


def reference_remove_repeats(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        hash(text[start : start + width])
        for text in texts
        for start in range(len(text) - width + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[hash(text[start : start + width])] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                row[0],
                len(text),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab\x00", max_size=14), min_size=1, max_size=5))
def test_matching_statistics_match_brute_force(strings):
    def longest_match_length(suffix: str) -> int:
        suffixes = [text[start:] for text in strings for start in range(len(text))]
        return sum(
            sum(other.startswith(suffix[:n]) for other in suffixes) > 1
            for n in range(1, len(suffix) + 1)
        )

    steps = RunLengthIndex(*strings_to_buffer(pa.array(strings))).matching_statistics(
        np.arange(len(strings))
    )
    actual = {
        (string_id, position): length
        for step in steps
        for string_id, position, length in zip(*step)
    }
    assert actual == {
        (n, start): longest_match_length(text[start:])
        for n, text in enumerate(strings)
        for start in range(len(text))
    }


def test_duplicate_texts_do_not_increase_index_run_count():
    single_index, duplicated_index = (
        RunLengthIndex(*strings_to_buffer(pa.array([prose(1, 60)] * n_copies)))
        for n_copies in (1, 200)
    )
    assert len(duplicated_index.first_rows) == len(single_index.first_rows)


def test_suffix_array_is_sorted_when_symbols_are_too_wide_to_pack():
    symbols = np.append(np.random.default_rng(0).choice([5, 2**30], 200), 0)
    assert build_suffix_array(symbols).tolist() == sorted(
        range(201), key=lambda start: symbols[start:].tolist()
    )


@pytest.mark.parametrize(
    "width, shard_bytes", [(200, repeats.SHARD_BYTES), (200, 1500), (7, 400)]
)
def test_substring_deduplication_matches_reference(spark, width, shard_bytes):
    rng = random.Random(width)
    passage = prose("passage", 90, "fr")
    texts = [
        f"{prose(n, rng.randrange(40))} {passage[rng.randrange(9) :]} {prose(-n, 30)}"
        for n in range(40)
    ]
    base_text = prose("exact", 80)
    texts += [
        f"<{base_text[:199]}>",
        f"[{base_text[:199]}]",
        f"<{base_text[200:400]}>",
        base_text[200:400],
        "ab" * 900,
        "z" * 200,
    ]
    texts += [
        "y" * 201,
        prose("twice", 60) * 2,
        prose("halves", 80)[:150],
        prose("halves", 80)[150:300],
    ]
    texts += [
        prose("halves", 80)[:300],
        prose("edited", 400),
        prose("edited", 400).replace(".\n", "!"),
    ]
    rows = make_document_rows(texts) + [
        row for row in make_edge_case_rows() if width > 100 or row[0] != 9006
    ]
    assert_rows(
        repeats.remove_duplicate_substrings(documents(spark, rows), width, shard_bytes),
        reference_remove_repeats(rows, width),
    )
