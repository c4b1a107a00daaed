import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadplume.llm import packing
from roadplume.llm.cutting_stock import plan_patterns, price_columns, solve_relaxation
from roadplume.llm.token_ids import TokenEncoder, get_tokenizer_path
from tests.builders import table
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    prose,
)

FRAGMENTS = [
    *" \n\t.,!'aZ1é中😀  　\x85\x1c",
    "  ",
    "'s",
    "'ll",
    ".\n",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return TokenEncoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_column_generation_solves_textbook_cutting_stock_problem():
    demand = {45: 97, 36: 610, 31: 395, 14: 211}
    first_fit, lp_optimum = (
        sum(n for _, n in solve_relaxation(demand, 100, pivots)) for pivots in (0, 100)
    )
    assert first_fit > 480 and lp_optimum == pytest.approx(452.25)
    assert sum(n_sequences for _, n_sequences in plan_patterns(demand, 100)) == 453


def test_pricing_finds_highest_value_pattern():
    lengths = np.array([3, 5, 7, 11])
    rng = np.random.default_rng(1)
    for prices in rng.uniform(-0.2, 1, (20, 4)):
        max_value = max(
            prices @ counts
            for counts in product(range(8), repeat=4)
            if lengths @ counts <= 23
        )
        assert price_columns(lengths, prices, 23)[0] == pytest.approx(max_value)


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 1, 2, 3, 50, 10**10]), max_size=15
    )
)
def test_plan_meets_demand_exactly(demand):
    planned_counts = Counter()
    for pattern, n_sequences in plan_patterns(demand, 40):
        assert 0 < sum(pattern.elements()) <= 40
        planned_counts.update(
            {length: n_chunks * n_sequences for length, n_chunks in pattern.items()}
        )
    assert planned_counts == Counter(demand)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = (
        [prose(n, rng.randrange(1, 90)) for n in range(200)]
        + ["a common text"] * 100
        + [" a" * 127, " a" * 128]
    )
    rows = make_document_rows(texts) + make_edge_case_rows()
    assigned_df = packing.assign_chunks_to_sequences(
        packing.chunk_documents(documents(spark, rows), path, 128), 128
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(assigned_df, 128, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, used_tokens = Counter(), defaultdict(int)
    for chunk in sorted(assigned_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == used_tokens[chunk.sequence_id]
        used_tokens[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids.tolist()] += 1
    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 128])
            for start in range(0, len(ids), 128)
        )
    assert actual == expected
    for sequence_id, sequence in sequences.items():
        assert np.frombuffer(sequence.ids, "<u4")[
            used_tokens[sequence_id] :
        ].tolist() == [7] * (128 - used_tokens[sequence_id])
    assert sum(used_tokens.values()) > 0.995 * 128 * len(sequences)


def test_chunk_assignment_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    schema = "doc_id long, start long, length long, part string, offset string"
    (row,) = packing.assign_chunks_to_sequences(
        table(spark, [(1, 0, 5, "mine", "stale")], schema), 8
    ).collect()
    assert (row.part, row.sequence_id, row.offset) == ("mine", 0, 0)
    with pytest.raises(ValueError, match="length"):
        packing.assign_chunks_to_sequences(
            table(spark, [(1, 0, 9, None, None)], schema), 8
        )
