import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from roadplume.llm.token_counts import PieceCounter, count_tokens
from roadplume.llm.token_ids import get_tokenizer_path
from tests.compare import assert_rows
from tests.llm.documents import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    prose,
)

# Serialized SentencePiece protobuf fields that select the unigram model and enable byte fallback for unknown characters.
UNIGRAM_MODEL_TYPE = b"\x12\x02\x18\x01"
BYTE_FALLBACK = b"\x12\x03\x98\x02\x01"
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_unigram_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    entries = (
        b"\x0a%c%b\x15%b\x18%c"
        % (len(piece.encode()), piece.encode(), struct.pack("<f", score), piece_type)
        for piece, score, piece_type in pieces
    )
    return (
        b"".join(b"\x0a%c%b" % (len(entry), entry) for entry in entries)
        + UNIGRAM_MODEL_TYPE
        + BYTE_FALLBACK * byte_fallback
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_tie_breaking_and_unknown_character_handling_match_sentencepiece(byte_fallback):
    rng = random.Random(4)
    for _ in range(40):
        pieces = [
            "".join(rng.choices("abcé▁", k=rng.randrange(1, 5))) for _ in range(40)
        ]
        scores = {
            piece: -float(len(piece) + rng.choice([0, 0, 0, 1])) for piece in pieces
        }
        tokenizer = SentencePieceProcessor(
            model_proto=build_unigram_model(scores, byte_fallback)
        )
        counter = PieceCounter(scores, byte_fallback)
        for text in (
            "".join(rng.choices("aabbccé 中", k=rng.randrange(30))) for _ in range(50)
        ):
            assert counter.count(tokenizer.normalize(text)) == len(
                tokenizer.encode(text)
            )


def moderate_vocabulary() -> bytes:
    """Convert the public vocabulary to a unigram model, clamping -1e9 scores to avoid float32 precision loss in SentencePiece."""
    model = Path(get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
    return (
        model.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
        + UNIGRAM_MODEL_TYPE
    )


def pieces_across_words() -> bytes:
    return build_unigram_model(
        {"▁": -1, "e": -2, "r": -2, "t": -2, "h": -2, "er▁th": -3, "an": -1}, False
    )


@pytest.mark.parametrize("model", [moderate_vocabulary, pieces_across_words])
def test_document_token_counts_match_sentencepiece(spark, tmp_path, model):
    (tmp_path / "unigram.model").write_bytes(model())
    tokenizer = SentencePieceProcessor(model_proto=model())
    texts = [prose(n, 300, lang) for n in range(10) for lang in ("en", "de", "fr")] + [
        "a   b ▁ c  ",
        "x" * 5000,
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text, *_ in rows
    ]
    assert_rows(
        count_tokens(documents(spark, rows), str(tmp_path / "unigram.model")), expected
    )
