"""Count the tokens in a unigram segmentation without constructing it.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. For each position, the Viterbi search
stores only the best score and its piece count, so no lattice or backtracking is needed.
"""

import re
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from roadplume.llm.batches import (
    WordCache,
    sizes_to_offsets,
    buffer_to_strings,
    strings_to_buffer,
    map_text_batches,
    cache_per_worker,
)
from roadplume.llm.corpus import text_or_empty

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE = "▁"
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each document, using the pieces and scores of a SentencePiece model.

    Counts the tokens in the best-scoring segmentation of the normalised text, excluding BOS and EOS; null or empty
    text has 0. Ties and unknown characters are handled as in the library's unigram encoder, see `PieceCounter`.
    For other model types only the pieces and scores are used, so counts may differ from the model's own encoder.
    """
    get_tokenizer = cache_per_worker(
        docs.sparkSession, _Tokenizer, Path(model_path).read_bytes()
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": list(map(len, texts)),
            "n_tokens": get_tokenizer().count(texts),
        }

    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return map_text_batches(
        texts, count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


class PieceCounter:
    """Viterbi search that returns only the number of pieces.

    Ties go to the path whose last piece starts earlier. A character missing from the vocabulary may be treated as
    unknown, which counts as one piece per UTF-8 byte with `byte_fallback`, or one per run of unknowns without it.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY)
        self._byte_fallback = byte_fallback

    def count(self, text: str) -> int:
        # Matches with the same end come longest first, so only a strictly better score may replace an earlier one.
        matches = self._automaton.iter(text)
        unknown = self._unknown
        if not self._characters.issuperset(text):
            unknown_matches = [
                (end, unknown)
                for end, char in enumerate(text)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-np.inf] * len(text)
        piece_counts = [0] * (len(text) + 1)
        last_unknown_end = -1
        for last_idx, piece in matches:
            end = last_idx + 1
            start = end - piece[0]
            score = best_scores[start] + piece[1]
            if score > best_scores[end]:
                best_scores[end] = score
                if piece is not unknown:
                    piece_counts[end] = piece_counts[start] + 1
                else:
                    increment = (
                        len(text[last_idx].encode())
                        if self._byte_fallback
                        else start != last_unknown_end
                    )
                    piece_counts[end], last_unknown_end = (
                        piece_counts[start] + increment,
                        end,
                    )
        return piece_counts[-1]


class _Tokenizer:
    def __init__(self, model: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        counter = PieceCounter(scores, any(map(model.is_byte, ids)))
        self._cache = WordCache(
            lambda words: [counter.count(word.decode()) for word in words]
        )
        # If no piece spans a word and the next space, every path splits there, so words can be counted independently.
        self._splits_words = (
            not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores)
            and SPACE in scores
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        data, text_offsets = strings_to_buffer(
            pa.array(map(self._model.normalize, texts), pa.large_binary())
        )
        split_mask = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            first, second, third = SPACE.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            split_mask[space_offsets] = True
            split_mask[space_offsets + 3] = False
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        counts = self._cache.apply(
            buffer_to_strings(data, word_offsets), pa.int64()
        ).to_numpy()
        return np.diff(
            sizes_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
        )
