"""Encode text as token ids using a `tokenizers` file, caching the result for each distinct word."""

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roadplume.llm.batches import WordCache, buffer_to_strings, strings_to_buffer

# UTF-8 byte lookup tables. Every whitespace character starts with a control byte, a space or one of four lead bytes.
_BYTES = np.arange(256)
_NEVER_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))


def get_tokenizer_path(filename: str) -> str:
    """Return the path to `filename` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class TokenEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, so texts are split where its regex guarantees
    a boundary and each distinct part is encoded once. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _splits_words(json.loads(tokenizer_json))
        self._cache = WordCache(self._encode_parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = strings_to_buffer(texts)
        split_mask = (
            _find_safe_splits(data)
            if self._splits_words
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        part_offsets = np.flatnonzero(split_mask)
        ids, id_offsets = strings_to_buffer(
            self._cache.apply(buffer_to_strings(data, part_offsets), pa.large_binary())
        )
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(part_offsets, text_offsets)] // 4,
        )

    def _encode_parts(self, parts: list[bytes], batch_size: int = 1000) -> list[bytes]:
        encoded = []
        for start in range(0, len(parts), batch_size):
            texts = [
                part.decode(errors="replace")
                for part in parts[start : start + batch_size]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            encoded += [
                np.array(encoding.ids, "<u4").tobytes() for encoding in encodings
            ]
        return encoded


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level regex always splits, regardless of context."""
    split_mask = np.zeros(len(data) + 1, bool)
    is_non_space = _NEVER_SPACE[data]
    is_punctuation = _IS_PUNCTUATION[data]
    split_mask[:-2] |= (data[:-1] == ord(" ")) & is_non_space[1:]
    split_mask[1:-1] |= _IS_LETTER[data[:-1]] & is_punctuation[1:]
    split_mask[2:-1] |= (
        is_punctuation[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    return split_mask


def _splits_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or _find_safe_splits(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in config["added_tokens"]
    )
    return is_supported and config["normalizer"] is None and not any(crosses_boundary)
