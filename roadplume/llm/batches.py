"""Run Python functions on size-limited Arrow batches, with models cached per worker."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 2**20


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func`, which returns a dict of columns, to batches of at most `BATCH_BYTES` of `text` plus one row."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // BATCH_BYTES
            )
            for start, stop in pairwise([*find_run_starts(chunk_ids), len(batch)]):
                yield pa.RecordBatch.from_pydict(
                    func(batch.slice(start, stop - start)), output_schema
                )

    return df.mapInArrow(process_batches, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Broadcast plain, bounded-size `args` and return a task-side getter that caches `factory(*args)` per worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the indices 0, 1, ..., size - 1 for each group, concatenated."""
    return np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)


def strings_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets for an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `strings_to_buffer` without copying `data`. Accepts any ascending offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it, and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(word_lists).dictionary_encode()
    word_ids = words.indices.to_numpy()
    is_non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    counts = np.diff(
        sizes_to_offsets(is_non_empty)[
            sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ]
    )
    return words.dictionary, word_ids[is_non_empty], counts


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace runs of non-letter characters with spaces, preserving combining marks."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " "
    )


class WordCache:
    """Bounded cache for an expensive per-word function. It never evicts, since frequent words tend to appear early."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], Sequence],
        max_entries: int = 500_000,
        max_word_length: int = 32,
    ):
        self._compute = compute
        self._entries = max_entries
        self._longest = max_word_length
        self._known: dict[bytes, Any] = {}

    def apply(self, words: pa.Array, result_type: pa.DataType) -> pa.Array:
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, vocab))
        cache_misses = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(
            cache_misses, self._compute([vocab[index] for index in cache_misses])
        ):
            results[index] = result
        cacheable = (
            (vocab[index], results[index])
            for index in cache_misses
            if len(vocab[index]) <= self._longest
        )
        self._known.update(islice(cacheable, self._entries - len(self._known)))
        return pa.array(results, result_type).take(encoded.indices)
