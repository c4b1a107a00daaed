"""Exact substring deduplication across a corpus, using many small run-length indexes.

A corpus-wide index does not fit on one machine, so the corpus is sharded in a way that preserves every match. Each
window of `min_length` bytes has an anchor (its minimizer): the minimum hash of its shorter substrings. Identical
windows have the same anchor. An excerpt is a run of consecutive windows that share an anchor. All excerpts with the
same anchor go to the same shard, whose index streams their matching statistics.

Text is shuffled only when necessary. Anchors that occur once are dropped, and identical excerpts are deduplicated
before their text is fetched, since they are already known to match in full. A skewed anchor with too many distinct
excerpts for one shard, such as one at the boundary of a very common passage, is split by resharding its excerpts
with longer substrings.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadplume.llm import corpus
from roadplume.llm.batches import (
    strings_to_buffer,
    map_text_batches,
    indices_within_groups,
    find_run_starts,
)
from roadplume.llm.run_length_index import RunLengthIndex

SHARD_BYTES = 2**19

_MAX_WINDOWS = (
    256  # Per excerpt. Only periodic text produces longer runs with the same anchor.
)
_HASH_BATCH_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Documents are keyed by id and text hash. Passages are keyed by document and start offset within it.
_DOCUMENT_KEYS = ["document", "text_hash"]
_PASSAGE_KEYS = [*_DOCUMENT_KEYS, "origin"]


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return doc_id, n_bytes, the removed `spans` (start and stop byte offsets) and the `kept` bytes per document.

    A UTF-8 byte is removed if it is part of a `min_length`-byte substring that also occurs at another position,
    including an overlapping one in the same document. All occurrences are removed, so no tie-breaking is needed, and
    a duplicate row loses its entire text unless it is shorter than `min_length`. A span may split a multi-byte
    character. Null text is treated as empty.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive.")
    texts = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(0)).alias("document"),
        xxhash64(corpus.text_or_empty()).alias("text_hash"),
        lit(0).alias("origin"),
        corpus.text_or_empty().cast("binary").alias("text"),
    )
    ranges = _find_duplicate_ranges(
        texts.drop("doc_id"), min_length, max(1, min_length * 2 // 3), shard_bytes
    )
    doc_ranges = ranges.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set(struct("start", "stop"))).alias("ranges")
    )
    with_ranges = texts.join(
        corpus.materialize_for_shuffle_join(doc_ranges), _DOCUMENT_KEYS, "left"
    ).select("doc_id", "text", "ranges")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return map_text_batches(with_ranges, _remove_spans, schema)


def _find_duplicate_ranges(
    passages: DataFrame, min_length: int, n_substrings: int, shard_bytes: int
) -> DataFrame:
    """Find the document ranges covering duplicate windows in `passages`, with `n_substrings` anchor candidates each."""
    schema = """document long, text_hash long, origin int, start int, length int,
        anchor long, content long, periodic boolean"""
    excerpts = corpus.store(
        map_text_batches(
            passages,
            lambda batch: _extract_excerpts(batch, min_length, n_substrings),
            schema,
        )
    )
    is_repeated = (count("*") > 1) | bool_or("periodic")
    repeated_anchors = (
        excerpts.groupBy("anchor")
        .agg(is_repeated.alias("recurs"))
        .filter("recurs")
        .select("anchor")
    )
    excerpts = corpus.store(
        excerpts.join(
            corpus.materialize_for_shuffle_join(repeated_anchors), "anchor", "left_semi"
        )
    )

    first_occurrence = F.min(
        struct(*_PASSAGE_KEYS, "start", "length", "periodic")
    ).alias("place")
    distinct_excerpts = excerpts.groupBy("anchor", "content").agg(
        (count("*") == 1).alias("single"), first_occurrence
    )
    distinct_excerpts = corpus.store(
        distinct_excerpts.select("anchor", "content", "single", "place.*")
    )
    duplicates = excerpts.join(
        distinct_excerpts.filter(~col("single")), ["anchor", "content"], "left_semi"
    )
    ranges = duplicates.select(
        *_DOCUMENT_KEYS, "start", (col("start") + col("length")).alias("stop")
    )

    # With one substring per window, the anchor hashes the whole window, so it has very few distinct excerpts.
    is_skewed = ((F.sum("length") > shard_bytes) & lit(n_substrings > 1)).alias(
        "crowded"
    )
    needs_matching = (is_repeated & bool_or("single")).alias("undecided")
    anchors = (
        distinct_excerpts.groupBy("anchor")
        .agg(is_skewed, needs_matching)
        .filter("undecided")
    )
    fetched, metrics = corpus.materialize_with_metrics(
        _fetch_excerpts(
            passages,
            distinct_excerpts.join(
                corpus.materialize_for_shuffle_join(anchors), "anchor"
            ),
        ),
        crowded=count_if("crowded"),
        bytes=F.sum(when(~col("crowded"), length("text"))),
    )
    shard_id = pmod(
        xxhash64("anchor"), lit(math.ceil((metrics["bytes"] or 1) / shard_bytes))
    )
    shards = (
        fetched.filter(~col("crowded")).withColumn("shard", shard_id).groupBy("shard")
    )
    matches = shards.applyInArrow(
        lambda shard: _find_maximal_matches(shard, min_length),
        "document long, text_hash long, start int, stop int",
    )
    ranges = ranges.unionByName(corpus.store(matches))
    if metrics["crowded"]:
        skewed = fetched.filter("crowded").select(*_PASSAGE_KEYS, "text")
        return ranges.unionByName(
            _find_duplicate_ranges(
                skewed, min_length, max(1, n_substrings // 6), shard_bytes
            )
        )
    return ranges


def _fetch_excerpts(passages: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Fetch each excerpt's text as a new passage. Requests are grouped per passage to avoid duplicating long texts."""
    request = struct("anchor", "single", "crowded", "start", "length")
    requests = corpus.materialize_for_shuffle_join(
        excerpts.groupBy(*_PASSAGE_KEYS).agg(collect_list(request).alias("requests"))
    )
    slices = expr(
        """inline(flatten(transform(array(text), whole -> transform(requests, r -> struct(
        r.anchor, r.single, r.crowded, r.start AS origin,
        substring(whole, r.start - origin + 1, r.length) AS text)))))"""
    )
    return (
        passages.join(requests, _PASSAGE_KEYS)
        .select(*_DOCUMENT_KEYS, slices)
        .distinct()
    )


def _extract_excerpts(
    batch: pa.RecordBatch, min_length: int, n_substrings: int
) -> dict:
    data, offsets = strings_to_buffer(batch["text"])
    anchor_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - min_length + 1, _HASH_BATCH_SIZE):
        minimizers = compute_window_minimizers(
            data[offset : offset + _HASH_BATCH_SIZE + min_length - 1],
            min_length,
            n_substrings,
        )
        run_starts = find_run_starts(minimizers)
        anchor_starts.append(run_starts + offset)
        anchors.append(minimizers[run_starts])
    anchor_starts = np.concatenate(anchor_starts)
    anchors = np.concatenate(anchors)

    starts = np.sort(np.concatenate([anchor_starts[find_run_starts(anchors)], offsets]))
    row_idx = np.minimum(
        np.searchsorted(offsets, starts[:-1], "right") - 1, len(batch) - 1
    )
    n_windows = np.maximum(
        np.minimum(starts[1:], offsets[row_idx + 1] - min_length + 1) - starts[:-1], 0
    )
    n_splits = -(-n_windows // _MAX_WINDOWS)
    split_offsets = indices_within_groups(n_splits) * _MAX_WINDOWS
    row_idx, starts = (
        np.repeat(row_idx, n_splits),
        np.repeat(starts[:-1], n_splits) + split_offsets,
    )
    lengths = (
        np.minimum(np.repeat(n_windows, n_splits) - split_offsets, _MAX_WINDOWS)
        + min_length
        - 1
    )
    raw = data.tobytes()
    contents = [
        raw[start:stop]
        for start, stop in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    return {
        **{name: batch[name].take(row_idx) for name in _PASSAGE_KEYS},
        "start": batch["origin"].to_numpy()[row_idx] + starts - offsets[row_idx],
        "length": lengths,
        "anchor": anchors[np.searchsorted(anchor_starts, starts, "right") - 1].view(
            np.int64
        ),
        "content": np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64).view(
            np.int64
        ),
        # If an excerpt contains two identical windows, the overlap shared by all its windows occurs again within it.
        "periodic": [
            text.find(text[-min_length:min_length], len(text) - min_length + 1) >= 0
            for text in contents
        ],
    }


def compute_window_minimizers(
    data: np.ndarray, min_length: int, n_substrings: int
) -> np.ndarray:
    """Return the minimum hash of each window's `n_substrings` equal-length substrings. Both passes use doubling."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    width = min_length - n_substrings + 1
    for step in _doubling_steps(width):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
        mixed *= _HASH_MULTIPLIER + np.uint64(2 * step)
        hashes = np.add(mixed, hashes[step:], out=mixed)
    for step in _doubling_steps(n_substrings):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from one position to `width` positions."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def _find_maximal_matches(shard: pa.Table, min_length: int) -> pa.Table:
    """Index one shard and return the maximal matches of at least `min_length` bytes in excerpts that occur once."""
    data, offsets = strings_to_buffer(shard["text"].combine_chunks())
    match_lengths = np.zeros(len(data), np.int32)
    singleton_ids = np.flatnonzero(shard["single"].to_numpy())
    for string_ids, positions, lengths in RunLengthIndex(
        data, offsets
    ).matching_statistics(singleton_ids):
        match_lengths[offsets[string_ids] + positions] = lengths
    starts = np.flatnonzero(
        (match_lengths >= min_length) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    starts_in_doc = (
        shard["origin"].to_numpy()[row_idx] + starts - offsets[row_idx]
    ).astype(np.int32)
    key_columns = {name: shard[name].take(row_idx) for name in _DOCUMENT_KEYS}
    return pa.table(
        {
            **key_columns,
            "start": starts_in_doc,
            "stop": starts_in_doc + match_lengths[starts],
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Merge each document's sorted ranges into maximal spans and concatenate the bytes outside them."""
    texts = batch["text"].to_pylist()
    all_spans = []
    deduplicated = []
    for text, ranges in zip(texts, batch["ranges"]):
        starts = stops = []
        if ranges.is_valid:
            starts = ranges.values.field("start").to_numpy()
            max_stops = np.maximum.accumulate(ranges.values.field("stop").to_numpy())
            gaps = np.flatnonzero(starts[1:] > max_stops[:-1])
            starts, stops = [int(starts[0]), *starts[gaps + 1].tolist()], [
                *max_stops[gaps].tolist(),
                int(max_stops[-1]),
            ]
        all_spans.append(list(zip(starts, stops)))
        deduplicated.append(
            b"".join(
                text[start:stop]
                for start, stop in zip([0, *stops], [*starts, len(text)])
            )
        )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": list(map(len, texts)),
        "spans": all_spans,
        "kept": deduplicated,
    }
