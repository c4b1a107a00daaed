"""Shingle sets ordered by document frequency, for adaptive prefix filtering (Wang, Li and Feng, 2012).

Texts are hash-partitioned into buckets of bounded size (the `parcel` column). Each bucket sends its distinct shingles
as packed arrays to reducers (the `counter` column), each responsible for part of the hash space, and receives their
corpus-wide frequencies in the same order. This counts every shingle of every text while shuffling only about five
bytes per shingle.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from roadplume.llm.batches import (
    arrow_schema,
    sizes_to_offsets,
    buffer_to_strings,
    strings_to_buffer,
    indices_within_groups,
    find_run_starts,
    split_words,
)

PARCEL_BYTES = 4 * 2**20
_PARCELS_PER_COUNTER = 2
# Frequencies are quantized to one byte as ceil(8 * log2(frequency)). Only level 0 means unique to a single text.
_LEVELS_PER_DOUBLING = 8

_MOST_MATCHES = 8
# Cost model, in units of joined postings: the per-shingle cost of verifying a candidate, and the fraction of
# false-positive candidates that remain after each additional required match.
_VERIFY_COST = 0.1
_SURVIVING_SHARE = 0.5


def build_ordered_shingle_sets(
    texts: DataFrame, total_bytes: int, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Build a shingle set for each of the distinct `texts`, which are keyed by `node` and add up to `total_bytes`.

    Returns node, size (of the shingle set) and, unless the text has too many unique shingles to reach `threshold`:
    shingles (those that may occur in other texts, rarest first), prefix (how many of them to index), matches (how many
    prefix shingles a candidate must share) and family (a MinHash key that near-duplicates tend to share).
    """
    n_buckets = max(1, math.ceil(total_bytes / PARCEL_BYTES))
    n_reducers = math.ceil(n_buckets / _PARCELS_PER_COUNTER)
    counts_ddl = "parcel long, counter long, keys binary, counts binary"
    levels_ddl = "parcel long, counter long, levels binary"
    set_ddl = "node long, size long, shingles array<long>, prefix int, matches int, family long"
    counts_schema, levels_schema, set_schema = map(
        arrow_schema, (counts_ddl, levels_ddl, set_ddl)
    )

    def count_shingles(group_key: tuple, bucket: pa.Table) -> pa.Table:
        hashes, _ = hash_shingles(bucket["text"].combine_chunks(), shingle_words)
        keys = np.sort(_counting_keys(hashes, n_reducers))
        run_starts = find_run_starts(keys)
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
        reducer_starts = find_run_starts(keys >> 32)
        offsets = np.append(reducer_starts, len(keys)) * 4
        packed = [
            buffer_to_strings(values.astype(np.uint32).view(np.uint8), offsets)
            for values in (keys, counts)
        ]
        return pa.table(
            [
                pa.repeat(group_key[0], len(reducer_starts)),
                keys[reducer_starts] >> 32,
                *packed,
            ],
            counts_schema,
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        (keys, offsets), (counts, _) = (
            strings_to_buffer(partial_counts[name].combine_chunks())
            for name in ("keys", "counts")
        )
        shingle_ids = _dense_ranks(keys.view(np.uint32))
        frequencies = np.bincount(shingle_ids, counts.view(np.uint32))
        levels = np.minimum(
            np.ceil(np.log2(frequencies) * _LEVELS_PER_DOUBLING), 255
        ).astype(np.uint8)
        return pa.table(
            [
                partial_counts["parcel"],
                partial_counts["counter"],
                buffer_to_strings(levels[shingle_ids], offsets // 4),
            ],
            levels_schema,
        )

    def build_sets(bucket: pa.Table, bucket_levels: pa.Table) -> pa.Table:
        hashes, offsets = hash_shingles(bucket["text"].combine_chunks(), shingle_words)
        levels, _ = strings_to_buffer(
            bucket_levels.sort_by("counter")["levels"].combine_chunks()
        )
        levels = levels[
            np.unique(_counting_keys(hashes, n_reducers), return_inverse=True)[1]
        ]
        rows = [
            {
                "node": node,
                "size": stop - start,
                **_order_shingles(hashes[start:stop], levels[start:stop], threshold),
            }
            for node, (start, stop) in zip(
                bucket["node"].to_pylist(), pairwise(offsets.tolist())
            )
        ]
        return pa.Table.from_pylist(rows, set_schema)

    def group_by_bucket():
        bucket_id = pmod(xxhash64("node"), lit(n_buckets)).alias("parcel")
        return texts.select("node", "text", bucket_id).groupBy("parcel")

    frequency_levels = (
        group_by_bucket()
        .applyInArrow(count_shingles, counts_ddl)
        .groupBy("counter")
        .applyInArrow(merge_counts, levels_ddl)
    )
    return (
        group_by_bucket()
        .cogroup(frequency_levels.groupBy("parcel"))
        .applyInArrow(build_sets, set_ddl)
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, with the per-text offsets."""
    vocabulary, word_ids, word_counts = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]
    # Zero-pad each text so that one with fewer than `shingle_words` words still yields a single shingle.
    padded = np.insert(
        word_hashes, np.repeat(sizes_to_offsets(word_counts)[1:], shingle_words), 0
    )
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)

    n_windows = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    hashes = hashes[
        np.repeat(sizes_to_offsets(word_counts + shingle_words)[:-1], n_windows)
        + indices_within_groups(n_windows)
    ].view(np.int64)
    offsets = sizes_to_offsets(n_windows)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[find_run_starts(hashes)] = is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first)[offsets]


def choose_required_matches(
    posting_counts: np.ndarray, shortest_prefix: int, size: int
) -> int:
    """Return the number of required prefix matches with the lowest estimated cost.

    `posting_counts` holds the number of other texts containing each shingle, rarest first. Each additional match
    extends the prefix by one shingle, which adds postings to join but leaves fewer candidates to verify.
    """
    join_costs = np.cumsum(posting_counts[: shortest_prefix + _MOST_MATCHES - 1])[
        shortest_prefix - 1 :
    ]
    n_candidates = join_costs * _SURVIVING_SHARE ** np.arange(len(join_costs))
    return int(np.argmin(join_costs + _VERIFY_COST * size * n_candidates)) + 1


def _counting_keys(hashes: np.ndarray, n_reducers: int) -> np.ndarray:
    """Pack the reducer id (high 32 bits) and the hash (low 32 bits). Collisions can only overestimate a frequency."""
    return (hashes >> 32) % n_reducers << 32 | hashes & 0xFFFFFFFF


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the dense rank of each 32-bit key. Sorting keys packed with their indices is faster than an argsort."""
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    run_starts = find_run_starts(packed >> 32)
    ranks = np.empty(len(keys), np.int32)
    ranks[packed.astype(np.uint32)] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(keys))
    )
    return ranks


def _order_shingles(
    hashes: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> dict:
    size = len(hashes)
    n_shared = np.count_nonzero(levels)
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    if not size or n_shared < min_overlap:
        return {}
    order = np.argsort(levels, kind="stable")[size - n_shared :]
    shortest_prefix = n_shared - min_overlap + 1
    n_matches = choose_required_matches(
        np.exp2(levels[order] / _LEVELS_PER_DOUBLING) - 1, shortest_prefix, size
    )
    shingles = hashes[order]
    min_hash = shingles[-min_overlap:].min()
    return {
        "shingles": shingles,
        "prefix": shortest_prefix + n_matches - 1,
        "matches": n_matches,
        "family": min_hash,
    }
