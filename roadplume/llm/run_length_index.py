"""A run-length Burrows-Wheeler index with suffix-array samples at run boundaries (Gagie, Navarro and Prezza, 2020)."""

from collections.abc import Iterator

import numpy as np

from roadplume.llm.batches import find_run_starts

_SEPARATOR = 256


class RunLengthIndex:
    """Indexes a set of strings, each ending in a unique separator, in space proportional to the number of BWT runs.

    For each run, the index stores the first row, its LF-mapping target and, for both run boundaries, the longest
    common prefix (LCP) with the adjacent row after an LF step. The LCP values come from the suffixes sampled at run
    boundaries; the full suffix array is needed only during construction.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.lengths = np.diff(offsets)
        n_strings = len(self.lengths)
        text = np.insert(data.astype(np.int16), offsets[1:], _SEPARATOR)
        separator_positions = offsets[1:] + np.arange(n_strings)
        symbols = text.astype(np.int64) + n_strings
        symbols[separator_positions] = np.arange(n_strings)
        suffix_array = build_suffix_array(symbols)

        bwt = text[suffix_array - 1]
        self.first_rows = find_run_starts(bwt)
        self.last_rows = np.append(self.first_rows[1:], len(text)) - 1
        run_symbols = bwt[self.first_rows]
        first_samples = suffix_array[self.first_rows]
        last_samples = suffix_array[self.last_rows]

        # LF mapping orders the runs by symbol, so consecutive runs in that order map to adjacent row ranges.
        sorted_runs = np.argsort(run_symbols, kind="stable")[
            : np.count_nonzero(run_symbols != _SEPARATOR)
        ]
        run_lengths = (self.last_rows - self.first_rows + 1)[sorted_runs]
        self.targets, self.match_above, self.match_below = np.zeros(
            (3, len(run_symbols)), np.int32
        )
        self.targets[sorted_runs] = n_strings + np.cumsum(run_lengths) - run_lengths
        prev_runs = sorted_runs[:-1]
        next_runs = sorted_runs[1:]
        lcp = _common_prefix_lengths(
            symbols.astype(np.int32),
            last_samples[prev_runs] - 1,
            first_samples[next_runs] - 1,
        )
        self.match_below[prev_runs] = self.match_above[next_runs] = lcp

    def matching_statistics(
        self, string_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the given indexed strings backwards in lockstep, yielding (string_ids, positions, lengths).

        Each length is that of the longest substring starting at the position that also occurs elsewhere in the index.
        This match is always in an adjacent row. Its length grows by one per step within a run and resets to the stored
        LCP at a run boundary.
        """
        rows = string_ids
        remaining = self.lengths[string_ids]
        lcp_above = lcp_below = np.zeros(len(string_ids), np.int32)
        while True:
            order = np.argsort(rows)
            order = order[remaining[order] > 0]
            if not len(order):
                return
            string_ids = string_ids[order]
            rows = rows[order]
            remaining = remaining[order] - 1
            runs = np.searchsorted(self.last_rows, rows)
            offset_in_run = rows - self.first_rows[runs]
            lcp_above = np.where(
                offset_in_run == 0, self.match_above[runs], lcp_above[order] + 1
            )
            lcp_below = np.where(
                rows == self.last_rows[runs],
                self.match_below[runs],
                lcp_below[order] + 1,
            )
            rows = self.targets[runs] + offset_in_run
            yield string_ids, remaining, np.maximum(lcp_above, lcp_below)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    n_symbols = len(symbols)
    bits = max(n_symbols, int(symbols.max())).bit_length()
    suffix_array = np.arange(n_symbols)
    ranks = symbols.astype(np.int32)
    rows, prefix_length = np.arange(n_symbols), 1
    while len(rows):
        tied = suffix_array[rows]
        keys = ranks[tied].astype(np.int64) << bits | ranks.take(
            tied + prefix_length, mode="clip"
        )
        if 3 * bits < 64:
            packed = np.sort(keys << bits | tied)
            keys = packed >> bits
            tied = packed & (1 << bits) - 1
        else:
            order = np.argsort(keys)
            keys, tied = keys[order], tied[order]
        run_starts = find_run_starts(keys)
        run_lengths = np.diff(run_starts, append=len(keys))
        suffix_array[rows], ranks[tied] = tied, np.repeat(rows[run_starts], run_lengths)
        rows = rows[np.repeat(run_lengths > 1, run_lengths)]
        prefix_length = 2 * prefix_length
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions. Unique separators ensure every match terminates."""
    lengths = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    length = 0
    while len(active_pairs):
        matching = np.flatnonzero(symbols[length:][left] == symbols[length:][right])
        length += 1
        active_pairs = active_pairs[matching]
        left = left[matching]
        right = right[matching]
        lengths[active_pairs] = length
    return lengths
