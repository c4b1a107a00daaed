"""Vectorized Viterbi decoding for a batch of sequences."""

from itertools import pairwise

import numpy as np


def enumerate_transitions(
    state_counts: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all transitions between the states of consecutive steps as (sources, targets), sorted by target.

    The steps of all sequences are concatenated, `is_first` flags each sequence start, and states are indexed globally.
    """
    step_idx = np.repeat(np.arange(len(state_counts)), state_counts)
    in_degree = np.where(is_first, 0, np.roll(state_counts, 1))[step_idx]
    step_offsets = (np.cumsum(state_counts) - state_counts)[step_idx]
    sources = np.repeat(step_offsets - np.cumsum(in_degree), in_degree) + np.arange(
        in_degree.sum()
    )
    return sources, np.repeat(np.arange(len(step_idx)), in_degree)


def find_min_cost_paths(
    state_counts: np.ndarray,
    is_first: np.ndarray,
    state_costs: np.ndarray,
    transition_costs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's optimal state and incoming transition index (-1 if none). Ties go to the earlier state."""
    sources, targets = enumerate_transitions(state_counts, is_first)
    sequence_starts = np.flatnonzero(is_first)
    num_steps = len(state_counts)
    step_depths = np.arange(num_steps) - np.repeat(
        sequence_starts, np.diff(sequence_starts, append=num_steps)
    )
    step_idx = np.repeat(np.arange(num_steps), state_counts)

    path_costs = np.where(is_first[step_idx], state_costs, np.inf)
    edge_costs = transition_costs + state_costs[targets]
    edge_depths = step_depths[step_idx[targets]]
    edges_by_depth = np.argsort(edge_depths, kind="stable")
    for start, stop in pairwise(np.cumsum(np.bincount(edge_depths)).tolist()):
        edges = edges_by_depth[start:stop]
        np.minimum.at(
            path_costs, targets[edges], path_costs[sources[edges]] + edge_costs[edges]
        )
    best_edges = np.flatnonzero(path_costs[sources] + edge_costs == path_costs[targets])
    reached_states, first_best_idx = np.unique(targets[best_edges], return_index=True)
    backpointers = np.full(len(step_idx), -1)
    backpointers[reached_states] = best_edges[first_best_idx]

    best_states = np.lexsort((path_costs, step_idx))[
        np.cumsum(state_counts) - state_counts
    ]
    current_steps = np.flatnonzero(np.roll(is_first, -1))
    while len(current_steps := current_steps[~is_first[current_steps]]):
        best_states[current_steps - 1] = sources[
            backpointers[best_states[current_steps]]
        ]
        current_steps = current_steps - 1
    return best_states, backpointers[best_states]
