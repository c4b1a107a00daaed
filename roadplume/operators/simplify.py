"""Douglas-Peucker simplification of a column of lines."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def simplification_mask(xs: Column, ys: Column, tolerance: float) -> Column:
    """Return a boolean mask of the vertices to keep, for lines given as arrays of x and y coordinates.

    Both endpoints are kept, and no dropped vertex is farther than `tolerance` from the segment that replaces it.
    """

    @arrow_udf("array<boolean>")
    def simplify(x: pa.Array, y: pa.Array) -> pa.Array:
        offsets = x.offsets.to_numpy() - x.offsets[0].as_py()
        points = x.flatten().to_numpy() + 1j * y.flatten().to_numpy()
        return pa.ListArray.from_arrays(
            offsets, _simplify_batch(points, offsets, tolerance)
        )

    return simplify(xs, ys)


def _simplify_batch(
    points: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Simplify a batch of lines. Each iteration splits every span that exceeds `tolerance` at its farthest point."""
    mask = np.zeros(len(points), dtype=bool)
    mask[offsets[:-1]] = mask[offsets[1:] - 1] = True
    pending = np.flatnonzero(~mask)
    while len(pending):
        anchors = np.flatnonzero(mask)
        span = np.searchsorted(anchors, pending)
        delta = points[pending] - points[anchors[span - 1]]
        chord = points[anchors[span]] - points[anchors[span - 1]]
        chord_fraction = np.divide(
            delta, chord, out=np.zeros_like(delta), where=chord != 0
        ).real.clip(0, 1)
        distance = np.abs(delta - chord * chord_fraction)

        max_distance = np.zeros(len(anchors))
        np.maximum.at(max_distance, span, distance)
        needs_split = max_distance[span] > tolerance
        split_candidates = np.flatnonzero(
            needs_split & (distance == max_distance[span])
        )
        mask[
            pending[
                split_candidates[
                    np.unique(span[split_candidates], return_index=True)[1]
                ]
            ]
        ] = True
        pending = pending[needs_split & ~mask[pending]]
    return mask
