"""A planar grid of pointy-top hexagons with axial coordinates (q, r)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, ceil, cos, floor, radians, sequence, struct

from roadplume.functions.frame import CITY_FRAME, Frame

# Offsets (dq, dr) to the six adjacent cells; the last three negate the first three.
NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1))

ID_OFFSET = 2**30
ID_STRIDE = 2**31


@dataclass(frozen=True)
class HexGrid:
    """A hexagonal grid with a given edge length in a metric frame. Cell (0, 0) is centred on the frame's origin."""

    edge: float = 76.0
    frame: Frame = CITY_FRAME

    @property
    def column_step(self) -> float:
        """The horizontal spacing between adjacent cell centres in a row."""
        return self.edge * math.sqrt(3)

    @property
    def row_step(self) -> float:
        """The vertical spacing between adjacent rows of cell centres."""
        return self.edge * 1.5

    def cell(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Return the cell whose centre is nearest to a position, as columns `q` and `r`. Ties resolve to the east.

        Three families of parallel lines divide every hexagon into six triangles. Counting the lines west of
        the position in each family identifies its triangle, and therefore its hexagon.
        """
        x, y = self.frame.project(lon, lat)
        scaled_x = x / self.column_step
        scaled_y = y / self.edge
        vertical = floor(scaled_x * 2)
        falling = floor(scaled_x + scaled_y)
        rising = floor(scaled_x - scaled_y)
        return floor((vertical + rising + 2) / 3).alias("q"), floor(
            (falling - rising + 1) / 3
        ).alias("r")

    def centre(self, q: Column, r: Column) -> tuple[Column, Column]:
        """Return a cell's centre as (x, y) in the frame."""
        return (q + r / 2) * self.column_step, r * self.row_step

    def rows_between(self, min_y: Column, max_y: Column) -> Column:
        """Return an array that includes every r whose cell centres lie between `min_y` and `max_y`."""
        return sequence(floor(min_y / self.row_step), ceil(max_y / self.row_step))

    def columns_between(self, r: Column, min_x: Column, max_x: Column) -> Column:
        """Return an array that includes every q in row r whose cell centre lies between `min_x` and `max_x`."""
        return sequence(
            floor(min_x / self.column_step - r / 2),
            ceil(max_x / self.column_step - r / 2),
        )

    def ground_area_km2(self, r: Column) -> Column:
        """Return the ground area of a cell in row r, which decreases towards the poles."""
        latitude = r * self.row_step / self.frame.y_scale + self.frame.lat0
        planar_area_km2 = self.column_step * self.row_step / 1e6
        return cos(radians(latitude)) * (
            planar_area_km2 / math.cos(math.radians(self.frame.lat0))
        )


CITY_GRID = HexGrid()


def cell_id(q: Column, r: Column) -> Column:
    """Encode a cell as a single long that preserves (q, r) sort order."""
    return (q + ID_OFFSET) * ID_STRIDE + (r + ID_OFFSET)


def neighbour_cells(q: Column, r: Column, offsets=NEIGHBOUR_OFFSETS) -> Column:
    """Return the cells at the given offsets as an array of (q, r) structs."""
    return array(
        *(struct((q + dq).alias("q"), (r + dr).alias("r")) for dq, dr in offsets)
    )
