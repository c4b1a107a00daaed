"""Register the spatial functions for use in Spark SQL."""

from importlib import resources

from pyspark.sql import SparkSession

from roadplume.functions.frame import (
    CITY_FRAME,
    MERCATOR_MAX_LATITUDE,
    MERCATOR_RADIUS,
    Frame,
)
from roadplume.functions.hexgrid import ID_OFFSET, ID_STRIDE
from roadplume.functions.numbers import DECIMAL_PATTERN
from roadplume.functions.segments import (
    ARC_STEP,
    CAP_SIDES,
    DISC_RADIUS_STEPS,
    DISC_SPACING_STEPS,
)
from roadplume.functions.wkt import AREA_KINDS, wkt_pattern

_PLACEHOLDERS = {
    "point": "ARRAY<DOUBLE>",
    "line": "ARRAY<ARRAY<DOUBLE>>",
    "polygon": "ARRAY<ARRAY<ARRAY<DOUBLE>>>",
    "multipolygon": "ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>",
    "centres": "ARRAY<STRUCT<x BIGINT, y BIGINT>>",
    "arcs": "ARRAY<STRUCT<disc STRUCT<x BIGINT, y BIGINT>, start DOUBLE, turn DOUBLE, leaves BIGINT, enters BIGINT>>",
    "number": f"r'{DECIMAL_PATTERN}'",
    "point_pattern": f"r'{wkt_pattern('POINT')}'",
    "line_pattern": f"r'{wkt_pattern('LINESTRING')}'",
    "polygon_pattern": f"r'{wkt_pattern('POLYGON')}'",
    "area_pattern": f"r'{wkt_pattern(*AREA_KINDS)}'",
    "cap_sides": CAP_SIDES,
    "disc_radius": DISC_RADIUS_STEPS,
    "disc_spacing": DISC_SPACING_STEPS,
    "arc_step": ARC_STEP,
    "id_offset": ID_OFFSET,
    "id_stride": ID_STRIDE,
    "mercator_radius": MERCATOR_RADIUS,
    "mercator_limit": MERCATOR_MAX_LATITUDE,
}


def register_functions(spark: SparkSession, frame: Frame = CITY_FRAME) -> None:
    """Register the `geo_` functions in a session. They are SQL expressions, so no Python runs per row."""
    script = (
        resources.files(__package__)
        .joinpath("spatial_functions.sql")
        .read_text(encoding="utf-8")
    )
    for statement in filter(
        str.strip, script.format(frame=frame, **_PLACEHOLDERS).split(";\n")
    ):
        spark.sql(statement)
