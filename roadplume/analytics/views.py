"""Temporary views and spatial functions for analysts who work in SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, to_json, when

from roadplume.analytics import hotspot, lanes, longest_bridge
from roadplume.analytics.cells import with_cell, with_cell_attributes
from roadplume.analytics.samples import with_wkt
from roadplume.functions.frame import CITY_FRAME, Frame
from roadplume.functions.geometry import line_length, point, ring_area
from roadplume.functions.hexgrid import CITY_GRID, HexGrid
from roadplume.functions.readings import emission, position, all_not_null
from roadplume.functions.sql import register_functions
from roadplume.runtime import materialize

PLACE_VIEWS = ("hotspot", "hotspot_samples", "longest_bridge", "longest_bridge_samples")

STUDY_ZONE_SQL = """
    WITH drawn AS (SELECT geo_line_from_wkt(:line) AS line),
    buffered AS (SELECT line, geo_buffer(line, :radius) AS zone FROM drawn),
    measured AS (SELECT *, geo_bounds(zone[0]) AS box FROM buffered)
    SELECT line, zone, box.*, geo_length(line) AS line_length, geo_area(zone) AS zone_area FROM measured
"""

# The buffer polygon is accurate to 1% of the radius, so only samples in that margin need the point-in-polygon test.
STUDY_SAMPLES_SQL = """
    SELECT *
    FROM (
        SELECT *, geo_distance(from_json(string(:line), 'array<array<double>>'), location) AS distance
        FROM samples
        WHERE vehicle_x BETWEEN :west AND :east AND vehicle_y BETWEEN :south AND :north
    )
    WHERE distance < 0.99 * :radius
       OR (distance < 1.01 * :radius
           AND geo_contains(from_json(string(:zone), 'array<array<array<double>>>'), location))
"""

TRAFFIC_BY_TYPE_SQL = """
    SELECT vehicle_type, count(*) AS sample_count, count(DISTINCT vehicle_id) AS vehicle_count,
           avg(distance) AS mean_distance, double(:line_length) AS line_length, double(:zone_area) AS zone_area
    FROM study_samples
    WHERE vehicle_id > 0
    GROUP BY vehicle_type
"""


def register_views(
    samples: DataFrame, grid: HexGrid = CITY_GRID, **extra_views: DataFrame
) -> None:
    """Register the `geo_` functions, the views `samples`, `lane_totals` and `lane_chords`, and any `extra_views`.

    `samples` has each row's `location`, `wkt`, `emission` and grid cell. Views are lazy and cost nothing until queried.
    """
    register_functions(samples.sparkSession, grid.frame)
    enriched = with_wkt(samples).withColumns(
        {"location": point(*position()), "emission": emission()}
    )
    views = {
        "samples": with_cell_attributes(with_cell(enriched, grid), grid),
        "lane_totals": lanes.filter_polluting_lanes(
            lanes.aggregate_pollutants_by_lane(samples)
        ),
        "lane_chords": lanes.get_endpoints(samples).withColumn(
            "line", lanes.chord_line()
        ),
    }
    for name, df in (views | extra_views).items():
        df.createOrReplaceTempView(name)


def register_place_views(
    samples: DataFrame,
    bridges: DataFrame,
    radius: float = lanes.ZONE_RADIUS,
    frame: Frame = CITY_FRAME,
) -> None:
    """Find the hotspot and the longest bridge, and register the `PLACE_VIEWS`.

    `hotspot` holds its `chord` and `zone` projected to `frame`, and `longest_bridge` holds its `line` in degrees. The
    two `_samples` views hold every sample with its spatial relations to that feature. If a feature is not found, its
    view is empty and the relation columns are null.
    """
    hotspot_lane = hotspot.find_hotspot(samples, radius, frame)
    bridge = longest_bridge.find_longest(bridges)
    one_row = samples.sparkSession.range(1, numPartitions=1)
    enriched = samples.withColumn("emission", emission())
    hotspot_df = one_row.withColumn("ring", hotspot_lane.ring()).select(
        lit(hotspot_lane.lane_id).cast("string").alias("lane_id"),
        lit(hotspot_lane.total_emission).cast("double").alias("total_emission"),
        when(
            hotspot_lane.chord.exists(),
            frame.project_line(hotspot_lane.chord.literal()),
        ).alias("chord"),
        when(all_not_null("ring"), array("ring")).alias("zone"),
        ring_area(col("ring")).alias("zone_area"),
    )
    bridge_df = one_row.select(
        bridge.id_column().alias("bridge_id"), bridge.line.literal().alias("line")
    )
    views = (
        hotspot_df.filter(all_not_null("lane_id")),
        hotspot.with_spatial_relations(enriched, hotspot_lane),
        bridge_df.filter(all_not_null("bridge_id")).withColumn(
            "bridge_length", line_length(col("line"))
        ),
        longest_bridge.with_relations(enriched, bridge),
    )
    for name, df in zip(PLACE_VIEWS, views):
        df.createOrReplaceTempView(name)


def materialize_view(spark: SparkSession, name: str, query: str, **parameters) -> None:
    """Materialize a query and register it as a temporary view, so expensive geometry is not recomputed on each use."""
    materialize(spark.sql(query, args=parameters)).createOrReplaceTempView(name)


def query_traffic_along_line(
    spark: SparkSession, line_wkt: str, radius: float
) -> DataFrame:
    """Query the registered views for traffic by vehicle type within the buffer of a line given in degrees.

    Intermediate results remain available as the views `study_zone` and `study_samples`. The zone's single row is
    passed as query parameters, so it is computed once rather than per sample and its bounding box filter is pushed
    down to the file scan.
    """
    study_zone = spark.sql(STUDY_ZONE_SQL, args={"line": line_wkt, "radius": radius})
    study_zone.createOrReplaceTempView("study_zone")
    serialized_zone = study_zone.withColumns(
        {name: to_json(name) for name in ("line", "zone")}
    )
    parameters = serialized_zone.first().asDict() | {"radius": radius}
    spark.sql(STUDY_SAMPLES_SQL, args=parameters).createOrReplaceTempView(
        "study_samples"
    )
    return spark.sql(TRAFFIC_BY_TYPE_SQL, args=parameters)
