"""Build small input tables. Positions are in metres in the city frame unless a name indicates otherwise."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadplume import schemas
from roadplume.functions.frame import CITY_FRAME
from roadplume.sources.tables import StreetMap

SCHEMAS = {
    "emissions": schemas.SAMPLES,
    "lane_stats": schemas.LANE_STATS,
    "bridge_features": schemas.BRIDGE_FEATURES,
    "shapes": schemas.SHAPES,
    "osm_nodes": schemas.MAP_NODES,
    "osm_ways": schemas.MAP_WAYS,
    "osm_way_nodes": schemas.MAP_WAY_NODES,
    "osm_relations": schemas.MAP_RELATIONS,
    "osm_members": schemas.MAP_MEMBERS,
}
BRIDGE_TAGS = {"bridge": "yes", "highway": "primary"}
STREET_TAGS = {"highway": "residential"}


def _to_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(list(rows), schema), schema)


def lines(spark: SparkSession, coordinates_by_id) -> DataFrame:
    """Create a DataFrame of `id` and `coordinates` from (id, points) pairs, without reprojecting the points."""
    return table(spark, coordinates_by_id, "id long, coordinates array<array<double>>")


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def sample(
    vehicle=1, time=0.0, x=0.0, y=0.0, lane="a_0", emits=1.0, **overrides
) -> dict:
    """Build a sample row with every pollutant set to `emits`. Keys in `overrides` omit the `vehicle_` prefix."""
    lon, lat = (None, None) if x is None else CITY_FRAME.unproject(x, y)
    values = dict.fromkeys(("co", "co2", "hc", "nox", "pmx"), emits) | overrides
    location = {"vehicle_x": lon, "vehicle_y": lat, "lane_id": lane}
    return {
        "timestep_time": time,
        "vehicle_id": vehicle,
        **location,
        **{f"vehicle_{k}": v for k, v in values.items()},
    }


def samples(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, schemas.SAMPLES)


def build_map_tables(nodes: dict, ways: dict, relations: dict) -> dict[str, list]:
    """Build the five OSM tables from {id: (lon, lat)}, {id: (node ids, tags)} and {id: (way ids, tags)}."""

    def explode_members(elements: dict) -> list[tuple]:
        return [
            (key, seq * 10, ref)
            for key, (refs, _) in elements.items()
            for seq, ref in enumerate(refs)
        ]

    return {
        "osm_nodes": [(node_id, *position) for node_id, position in nodes.items()],
        "osm_ways": [(way_id, tags) for way_id, (_, tags) in ways.items()],
        "osm_way_nodes": explode_members(ways)[::-1],
        "osm_relations": [
            (relation_id, tags) for relation_id, (_, tags) in relations.items()
        ],
        "osm_members": explode_members(relations),
    }


def street_map(
    spark: SparkSession, nodes: dict, ways: dict, relations: dict | None = None
) -> StreetMap:
    lon_lat_nodes = {
        node_id: CITY_FRAME.unproject(*position) for node_id, position in nodes.items()
    }
    tables = build_map_tables(lon_lat_nodes, ways, relations or {})
    return StreetMap(
        *(table(spark, rows, SCHEMAS[name]) for name, rows in tables.items())
    )


def write_files(output_dir: Path, lines_by_name: dict[str, list[str]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text_lines in lines_by_name.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in text_lines), encoding="utf-8"
        )
    return str(output_dir)
