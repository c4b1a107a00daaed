"""Schemas of the input tables. CSV columns are matched by position, so column order matters."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_DOUBLE = DoubleType()
_FLOAT = FloatType()
_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TAGS = MapType(_TEXT, _TEXT)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per vehicle per second, in the column order of the sample files.
SAMPLES = _schema(
    timestep_time=_FLOAT,
    vehicle_co=_FLOAT,
    vehicle_co2=_FLOAT,
    vehicle_hc=_FLOAT,
    vehicle_nox=_FLOAT,
    vehicle_pmx=_FLOAT,
    vehicle_angle=_FLOAT,
    vehicle_eclass=_TEXT,
    vehicle_electricity=_FLOAT,
    vehicle_fuel=_FLOAT,
    vehicle_id=_LONG,
    lane_id=_TEXT,
    vehicle_noise=_FLOAT,
    vehicle_pos=_FLOAT,
    vehicle_route=_TEXT,
    vehicle_speed=_FLOAT,
    vehicle_type=_TEXT,
    vehicle_waiting=_FLOAT,
    vehicle_x=_DOUBLE,
    vehicle_y=_DOUBLE,
)

# One row per lane per measurement interval, in the column order of the lane files.
LANE_STATS = _schema(
    interval_begin=_FLOAT,
    interval_end=_FLOAT,
    interval_id=_TEXT,
    edge_id=_TEXT,
    lane_arrived=_INT,
    lane_density=_FLOAT,
    lane_departed=_INT,
    lane_entered=_INT,
    lane_id=_TEXT,
    lane_lanechangedfrom=_INT,
    lane_lanechangedto=_INT,
    lane_lanedensity=_FLOAT,
    lane_left=_INT,
    lane_occupancy=_FLOAT,
    lane_overlaptraveltime=_FLOAT,
    lane_sampledseconds=_FLOAT,
    lane_speed=_FLOAT,
    lane_speedrelative=_FLOAT,
    lane_timeloss=_FLOAT,
    lane_traveltime=_FLOAT,
    lane_waitingtime=_FLOAT,
)

BRIDGE_FEATURES = _schema(bridge_id=_LONG, type=_TEXT, geometry=_TEXT, properties=_TEXT)
SHAPES = _schema(shape_id=_LONG, shape_name=_TEXT, wkt=_TEXT, coords=_TEXT)

MAP_NODES = _schema(node_id=_LONG, lon=_DOUBLE, lat=_DOUBLE)
MAP_WAYS = _schema(way_id=_LONG, tags=_TAGS)
MAP_WAY_NODES = _schema(way_id=_LONG, seq=_INT, node_id=_LONG)
MAP_RELATIONS = _schema(relation_id=_LONG, tags=_TAGS)
MAP_MEMBERS = _schema(relation_id=_LONG, seq=_INT, way_id=_LONG, member_role=_TEXT)
