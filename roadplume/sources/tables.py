"""Read a directory of Parquet tables using their declared schemas."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadplume import schemas
from roadplume.sources.features import parse_bridge_lines


@dataclass(frozen=True)
class StreetMap:
    """The tables of a map extract. Relations and their members are needed only for areas."""

    nodes: DataFrame
    ways: DataFrame
    way_nodes: DataFrame
    relations: DataFrame | None = None
    members: DataFrame | None = None


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in a directory, each stored as a file or subdirectory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def samples(self) -> DataFrame:
        return self.read("emissions", schemas.SAMPLES)

    def lane_stats(self) -> DataFrame:
        return self.read("lane_stats", schemas.LANE_STATS)

    def bridge_features(self) -> DataFrame:
        return self.read("bridge_features", schemas.BRIDGE_FEATURES)

    def bridges(self) -> DataFrame:
        """Return the parsed bridge features that have a valid LineString."""
        return parse_bridge_lines(self.bridge_features())

    def shapes(self) -> DataFrame:
        return self.read("shapes", schemas.SHAPES)

    def ways(self) -> DataFrame:
        return self.read("osm_ways", schemas.MAP_WAYS)

    def way_nodes(self) -> DataFrame:
        return self.read("osm_way_nodes", schemas.MAP_WAY_NODES)

    def road_map(self) -> StreetMap:
        """Return the street map without relations."""
        return StreetMap(
            self.read("osm_nodes", schemas.MAP_NODES), self.ways(), self.way_nodes()
        )

    def street_map(self) -> StreetMap:
        relations_df = self.read("osm_relations", schemas.MAP_RELATIONS)
        return replace(
            self.road_map(),
            relations=relations_df,
            members=self.read("osm_members", schemas.MAP_MEMBERS),
        )
