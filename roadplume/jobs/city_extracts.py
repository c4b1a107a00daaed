"""Split a country's map into one extract per city, without clipping ways at city boundaries."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StructType

from roadplume import schemas
from roadplume.analytics.places import AREA_KEYS, find_places, is_city
from roadplume.analytics.ways import is_valid_way
from roadplume.operators.tiles import explode_segments
from roadplume.runtime import run_concurrently, materialize
from roadplume.sources.tables import StreetMap
from roadplume.sources.versions import VersionedDirectory

CITY_KEYS = ["city_kind", "city_id"]
_TABLE_SCHEMAS = {
    "nodes": schemas.MAP_NODES,
    "ways": schemas.MAP_WAYS,
    "way_nodes": schemas.MAP_WAY_NODES,
    "relations": schemas.MAP_RELATIONS,
    "members": schemas.MAP_MEMBERS,
}


def split_by_city(street_map: StreetMap) -> StreetMap:
    """Add `city_kind` and `city_id` to the five map tables, emitting each row once per city it belongs to.

    An extract contains the nodes covered by the city, the ways that reference those nodes or intersect the city,
    all nodes of those ways, and the relations that have one of those ways as a member.
    """
    cities = find_places(street_map, is_city(), also_resolve=True)
    boundary_index = cities.area_index()
    key_mapping = dict(zip(AREA_KEYS, CITY_KEYS))
    covered_nodes = boundary_index.join(
        street_map.nodes.selectExpr("node_id", "lon AS x", "lat AS y")
    )
    covered_nodes = materialize(
        covered_nodes.withColumnsRenamed(key_mapping).select(*CITY_KEYS, "node_id")
    )
    intersecting_ways = boundary_index.join_lines(
        explode_segments(cities.ways.filter(is_valid_way()), "way_id"), "way_id"
    )
    referencing_ways = street_map.way_nodes.join(covered_nodes, "node_id").select(
        *CITY_KEYS, "way_id"
    )
    ways = referencing_ways.unionByName(
        intersecting_ways.withColumnsRenamed(key_mapping)
    ).distinct()
    ways = materialize(ways.join(street_map.ways, "way_id"))

    way_nodes = ways.drop("tags").join(street_map.way_nodes, "way_id")
    nodes = (
        covered_nodes.unionByName(way_nodes.select(covered_nodes.columns))
        .distinct()
        .join(street_map.nodes, "node_id")
    )
    relations = (
        ways.join(street_map.members, "way_id")
        .select(*CITY_KEYS, "relation_id")
        .distinct()
    )
    relations = relations.join(street_map.relations, "relation_id")
    return StreetMap(
        nodes,
        ways,
        way_nodes,
        relations,
        relations.drop("tags").join(street_map.members, "relation_id"),
    )


@dataclass(frozen=True)
class CityExtracts:
    """Reads and writes city extracts. Tables are partitioned by city, so reading one city scans only its files."""

    spark: SparkSession
    folder: str

    def write(self, street_map: StreetMap) -> None:
        """Publish an extract for every city in the map."""
        extracts = split_by_city(street_map)
        with VersionedDirectory(self.spark, self.folder).publish() as path:

            def write_partitioned(name: str) -> None:
                getattr(extracts, name).hint("rebalance", *CITY_KEYS).write.partitionBy(
                    *CITY_KEYS
                ).parquet(f"{path}/{name}")

            run_concurrently(
                *(partial(write_partitioned, name) for name in _TABLE_SCHEMAS)
            )

    def city(self, kind: str, city_id: int) -> StreetMap:
        """Read one city's extract as a `StreetMap` that can be passed to any map job."""
        city_filter = (col("city_kind") == kind) & (col("city_id") == city_id)
        return StreetMap(
            *(
                self._table(name).filter(city_filter).drop(*CITY_KEYS)
                for name in _TABLE_SCHEMAS
            )
        )

    def inventory(self) -> DataFrame:
        """List each city's elements, with total and dangling reference counts for ways and relations."""

        def with_ref_counts(kind: str, ref_table: str, child_kind: str) -> DataFrame:
            children = self._table(f"{child_kind}s").select(
                *CITY_KEYS, f"{child_kind}_id", lit(True).alias("is_there")
            )
            grouped_refs = (
                self._table(ref_table)
                .join(children, [*CITY_KEYS, f"{child_kind}_id"], "left")
                .groupBy(*CITY_KEYS, f"{kind}_id")
            )
            dangling_count = count_if(isnull("is_there")).alias("dangling_count")
            counts = grouped_refs.agg(count("*").alias("ref_count"), dangling_count)
            return (
                self._table(f"{kind}s")
                .join(counts, [*CITY_KEYS, f"{kind}_id"], "left")
                .fillna(0)
            )

        tables = {
            "node": self._table("nodes"),
            "way": with_ref_counts("way", "way_nodes", "node"),
            "relation": with_ref_counts("relation", "members", "way"),
        }
        element_dfs = (
            df.withColumnRenamed(f"{kind}_id", "element_id").withColumn(
                "element_kind", lit(kind)
            )
            for kind, df in tables.items()
        )
        all_elements = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), element_dfs
        )
        return all_elements.select(
            *CITY_KEYS, *AREA_KEYS, "lon", "lat", "tags", "ref_count", "dangling_count"
        )

    def _table(self, name: str) -> DataFrame:
        schema = (
            StructType([*_TABLE_SCHEMAS[name]])
            .add("city_kind", "string")
            .add("city_id", "long")
        )
        return self.spark.read.schema(schema).parquet(
            f"{VersionedDirectory(self.spark, self.folder).latest()}/{name}"
        )
