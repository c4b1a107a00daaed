"""Parse OpenStreetMap XML extracts into tables of nodes, ways and relations."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    from_xml,
    lead,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from roadplume.functions.arrays import bind, map_from_entries_keep_last
from roadplume.functions.numbers import read_decimal, parse_integer
from roadplume.functions.readings import all_not_null
from roadplume.runtime import materialize, write_table
from roadplume.sources.lines import LoadResult, Paths, read_lines, read_numbered_lines
from roadplume.sources.tables import StreetMap
from roadplume.sources.versions import VersionedDirectory

# Columns specific to each element kind.
_COLUMNS_BY_KIND = {
    "node": ["lon", "lat"],
    "way": ["node_ids"],
    "relation": ["members"],
}
_COLUMNS = ["element_kind", "element_id", "lon", "lat", "node_ids", "members", "tags"]

_ELEMENT_SCHEMA = """
    _id string, _lon string, _lat string,
    nd array<struct<_ref string>>,
    member array<struct<_type string, _ref string, _role string>>,
    tag array<struct<_k string, _v string>>
"""
_LINE_SCHEMA = (
    ", ".join(f"{kind} array<struct<{_ELEMENT_SCHEMA}>>" for kind in _COLUMNS_BY_KIND)
    + ", unreadable string"
)
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_OPENING_TAG_PATTERN = r"\A\s*<(node|way|relation)(?=[\s/>])"
_KNOWN_TAG_PATTERN = r"\A</?(node|way|relation|nd|member|tag)[\s/>]"
_COMPLETE_ELEMENT_PATTERN = rf"(?s){_OPENING_TAG_PATTERN}(?:[^<]*/>|.*</\1\s*>)\s*\z"


def _element_columns(kind: Column, element: Column) -> list[Column]:
    def parse_children(name: str, parser: Callable[[Column], Column]) -> Column:
        return coalesce(transform(element[name], parser), array())

    def format_member(member: Column) -> Column:
        return array_join(
            array(member["_type"], member["_ref"], member["_role"]), ":", ""
        )

    tags = parse_children(
        "tag", lambda tag: struct(tag["_k"].alias("key"), tag["_v"].alias("value"))
    )
    return [
        kind.alias("element_kind"),
        parse_integer(element["_id"]).alias("element_id"),
        when(kind == "node", read_decimal(element["_lon"])).alias("lon"),
        when(kind == "node", read_decimal(element["_lat"])).alias("lat"),
        when(
            kind == "way",
            parse_children("nd", lambda node: parse_integer(node["_ref"])),
        ).alias("node_ids"),
        when(kind == "relation", parse_children("member", format_member)).alias(
            "members"
        ),
        map_from_entries_keep_last(tags).alias("tags"),
    ]


def _parse_line(text: Column) -> Column:
    """Parse a line into an element struct, or null unless the line is exactly one well-formed element."""

    def extract_single_element(parsed_line: Column) -> Column:
        elements = flatten(
            array_compact(array(*(parsed_line[kind] for kind in _COLUMNS_BY_KIND)))
        )
        return when(
            parsed_line["unreadable"].isNull() & (size(elements) == 1), elements[0]
        )

    # Wrap the line in a root element to force the parser to consume all of it.
    document = concat(lit("<line>"), text, lit("</line>"))
    return when(
        text.rlike(_COMPLETE_ELEMENT_PATTERN),
        bind(from_xml(document, _LINE_SCHEMA, _XML_OPTIONS), extract_single_element),
    )


def _parse_elements(lines_df: DataFrame) -> DataFrame:
    """Parse lines that start an element. Rows with a null `element_id` keep their raw text and a `problem` reason."""
    text = col("line_text")
    element_lines_df = lines_df.filter(text.rlike(_OPENING_TAG_PATTERN))
    elements_df = element_lines_df.withColumns(
        {
            "kind": regexp_extract(text, _OPENING_TAG_PATTERN, 1),
            "element": _parse_line(text),
        }
    )
    rejection_reason = (
        when(col("element").isNull(), "malformed")
        .otherwise("no_usable_id")
        .alias("problem")
    )
    typed_df = elements_df.select(
        "file_name",
        "line_text",
        rejection_reason,
        *_element_columns(col("kind"), col("element")),
    )
    return materialize(
        typed_df.withColumn("line_text", when(~all_not_null("element_id"), text))
    )


def load_map_files(spark: SparkSession, paths: Paths, output: str) -> LoadResult:
    """Load XML files with one element per line, without a shuffle.

    Publishes the `nodes`, `ways` and `relations` tables under `output`, plus `rejects` for elements that
    are malformed or lack an integer ID. Returns the union of the three tables along with the rejects.
    """
    parsed_df = _parse_elements(read_lines(spark, paths))
    with VersionedDirectory(spark, output).publish() as version_dir:
        element_dfs = []
        for kind, columns in _COLUMNS_BY_KIND.items():
            valid_df = parsed_df.filter(
                (col("element_kind") == kind) & all_not_null("element_id")
            )
            stored_df = write_table(
                valid_df.select("element_id", *columns, "tags"),
                f"{version_dir}/{kind}s",
            )
            element_dfs.append(stored_df.withColumn("element_kind", lit(kind)))
        invalid_df = parsed_df.filter(~all_not_null("element_id")).select(
            "file_name", "problem", "line_text"
        )
        rejects_df = write_table(invalid_df, f"{version_dir}/rejects")
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), element_dfs
    )
    return LoadResult(union_df.select(_COLUMNS), rejects_df)


def read_map_documents(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read elements from XML documents with any formatting, including the usual one child element per line.

    Spark's XML source reads each file in a single task. This reader splits files at any tag and reassembles the
    tags into elements. Only the first and last fragment of each input split need to be merged across splits.
    """
    tags_df = read_numbered_lines(spark, paths, separator="<").withColumn(
        "text", concat(lit("<"), "line_text")
    )
    tags_df = tags_df.filter(col("text").rlike(_KNOWN_TAG_PATTERN)).withColumn(
        "opens", col("text").rlike(_OPENING_TAG_PATTERN)
    )
    file_keys = ["file_id", "file_name"]
    split_keys = ["file_id", "file_name", "split_start"]

    def concat_fragments(
        df: DataFrame, partition_cols: list[str], *order_cols: str
    ) -> DataFrame:
        sorted_fragments = sort_array(collect_list(struct(*order_cols, "text")))["text"]
        numbered_df = df.withColumn(
            "element_no",
            count_if("opens").over(
                Window.partitionBy(partition_cols).orderBy(*order_cols)
            ),
        )
        concatenated_df = numbered_df.groupBy(*partition_cols, "element_no").agg(
            array_join(sorted_fragments, "").alias("text")
        )
        return concatenated_df.withColumnRenamed("element_no", "piece")

    fragments_df = concat_fragments(tags_df, split_keys, "line_no").withColumn(
        "opens", col("piece") > 0
    )
    is_complete = (
        col("opens")
        & lead("piece")
        .over(Window.partitionBy(split_keys).orderBy("piece"))
        .isNotNull()
    )
    fragments_df = fragments_df.withColumn(
        "whole_in", when(is_complete, col("split_start"))
    )
    elements_df = concat_fragments(
        fragments_df, [*file_keys, "whole_in"], "split_start", "piece"
    ).withColumnRenamed("text", "line_text")
    return (
        _parse_elements(elements_df).filter(all_not_null("element_id")).select(_COLUMNS)
    )


def to_street_map(elements_df: DataFrame) -> StreetMap:
    """Build the five map tables from parsed elements, deduplicating by element kind and ID."""
    content = struct("lon", "lat", "node_ids", "members", "tags")
    valid_df = elements_df.filter(
        (col("element_kind") != "node") | all_not_null("lon", "lat")
    )
    deduplicated_df = valid_df.groupBy("element_kind", "element_id").agg(
        max_by(content, to_json(content)).alias("kept")
    )
    deduplicated_df = materialize(
        deduplicated_df.select("element_kind", "element_id", "kept.*")
    )
    nodes_df, ways_df, relations_df = (
        deduplicated_df.filter(col("element_kind") == kind).withColumnRenamed(
            "element_id", f"{kind}_id"
        )
        for kind in _COLUMNS_BY_KIND
    )
    member_type, member_id, role = (split("member", ":", 3)[i] for i in range(3))
    members_df = (
        relations_df.select("relation_id", posexplode("members").alias("seq", "member"))
        .filter(member_type == "way")
        .select(
            "relation_id",
            "seq",
            parse_integer(member_id).alias("way_id"),
            role.alias("member_role"),
        )
    )
    return StreetMap(
        nodes=nodes_df.select("node_id", "lon", "lat"),
        ways=ways_df.select("way_id", "tags"),
        way_nodes=ways_df.select(
            "way_id", posexplode("node_ids").alias("seq", "node_id")
        ),
        relations=relations_df.select("relation_id", "tags"),
        members=members_df,
    )
