"""Read and write semicolon-delimited CSV files with a header. Columns are matched to the schema by position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from roadplume.functions.numbers import read_decimal, parse_integer
from roadplume.runtime import materialize_lookup_table, materialize, write_table
from roadplume.sources.lines import LoadResult, Paths, read_numbered_lines
from roadplume.sources.versions import VersionedDirectory

_DIALECT = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty field is always null. A nullValue sentinel that never occurs preserves a quoted "" as an empty string.
CSV_READ_OPTIONS = {**_DIALECT, "nullValue": "\uffff"}

_FIELD_AND_SEPARATOR = r'((?:[^;"]++|"[^"]*+"|")*+);'


def read_csv(
    spark: SparkSession, paths: Paths, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files for analysis. Only referenced columns are parsed, and unparseable fields become null.

    `multi_line` allows line breaks inside quoted fields, but makes files non-splittable.
    """
    return spark.read.options(**CSV_READ_OPTIONS).csv(
        paths, schema, multiLine=multi_line
    )


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV files to a new directory. All values round-trip through `read_csv`."""
    df.write.partitionBy(*partition_by).options(**_DIALECT).csv(path)


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(line, lit(";")), lit(_FIELD_AND_SEPARATOR), 1
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ";")
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return when(text != "", text)
    return (
        parse_integer(text, data_type)
        if isinstance(data_type, IntegralType)
        else read_decimal(text, data_type)
    )


def read_csv_strict(spark: SparkSession, paths: Paths, schema: StructType) -> DataFrame:
    """Return one typed row per non-empty, non-header line, with its source location and a `damaged` flag.

    A line is flagged if it has the wrong field count or a field that cannot be parsed as its type. Its other
    fields are kept, and `line_text` holds the raw line. Spark's CSV reader is unsuitable here: it drops
    whitespace-only lines, parses "1f" as a number and does not expose line order.
    """
    lines_df = materialize(parse_lines(read_numbered_lines(spark, paths), schema))
    headers_df = (
        lines_df.filter(col("split_start") == 0)
        .groupBy("file_id")
        .agg(F.min("line_no").alias("line_no"))
    )
    records_df = lines_df.filter(~col("line_text").eqNullSafe("")).join(
        materialize_lookup_table(headers_df), "line_no", "left_anti"
    )
    return records_df.select(
        "file_name", *schema.names, "damaged", "split_start", "line_no", "line_text"
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `line_text` into typed columns and flag malformed lines as `damaged`. Only those keep their raw text."""
    typed_cols = [
        _parse_field(get("fields", i), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    typed_df = lines_df.withColumn("fields", _split_fields(col("line_text"))).select(
        "*", *typed_cols
    )
    parsed_count = sum(col(name).isNotNull().cast("int") for name in schema.names)
    is_malformed = (size("fields") != len(schema)) | (
        size(array_remove("fields", "")) != parsed_count
    )
    flagged_df = typed_df.withColumn("damaged", is_malformed).drop("fields")
    return flagged_df.withColumn("line_text", when(col("damaged"), col("line_text")))


def load_csv_files(
    spark: SparkSession, paths: Paths, schema: StructType, output: str
) -> LoadResult:
    """Publish the typed table (`rows`) and the raw text of malformed lines (`rejects`) under `output`."""
    parsed_df = read_csv_strict(spark, paths, schema)
    with VersionedDirectory(spark, output).publish() as version_dir:
        stored_df = write_table(parsed_df, f"{version_dir}/rows")
        rejects_df = write_table(
            stored_df.filter("damaged").select("file_name", "line_text"),
            f"{version_dir}/rejects",
        )
    return LoadResult(
        stored_df.select("file_name", *schema.names, "damaged"), rejects_df
    )
