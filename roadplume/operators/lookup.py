"""Join a large table or stream to a prebuilt index of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from roadplume.runtime import (
    fits_broadcast,
    materialize_lookup_table,
    materialize,
    materialize_measured,
)

# The number of salts per join key when a stream is joined to an index that is too large to broadcast.
STREAM_SALTS_SETTING = "spark.roadplume.streamSalts"
DEFAULT_STREAM_SALTS = 16
# A key with more rows than this in one batch is treated as skewed.
ROWS_PER_SHARE = 10_000

# The Bloom filter has at most 2^20 rows of 64 bits.
_FILTER_ROW_BITS = 20


class KeyBloomFilter:
    """A Bloom filter of bounded size over the keys of a table. It has no false negatives."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        dtypes = dict(rows.dtypes)
        hash_sql = "xxhash64({})".format(
            ", ".join(f"CAST(`{key}` AS {dtypes[key]})" for key in keys)
        )
        self._row = expr(f"shiftrightunsigned({hash_sql}, {64 - _FILTER_ROW_BITS})")
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))"
                for n in (0, 6, 12)
            )
        )
        self._table = materialize(
            rows.groupBy(self._row.alias("_row")).agg(bit_or(self._bits).alias("_bits"))
        )

    def thin(self, rows: DataFrame) -> DataFrame:
        """Filter out most rows with non-matching keys, without a shuffle."""
        may_match = (self._row == col("_row")) & (
            col("_bits").bitwiseAND(self._bits) == self._bits
        )
        return rows.join(broadcast(self._table), may_match, "left_semi")


class Lookup:
    """A materialized lookup table. Elements of the `nested` array count towards its size; `facts` holds the `metrics`.

    A small table is broadcast. Otherwise only the rows that pass a Bloom filter of its keys are shuffled. AQE then
    splits skewed keys in batch queries; it is disabled in stateful streams, so streaming rows are salted instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        nested: str | None = None,
        **metrics: Column,
    ):
        num_elements = F.sum(array_size(nested) if nested else lit(0))
        self._rows, self.facts = materialize_measured(
            rows, elements=num_elements, **metrics
        )
        self._keys = list(keys)
        self.is_broadcast = fits_broadcast(
            rows.sparkSession, self.facts["rows"] + (self.facts["elements"] or 0)
        )
        self._filter = None if self.is_broadcast else KeyBloomFilter(self._rows, keys)

    def join(self, rows: DataFrame, share_crowded: bool = False) -> DataFrame:
        """Inner-join `rows` to the lookup table on its keys.

        With `share_crowded`, a batch is first counted by key and its skewed keys are salted across tasks. Use this
        when joined pairs are expensive to evaluate, since AQE detects skew only by size in bytes.
        """
        if self._filter is None:
            return rows.join(broadcast(self._rows), self._keys)
        candidates = self._filter.thin(rows)
        if share_crowded and not rows.isStreaming:
            return self._join_in_shares(candidates)
        if not rows.isStreaming:
            return candidates.join(self._rows.hint("merge"), self._keys)
        num_salts = int(
            rows.sparkSession.conf.get(STREAM_SALTS_SETTING, str(DEFAULT_STREAM_SALTS))
        )
        salted = candidates.withColumn(
            "_salt", pmod(F.hash(spark_partition_id(), *rows.columns), lit(num_salts))
        )
        replicated = self._rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        return salted.join(replicated.hint("merge"), [*self._keys, "_salt"]).drop(
            "_salt"
        )

    def _join_in_shares(self, rows: DataFrame) -> DataFrame:
        salt_counts = rows.groupBy(*self._keys).agg(
            ceil(count("*") / ROWS_PER_SHARE).alias("_shares")
        )
        skewed_keys = materialize_lookup_table(salt_counts.filter("_shares > 1"))
        num_salts = coalesce("_shares", lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(skewed_keys, self._keys, "left")
                .withColumn("_share", salt)
                .drop("_shares")
            )

        salted = with_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
        replicated = with_salt(self._rows, explode(sequence(lit(0), num_salts - 1)))
        return salted.join(replicated.hint("merge"), [*self._keys, "_share"]).drop(
            "_share"
        )
