"""Strict parsing of numbers from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

# A number with optional sign, decimal point and exponent. A cast alone would also accept "NaN", "1f" or "0x1p3".
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def read_decimal(text: Column, kind: DataType | str = "double") -> Column:
    """Parse a decimal number. Return null if the input is malformed or overflows the target type."""
    number = text.try_cast(kind)
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(number), number)


def parse_integer(text: Column, kind: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer. Return null if the input is malformed or overflows the target type."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(kind))
