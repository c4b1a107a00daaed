"""Small helpers over Spark's array and map functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    explode,
    greatest,
    lit,
    map_from_entries,
    reverse,
    size,
    transform,
    zip_with,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def explode_if(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return a generator column that yields `value` where it satisfies `predicate` and drops the other rows.

    A plain filter would be pushed below the projection and evaluate an expensive expression twice.
    """
    return explode(F.filter(array(value), lambda x: predicate(x)))


def map_adjacent_pairs(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each pair of adjacent elements. Return an empty array for fewer than two elements."""
    pair_count = greatest(size(items) - 1, lit(0))
    return zip_with(F.slice(items, 1, pair_count), F.slice(items, 2, pair_count), func)


def array_sum(values: Column) -> Column:
    """Sum the elements of an array from first to last."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from (key, value) structs, skipping null keys and keeping the last value for duplicate keys."""

    def build_map(items: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return (
                array_position(reverse(items["key"]), entry["key"])
                == size(items) - index
            )

        return map_from_entries(F.filter(items, is_last_occurrence))

    return bind(entries, build_map)
