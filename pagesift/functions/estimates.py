"""Cardinality sketches and closed-form counts that avoid materializing the items being counted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# A HyperLogLog sketch with 2**16 registers has a standard error of 0.4%.
_REGISTER_BITS = 16


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a mergeable HLL sketch. Values are hashed first because the sketch ignores ''."""
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _REGISTER_BITS)


def count_pairs(group_size: Column) -> Column:
    """Return the number of unordered pairs in a group of the given size."""
    return (group_size.cast("decimal(19,0)") * (group_size - 1) / 2).cast("long")
