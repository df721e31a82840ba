"""Helpers for combining counters from several stages of a job."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum each non-key column of `dfs` by key, defaulting to 0. Uses a single aggregation instead of outer joins."""
    combined = union_by_name(dfs)
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*sums)
