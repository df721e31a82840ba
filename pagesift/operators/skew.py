"""Joins and top-N-per-group selection that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from pagesift.storage.scratch import MaterializedFrame, disable_broadcast

HOT_KEY_SETTING = "spark.pagesift.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
_MAX_HOT_KEYS = 10_000
_SELECTION_PARTS = 256


def lookup(
    rows: DataFrame,
    table: MaterializedFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup `table` that has few rows per key.

    The table is broadcast if its measured size is small. Otherwise each hot key is salted by hashing `spread_by`,
    with a salt count proportional to its size, and only the table rows for hot keys are replicated. Pass `key_sizes`
    (the keys and `count`) to skip the scan that detects hot keys. `how` must be an inner or a left join type.
    """
    keys = list(keys)
    if table.is_small:
        return rows.join(table.for_join(), keys, how)

    sizes = rows.groupBy(*keys).count() if key_sizes is None else key_sizes
    salted, replicated = _add_salt(rows, table.frame, keys, sizes, spread_by, "_salt")
    return salted.join(disable_broadcast(replicated), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_many_to_many(
    left: DataFrame,
    right: MaterializedFrame,
    keys: Sequence[str],
    spread_left_by: str,
    spread_right_by: str,
) -> DataFrame:
    """Inner join two inputs that may both be skewed. Hot keys are salted in two dimensions, one for each side."""
    keys = list(keys)
    if right.is_small:
        return left.join(right.for_join(), keys)
    left_sizes, right_sizes = (
        side.groupBy(*keys).count() for side in (left, right.frame)
    )
    salted_left, salted_right = _add_salt(
        left, right.frame, keys, left_sizes, spread_left_by, "_row"
    )
    salted_right, salted_left = _add_salt(
        salted_right, salted_left, keys, right_sizes, spread_right_by, "_column"
    )
    return salted_left.join(
        disable_broadcast(salted_right), [*keys, "_row", "_column"]
    ).drop("_row", "_column")


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: list[str],
    sizes: DataFrame,
    spread_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col`: each `skewed` row gets one salt, and each `replicated` row is copied for all its key's salts."""
    rows_per_salt = int(
        skewed.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_keys = (
        sizes.where(col("count") > rows_per_salt)
        .orderBy(desc("count"), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.select(*keys, ceil(col("count") / rows_per_salt).alias("_parts"))
    )
    num_salts = coalesce("_parts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts, keys, "left").withColumn(salt_col, salt).drop("_parts")
        )

    all_salts = explode(sequence(lit(0), num_salts - 1))
    return with_salt(skewed, pmod(xxhash64(spread_by), num_salts)), with_salt(
        replicated, all_salts
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Each task emits only its local top rows for a group. These are reduced again within a fixed number of buckets,
    so the final ranking sees a bounded number of rows regardless of how many tasks the group spans.
    """
    rows = rows.withColumn("_part", spark_partition_id() % _SELECTION_PARTS)
    for partition_cols in ([*group_by, "_part"], group_by):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        rows = rows.withColumn(rank_col, row_number).where(col(rank_col) <= limit)
    return rows.drop("_part")
