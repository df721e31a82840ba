"""Helpers for building small DataFrames and for comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq

from pagesift.storage import scratch
from tests.made_up import SCHEMAS


def make_df(spark, table_name, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def rows_of(frame):
    return frame.toArrow().to_pylist()


def assert_rows_equal(frame, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring order and extra keys in the expected rows."""

    def count_rows(rows):
        return Counter(
            tuple(_normalize_for_comparison(row[name]) for name in frame.columns)
            for row in rows
        )

    actual_counts = count_rows(rows_of(frame))
    expected_counts = count_rows(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], []), "unexpected rows, missing rows"


def get_executed_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_stored():
    """Capture the physical plan of every DataFrame materialized within the block."""
    plans, original_measured = [], scratch._measured

    def record_plan(frame, save):
        plans.append(get_executed_plan(frame))
        return original_measured(frame, save)

    with patch.object(scratch, "_measured", record_plan):
        yield plans


def snapshot_files(directory):
    """Return the content and modification time of each non-hidden file, keyed by relative path."""
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {
        str(path.relative_to(directory)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in files
    }


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_for_comparison(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(
            (key, _normalize_for_comparison(item)) for key, item in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_for_comparison, value))
    return value
