"""Check that each query with a DuckDB SQL equivalent returns the same rows as that SQL."""

import importlib
import pkgutil
from pathlib import Path

import duckdb
import pytest

from pagesift import queries
from tests.made_up import SCHEMAS
from tests.support import assert_rows_equal


def queries_with_sql():
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            importlib.import_module(f"{queries.__name__}.{name}{suffix}")
            for suffix in ("", "_sql")
        )
        for constant_name, sql in vars(sql_module).items():
            if constant_name.isupper() and hasattr(query_module, constant_name.lower()):
                yield pytest.param(
                    getattr(query_module, constant_name.lower()),
                    sql,
                    id=constant_name.lower(),
                )


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
                table
            )
        expected = conn.sql(sql).to_arrow_table()
    result_df = query(spark, data_dir)
    assert len(expected) > 0
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected.to_pylist())
