"""Tests for materialising intermediate results in the cluster's configured scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from pagesift.storage.scratch import (
    CHECKPOINT_SETTING,
    get_scratch_root,
    staging_folder,
    store,
    store_by_column,
    store_and_clean_up,
)


def make_mock_session(master, conf):
    return Mock(
        conf=conf,
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_uses_configured_checkpoint_dir():
    session = make_mock_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs://shared/checkpoints"}
    )
    assert get_scratch_root(session) == "hdfs://shared/checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://shared/checkpoints"
    )


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_scratch_root(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(make_mock_session("k8s://cluster", {}))


@pytest.mark.parametrize("save", [store, store_by_column])
@pytest.mark.parametrize("rows", [0, 10])
def test_store_records_size_stats_and_truncates_lineage(spark, save, rows):
    stored = save(
        spark.range(20)
        .where(f"id < {rows}")
        .distinct()
        .selectExpr("id", "uuid() as name")
    )
    assert (stored.rows, stored.column_bytes) == (
        rows,
        {"id": 8 * rows, "name": 44 * rows},
    )
    assert "Range" not in stored.frame._jdf.queryExecution().optimizedPlan().toString()
    assert stored.frame.count() == rows


def test_cleanup_removes_intermediate_files_and_keeps_result(spark):
    def list_part_files():
        return set(Path(get_scratch_root(spark).removeprefix("file:")).rglob("part-*"))

    files_before = list_part_files()
    result = store_and_clean_up(
        spark, lambda: store(store_by_column(spark.range(0, 9, 1, 1)).frame).frame
    )
    assert result.frame.count() == 9
    assert len(list_part_files() - files_before) == 1


def test_staging_folder_is_removed_after_use(spark):
    with staging_folder(spark) as staging_dir:
        spark.range(1).write.parquet(f"{staging_dir}/rows")
    assert not Path(staging_dir.removeprefix("file:")).exists()
