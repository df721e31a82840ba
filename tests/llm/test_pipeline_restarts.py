"""Test that an interrupted pipeline resumes after its last completed stage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from pagesift.storage.scratch import get_scratch_root, store
from tests.support import snapshot_files


class FakeStages:
    """Fake stages that append their name to each text. The stage named by `failing` raises during its write."""

    def __init__(self):
        self.started, self.failing = [], None

    def stage(self, name):
        def append_stage_name(spark, docs_df, data_dir):
            self.started.append(name)
            text_col = (
                raise_error("stopped").cast("string")
                if name == self.failing
                else concat("text", lit(name))
            )
            return store(docs_df).frame.withColumn("text", text_col)

        return name, append_stage_name


@pytest.fixture
def stages(monkeypatch):
    fake_stages = FakeStages()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [fake_stages.stage(name) for name in "abc"]
    )
    return fake_stages


@pytest.fixture
def run(spark, tmp_path):
    spark.sql("select 1L as doc_id, '>' as text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return lambda: [
        row.text
        for row in corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/work"
        ).collect()
    ]


def test_restart_skips_completed_stages(run, stages, tmp_path):
    stages.failing = "b"
    with pytest.raises(Exception, match="stopped"):
        run()
    stage_a_snapshot, stages.failing = snapshot_files(tmp_path / "work/a"), None
    assert run() == run() == [">abc"]
    assert (
        stages.started == ["a", "b", "b", "c"]
        and snapshot_files(tmp_path / "work/a") == stage_a_snapshot
    )


def test_rerunning_a_stage_reruns_downstream_stages(run, stages, tmp_path):
    run()
    next((tmp_path / "work/b").rglob("_SUCCESS")).unlink()
    assert run() == [">abc"] and stages.started == ["a", "b", "c", "b", "c"]


def test_intermediate_tables_are_cleaned_up(spark, run, stages):
    scratch_root = Path(urlparse(get_scratch_root(spark)).path)
    checkpoints_before = set(scratch_root.glob("*/rdd-*"))
    assert run() == [">abc"] and set(scratch_root.glob("*/rdd-*")) <= checkpoints_before
