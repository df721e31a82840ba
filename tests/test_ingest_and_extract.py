"""Tests for the on-disk output of the ingest and extraction jobs. All archives, valid or corrupt, are synthetic."""

import gzip
import json
import shutil
from pathlib import Path

import pytest
from pagesift.operators.sampling import sample_crawl_files, generate_seed
from pagesift.sources.json_lines import read_json_lines
from pagesift.storage.folders import escape_name, unescape_name
from tests import made_up
from tests.support import snapshot_files, make_df, session_settings

FILES = [
    made_up.make_archive(name, made_up.make_wet_record(made_up.words(name)))
    for name in ("one", "two", "three")
]
FILE_NAMES = [file["source_file"] for file in FILES]


def make_ingest_inputs(spark, manifest_files=FILES, available_files=FILES):
    return make_df(
        spark, "wet_manifest", made_up.make_manifest(manifest_files)
    ), make_df(spark, "wet_files", available_files)


def names(df):
    return {row.source_file for row in df.collect()}


def read_file_contents(directory):
    return {name: content for name, (content, _) in snapshot_files(directory).items()}


def test_random_sample_is_reproducible_from_reported_seed(spark):
    files_df = spark.range(200).selectExpr(
        "'spring' as crawl_id", "string(id) as source_file"
    )
    sample_a, sample_b = (
        sample_crawl_files(files_df, 10, generate_seed()) for _ in range(2)
    )
    assert (
        names(sample_b)
        != names(sample_a)
        == names(sample_crawl_files(files_df, 10, sample_a.first().seed))
    )


def test_line_ids_follow_file_order(spark, tmp_path):
    lines = [f"line {i:04}" for i in range(900)]
    (tmp_path / "b").mkdir()
    for name, file_lines in {
        "a.jsonl": lines[:5],
        "b/inner.jsonl": lines[5:800],
        "c.jsonl": lines[800:],
    }.items():
        (tmp_path / name).write_text("\n".join(file_lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert [
            row.json_line
            for row in read_json_lines(spark, tmp_path).orderBy("line_id").collect()
        ] == lines


@pytest.mark.parametrize(
    "name", ["", ".", "..", "../up", "a/b", "_x", "%", "%2E", "a:b*", "é +"]
)
def test_escaped_name_is_single_non_hidden_path_segment(name):
    segment = escape_name(name)
    assert unescape_name(segment) == name
    assert (
        Path(segment).name == segment
        and segment[0] not in "._"
        and not set(segment) & set(":*")
    )
