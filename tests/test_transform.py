"""Tests for the transform step, the monthly pipeline and the CLI."""

import gzip
import json
import re
from dataclasses import replace

import pytest

from pagesift import cli
from pagesift.plans import audit
from tests import brute_force, made_up

FILES = made_up.make_edge_case_archives()
SPRING_CRAWL_FILES = [file for file in FILES if file["crawl_id"] == "spring"]


def failing(func, num_failures):
    calls = []

    def flaky_wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) <= num_failures:
            raise ConnectionError("storage is away")
        return func(*args, **kwargs)

    return flaky_wrapper


def test_cli_end_to_end_from_mirror_to_dashboard(spark, tmp_path, capsys):
    crawl_dir = tmp_path / "mirror/crawl-data/spring"
    crawl_dir.mkdir(parents=True)
    for file in SPRING_CRAWL_FILES[:2]:
        (crawl_dir / file["source_file"]).write_bytes(file["file_bytes"])
    paths = "\n".join(
        f"crawl-data/spring/{file['source_file']}" for file in SPRING_CRAWL_FILES[:2]
    )
    (crawl_dir / "wet.paths.gz").write_bytes(gzip.compress(paths.encode()))
    crawl_args = ["--root", str(tmp_path), "--crawl", "spring"]
    source_args = ["--source", f"{tmp_path}/mirror"]
    table_args = ["--table", f"{tmp_path}/table"]

    cli.main(["ingest", *crawl_args, *source_args, "--sample-size", "1"])
    cli.main(["resume", *crawl_args, *source_args])
    cli.main(["extract", *crawl_args, "--output", f"{tmp_path}/extracted"])
    cli.main(["transform", *crawl_args, "--miss-no-pair", "--reports"])
    cli.main(["report", *crawl_args])
    cli.main(["validate", *crawl_args])
    cli.main(["load", *crawl_args, *table_args])
    cli.main(["dashboard", *table_args, "--top", "1"])
    stdout = capsys.readouterr().out
    assert (
        f"holds {len(brute_force.final_docs(brute_force.extract_archive_docs(SPRING_CRAWL_FILES[:2])))} rows"
        in stdout
    )
    assert "unique_domains" in stdout and "2025-03-20" in stdout
    assert all(
        name in stdout for name in ("closest_pairs", "kept_docs", "listing_docs")
    )

    with pytest.raises(SystemExit, match="bad_norm_length"):
        cli.main(["validate", *crawl_args, "--min-chars", "3000"])
    with pytest.raises(SystemExit, match="is not empty"):
        cli.main(["load", *crawl_args, *table_args, "--mode", "if-empty"])

    limit_args = ["--max-files", "1", "--max-docs-per-file", "1"]
    cli.main(
        [
            "monthly",
            *crawl_args,
            *source_args,
            *table_args,
            *limit_args,
            "--retry-seconds",
            "0",
        ]
    )
    assert "holds 1 rows" in capsys.readouterr().out
