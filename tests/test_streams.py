"""Check that streaming results match batch results regardless of batching, arrival order or restarts."""

import os
import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagesift import Similarity, schemas
from pagesift.operators.cleaning import clean_docs
from pagesift.operators.exact_copies import with_digest
from pagesift.plans import incremental
from pagesift.plans.incremental import IncrementalDedupTable
from pagesift.settings import MINHASH_SIMILARITY
from pagesift.sinks.key_index import KeyIndex
from pagesift.sources.tables import stream_parquet
from pagesift.storage.scratch import get_scratch_root, store
from pagesift.streaming.dashboard import DashboardCountsTable
from pagesift.streaming.deduplicate import ExactDedupTable, start_near_dedup_stream
from tests import brute_force, made_up
from tests.support import (
    assert_rows_equal,
    make_df,
    get_executed_plan,
    plans_of_stored,
    session_settings,
)

parametrize_search_methods = pytest.mark.parametrize(
    "similarity", [Similarity(), MINHASH_SIMILARITY], ids=["rare pairs", "minhash"]
)


def simulate_file_arrivals(input_dir, table_name, rows, files):
    """Shuffle the rows and write them to `input_dir` one file at a time.

    After each file, yield its index and all rows written so far.
    """
    input_dir.mkdir()
    rows = random.Random(1).sample(rows, len(rows))
    written_rows = []
    for file_idx in range(files):
        pq.write_table(
            pa.Table.from_pylist(rows[file_idx::files], made_up.SCHEMAS[table_name]),
            input_dir / f"{file_idx}.parquet",
        )
        written_rows += rows[file_idx::files]
        yield file_idx, written_rows


def crash_before_checkpoint_commit(table, start_stream):
    """Fail the stream between the table write and the checkpoint commit, so a restart replays the batch."""
    original_load = table.load

    def load_and_crash(*args, **kwargs):
        original_load(*args, **kwargs)
        raise ConnectionError("the application is lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="application is lost"
    ):
        patch.setattr(table, "load", load_and_crash)
        start_stream().awaitTermination()


@parametrize_search_methods
def test_near_dedup_matches_brute_force_after_each_batch(spark, tmp_path, similarity):
    dedup_table = IncrementalDedupTable(spark, tmp_path / "kept", similarity=similarity)

    def start_stream():
        return start_near_dedup_stream(
            stream_parquet(spark, tmp_path / "inbox", schemas.PARSED_DOCS), dedup_table
        )

    for file_idx, input_rows in simulate_file_arrivals(
        tmp_path / "inbox", "crawl_docs", made_up.make_edge_case_pages(), files=3
    ):
        if file_idx == 1:
            crash_before_checkpoint_commit(dedup_table.table, start_stream)
        start_stream().awaitTermination()
        assert_rows_equal(dedup_table.read(), brute_force.final_docs(input_rows))

    row_count_before = dedup_table.table.row_count()
    dedup_table.add(make_df(spark, "crawl_docs", input_rows))
    assert_rows_equal(dedup_table.read(), brute_force.final_docs(input_rows))
    assert dedup_table.table.row_count() == row_count_before


def make_pages_with_leading_near_dup(count):
    """Return `count` unrelated pages, preceded by a near-duplicate of the first that sorts before all of them."""
    texts = [made_up.words(f"page{i}x") for i in range(count)]
    indexed_texts = enumerate([f"{texts[0]} changed", *texts])
    return [
        made_up.page(text, line_id=i, url=f"https://site.example/{i:04}")
        for i, text in indexed_texts
    ]


@parametrize_search_methods
def test_incremental_dedup_compares_only_rows_sharing_a_bucket(
    spark, tmp_path, similarity, monkeypatch
):
    near_dup, *pages = make_pages_with_leading_near_dup(200)
    IncrementalDedupTable(spark, tmp_path, similarity=similarity).add(
        make_df(spark, "crawl_docs", pages)
    )

    search_spy = Mock(wraps=incremental.NearCopySearch)
    monkeypatch.setattr(incremental, "NearCopySearch", search_spy)
    dedup_table = IncrementalDedupTable(spark, tmp_path, similarity=similarity)
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    ), plans_of_stored() as plans:
        changes_df = dedup_table.add(
            make_df(spark, "crawl_docs", [near_dup]), token="late"
        )

    assert dict(changes_df.select("url", "change_kind").collect()) == {
        near_dup["url"]: "added",
        pages[0]["url"]: "withdrawn",
    }
    assert search_spy.call_args.args[0].rows == 2
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert all("EqualTo(crawl_id,spring)" in scan for scan in scans)
    assert ["EqualTo(bucket," in scan for scan in scans if "bucket:bigint" in scan] == [
        True
    ]
    assert [
        "EqualTo(line_id," in scan for scan in scans if "text_norm:string" in scan
    ] == [True]
    assert (
        dedup_table.add(
            make_df(spark, "crawl_docs", [near_dup]), token="late"
        ).collect()
        == []
    )


def test_recovers_from_missing_index_and_crash_after_index_write(
    spark, tmp_path, as_if_large
):
    near_dup, *pages = make_pages_with_leading_near_dup(5)
    IncrementalDedupTable(spark, tmp_path).add(make_df(spark, "crawl_docs", pages))
    (tmp_path / "index").rename(tmp_path / "mislaid")

    dedup_table = IncrementalDedupTable(spark, tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(dedup_table.table, "load", Mock(side_effect=ConnectionError))
        dedup_table.add(make_df(spark, "crawl_docs", [near_dup]))
    assert_rows_equal(dedup_table.read(), brute_force.final_docs(pages))
    dedup_table.add(make_df(spark, "crawl_docs", [near_dup]))
    assert_rows_equal(dedup_table.read(), brute_force.final_docs([near_dup, *pages]))


def test_key_index_compacts_batches_into_sorted_files(spark, tmp_path):
    index = KeyIndex(spark, tmp_path, MINHASH_SIMILARITY)

    def make_keys(start, end):
        columns = (
            "if(id % 2 = 0, 'spring', 'autumn') as crawl_id",
            "id as line_id",
            "array(id % 5, -id - 1) as buckets",
        )
        return index.keys_of(
            store(spark.range(start, end, numPartitions=1).selectExpr(*columns))
        )

    for batch_idx in range(17):
        index.add(make_keys(10 * batch_idx, 10 * batch_idx + 10))
    file_tables = [
        pq.ParquetFile(urlparse(uri).path).read()
        for uri in index.table.read().inputFiles()
    ]
    assert len(file_tables) == 2
    assert all(
        table.equals(
            table.sort_by([("crawl_id", "ascending"), ("bucket", "ascending")])
        )
        for table in file_tables
    )
    assert_rows_equal(
        index.lines_sharing(make_keys(200, 201), ["spring"]).frame,
        [{"line_id": i} for i in range(0, 170, 10)],
    )
    assert index.lines_sharing(make_keys(0, 0), []).rows == 0


def test_incremental_dedup_rejects_mismatched_settings(spark, tmp_path):
    pages_df = make_df(
        spark,
        "crawl_docs",
        made_up.shuffle_and_assign_ids([made_up.page(made_up.words("one"))]),
    )
    IncrementalDedupTable(spark, tmp_path).add(pages_df)
    with pytest.raises(ValueError, match="other settings"):
        IncrementalDedupTable(spark, tmp_path, similarity=MINHASH_SIMILARITY).add(
            pages_df
        )


def test_exact_dedup_emits_each_text_once(spark, tmp_path):
    dedup_table = ExactDedupTable(spark, tmp_path / "firsts")

    def start_stream():
        return dedup_table.follow(
            stream_parquet(
                spark, tmp_path / "inbox", schemas.PARSED_DOCS, batch_bytes=1
            )
        )

    for file_idx, input_rows in simulate_file_arrivals(
        tmp_path / "inbox", "crawl_docs", made_up.make_edge_case_pages(), files=4
    ):
        if file_idx == 1:
            crash_before_checkpoint_commit(dedup_table.table, start_stream)
    start_stream().awaitTermination()
    assert_rows_equal(
        dedup_table.read().select("crawl_id", "text_norm"),
        brute_force.survivors(input_rows),
    )
    clean_pages_by_id = {
        page["line_id"]: page for page in brute_force.clean(input_rows)
    }
    assert all(
        row.asDict().items() <= clean_pages_by_id[row.line_id].items()
        for row in dedup_table.read().collect()
    )


def test_exact_dedup_compacts_files_and_scans_only_matching_keys(spark, tmp_path):
    dedup_table = ExactDedupTable(spark, tmp_path / "firsts")
    pages = made_up.shuffle_and_assign_ids(
        [made_up.page(made_up.words(f"page{i % 150}")) for i in range(170)]
    )
    *_, (_, input_rows) = simulate_file_arrivals(
        tmp_path / "inbox", "crawl_docs", pages, files=17
    )
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    checkpoints_before = set(scratch_dir.rglob("rdd-*"))

    dedup_table.follow(
        stream_parquet(spark, tmp_path / "inbox", schemas.PARSED_DOCS, batch_bytes=1)
    ).awaitTermination()
    assert_rows_equal(
        dedup_table.read().select("crawl_id", "text_norm"),
        brute_force.survivors(input_rows),
    )
    assert len(dedup_table.table.read().inputFiles()) <= 7
    assert set(scratch_dir.rglob("rdd-*")) <= checkpoints_before

    batch_df = with_digest(clean_docs(make_df(spark, "crawl_docs", pages[:1])))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(dedup_table._new_among(batch_df))
    assert "EqualTo(crawl_id,spring)" in plan and "EqualTo(digest," in plan
    assert "ReadSchema: struct<crawl_id:string,digest:binary>" in plan


def test_dashboard_does_not_double_count_replayed_batches(spark, tmp_path):
    counts_table = DashboardCountsTable(spark, tmp_path / "counts", compact_after=2)

    def start_stream():
        return counts_table.follow(
            stream_parquet(spark, tmp_path / "inbox", schemas.FINAL_DOCS)
        )

    docs = made_up.make_edge_case_tables()["published_docs"]
    for file_idx, input_rows in simulate_file_arrivals(
        tmp_path / "inbox", "published_docs", docs, files=3
    ):
        if file_idx == 1:
            crash_before_checkpoint_commit(counts_table.table, start_stream)
        start_stream().awaitTermination()
        rows = counts_table.read().collect()
        expected = Counter((doc["crawl_date"], doc["domain"]) for doc in input_rows)
        assert {row[:2]: row.doc_count for row in rows} == expected
        assert sum(row.total_text_len or 0 for row in rows) == sum(
            doc["text_len"] or 0 for doc in input_rows
        )
    assert counts_table.table.load_count() <= 2
