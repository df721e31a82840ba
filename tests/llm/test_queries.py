"""Test the predefined queries and the pipeline on the sample tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from pagesift.llm import queries, queries_sql
from pagesift.sources.tables import read_table
from tests.llm import corpus, test_decontamination, test_line_dedup, test_near_dedup
from tests.llm.test_nearest_neighbours import assert_search_quality
from tests.llm.test_substring_dedup import expected_kept_words
from tests.support import assert_rows_equal, rows_of, read_table_rows


@pytest.fixture(scope="module")
def docs(sample_dir):
    return read_table_rows(sample_dir, "documents")


def run_duckdb_query(sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(sample_dir) / "documents.parquet")
        ).create_view("documents")
        return connection.sql(query).to_arrow_table().to_pylist()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def find_contaminated_doc_ids(docs, sample_dir):
    items = [
        " ".join(test_decontamination.tokens(item["text"]))
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: " ".join(test_decontamination.tokens(doc["text"]))
        for doc in docs
    }
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


def test_language_model_scores(spark, sample_dir):
    actual = {
        row["doc_id"]: row
        for row in rows_of(queries.language_model_scores(spark, sample_dir))
    }
    expected = run_duckdb_query(sample_dir, queries_sql.UNIGRAM_SCORES)
    assert len(actual) == len(expected)
    for row in expected:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0)
        assert {name: actual[row["doc_id"]][name] for name in row} == pytest.approx(row)
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in actual.values()
            if row["held_out"]
        )
        > 0
    )


def test_line_dedup(spark, sample_dir):
    assert_rows_equal(
        queries.line_dedup(spark, sample_dir),
        run_duckdb_query(sample_dir, queries_sql.LINE_DEDUP),
    )


def test_near_duplicate_groups(spark, sample_dir, docs):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        list(test_near_dedup.model(docs)),
    )


def test_substring_dedup(spark, sample_dir, docs):
    expected = [
        {
            "doc_id": doc_id,
            "n_words": len(kept_words) + len(removed_indices),
            "n_removed": len(removed_indices),
            "kept_sha256": sha256(" ".join(kept_words)),
        }
        for doc_id, kept_words, removed_indices in expected_kept_words(docs)
    ]
    assert_rows_equal(queries.substring_dedup(spark, sample_dir), expected)


def test_quality_scores(spark, sample_dir, docs):
    predictions = {
        row["doc_id"]: row["kept"]
        for row in rows_of(queries.quality_scores(spark, sample_dir))
    }
    labels = read_table_rows(sample_dir, "labels")
    assert len(predictions) == len(docs)
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == (row["quality"] > row["toxic"])
                for row in labels
            ]
        )
        > 0.95
    )


def test_bpe_round_trip_and_token_counts(spark, sample_dir, docs, library):
    encodings = library.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(encoding.ids),
            "ids_sha256": sha256(np.array(encoding.ids, "<u4").tobytes()),
            "decoded_sha256": sha256(
                library.decode(encoding.ids, skip_special_tokens=False)
            ),
        }
        for doc, encoding in zip(docs, encodings)
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)
    totals_df = (
        queries.section_token_counts(spark, sample_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert_rows_equal(totals_df.toDF("doc_id", "n_tokens"), expected)


def test_embedding_neighbours(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    query_rows = [row for row in rows if row[0] % 100 == 0]
    assert_search_quality(
        queries.embedding_neighbours(spark, sample_dir), rows, query_rows
    )


def test_benchmark_contamination(spark, sample_dir, docs):
    flagged_df = queries.benchmark_contamination(spark, sample_dir).where(
        "contaminated"
    )
    assert (
        {row["doc_id"] for row in rows_of(flagged_df)}
        == find_contaminated_doc_ids(docs, sample_dir)
        != set()
    )


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path
):
    stage_dfs = [read_table(spark, sample_dir, "documents", "doc_id")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], sample_dir).write.parquet(f"{tmp_path}/{name}")
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, quality_filtered, line_deduped, near_deduped, decontaminated, tokenized = map(
        rows_of, stage_dfs
    )

    assert 0.7 * len(raw) < len(quality_filtered) < 0.9 * len(raw)
    assert_rows_equal(
        stage_dfs[2],
        [
            row | {"n_chars": len(row["text"])}
            for row in test_line_dedup.model(quality_filtered)
        ],
    )
    assert_rows_equal(
        stage_dfs[3],
        [row for row in test_near_dedup.model(line_deduped) if row["kept"]],
    )
    assert (
        find_contaminated_doc_ids(near_deduped, sample_dir)
        and not find_contaminated_doc_ids(decontaminated, sample_dir)
        and len(decontaminated) > 0.95 * len(near_deduped)
    )
    assert len(tokenized) == len(decontaminated) and all(
        row["decodes_to_text"] for row in tokenized
    )


def test_pipeline_handles_edge_cases(spark, tmp_path):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids(corpus.EDGE_CASE_TEXTS), "stray"
    )
    tables = {
        "documents": corpus.frame(
            spark, rows, lang="string", source="string", n_chars="int64", kept="string"
        ),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = [
        row | {"kept": None} for row in test_near_dedup.model(rows) if row["kept"]
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select(
            "doc_id", "text", "kept", "count"
        ),
        expected,
    )
