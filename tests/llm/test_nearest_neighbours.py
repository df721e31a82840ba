"""Test cross-polytope LSH search against brute-force k-nearest neighbours."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pagesift.llm.kernels.cross_polytope import CrossPolytopeLSH, hadamard_transform
from pagesift.llm.nearest_neighbours import SearchConfig, find_neighbours
from tests.support import assert_rows_equal, rows_of


def frame(spark, rows):
    schema = pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float64()),
            "vector": pa.string(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, "clash"))) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def brute_force_knn(rows, queries, k=10):
    ids, vectors = (np.array(column) for column in zip(*rows))
    for query_id, query in queries:
        distances = np.linalg.norm(vectors - query, axis=1)
        neighbours = {}
        for i in np.lexsort([ids, distances])[: 3 * k]:
            if ids[i] != query_id:
                neighbours.setdefault(int(ids[i]), float(distances[i]))
        for rank, (vec_id, score) in enumerate(list(neighbours.items())[:k], 1):
            yield {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}


def assert_search_quality(result_df, rows, queries):
    actual = sorted(rows_of(result_df), key=lambda row: (row["query_id"], row["rank"]))
    vectors = dict(rows)
    assert [row["rank"] for row in actual] == list(range(1, 11)) * len(queries)
    assert actual == sorted(
        actual, key=lambda row: (row["query_id"], row["score"], row["vec_id"])
    )
    exact_distances = [
        math.dist(vectors[row["query_id"]], vectors[row["vec_id"]]) for row in actual
    ]
    assert [row["score"] for row in actual] == pytest.approx(exact_distances, rel=1e-12)
    ground_truth = {
        (row["query_id"], row["vec_id"]) for row in brute_force_knn(rows, queries)
    }
    assert len(
        ground_truth & {(row["query_id"], row["vec_id"]) for row in actual}
    ) >= 0.9 * len(ground_truth)


def test_clusters_far_from_the_origin_need_few_probes(spark):
    rng = np.random.default_rng(0)
    vectors = (
        50
        + np.repeat(rng.normal(size=(200, 24)), 20, axis=0)
        + 0.1 * rng.normal(size=(4000, 24))
    )
    rows = list(enumerate(vectors.tolist()))
    result = find_neighbours(
        frame(spark, rows),
        frame(spark, rows[::9]),
        SearchConfig(bucket_rows=8, sample_queries=64),
    )
    assert_search_quality(result.rows, rows, rows[::9])
    assert result.probes <= 4 and result.sample_recall >= 0.97


def test_handles_varying_norms_and_duplicate_vector_skew(spark, as_if_large):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + 1e-9 * rng.normal(size=(167, 16))
    rows = list(enumerate(vectors.tolist()))
    result = find_neighbours(
        frame(spark, rows),
        frame(spark, rows[::5]),
        SearchConfig(tile_rows=40, sample_queries=100),
    )
    assert_search_quality(result.rows, rows, rows[::5])


def test_small_table_with_edge_cases_returns_all_valid_candidates(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (4, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (3, [0.0, -1.0]),
        (2, [1.0, 0.0]),
        (4, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    invalid_rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    result = find_neighbours(
        frame(spark, valid_rows + invalid_rows),
        frame(spark, valid_rows[:1] * 2 + invalid_rows),
    )
    assert_rows_equal(result.rows, list(brute_force_knn(valid_rows, valid_rows[:1])))


def test_empty_tables(spark):
    single_row_df = frame(spark, [(1, [1.0])])
    empty_df = frame(spark, [])
    for vectors_df, queries_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        result_df = find_neighbours(vectors_df, queries_df).rows
        assert result_df.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
        assert result_df.collect() == []


def test_hadamard_transform_is_orthogonal_and_probes_start_at_primary_bucket():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(
        np.abs(matrix), 1 / 4
    )
    lsh = CrossPolytopeLSH.draw(np.zeros(5), 3, 60, seed=0)
    vectors = np.random.default_rng(2).normal(size=(50, 5))
    all_probes = lsh.probes(vectors, 1000)
    assert (all_probes[:, :, :1] == lsh.probes(vectors, 1)).all()
    assert sorted(all_probes[0].ravel()) == list(range(3 * lsh.buckets_per_table))
