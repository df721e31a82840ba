"""Approximate nearest neighbour search using multi-probe cross-polytope LSH with exact reranking.

Each vector is hashed into one bucket per table, and each query probes its most likely buckets. Vectors and queries
are co-partitioned by bucket into bounded tiles and ranked with a matrix product, so candidate pairs are never
materialised as rows. The probe count is calibrated by running a brute-force search for a bounded sample of queries
and choosing the smallest count that reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    sequence,
    xxhash64,
)

from pagesift.kernels.batches import rebatch_by_key
from pagesift.llm.frames import bounded_sample, apply_chunked_udf
from pagesift.llm.kernels.arrays import to_list_array, find_run_starts
from pagesift.llm.kernels.cross_polytope import CrossPolytopeLSH, find_k_nearest
from pagesift.operators.skew import top_n_per_group, lookup
from pagesift.settings import InvalidSetting
from pagesift.storage.scratch import store

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MIN_TILE_ROWS = 128
_PROBE_CHUNK_VALUES = 1 << 14


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for nearest neighbour search.

    neighbours: number of neighbours to return per query.
    tables: number of hash tables. Each adds a copy of the vectors to the shuffle but reduces the probes needed.
    bucket_rows: approximate maximum vectors per bucket. The bucket count scales with the data to maintain this.
    target_recall: fraction of the sampled queries' true neighbours that the probes must find.
    sample_queries, sample_vectors: maximum sample sizes for calibrating probes and estimating the centroid.
    tile_rows: approximate maximum number of vectors, and of queries, from one bucket compared in one task. Reduced
        further if it exceeds the average number of index rows per shuffle partition.
    """

    neighbours: int = 10
    tables: int = 4
    bucket_rows: int = 1024
    target_recall: float = 0.97
    sample_queries: int = 256
    sample_vectors: int = 4096
    tile_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.neighbours,
            self.tables,
            self.bucket_rows,
            self.sample_queries,
            self.sample_vectors,
            self.tile_rows,
        )
        if min(sizes) < 1 or not 0 < self.target_recall <= 1:
            raise InvalidSetting(
                "All sizes must be at least 1, and target_recall must lie between 0 and 1"
            )


@dataclass(frozen=True)
class NeighbourSearchResult:
    """Result `rows` (`query_id`, `rank`, `vec_id`, `score`), `probes` per table, and recall on the query sample."""

    rows: DataFrame
    probes: int
    sample_recall: float


def find_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourSearchResult:
    """Find the approximate nearest `vectors` for each query, excluding those with the query's own integer id.

    `score` is the exact Euclidean distance in double precision, `rank` starts at 1, and ties go to the smaller id.
    Queries with too few candidates fall back to a full scan, so results are only short when the table is too small.

    Rows with a null id are skipped, as are vectors that are null, all zero, not of the most common dimension, or
    contain null or non-finite values. An id with multiple vectors is scored by its nearest one, and duplicate rows
    count once. The result is empty if there are no valid vectors or queries. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    modal_size = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimensions, num_vectors = modal_size or (0, 0)
    vectors, queries = (
        df.where(F.size("vector") == dimensions) for df in (vectors, queries)
    )
    query_sample = _sample(queries, config.sample_queries)
    if not len(query_sample):
        return NeighbourSearchResult(
            spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score double"
            ),
            0,
            1.0,
        )

    centroid = _to_matrix(_sample(vectors, config.sample_vectors)["vector"]).mean(
        axis=0
    )
    lsh = CrossPolytopeLSH.draw(
        centroid,
        config.tables,
        math.ceil(num_vectors / config.bucket_rows),
        config.seed,
    )
    candidates = _limit_duplicate_vectors(vectors, config.neighbours + 1)
    index = store(candidates.withColumn("buckets", _buckets(lsh, 1))).frame
    rows_per_partition = (
        num_vectors
        * config.tables
        // int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    config = replace(
        config, tile_rows=min(config.tile_rows, max(rows_per_partition, _MIN_TILE_ROWS))
    )
    num_probes, recall = _calibrate_probes(index, query_sample, lsh, config)

    hashed_queries = store(
        queries.withColumn("buckets", _buckets(lsh, num_probes))
    ).frame
    results = store(_search(index, hashed_queries, config), release_shuffles=True).frame
    complete_ids = results.where(col("rank") == config.neighbours).select(
        col("query_id").alias("id")
    )
    incomplete = store(
        hashed_queries.join(complete_ids, "id", "left_anti").drop("buckets")
    )
    if incomplete.rows:
        all_buckets = sequence(lit(0).cast("long"), lit(lsh.buckets_per_table - 1))
        fallback = _search(
            index, incomplete.frame.withColumn("buckets", all_buckets), config
        )
        results = results.join(
            incomplete.select(query_id="id").for_join(), "query_id", "left_anti"
        ).union(fallback)
    return NeighbourSearchResult(results, num_probes, recall)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    vectors = df.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    return vectors.where(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _sample(df: DataFrame, size: int) -> pa.Table:
    return bounded_sample(df, size, "id").frame.toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _buckets(lsh: CrossPolytopeLSH, num_probes: int) -> Column:
    def compute_bucket_keys(vectors: pa.Array) -> pa.Array:
        keys = lsh.probes(_to_matrix(vectors), num_probes)
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys[0].size)

    return apply_chunked_udf(
        compute_bucket_keys, "array<long>", "vector", chunk_bytes=_PROBE_CHUNK_VALUES
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Keep the `max_ids` smallest ids in each group of identical vectors, since the rest can never be returned."""
    digest = {"high": xxhash64("vector"), "low": xxhash64(lit(1), "vector")}
    hashed = vectors.withColumns(digest)
    counts = store(hashed.groupBy(*digest).count().where(col("count") > max_ids))
    if not counts.rows:
        return vectors
    duplicates = lookup(
        hashed.select(*digest, "id"),
        counts.select(*digest),
        [*digest],
        "id",
        "left_semi",
        counts.frame,
    )
    ranked = top_n_per_group(duplicates.distinct(), [*digest], ["id"], max_ids)
    cutoffs = store(
        ranked.where(col("rank") == max_ids).select(*digest, col("id").alias("last_id"))
    )
    with_cutoffs = lookup(hashed, cutoffs, [*digest], "id", "left", counts.frame)
    return with_cutoffs.where("last_id is null or id <= last_id").select("id", "vector")


def _calibrate_probes(
    index: DataFrame, sample: pa.Table, lsh: CrossPolytopeLSH, config: SearchConfig
) -> tuple[int, float]:
    """Return the minimum probes per table that reach the target recall on the query sample, and the actual recall."""
    query_ids = sample["id"].to_numpy()
    queries = _to_matrix(sample["vector"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = batch["id"].to_numpy(), _to_matrix(batch["vector"])
            query_idx, vector_idx, scores = find_k_nearest(
                query_ids, queries, *block, config.neighbours
            )
            neighbour_columns = {
                name: batch[name].take(vector_idx) for name in ("id", "buckets")
            }
            yield pa.record_batch(
                {"query": query_idx, "score": scores, **neighbour_columns}
            )

    candidates = index.mapInArrow(
        brute_force_search, "query long, score double, id long, buckets array<long>"
    )
    ground_truth = (
        top_n_per_group(candidates, ["query"], ["score", "id"], config.neighbours)
        .toArrow()
        .sort_by("query")
    )
    if not len(ground_truth):
        return 1, 1.0
    query_indices = ground_truth["query"].to_numpy()
    true_buckets = (
        pc.list_flatten(ground_truth["buckets"])
        .to_numpy()
        .reshape(len(ground_truth), config.tables, 1)
    )

    max_probes = 16
    probe_depths = np.full(len(ground_truth), np.inf)
    while np.isfinite(probe_depths).mean() < config.target_recall:
        for rows in np.split(
            np.arange(len(ground_truth)), find_run_starts(query_indices)[1:]
        ):
            hits = (
                lsh.probes(queries[query_indices[rows[:1]]], max_probes)
                == true_buckets[rows]
            ).any(axis=1)
            probe_depths[rows] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
        max_probes *= 4
    num_probes = int(
        np.sort(probe_depths)[
            math.ceil(config.target_recall * len(probe_depths) - 1e-9) - 1
        ]
    )
    return num_probes, float((probe_depths <= num_probes).mean())


def _search(index: DataFrame, queries: DataFrame, config: SearchConfig) -> DataFrame:
    """Rank the vectors in each query's `buckets`, tiling large buckets into vector blocks by query blocks."""
    combined = index.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    entries = combined.select(
        "id", "vector", "is_query", explode("buckets").alias("bucket")
    )
    grids = store(
        entries.groupBy("bucket")
        .agg(
            count("*").alias("count"),
            ceil(count_if(~col("is_query")) / config.tile_rows).alias("height"),
            ceil(count_if("is_query") / config.tile_rows).alias("width"),
        )
        .where("height > 0 and width > 0")
    )
    tile_assignments = (
        lookup(
            entries,
            grids.select("bucket", "height", "width"),
            ["bucket"],
            "id",
            key_sizes=grids.frame,
        )
        .withColumn("own", expr("pmod(xxhash64(id), if(is_query, width, height))"))
        .withColumn(
            "other", expr("explode(sequence(0, if(is_query, height, width) - 1))")
        )
        .withColumn(
            "tile",
            expr(
                "if(is_query, xxhash64(bucket, other, own), xxhash64(bucket, own, other))"
            ),
        )
        .select("tile", "is_query", "id", "vector")
    )
    tiles = tile_assignments.repartition("tile").sortWithinPartitions(
        "tile", "is_query", "id"
    )
    candidates = tiles.mapInArrow(
        partial(_rank_tiles, config.neighbours), _RESULT_SCHEMA
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, ["query_id"], ["score", "vec_id"], config.neighbours
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _rank_tiles(
    neighbours: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        ids = tiles["id"].to_numpy()
        is_query = tiles["is_query"].to_numpy()
        vectors = _to_matrix(tiles["vector"])
        for rows in np.split(
            np.arange(len(ids)), find_run_starts(tiles["tile"].to_numpy())[1:]
        ):
            query_rows = rows[is_query[rows]]
            vec_rows = rows[~is_query[rows]]
            num_duplicates = len(vec_rows) - len(find_run_starts(ids[vec_rows]))
            block = ids[vec_rows], vectors[vec_rows]
            query_idx, vec_idx, scores = find_k_nearest(
                ids[query_rows],
                vectors[query_rows],
                *block,
                neighbours + num_duplicates,
            )
            yield pa.record_batch(
                {
                    "query_id": ids[query_rows[query_idx]],
                    "vec_id": ids[vec_rows[vec_idx]],
                    "score": scores,
                }
            )
