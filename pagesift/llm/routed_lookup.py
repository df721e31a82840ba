"""Distributed lookups in hash tables too large to memory-map on one machine, routing each hash to its shard for counts.

Texts are deduplicated and hash-partitioned into chunks. Each chunk requests a hash only once, so duplicate texts and
frequent words do not cause task skew. Requests are sorted by shard, so a task keeps only one shard open at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, pmod, unhex, xxhash64

from pagesift.llm.frames import chunk_slices
from pagesift.llm.kernels.arrays import to_list_array, from_list_array, find_run_starts
from pagesift.llm.kernels.hash_arrays import ShardedHashTable
from pagesift.operators.skew import lookup
from pagesift.storage.scratch import store_by_column, store_and_clean_up

# A shard key (the `place` column) is the table index followed by this many bits for the shard id.
_SHARD_BITS = 40
_HASHES_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class PrefetchedTable:
    """Table proxy that is valid only for the exact hashes that were prefetched. Entry indices are always zero."""

    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(len(hashes), np.int64), self.counts


def with_routed_lookups(
    df: DataFrame,
    salt: Column,
    tables: Sequence[ShardedHashTable],
    get_hashes: Callable[[pa.Array], Sequence[np.ndarray]],
    compute: Callable[[Sequence[PrefetchedTable], pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int,
) -> DataFrame:
    """Add a `found` column by applying `compute` to each chunk of the `text` column and its prefetched counts.

    `get_hashes` returns sorted, distinct hashes for each table. `salt` distributes the rows of heavily duplicated texts.
    """
    df = df.withColumns(
        {"digest": unhex(md5(coalesce("text", lit("")))), "spread": salt}
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks_per_shard = max(
        num_partitions >> max(table.shard_bits for table in tables), 1
    )

    def build_chunk_requests(chunk: pa.Table) -> pa.Table:
        return _build_requests(
            chunk["chunk"][0].as_py(),
            tables,
            get_hashes(chunk["text"].combine_chunks()),
        )

    def compute_chunk_results(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        chunk_results = compute(
            _build_prefetched_tables(tables, responses), chunk["text"].combine_chunks()
        )
        return chunk.select(["digest", "count"]).append_column("found", chunk_results)

    def process_distinct_texts() -> DataFrame:
        texts = store_by_column(
            df.groupBy("digest").agg(
                F.max("text").alias("text"), count("*").alias("count")
            )
        )
        chunk_count = sum(texts.column_bytes.values()) // chunk_bytes + 1
        chunks = texts.frame.withColumn(
            "chunk", pmod(xxhash64("digest"), lit(chunk_count))
        ).groupBy("chunk")
        responses = (
            chunks.applyInArrow(
                build_chunk_requests, "chunk long, place long, hashes array<long>"
            )
            .repartition("place", col("chunk") % tasks_per_shard)
            .sortWithinPartitions("place")
            .mapInArrow(
                partial(_serve_requests, tables),
                "asker long, place long, counts array<long>",
            )
        )
        schema = f"digest binary, count long, found {return_type}"
        return chunks.cogroup(responses.groupBy("asker")).applyInArrow(
            compute_chunk_results, schema
        )

    results = store_and_clean_up(
        df.sparkSession, process_distinct_texts, release_shuffles=True
    )
    return lookup(
        df,
        results.select("digest", "found"),
        ["digest"],
        "spread",
        key_sizes=results.frame,
    )


def _build_requests(
    chunk_id: int,
    tables: Sequence[ShardedHashTable],
    table_hashes: Sequence[np.ndarray],
) -> pa.Table:
    """Build one request row for each shard that the chunk's hashes map to."""
    shards = (table.shards_of(hashes) for table, hashes in zip(tables, table_hashes))
    shard_keys = np.concatenate(
        [
            table_idx << _SHARD_BITS | shard_ids
            for table_idx, shard_ids in enumerate(shards)
        ]
    )
    starts = find_run_starts(shard_keys)
    hashes = to_list_array(
        np.concatenate(table_hashes).view(np.int64), np.append(starts, len(shard_keys))
    )
    return pa.table(
        {
            "chunk": np.full(len(starts), chunk_id),
            "place": shard_keys[starts],
            "hashes": hashes,
        }
    )


def _serve_requests(
    tables: Sequence[ShardedHashTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=1)
    def load_shard(shard_key: int) -> Callable[[np.ndarray], np.ndarray]:
        table_idx, shard_id = divmod(shard_key, 1 << _SHARD_BITS)
        return tables[table_idx].open_shard(shard_id)

    for requests in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["hashes"], _HASHES_PER_CHUNK)
    ):
        shard_keys, (values, offsets) = requests["place"].to_numpy(), from_list_array(
            requests["hashes"]
        )
        hashes = values.to_numpy().view(np.uint64)
        for start, end in pairwise(
            [*find_run_starts(shard_keys).tolist(), len(shard_keys)]
        ):
            counts = load_shard(int(shard_keys[start]))(
                hashes[offsets[start] : offsets[end]]
            )
            count_lists = to_list_array(
                counts.ravel(),
                (offsets[start : end + 1] - offsets[start]) * counts.shape[1],
            )
            shard_batch = requests[start:end]
            yield pa.record_batch(
                {
                    "asker": shard_batch["chunk"],
                    "place": shard_batch["place"],
                    "counts": count_lists,
                }
            )


def _build_prefetched_tables(
    tables: Sequence[ShardedHashTable], responses: pa.Table
) -> list[PrefetchedTable]:
    """Split the response counts by table. Sorting by shard key restores the order of the requested hashes."""
    responses = responses.sort_by("place")
    offsets = np.searchsorted(
        responses["place"].to_numpy(), np.arange(len(tables) + 1) << _SHARD_BITS
    ).tolist()
    counts = (
        pc.list_flatten(responses["counts"][start:end]).to_numpy()
        for start, end in pairwise(offsets)
    )
    return [
        PrefetchedTable(values.reshape(-1, table.width))
        for table, values in zip(tables, counts)
    ]
