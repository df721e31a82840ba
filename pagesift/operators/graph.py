"""Root resolution and connected components for match graphs. Both take O(log n) iterations in the chain length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit

from pagesift.kernels.batches import rebatch_by_key
from pagesift.kernels.components import label_components
from pagesift.operators.skew import lookup
from pagesift.storage.scratch import MaterializedFrame, store

_EDGES_PER_CHUNK = 1_000_000


def resolve_roots(pointers: DataFrame, scope_col: str) -> DataFrame:
    """Resolve each pointer (`scope_col`, `node`, `target`) to its root. Return `scope_col`, `node`, `root`, `hops`.

    Each node must have a single pointer, to a lower node. Uses pointer jumping: each iteration replaces a pointer
    with its target's pointer, doubling the distance covered.
    """
    paths = store(
        pointers.select(
            scope_col,
            "node",
            col("target").alias("root"),
            lit(1).cast("long").alias("hops"),
        )
    )
    while True:
        next_paths = paths.select(
            scope_col, root="node", next_root="root", next_hops="hops"
        )
        paths = store(
            lookup(paths.frame, next_paths, [scope_col, "root"], "node", "left").select(
                scope_col,
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
                isnotnull("next_root").alias("moved"),
            )
        )
        if paths.frame.where("moved").isEmpty():
            return paths.frame.drop("moved")


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> MaterializedFrame:
    """Return (`node`, `root`) rows mapping each node to the lowest node in its component. Roots have no row.

    Based on the alternating star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC
    2014). Each task contracts its edges into stars, then every edge is redirected to the lowest neighbour of its
    lower endpoint. Edges are partitioned by their higher endpoint, which has at most one edge from each task's stars.
    """
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        partitioned = (
            edges.where("node != root")
            .distinct()
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars = store(
            partitioned.mapInArrow(_contract_to_stars, "node long, root long")
        )
        min_roots = store(stars.frame.groupBy("node").agg(F.min("root").alias("root")))
        joined = lookup(
            stars.frame,
            min_roots.select(root="node", next_root="root"),
            ["root"],
            "node",
            "left",
        )
        if (
            min_roots.rows == stars.rows
            and joined.where(isnotnull("next_root")).isEmpty()
        ):
            return stars
        edges = joined.select("node", coalesce("next_root", "root").alias("root"))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", _EDGES_PER_CHUNK):
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        roots = nodes[label_components(*endpoints.reshape(2, -1), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )
