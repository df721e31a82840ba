"""Near-duplicate document clustering using MinHash LSH with sequential Bayesian verification.

1. Documents with identical shingle sets are linked by an aggregation, and only the one with the smallest id is searched.
2. Documents whose signatures match in a band share a *bucket*. Buckets with the same smallest document id form a
   *group*, so each shingle set is shuffled to a few groups instead of to dozens of buckets or to every pair.
3. A task compares the signatures of a group's candidate pairs batch by batch, prunes by posterior similarity, and
   verifies the remaining pairs on their full shingle sets. It emits only edges that merge separate components.
4. An oversized group is first split into hash partitions (*strips*). Within a strip, each member is compared only with
   its neighbours and with the group's *hub*, the member with the most bucket collisions. This connects a cluster of
   near-duplicates in linear time.
5. Members still in different components are then compared in pairs of blocks (*tiles*), except where shingle counts
   prove that no edge can exist.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from pagesift.kernels.batches import rebatch_by_key
from pagesift.llm.frames import PassthroughFrame, apply_chunked_udf
from pagesift.llm.kernels.arrays import to_binary_array, to_list_array, to_struct_array
from pagesift.llm.kernels.minhash import (
    BOTH_SIDES,
    BayesLSHFilter,
    compute_band_keys,
    compute_minhashes,
    compute_shingle_sets,
    find_spanning_edges,
)
from pagesift.operators.graph import connected_components
from pagesift.operators.skew import lookup
from pagesift.settings import InvalidSetting
from pagesift.storage.scratch import (
    MaterializedFrame,
    store,
    store_by_column,
    store_and_clean_up,
)

_SKETCH_FIELDS = {"n_shingles": "long", "digest": "binary", "bands": "array<long>"}
_VERIFICATION_FIELDS = {
    "bands": "array<long>",
    "signature": "binary",
    "shingles": "array<long>",
}
_SKETCH_CHUNK_BYTES = 512 << 10
_CHUNK_ROWS = 1024
# When sizing blocks, a document with more shingles than this counts as multiple documents.
_SHINGLES_PER_ASSIGNMENT = 2048
# Neighbour comparisons need no row replication, so strips can be small, which balances the load across tasks.
_STRIPS_PER_BLOCK = 8
_UNLIMITED_REACH = 2**31 - 1
# Bit flags classifying members of an oversized group: in its largest component, and eligible to be an edge's core.
_MAIN, _CORE = 1, 2
_NUM_MEMBER_CLASSES = 4


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    threshold: minimum Jaccard similarity between the sets of `shingle_words`-word shingles.
    bands, band_rows: LSH misses a pair exactly at the threshold with probability
        (1 - threshold ** band_rows) ** bands, which is 2e-6 by default.
    hashes, batch_hashes: signature length, and the number of hashes compared per batch.
    miss_probability: a candidate is pruned once its posterior probability of meeting the threshold falls below this
        value divided by the number of batches.
    block_docs: approximate maximum number of documents per side of a tile. Partitions the work without losing candidates.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    hashes: int = 256
    batch_hashes: int = 32
    miss_probability: float = 1e-5
    block_docs: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise InvalidSetting(
                "threshold and miss_probability must lie between 0 and 1"
            )
        if (
            min(
                self.shingle_words,
                self.bands,
                self.band_rows,
                self.batch_hashes,
                self.block_docs,
            )
            < 1
        ):
            raise InvalidSetting("All sizes must be at least 1")
        if self.hashes < max(self.bands * self.band_rows, self.batch_hashes):
            raise InvalidSetting("hashes must cover all bands and at least one batch")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def group_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `kept` columns.

    `component_id` is the smallest id in the document's connected component, and `kept` is true for rows with that id.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle yields a single
    shingle. A null or blank text has no shingles and matches nothing.

    Returns one row per input row. Ids are integers; rows with the same id are one document, which can match through
    any of its texts. Rows with a null id match nothing and are kept. Other columns pass through, unless an output
    column has the same name.
    """
    passthrough = PassthroughFrame(
        docs, doc_id=col(id_column).cast("long"), text=text_column
    )
    docs_with_id = passthrough.frame.where(isnotnull("doc_id")).select("doc_id", "text")
    components = store_and_clean_up(
        docs.sparkSession, lambda: _find_duplicate_components(docs_with_id, rule).frame
    )

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(compute_shingle_sets(texts, rule.shingle_words)[1]))

    docs_with_counts = passthrough.frame.withColumn(
        "n_shingles", apply_chunked_udf(count_shingles, "long", "text")
    )
    return passthrough.restore(
        _with_component(docs_with_counts, components),
        {
            "n_shingles": "n_shingles",
            "component_id": "component",
            "kept": expr("doc_id <=> component"),
        },
    )


def _find_duplicate_components(
    docs: DataFrame, rule: NearDuplicateConfig
) -> MaterializedFrame:
    sketches = store_by_column(
        _with_sketch_fields(docs, rule, _SKETCH_FIELDS).where("n_shingles > 0")
    ).frame
    duplicate_digests = store(
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("count"))
        .where("count > 1")
    )
    sketches = lookup(
        sketches,
        duplicate_digests.select("digest", "first"),
        ["digest"],
        "doc_id",
        "left",
        duplicate_digests.frame,
    )
    exact_edges = sketches.where("doc_id > first").selectExpr(
        "doc_id as one", "first as other"
    )

    assignments = _seats(sketches.where("first is null or doc_id = first"), rule)
    members = store_by_column(
        _with_sketch_fields(
            docs.join(assignments.for_join(), "doc_id"), rule, _VERIFICATION_FIELDS
        )
    ).frame
    components = connected_components(
        exact_edges.union(_links(_assign_strips(members), rule).frame), "one", "other"
    )

    tiles = _assign_unresolved_tiles(members, components, rule)
    if tiles is None or not (new_edges := _links(tiles, rule)).rows:
        return components
    return connected_components(new_edges.frame.union(components.frame), "one", "other")


def _with_sketch_fields(
    docs: DataFrame, rule: NearDuplicateConfig, fields: dict[str, str]
) -> DataFrame:
    """Replace `text` with the requested fields from `_compute_sketch_fields`."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    sketch = apply_chunked_udf(
        partial(_compute_sketch_fields, rule, list(fields)),
        schema,
        "text",
        chunk_bytes=_SKETCH_CHUNK_BYTES,
    )
    return docs.withColumn("text", sketch).select("*", "text.*").drop("text")


def _compute_sketch_fields(
    rule: NearDuplicateConfig, fields: list[str], texts: pa.Array
) -> pa.Array:
    shingles, bounds = compute_shingle_sets(texts, rule.shingle_words)
    hashes = compute_minhashes(shingles, bounds, rule.hashes)
    row_offsets = np.arange(len(bounds))
    columns = {
        "n_shingles": np.diff(bounds),
        "digest": pa.array(
            [
                blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in np.split(shingles, bounds[1:-1])
            ]
        ),
        "bands": to_list_array(
            compute_band_keys(hashes, rule.bands, rule.band_rows).ravel(),
            row_offsets * rule.bands,
        ),
        "signature": to_binary_array(
            hashes.astype(np.uint8).ravel(), row_offsets * rule.hashes
        ).cast(pa.binary()),
        "shingles": to_list_array(shingles.view(np.int64), bounds),
    }
    return to_struct_array(**{name: columns[name] for name in fields})


def _seats(sketches: DataFrame, rule: NearDuplicateConfig) -> MaterializedFrame:
    """Return the `groups` of each document that shares a bucket, with each group's number of `blocks` and its `hub`."""
    weight = ceil(col("n_shingles") / _SHINGLES_PER_ASSIGNMENT).alias("room")
    doc_buckets = sketches.select("doc_id", weight, explode("bands").alias("bucket"))
    bucket_sizes = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("group"), count("*").alias("count")
    )
    buckets = store(bucket_sizes.where("count > 1"), release_shuffles=True)

    grouped = lookup(
        doc_buckets, buckets, ["bucket"], "doc_id", key_sizes=buckets.frame
    ).groupBy("doc_id", "room")
    doc_groups = grouped.agg(
        collect_set("group").alias("group"), F.sum("count").alias("mates")
    )
    assignments = store(doc_groups, release_shuffles=True).frame.withColumn(
        "group", explode("group")
    )
    groups = store(
        assignments.groupBy("group").agg(
            count("*").alias("count"),
            ceil(F.sum("room") / rule.block_docs).alias("blocks"),
            F.max(struct("mates", "doc_id")).getField("doc_id").alias("hub"),
        )
    )
    joined = lookup(
        assignments,
        groups.select("group", "blocks", "hub"),
        ["group"],
        "doc_id",
        key_sizes=groups.frame,
    )
    return store(
        joined.groupBy("doc_id").agg(
            collect_set(struct("group", "blocks", "hub")).alias("groups")
        )
    )


def _assign_strips(members: DataFrame) -> DataFrame:
    """Assign each small group to one tile, and split oversized groups into strips with the hub replicated to each."""
    is_oversized = col("blocks") > 1
    num_strips = when(is_oversized, col("blocks") * _STRIPS_PER_BLOCK).otherwise(1)
    is_hub = is_oversized & (col("doc_id") == col("hub"))
    assigned_strip = array(pmod(xxhash64("group", "doc_id"), num_strips))
    return (
        members.select("doc_id", *_VERIFICATION_FIELDS, inline("groups"))
        .withColumn(
            "strip",
            explode(
                when(is_hub, sequence(lit(0), num_strips - 1)).otherwise(assigned_strip)
            ),
        )
        .withColumns(
            {
                "tile": xxhash64("group", "strip"),
                "side": lit(BOTH_SIDES),
                "reach": when(is_oversized, 1).otherwise(_UNLIMITED_REACH),
                "is_hub": is_hub,
                "component": col("doc_id"),
            }
        )
    )


def _links(seats: DataFrame, rule: NearDuplicateConfig) -> MaterializedFrame:
    lsh_filter = BayesLSHFilter.plan(
        rule.threshold, rule.miss_probability, rule.hashes, rule.batch_hashes
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _CHUNK_ROWS)
            for batch in batches
            for start in range(0, len(batch), _CHUNK_ROWS)
        )
        for tile_batch in rebatch_by_key(chunks, "tile"):
            edges = np.array(
                list(find_spanning_edges(tile_batch, lsh_filter, rule.exact_threshold)),
                np.int64,
            ).reshape(-1, 2)
            yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    # Salt the sort key with the tile, so members of a cluster get different neighbours in each of their groups.
    tiles = seats.repartition("tile").sortWithinPartitions(
        "tile", xxhash64("tile", "doc_id")
    )
    projected = tiles.select(
        "tile", "side", "reach", "is_hub", "component", *_VERIFICATION_FIELDS
    )
    return store(
        projected.mapInArrow(find_edges, "one long, other long"), release_shuffles=True
    )


def _with_component(rows: DataFrame, components: MaterializedFrame) -> DataFrame:
    joined = rows.join(
        components.select(doc_id="node", component="root").for_join(), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _assign_unresolved_tiles(
    members: DataFrame, components: MaterializedFrame, rule: NearDuplicateConfig
) -> DataFrame | None:
    """Assign tiles covering every pair in an oversized group that could still merge two components.

    Members are classified by the _MAIN and _CORE flags, and each class is split into blocks. Two blocks form a tile
    unless both are in the group's largest component, or neither contains cores. This keeps the work linear for
    near-duplicate clusters and templated sites. Returns None if no oversized group spans multiple components.
    """
    with_oversized_groups = members.withColumn(
        "groups", expr("filter(groups, seat -> seat.blocks > 1).group")
    )
    group_members = _with_component(
        with_oversized_groups.where(size("groups") > 0), components
    )
    component_sizes = (
        group_members.withColumn("group", explode("groups"))
        .groupBy("group", "component")
        .count()
    )
    unresolved_groups = store(
        component_sizes.groupBy("group")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("count"),
        )
        .where("largest.count < count")
        .selectExpr("group", "count", "largest.component as main")
    )
    if not unresolved_groups.rows:
        return None

    candidates = group_members.join(
        _filter_linkable_docs(group_members, rule.exact_threshold).for_join(), "doc_id"
    )
    assignments = candidates.withColumn("group", explode("groups"))
    min_private = store(
        assignments.groupBy("group")
        .agg(F.min("private").alias("least"))
        .join(unresolved_groups.for_join(), "group")
    )
    assignments = lookup(
        assignments,
        min_private.select("group", "main", "least"),
        ["group"],
        "doc_id",
        key_sizes=unresolved_groups.frame,
    )
    is_main = col("component") == col("main")
    is_core = _can_meet_threshold(col("private"), rule.exact_threshold)
    member_class = is_main.cast("int") * _MAIN + is_core.cast("int") * _CORE
    assignments = assignments.where(
        _can_meet_threshold(col("least"), rule.exact_threshold)
    ).withColumn("kind", member_class)

    def count_blocks(class_id: int) -> Column:
        return ceil(
            F.sum(when(col("kind") == class_id, col("room")).otherwise(0))
            / rule.block_docs
        )

    block_counts = store(
        assignments.groupBy("group").agg(
            array(*map(count_blocks, range(_NUM_MEMBER_CLASSES))).alias("blocks")
        )
    )
    assignments = lookup(
        assignments,
        block_counts,
        ["group"],
        "doc_id",
        key_sizes=unresolved_groups.frame,
    )
    block_id = pmod(
        xxhash64("doc_id"), get("blocks", "kind")
    ) * _NUM_MEMBER_CLASSES + col("kind")
    return (
        assignments.select(
            "*",
            block_id.alias("own"),
            posexplode("blocks").alias("other_kind", "other_blocks"),
        )
        .where(
            f"other_blocks > 0 and (kind & other_kind & {_MAIN}) = 0 and ((kind | other_kind) & {_CORE}) > 0"
        )
        .withColumn(
            "other",
            explode(
                expr(
                    f"sequence(other_kind, other_blocks * {_NUM_MEMBER_CLASSES} - 1, {_NUM_MEMBER_CLASSES})"
                )
            ),
        )
        .withColumns(
            {
                "tile": xxhash64(
                    "group", least("own", "other"), greatest("own", "other")
                ),
                "side": signum(col("own") - col("other")).cast("int"),
                "reach": lit(_UNLIMITED_REACH),
                "is_hub": lit(False),
            }
        )
    )


def _filter_linkable_docs(members: DataFrame, threshold: Fraction) -> MaterializedFrame:
    """Return the documents that could match another component, with their `shared` and `private` shingle counts.

    A shingle is private if it appears in no other component.
    """
    members_with_size = members.withColumn("size", size("shingles"))
    shingles = members_with_size.select(
        "doc_id", "component", "size", explode("shingles").alias("key")
    )
    agg_exprs = count("*").alias("count"), (
        F.min("component") < F.max("component")
    ).alias("shared")
    shared_shingles = store(
        shingles.groupBy("key").agg(*agg_exprs).where("shared"), release_shuffles=True
    )
    counts = (
        lookup(
            shingles,
            shared_shingles.select("key"),
            ["key"],
            "doc_id",
            "left_semi",
            shared_shingles.frame,
        )
        .groupBy("doc_id")
        .agg(count("*").alias("shared"), F.min("size").alias("size"))
    )
    derived_columns = {
        "private": col("size") - col("shared"),
        "room": ceil(col("size") / _SHINGLES_PER_ASSIGNMENT),
    }
    return store(
        counts.withColumns(derived_columns).where(
            _can_meet_threshold(lit(0), threshold)
        ),
        release_shuffles=True,
    )


def _can_meet_threshold(other_private_count: Column, threshold: Fraction) -> Column:
    """Check whether a document could match one in another component with `other_private_count` private shingles.

    In a matching pair, the document with fewer private shingles passes this check even with its own count. That
    document is the edge's *core*.
    """
    return (
        col("shared") * threshold.denominator
        >= (col("size") + other_private_count) * threshold.numerator
    )
