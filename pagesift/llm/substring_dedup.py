"""Substring deduplication: remove long passages seen in earlier documents, using prefix-partitioned suffix trees.

The corpus suffix tree is sparse, with one suffix per *anchor* (roughly every twentieth word). Anchors are
content-defined, so every occurrence of a repeated window has an anchor at the same relative position.

1. Group suffixes by their leading words. This shuffles only hashes and positions, and filters out the many prefixes
   that occur in a single document.
2. Collapse identical suffixes into one leaf. An aggregation finds the leaf's first document, so even a passage that
   appears in a third of the corpus is never collected in a single task.
3. For each prefix within the leaf limit, fetch the text of its leaves. One task builds the subtree and extracts the
   maximal repeats from its deep internal nodes.
4. For each prefix over the limit, reprocess its windows with double the prefix length. A full-window prefix has only
   one leaf, so every group eventually fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from pagesift.kernels.batches import rebatch_by_key
from pagesift.llm.frames import PassthroughFrame, apply_chunked_udf
from pagesift.llm.kernels.arrays import to_list_array, to_struct_array, from_list_array
from pagesift.llm.kernels.suffix_trees import (
    find_anchored_suffixes,
    find_repeated_spans,
)
from pagesift.llm.kernels.words import VERBATIM, split_words
from pagesift.operators.skew import lookup
from pagesift.operators.totals import union_by_name
from pagesift.settings import InvalidSetting
from pagesift.storage.scratch import (
    disable_broadcast,
    store,
    store_by_column,
    store_and_clean_up,
)

_ROW_KEY = ["doc_id", "text_hash"]
_SEGMENT_KEY = [*_ROW_KEY, "offset"]
_LEAF_KEY = ["prefix", "content"]
_SUFFIXES_TYPE = (
    "array<struct<prefix long, content long, first int, anchor int, end int>>"
)
_SPANS_SCHEMA = "doc_id long, text_hash long, first long, end long"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    prefix_words: int = 8,
    group_leaves: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of `window` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the original input, and
    the remaining text keeps its spacing. Adds `n_words`, `n_removed` and `removed_spans` (ranges of word positions).
    `prefix_words` (the initial prefix length) and `group_leaves` (the maximum leaves per subtree) only control
    partitioning and never affect the result.

    Returns one row per input row. Null text has no words and stays null. Ids are integers; rows with the same id
    count as one document, but each is rewritten from its own text. Rows with a null id are neither compared nor
    modified. Other columns pass through unless an output column has the same name.
    """
    if min(window, prefix_words, group_leaves) < 1:
        raise InvalidSetting("window, prefix_words and group_leaves must be at least 1")
    passthrough = PassthroughFrame(
        docs, doc_id=col(id_column).cast("long"), text=text_column
    )
    df = passthrough.frame.withColumn("text_hash", xxhash64("text"))

    stretches = df.where(isnotnull("doc_id")).select(
        *_ROW_KEY, lit(0).cast("long").alias("offset"), "text"
    )
    find_spans = partial(
        _find_spans_to_remove,
        stretches,
        window,
        min(prefix_words, window),
        group_leaves,
    )
    spans_to_remove = store_and_clean_up(
        docs.sparkSession, find_spans, release_shuffles=True
    )

    joined = df.join(spans_to_remove.for_join(), _ROW_KEY, "left")
    dedup_result = apply_chunked_udf(
        _remove_spans, "text string, n_words long, n_removed long", "text", "spans"
    )
    return passthrough.restore(
        joined.withColumn("cut", dedup_result),
        {
            text_column: coalesce("cut.text", "text"),
            "n_words": "cut.n_words",
            "n_removed": "cut.n_removed",
            "removed_spans": coalesce("spans", array()),
        },
    )


def _find_spans_to_remove(
    stretches: DataFrame, window: int, prefix_words: int, group_leaves: int
) -> DataFrame:
    """Search the text segments in `stretches` and return the `spans` to remove from each affected row."""
    span_dfs = []
    while True:
        suffixes = _shared_suffixes(stretches, prefix_words, window)
        span_dfs.append(
            suffixes.where("repeated").selectExpr(
                *_ROW_KEY, "offset + first as first", "offset + end as end"
            )
        )
        leaves, has_oversized_groups = _find_candidate_leaves(
            suffixes.where("not repeated"), stretches, group_leaves
        )
        groups = (
            leaves.where("not crowded")
            .repartition("prefix")
            .sortWithinPartitions("prefix")
        )
        span_dfs.append(
            groups.mapInArrow(partial(_search_subtrees, window), _SPANS_SCHEMA)
        )
        if not has_oversized_groups:
            return _merge_spans_per_row(union_by_name(span_dfs))
        stretches = leaves.where("crowded").select(*_SEGMENT_KEY, "text")
        prefix_words = min(2 * prefix_words, window)


def _shared_suffixes(stretches: DataFrame, prefix_words: int, window: int) -> DataFrame:
    """Return suffixes whose prefix is in multiple documents, flagged `repeated` if a smaller id has the same leaf."""

    def extract_suffixes(texts: pa.Array) -> pa.Array:
        columns, offsets = find_anchored_suffixes(
            split_words(texts, VERBATIM), prefix_words, window
        )
        return to_list_array(to_struct_array(**columns), offsets)

    extracted = stretches.select(
        *_SEGMENT_KEY,
        apply_chunked_udf(extract_suffixes, _SUFFIXES_TYPE, "text").alias("suffixes"),
    )
    suffixes = store_by_column(
        extracted.select(*_SEGMENT_KEY, inline("suffixes"))
    ).frame

    aggs = (
        count("*").alias("count"),
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    )
    prefixes = store(
        suffixes.groupBy("prefix").agg(*aggs).where("first_doc < last_doc"),
        release_shuffles=True,
    )
    shared = lookup(
        suffixes,
        prefixes.select("prefix"),
        ["prefix"],
        "doc_id",
        "left_semi",
        prefixes.frame,
    )
    shared = store(shared, release_shuffles=True).frame

    leaves = store(
        shared.groupBy(*_LEAF_KEY).agg(*aggs).where("first_doc < last_doc"),
        release_shuffles=True,
    )
    joined = lookup(
        shared,
        leaves.select(*_LEAF_KEY, "first_doc"),
        _LEAF_KEY,
        "doc_id",
        "left",
        leaves.frame,
    )
    is_repeated = coalesce(col("doc_id") > col("first_doc"), lit(False))
    return store(
        joined.withColumn("repeated", is_repeated).drop("first_doc", "content"),
        release_shuffles=True,
    ).frame


def _find_candidate_leaves(
    suffixes: DataFrame, stretches: DataFrame, group_leaves: int
) -> tuple[DataFrame, bool]:
    """Return the text of leaves that may share a window with another document, and whether any group is oversized."""
    groups = store(
        suffixes.groupBy("prefix")
        .agg(
            count("*").alias("count"), (F.min("doc_id") < F.max("doc_id")).alias("open")
        )
        .where("open")
        .withColumn("crowded", col("count") > group_leaves)
    )
    candidates = (
        lookup(
            suffixes,
            groups.select("prefix", "crowded"),
            ["prefix"],
            "doc_id",
            key_sizes=groups.frame,
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(
            collect_set(struct("prefix", "crowded", "first", "anchor", "end")).alias(
                "leaf"
            )
        )
    )
    leaves = (
        stretches.join(disable_broadcast(candidates), _SEGMENT_KEY)
        .select(
            *_SEGMENT_KEY,
            "leaf",
            apply_chunked_udf(_extract_excerpts, "array<binary>", "text", "leaf").alias(
                "text"
            ),
        )
        .select(*_SEGMENT_KEY, inline(arrays_zip("leaf", "text")))
        .select(*_SEGMENT_KEY, "leaf.*", "text")
        .selectExpr(
            *_ROW_KEY,
            "offset + first as offset",
            "anchor - first as anchor",
            "prefix",
            "crowded",
            "text",
        )
    )
    return (
        store(leaves, release_shuffles=True).frame,
        not groups.frame.where("crowded").isEmpty(),
    )


def _extract_excerpts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts, VERBATIM)
    flat_spans, offsets = from_list_array(spans)
    word_offsets = np.repeat(words.bounds[:-1], np.diff(offsets))
    starts = words.starts[word_offsets + flat_spans.field("first").to_numpy()].tolist()
    ends = words.ends[word_offsets + flat_spans.field("end").to_numpy() - 1].tolist()
    return to_list_array(
        pa.array(
            [words.data[start:end] for start, end in zip(starts, ends)], pa.binary()
        ),
        offsets,
    )


def _search_subtrees(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for leaves in rebatch_by_key(batches, "prefix"):
        doc_ids, hashes, offsets, anchors = (
            leaves[name].to_numpy() for name in (*_SEGMENT_KEY, "anchor")
        )
        leaf_idx, starts, ends = find_repeated_spans(
            split_words(leaves["text"].chunk(0), VERBATIM), anchors, doc_ids, window
        )
        columns = [
            doc_ids[leaf_idx],
            hashes[leaf_idx],
            offsets[leaf_idx] + starts,
            offsets[leaf_idx] + ends,
        ]
        yield pa.record_batch(columns, names=[*_ROW_KEY, "first", "end"])


def _merge_spans_per_row(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans. Each window partition is bounded by the length of one text."""
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("first", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("first") > prev_max_end)
        .withColumn("passage", count_if("opens").over(window_spec))
        .groupBy(*_ROW_KEY, "passage")
        .agg(
            struct(F.min("first").alias("first"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_ROW_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace. The returned `text` is null for rows with no spans."""
    words = split_words(texts, VERBATIM)
    cleaned = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for row, (text, row_spans) in enumerate(
        zip(texts.cast(pa.binary()), spans.to_pylist())
    ):
        if row_spans:
            data = text.as_py()
            starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
            byte_offsets = np.append(
                starts - starts[0] + len(data) - len(data.lstrip()), len(data)
            )
            bounds = [
                0,
                *(
                    byte_offsets[span[field]]
                    for span in row_spans
                    for field in ("first", "end")
                ),
                len(data),
            ]
            cleaned[row] = b"".join(
                data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            n_removed[row] = sum(span["end"] - span["first"] for span in row_spans)
    return to_struct_array(
        text=pa.array(cleaned, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=n_removed,
    )
