"""Per-field and per-section token counts, computed by encoding each full document once.

BPE merges cross section boundaries, so encoding sections separately would count tokens that a model never sees.
Instead, each token's character span is joined to the section spans. Both sides of this interval join are in the
same row, so it runs as a merge of sorted arrays within the task and never shuffles tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    posexplode_outer,
    split,
    struct,
    transform,
    when,
)

from pagesift.llm.bpe import ENCODE_CHUNK_BYTES, BytePairCodec
from pagesift.llm.frames import PassthroughFrame, apply_chunked_udf
from pagesift.llm.kernels.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    concat_ranges,
    reduce_rows,
    sizes_to_row_indices,
    find_run_starts,
)
from pagesift.llm.kernels.pieces import is_utf8_start_byte

_COUNTS_SCHEMA = (
    "char_start long, char_end long, n_tokens long, n_crossing long, token_share double"
)
_ATTRIBUTION_SCHEMA = f"doc_tokens long, unattributed_tokens long, sections array<struct<{_COUNTS_SCHEMA}>>"


class BoundaryRule(StrEnum):
    """How to assign a token that overlaps several sections. LARGEST_OVERLAP breaks ties in favour of the first."""

    FIRST = "first"
    LAST = "last"
    LARGEST_OVERLAP = "largest_overlap"


def section(name: Column, length: Column, gap: Column | None = None) -> Column:
    """Build a struct for a section of `length` characters, starting `gap` characters after the previous one ends."""
    gap = lit(0) if gap is None else gap
    return struct(
        name.alias("name"),
        gap.cast("long").alias("gap"),
        length.cast("long").alias("length"),
    )


def line_sections(text: Column | str) -> Column:
    """Return one section per line, including its line feed. The first is named `lead` and the rest `body`."""
    return transform(
        split(coalesce(text, lit("")), "\n"),
        lambda line, index: section(
            when(index == 0, "lead").otherwise("body"), F.length(line) + 1
        ),
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate `fields` and return the text and its sections. Nulls count as empty, and separators as gaps."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections = (
        section(lit(name), F.length(value), lit(len(separator) if position else 0))
        for position, (name, value) in enumerate(zip(fields, values))
    )
    return concat_ws(separator, *values), array(*sections)


def count_section_tokens(
    docs: DataFrame,
    codec: BytePairCodec,
    text: Column | str,
    sections: Column | str,
    rule: BoundaryRule = BoundaryRule.LARGEST_OVERLAP,
) -> DataFrame:
    """Return one row of token counts per element of `sections`, an array of `section` structs.

    section_index, section, char_start, char_end: zero-based index, name and span, clipped to the end of the text.
    n_tokens: tokens fully inside the section, plus the boundary-crossing tokens that `rule` assigns to it.
    n_crossing: tokens that only partially overlap the section.
    token_share: fractional token count, with boundary-crossing tokens prorated by character overlap.
    doc_tokens, unattributed_tokens: total tokens in the text, and tokens that overlap no section.

    For each document, `n_tokens` and `unattributed_tokens` sum to `doc_tokens`. Null text is treated as empty, and a
    null or negative gap or length as 0. A row with no sections yields one row with only document-level counts. Rows
    are counted independently, so duplicates are preserved. Other columns pass through unless an output column has
    the same name.
    """
    rule = BoundaryRule(rule)
    token_lengths = pc.binary_length(codec.token_bytes).to_numpy()

    def attribute_tokens(
        texts: pa.Array, gaps: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        data, byte_offsets = from_binary_array(texts)
        token_ids, doc_token_offsets = codec.encode(data, byte_offsets)
        byte_to_char = sizes_to_offsets(is_utf8_start_byte(data))
        token_byte_offsets = sizes_to_offsets(token_lengths[token_ids])
        token_spans = (
            byte_to_char[token_byte_offsets[:-1] + 1] - 1,
            byte_to_char[token_byte_offsets[1:]],
        )

        char_offsets = byte_to_char[byte_offsets]
        starts, ends, section_offsets = _section_spans(
            gaps, lengths, np.diff(char_offsets)
        )
        doc_starts = np.repeat(char_offsets[:-1], np.diff(section_offsets))
        counts = _join_spans(*token_spans, starts + doc_starts, ends + doc_starts, rule)
        return to_struct_array(
            doc_tokens=np.diff(doc_token_offsets),
            unattributed_tokens=np.diff(doc_token_offsets)
            - reduce_rows(np.add, counts["n_tokens"], section_offsets),
            sections=to_list_array(
                to_struct_array(char_start=starts, char_end=ends, **counts),
                section_offsets,
            ),
        )

    passthrough = PassthroughFrame(docs, text=text, sections=sections)
    inputs = make_valid_utf8("text"), "sections.gap", "sections.length"
    counts_df = passthrough.frame.withColumn(
        "found",
        apply_chunked_udf(
            attribute_tokens,
            _ATTRIBUTION_SCHEMA,
            *inputs,
            chunk_bytes=ENCODE_CHUNK_BYTES,
        ),
    )
    sections_df = counts_df.select(
        "*",
        "found.doc_tokens",
        "found.unattributed_tokens",
        col("sections.name").alias("names"),
    ).select("*", posexplode_outer("found.sections").alias("position", "counts"))
    return passthrough.restore(
        sections_df,
        {
            "section_index": "position",
            "section": get("names", "position"),
            **{
                name: f"counts.{name}"
                for name in sections_df.schema["counts"].dataType.names
            },
            "doc_tokens": "doc_tokens",
            "unattributed_tokens": "unattributed_tokens",
        },
    )


def _section_spans(
    gaps: pa.Array, lengths: pa.Array, text_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each section's start and end within its text, and the list offsets of each text's sections."""
    offsets = from_list_array(lengths)[1]
    limit = np.repeat(text_lengths, np.diff(offsets))
    gap, length = (
        np.clip(lists.flatten().fill_null(0).to_numpy(), 0, limit)
        for lists in (gaps, lengths)
    )
    cumulative_chars = sizes_to_offsets(gap + length)
    ends = cumulative_chars[1:] - np.repeat(
        cumulative_chars[offsets[:-1]], np.diff(offsets)
    )
    return np.minimum(ends - length, limit), np.minimum(ends, limit), offsets


def _join_spans(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: BoundaryRule,
) -> dict[str, np.ndarray]:
    """Join sorted token spans to sorted, disjoint sections. Only boundary-crossing tokens are enumerated."""
    first = np.searchsorted(token_ends, starts, side="right")
    last = np.where(ends > starts, np.searchsorted(token_starts, ends), first)
    first_inside = np.clip(np.searchsorted(token_starts, starts), first, last)
    last_inside = np.clip(
        np.searchsorted(token_ends, ends, side="right"), first_inside, last
    )

    sizes = np.column_stack([first_inside - first, last - last_inside]).ravel()
    token_idx = concat_ranges(np.column_stack([first, last_inside]).ravel(), sizes)
    section_idx = sizes_to_row_indices(sizes) // 2
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    sort_key = {
        BoundaryRule.FIRST: section_idx,
        BoundaryRule.LAST: -section_idx,
        BoundaryRule.LARGEST_OVERLAP: -overlap,
    }[rule]
    order = np.lexsort([section_idx, sort_key, token_idx])
    assigned_sections = section_idx[order][find_run_starts(token_idx[order])]

    n_inside = last_inside - first_inside
    shares = np.bincount(
        section_idx,
        overlap / (token_ends[token_idx] - token_starts[token_idx]),
        len(starts),
    )
    return {
        "n_tokens": n_inside + np.bincount(assigned_sections, minlength=len(starts)),
        "n_crossing": last - first - n_inside,
        "token_share": n_inside + shares.astype(float),
    }
