"""Removal of lines that many documents share, such as menus and licence notes, with built-in functions only."""

from __future__ import annotations

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from pagesift.llm.frames import PassthroughFrame
from pagesift.llm.kernels.words import WHITESPACE
from pagesift.operators.skew import lookup
from pagesift.storage.scratch import store, store_by_column, store_and_clean_up

_ROW_KEY = ["doc_id", "text_hash"]
_LINE_KEY = ["hash_high", "hash_low"]


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 3,
    min_chars: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop from each text the lines that at least `min_docs` documents hold; adds `n_lines` and `n_dropped`.

    Lines end at a line feed, and are compared without surrounding ASCII white space and with A-Z in lower case.
    Lines that are then shorter than `min_chars` always stay. A repeated line stays, with all its occurrences, in
    the document with the largest id that holds it.

    Every input row gives one output row. A null or empty text is one empty line and stays as it is. Rows with the
    same id count as one document, and each is rewritten from its own text. A row without an id is neither counted
    nor changed. Other columns pass through, unless an output has their name.

    Only 128-bit hashes and positions are counted and joined. Texts are shuffled at most once, to meet their
    dropped positions, and not at all if those are measured to be few.
    """
    carried = PassthroughFrame(docs, doc_id=id_column, text=text_column)
    lines = split(coalesce("text", lit("")), "\n")
    rows = carried.frame.withColumn("text_hash", xxhash64("text"))
    dropped = store_and_clean_up(
        docs.sparkSession,
        partial(
            _find_repeated_line_positions,
            _explode_and_hash_lines(rows, lines, min_chars),
            min_docs,
        ),
    )

    joined = rows.join(dropped.for_join(), _ROW_KEY, "left").withColumn("lines", lines)
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    kept_text = array_join(
        transform(kept_positions, lambda position: get("lines", position)), "\n"
    )
    return carried.restore(
        joined,
        {
            text_column: when(
                isnull("dropped") | isnull("text"), col("text")
            ).otherwise(kept_text),
            "n_lines": size("lines").cast("long"),
            "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
        },
    )


def _find_repeated_line_positions(lines: DataFrame, min_docs: int) -> DataFrame:
    """For each row that loses lines, their positions."""
    occurrences = store_by_column(lines).frame
    repeated = store(
        occurrences.groupBy(*_LINE_KEY)
        .agg(
            count_distinct("doc_id").alias("docs"),
            F.max("doc_id").alias("keeper"),
            count("*").alias("count"),
        )
        .where(col("docs") >= min_docs)
    )
    return (
        lookup(
            occurrences,
            repeated.select(*_LINE_KEY, "keeper"),
            _LINE_KEY,
            "doc_id",
            key_sizes=repeated.frame,
        )
        .where("doc_id != keeper")
        .groupBy(*_ROW_KEY)
        .agg(collect_set("position").alias("dropped"))
    )


def _explode_and_hash_lines(
    rows: DataFrame, lines: Column, min_chars: int
) -> DataFrame:
    return (
        rows.where(isnotnull("doc_id"))
        .select(*_ROW_KEY, posexplode(lines).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITESPACE)))
        .where(length("line") >= min_chars)
        .select(*_ROW_KEY, "position", _ascii_lower(col("line")).alias("key"))
        .select(
            *_ROW_KEY,
            "position",
            xxhash64("key").alias("hash_high"),
            xxhash64(lit(1), "key").alias("hash_low"),
        )
    )


def _ascii_lower(line: Column) -> Column:
    """Only A-Z change. `lower` is much faster than `translate`, and does the same on lines of pure ASCII."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)
