"""Read and write JSON Lines documents in two layouts: all `schemas.JSON_DOCS` fields, or only `url` and `text`."""

from __future__ import annotations

import json
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    shiftleft,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from pagesift.operators.cleaning import with_pushdown_barrier
from pagesift.operators.numbering import number_rows
from pagesift.operators.skew import lookup
from pagesift.schemas import JSON_DOCS
from pagesift.storage.scratch import store_by_column

_PARSED_SCHEMA = StructType([StructField("is_valid", BooleanType()), *JSON_DOCS])
_FIELD_TYPES = {
    field.name: str if field.dataType == StringType() else int for field in JSON_DOCS
}
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_MAX_INTEGER_CHARS = 20
# Spark's JSON parser rejects very long strings.
_MAX_FAST_PATH_LINE_BYTES = 10_000_000


def _build_fast_path_pattern() -> str:
    """Build a regex matching standard JSON in either layout, with fields in schema order and no lone surrogates."""
    hex_digit = "[0-9a-fA-F]"
    escape = rf'\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F]){hex_digit}{{4}}|u[dD][89abAB]{hex_digit}{{2}}\\u[dD][c-fC-F]{hex_digit}{{2}})'
    string = rf'(?:null|"(?:[^"\\\x00-\x1f]++|{escape})*+")'
    integer = r"(?:null|0|-?[1-9]\d{0,17})"
    fields = f'(?:"source_file": ?{string}, ?)?"url": ?{string}, ?"text": ?{string}(?:, ?"text_len": ?{integer})?'
    return rf"\A\{{{fields}\}}\r?\z"


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the raw lines under `path` as (`line_id`, `file_name`, `json_line`).

    IDs increase by file path and then by line position, regardless of how Spark splits files into partitions.
    """
    split_keys = ["file_path", "file_block_start"]
    raw_df = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True).select(
        *(f"_metadata.{name}" for name in [*split_keys, "file_name"]),
        monotonically_increasing_id().alias("local_id"),
        col("value").alias("json_line"),
    )
    lines = store_by_column(
        raw_df.select(*(col(name).alias(name, metadata={}) for name in raw_df.columns))
    ).frame
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("count"), F.min("local_id").alias("first_id")
    )
    splits = number_rows(
        split_stats.withColumn("input", lit(0)), ["input"], split_keys, "split_no"
    )
    joined_df = lookup(
        lines,
        splits.select(*split_keys, "split_no", "first_id"),
        split_keys,
        "local_id",
        key_sizes=splits.frame,
    )
    line_id = shiftleft("split_no", 33) + col("local_id") - col("first_id")
    return joined_df.select(line_id.alias("line_id"), "file_name", "json_line")


def write_json_lines(lines: DataFrame, path: str) -> None:
    """Write the `json_line` column to a new directory, sorted by `line_id` so `read_json_lines` recovers the order.

    Line feeds within a value are replaced with carriage returns, which JSON treats the same way.
    """
    lines.orderBy("line_id").select(
        replace("json_line", lit("\n"), lit("\r"))
    ).write.text(str(path))


def parse_json_docs(lines: DataFrame) -> DataFrame:
    """Parse `json_line` into `is_valid` and the four document fields, dropping blank lines.

    A line is valid if it is exactly one standard JSON object whose known fields have the declared types. Spark's
    parser is too permissive to validate this: it ignores trailing content and coerces any value to a string. It
    therefore handles only lines that match a strict fast-path regex, and the few others fall back to a Python UDF.
    """
    arrow_type = to_arrow_type(_PARSED_SCHEMA)

    @arrow_udf(_PARSED_SCHEMA)
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _parse_line(text) for text in texts.to_pylist()], arrow_type
        )

    line = col("json_line")
    is_fast_path = (octet_length(line) <= _MAX_FAST_PATH_LINE_BYTES) & line.rlike(
        _build_fast_path_pattern()
    )
    flagged_df = with_pushdown_barrier(
        lines.where(line.rlike(r"[^ \t\r\n]")), "_usual", is_fast_path
    )
    fast_path_doc = when(col("_usual"), from_json(line, _PARSED_SCHEMA))
    parsed_df = with_pushdown_barrier(
        flagged_df, "_doc", coalesce(fast_path_doc, parse(when(~col("_usual"), line)))
    )
    is_valid = (col("_usual") | col("_doc.is_valid")).alias("is_valid")
    return parsed_df.select(
        *lines.columns, is_valid, *(f"_doc.{name}" for name in JSON_DOCS.names)
    )


def write_json_docs(docs: DataFrame, path: str) -> None:
    """Write the document fields present in `docs` to a new directory, leaving non-ASCII characters unescaped."""
    fields = [name for name in JSON_DOCS.names if name in docs.columns]
    docs.select(*fields).write.json(str(path), ignoreNullFields=False)


def _parse_line(line: str) -> dict:
    invalid = {"is_valid": False}
    try:
        parsed = json.loads(
            line, parse_constant=_reject_constant, parse_int=_parse_bounded_integer
        )
    except (ValueError, RecursionError):
        return invalid
    if not isinstance(parsed, dict):
        return invalid
    doc = {name: parsed[name] for name in _FIELD_TYPES if parsed.get(name) is not None}
    for name, value in doc.items():
        if type(value) is not _FIELD_TYPES[name] or (
            type(value) is int and not -(2**63) <= value < 2**63
        ):
            return invalid
        if type(value) is str and not value.isascii():
            doc[name] = _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
    return doc | {"is_valid": True}


def _parse_bounded_integer(digits: str) -> int | float:
    """Parse an integer, returning infinity if it is too long.

    Python raises an error when converting very long integers, but they are valid in fields that are ignored.
    """
    return int(digits) if len(digits) <= _MAX_INTEGER_CHARS else math.inf


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")
