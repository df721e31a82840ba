"""Reproducible sampling of files and documents, for testing settings before a full run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    row_number,
)

from pagesift.operators.cleaning import with_truncated_text
from pagesift.operators.skew import top_n_per_group, lookup
from pagesift.settings import Cleaning
from pagesift.storage.scratch import disable_broadcast, store

FILE_KEY = ("crawl_id", "source_file")


def generate_seed() -> str:
    """Generate a unique sampling seed. The sample includes its seed, so it can be reproduced."""
    return uuid.uuid4().hex


def sample_crawl_files(
    files: DataFrame, sample_size: int = 10, seed: str | None = None
) -> DataFrame:
    """Uniformly sample up to `sample_size` of each crawl's distinct `files`.

    The sample depends only on the seed and the file names. The seed defaults to '<crawl_id>:<sample_size>'. Adds
    `seed`, `pick_no` (in file name order) and `candidate_count`.
    """
    seeded = files.withColumn(
        "seed",
        concat("crawl_id", lit(f":{sample_size}")) if seed is None else lit(seed),
    )
    sort_hash = md5(concat_ws(":", "seed", "source_file"))
    sampled = top_n_per_group(
        seeded, ["crawl_id"], [sort_hash, "source_file"], sample_size, "pick_no"
    )
    name_rank = row_number().over(Window.partitionBy("crawl_id").orderBy("source_file"))
    candidate_counts = files.groupBy("crawl_id").agg(
        count("*").alias("candidate_count")
    )
    return sampled.withColumn("pick_no", name_rank).join(
        disable_broadcast(candidate_counts), "crawl_id"
    )


def limit_files_per_crawl(df: DataFrame, max_files: int, spread_by: str) -> DataFrame:
    """Keep the rows from the first `max_files` files of each crawl, ordered by file name."""
    files = df.select(*FILE_KEY).dropna().distinct()
    selected_files = top_n_per_group(files, ["crawl_id"], ["source_file"], max_files)
    return lookup(
        df, store(selected_files.select(*FILE_KEY)), FILE_KEY, spread_by, "left_semi"
    )


def limit_rows_per_file(docs: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows of each file by `line_id`, numbered from 1 in `sample_no`."""
    return top_n_per_group(docs, FILE_KEY, ["line_id"], limit, "sample_no")


def take_valid_docs_per_file(
    docs: DataFrame, limit: int = 300, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Return each file's first `limit` documents that have a URL and enough text, truncated to the stored length."""
    valid_docs = docs.where((col("url") != "") & (length("text") >= cleaning.min_chars))
    return limit_rows_per_file(with_truncated_text(valid_docs, cleaning), limit)
