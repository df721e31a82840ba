"""Mirror the source archives into a directory tree that follows the manifest paths."""

from __future__ import annotations

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, regexp_replace, substring_index

from pagesift.operators.per_file import map_rows
from pagesift.storage.folders import Folder, escape_name
from pagesift.storage.scratch import store
from pagesift.storage.task_files import locate, write_stream_atomically


def write_archive_tree(
    manifest_df: DataFrame, files_df: DataFrame, output_dir: str
) -> int:
    """Write each file's `file_bytes` to all of its manifest paths under `output_dir` and return the number written.

    Directory names are escaped to prevent path traversal outside `output_dir`.
    """
    base_uri = Folder(files_df.sparkSession, output_dir).uri
    paths_df = manifest_df.select(
        "crawl_id", regexp_replace("wet_path", "^/+", "").alias("wet_path")
    ).distinct()
    named_paths_df = paths_df.withColumn(
        "source_file", substring_index("wet_path", "/", -1)
    )
    valid_paths = store(named_paths_df.where(~col("source_file").isin("", ".", "..")))

    def write_archive(row: dict) -> Iterator[dict]:
        *parent_dirs, file_name = row["wet_path"].split("/")
        target_uri = "/".join([base_uri, *map(escape_name, parent_dirs), file_name])
        yield {
            "size_bytes": write_stream_atomically(
                *locate(target_uri), io.BytesIO(row["file_bytes"])
            )[0]
        }

    archives_df = files_df.where(isnotnull("file_bytes")).join(
        valid_paths.for_join(), ["crawl_id", "source_file"]
    )
    return store(
        map_rows(
            archives_df.select("wet_path", "file_bytes"),
            write_archive,
            "size_bytes long",
        )
    ).rows
