"""Batch and streaming readers for Parquet inputs."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pagesift.schemas import SchemaMismatch

BATCH_BYTES = 256 << 30
_NO_FILES_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`, which may be a file or a directory.

    Set `spread_by` to a unique column when per-row processing is expensive: a table with fewer partitions than
    cores is then repartitioned on that column to use all cores. Larger tables are not repartitioned.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    if spread_by and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, spread_by)
    return df


def read_parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all `*.parquet` files under `path`. Raises FileNotFoundError if there are none.

    Schemas are merged across all files so that schema drift can be detected. Partition columns are not inferred
    from directory names.
    """
    try:
        return spark.read.parquet(
            str(path),
            pathGlobFilter="*.parquet",
            mergeSchema=True,
            recursiveFileLookup=True,
        )
    except AnalysisException as error:
        if error.getCondition() in _NO_FILES_ERROR_CLASSES:
            raise FileNotFoundError(f"{path} holds no Parquet files") from None
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            raise SchemaMismatch(
                f"The files under {path} disagree on the type of a column"
            ) from error
        raise


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, batch_bytes: int
) -> DataStreamReader:
    """Build a stream reader that ingests about `batch_bytes` of new files per micro-batch.

    By default Spark ignores files more than a week older than the newest one, but crawl files can arrive that late.
    """
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet file or directory at `path` as a stream."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    # The file stream source accepts a single file only as a glob pattern.
    pattern = f"{parent or '.'}/{{{name}}}"
    return build_file_stream_reader(spark, schema, batch_bytes).parquet(pattern)
