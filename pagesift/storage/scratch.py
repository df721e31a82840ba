"""Materialize intermediate results to the cluster's shared scratch directory so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, col, count, octet_length
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from pagesift.storage.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.pagesift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
_SLOT_BYTES = 8
_ROW_GROUP_BYTES = 16 << 20
_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory set in `spark.checkpoint.dir`. Local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pagesift-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/pagesift/{label}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory and return its qualified path. It is deleted when the application exits."""
    filesystem, path = resolve_hadoop_path(spark, new_work_folder(spark, label))
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return path.toString()


@contextmanager
def staging_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new staging directory under `parent` (default: the scratch root) and delete it when the block exits."""
    folder = (
        f"{parent}/{uuid.uuid4().hex}" if parent else new_work_folder(spark, "staging")
    )
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


@contextmanager
def short_lived_stores(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the results this thread materialized in the block, so micro-batches do not leak files."""
    tracked_paths: list[str] = []
    reset_token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(reset_token)
        for filesystem, path in (
            resolve_hadoop_path(spark, folder) for folder in tracked_paths
        ):
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame in scratch storage, with its row count and column sizes. After `where`, these are upper bounds."""

    frame: DataFrame
    rows: int
    column_bytes: dict[str, int]

    def select(self, *names: str, **aliases: str) -> MaterializedFrame:
        """Select the named columns; pass `new="old"` to select a column under an alias."""
        source_columns = {name: name for name in names} | aliases
        frame = self.frame.select(*source_columns.values()).toDF(*source_columns)
        return MaterializedFrame(
            frame,
            self.rows,
            {new: self.column_bytes[old] for new, old in source_columns.items()},
        )

    def where(self, condition: Column | str) -> MaterializedFrame:
        return replace(self, frame=self.frame.where(condition))

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        threshold = int(
            self.frame.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return sum(self.column_bytes.values()) <= threshold

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a join hint: broadcast if it is small, sort-merge otherwise."""
        return broadcast(self.frame) if self.is_small else disable_broadcast(self.frame)


def disable_broadcast(frame: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark's size estimate can be far too low because it does not account for operations that multiply rows.
    """
    return frame.hint("merge")


def store(frame: DataFrame, release_shuffles: bool = False) -> MaterializedFrame:
    """Materialize `frame` to a reliable checkpoint, truncating its lineage and collecting size metrics in one pass.

    With `release_shuffles`, Spark deletes this computation's shuffle files immediately instead of waiting for
    garbage collection. Jobs with several large shuffles then need disk space for only one at a time.
    """

    def save(df: DataFrame) -> DataFrame:
        checkpointed_df = df.checkpoint()
        if (tracked_paths := _intermediate_paths.get()) is not None:
            tracked_paths.append(
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
        if release_shuffles:
            df.rdd.cleanShuffleDependencies(blocking=True)
        return checkpointed_df

    get_scratch_root(frame.sparkSession)
    return _measured(frame, save)


def store_and_clean_up(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    release_shuffles: bool = False,
) -> MaterializedFrame:
    """Materialize the result of `compute` with `store`, then delete the intermediate results `compute` created."""
    outer_context = copy_context()
    with short_lived_stores(spark):
        return outer_context.run(store, compute(), release_shuffles)


def store_by_column(frame: DataFrame) -> MaterializedFrame:
    """Like `store`, but write Parquet to a new scratch directory that is deleted when the application exits.

    This suits text-heavy data: downstream reads benefit from column pruning, and large partitions are split.
    """
    spark = frame.sparkSession
    folder = create_session_folder(spark, "stored")
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(folder)

    def write(df: DataFrame) -> DataFrame:
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{folder}/rows"
        )
        return spark.read.schema(df.schema).parquet(f"{folder}/rows")

    return _measured(frame, write)


def _measured(
    frame: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> MaterializedFrame:
    fields = frame.schema.fields
    size_aggs = [
        F.sum(size).alias(field.name)
        for field in fields
        if (size := _payload_bytes(field)) is not None
    ]
    observation = Observation()
    saved_df = save(frame.observe(observation, count("*").alias("_rows"), *size_aggs))
    metrics = observation.get
    row_count = metrics["_rows"]
    return MaterializedFrame(
        saved_df,
        row_count,
        {
            field.name: row_count * _SLOT_BYTES + (metrics.get(field.name) or 0)
            for field in fields
        },
    )


def _payload_bytes(field: StructField) -> Column | None:
    """Return an expression for the bytes a value uses beyond its fixed row slot, or None for fixed-width types."""
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return octet_length(field.name)
    if isinstance(data_type, AtomicType):
        return None
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return array_size(field.name) * _SLOT_BYTES
    return octet_length(col(field.name).cast("string"))
