"""Dashboard counts aggregated from a stream of published documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pagesift.sinks.warehouse import WarehouseTable, WriteMode
from pagesift.streaming.running import start

_KEY_COLUMNS = ("crawl_date", "domain")
_METRIC_COLUMNS = ("doc_count", "measured_docs", "total_text_len")
_SCHEMA = "crawl_date date, domain string, doc_count long, measured_docs long, total_text_len long, batch long"


class DashboardCountsTable:
    """Document counts and total text length per crawl date and domain.

    Running totals live in Spark's state store. Each micro-batch upserts the changed totals by appending them with
    its batch ID, and readers select the latest row per key. Writing totals rather than increments makes retries
    idempotent. After `compact_after` appends, the table is compacted to drop superseded rows.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 32):
        self.table = WarehouseTable(spark, path, partition_by=None, cluster_by=())
        self._compact_after = compact_after

    def follow(
        self, docs: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        totals = docs.groupBy(*_KEY_COLUMNS).agg(
            count("*").alias("doc_count"),
            count("text_len").alias("measured_docs"),
            F.sum("text_len").alias("total_text_len"),
        )
        return start(
            totals.writeStream.outputMode("update").foreachBatch(self._upsert),
            self.table.path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._newest().drop("batch")

    def _newest(self) -> DataFrame:
        df = self.table.read(if_missing=StructType.fromDDL(_SCHEMA))
        latest_values = [
            max_by(name, "batch").alias(name) for name in (*_METRIC_COLUMNS, "batch")
        ]
        return df.groupBy(*_KEY_COLUMNS).agg(*latest_values)

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.load(
            updates_df.withColumn("batch", lit(batch_id).cast("long")), WriteMode.APPEND
        )
        if self.table.load_count() > self._compact_after:
            self.table.load(self._newest())
