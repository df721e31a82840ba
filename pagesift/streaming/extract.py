"""Streaming extraction of documents from incoming archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from pagesift.plans.extract import DOC_COLUMNS, screen_records, skipped_files
from pagesift.settings import Cleaning
from pagesift.streaming.running import start

_SCHEMA = "source_file string, record_no long, crawl_id string, url string, text string, text_len long, damage string"


class ExtractedDocs:
    """A Parquet table written by Spark's file sink, so each archive is ingested exactly once across restarts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def follow(
        self,
        archives: DataFrame,
        cleaning: Cleaning = Cleaning(),
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Append documents from a stream of archives. Corrupt archives are recorded without failing the query."""
        records_df = screen_records(archives, cleaning).where(
            isnotnull("text") | isnotnull("damage")
        )
        return start(
            records_df.writeStream.format("parquet").option("path", self.path),
            self.path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._rows().where(isnull("damage")).select(*DOC_COLUMNS)

    def skipped_files(self) -> DataFrame:
        return skipped_files(self._rows())

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)
