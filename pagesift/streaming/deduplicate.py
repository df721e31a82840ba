"""Streaming deduplication of parsed documents.

Duplicates must be detected however late they arrive, so the state never expires. It lives in the output table rather
than Spark's state store, which would also shuffle all duplicates of a text to a single task. Appends are compacted
into files clustered by crawl, so each micro-batch reads only the keys of its own crawls, from a few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pagesift.operators.cleaning import clean_docs
from pagesift.operators.exact_copies import (
    CRAWL_DEDUP_KEY,
    deduplicate_keep_first,
    filter_new_records,
    with_digest,
)
from pagesift.operators.per_crawl import collect_crawl_ids
from pagesift.plans.incremental import IncrementalDedupTable
from pagesift.settings import Cleaning
from pagesift.sinks.warehouse import Batch, WarehouseTable, WriteMode
from pagesift.storage.scratch import store
from pagesift.streaming.running import foreach_batch_with_token, start

_SCHEMA = "crawl_id string, text_norm string, line_id long, source_file string, url string, digest binary"


class ExactDedupTable:
    """A table deduplicated by crawl and normalized text, keeping the first record to arrive."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = WarehouseTable(spark, path, partition_by=None, cluster_by=())
        self._schema = StructType.fromDDL(_SCHEMA)

    def follow(
        self,
        docs: DataFrame,
        cleaning: Cleaning = Cleaning(),
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        return start(
            foreach_batch_with_token(
                with_digest(clean_docs(docs, cleaning)), self._append_new
            ),
            self.table.path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read(if_missing=self._schema).drop("digest")

    def _append_new(self, cleaned_df: DataFrame, token: Batch) -> None:
        if not self.table.has_loaded(token):
            self.table.load(
                self._new_among(cleaned_df).select(*self._schema.names),
                WriteMode.APPEND,
                token=token,
            )
        self.table.compact(cluster_by=["crawl_id", "digest"])

    def _new_among(self, cleaned_df: DataFrame) -> DataFrame:
        deduped_batch = store(deduplicate_keep_first(cleaned_df, carry=["text_norm"]))
        if not self.table.row_count():
            return deduped_batch.frame
        existing_df = self.table.read().where(
            col("crawl_id").isin(collect_crawl_ids(deduped_batch.frame))
        )
        return filter_new_records(deduped_batch, existing_df, CRAWL_DEDUP_KEY)


def start_near_dedup_stream(
    docs: DataFrame,
    dedup_table: IncrementalDedupTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream `docs` into `dedup_table`, removing exact and near duplicates.

    Each micro-batch inserts its documents and deletes the ones they supersede.
    """
    return start(
        foreach_batch_with_token(docs, dedup_table.add),
        dedup_table.table.path,
        trigger_interval,
    )
