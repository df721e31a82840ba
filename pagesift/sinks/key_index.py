"""A bucket key index of stored documents, used to find candidate matches for new documents without scanning text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.types import StructType

from pagesift.operators.buckets import (
    similarity_shingles,
    rare_pair_buckets,
    shingle_commonness,
)
from pagesift.operators.exact_copies import push_down_key_filter
from pagesift.operators.skew import lookup
from pagesift.settings import Similarity
from pagesift.sinks.warehouse import WarehouseTable, WriteMode
from pagesift.storage.folders import Folder
from pagesift.storage.scratch import MaterializedFrame, store

_SCHEMA = "crawl_id string, bucket long, line_id long"
_KEY_COLUMNS = ["crawl_id", "bucket"]
_SHINGLE_FREQUENCY_FILE = "shingle_commonness.bin"


class KeyIndex:
    """An inverted index of (`crawl_id`, `bucket`, `line_id`) rows, stored in a few loads each sorted by crawl and key.

    Keys are computed once per document. MinHash keys come from the document's `buckets` column. Rare-pair keys depend
    on a shingle frequency order, which is estimated from the first batch and then fixed. The order never affects
    recall, but one estimated from a small sample produces more candidates than necessary.

    The index only generates candidates, so duplicate rows and rows for documents that were never stored are harmless.
    """

    def __init__(self, spark: SparkSession, path: str, similarity: Similarity):
        self.table = WarehouseTable(
            spark, path, partition_by=None, cluster_by=_KEY_COLUMNS
        )
        self._similarity = similarity
        self._buckets = col("buckets") if similarity.minhash else None

    def keys_of(self, docs: MaterializedFrame) -> MaterializedFrame:
        """Compute the index rows for `docs`, which must have a `text_norm` column."""
        if not docs.rows:
            return store(self.table.spark.createDataFrame([], _SCHEMA))
        if self._buckets is None:
            self._buckets = self._rare_pairs(docs)
        return store(
            docs.frame.select(
                "crawl_id", explode(self._buckets).alias("bucket"), "line_id"
            )
        )

    def add(self, keys: MaterializedFrame) -> None:
        if keys.rows:
            self.table.load(keys.frame, WriteMode.APPEND)
            self.table.compact(cluster_by=_KEY_COLUMNS)

    def lines_sharing(
        self, keys: MaterializedFrame, crawl_ids: list[str]
    ) -> MaterializedFrame:
        """Return the distinct `line_id` values of indexed documents in `crawl_ids` that match any of `keys`."""
        lookup_keys = store(keys.frame.select(*_KEY_COLUMNS).distinct())
        index_df = self.table.read(if_missing=StructType.fromDDL(_SCHEMA)).where(
            col("crawl_id").isin(crawl_ids)
        )
        matched_df = lookup(
            push_down_key_filter(index_df, lookup_keys, "bucket"),
            lookup_keys,
            _KEY_COLUMNS,
            "line_id",
            "left_semi",
        )
        return store(matched_df.select("line_id").distinct())

    def _rare_pairs(self, docs: MaterializedFrame) -> Column:
        spark = self.table.spark
        shingles = similarity_shingles(self._similarity)
        folder = Folder(spark, self.table.path)
        if not folder.holds(_SHINGLE_FREQUENCY_FILE):
            sample_df = docs.frame.sample(
                min(self._similarity.limits.sample_docs / docs.rows, 1.0), seed=0
            )
            folder.publish_bytes(
                _SHINGLE_FREQUENCY_FILE,
                shingle_commonness(shingles, sample_df).tobytes(),
            )
        shingle_frequencies = np.frombuffer(
            folder.read_bytes(_SHINGLE_FREQUENCY_FILE), np.uint8
        )
        return rare_pair_buckets(
            shingles,
            spark.sparkContext.broadcast(shingle_frequencies),
            self._similarity,
        )
