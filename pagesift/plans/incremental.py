"""Incremental deduplication that produces the same result as a single batch run over all documents."""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_micros, when
from pyspark.sql.types import StructType

from pagesift.operators.buckets import with_minhashes
from pagesift.operators.cleaning import clean_docs
from pagesift.operators.exact_copies import (
    DOC_ORDER,
    CRAWL_DEDUP_KEY,
    deduplicate_keep_first,
    push_down_key_filter,
    with_digest,
)
from pagesift.operators.near_copies import NearCopySearch
from pagesift.operators.per_crawl import collect_crawl_ids
from pagesift.operators.skew import lookup
from pagesift.operators.totals import union_by_name
from pagesift.settings import Cleaning, Similarity
from pagesift.sinks.key_index import KeyIndex
from pagesift.sinks.warehouse import Token, WarehouseTable, WriteMode
from pagesift.storage.folders import Folder
from pagesift.storage.scratch import MaterializedFrame, disable_broadcast, store

_SETTINGS_FILE = "settings.json"
_ENTRY_SCHEMA = (
    "withdrawal boolean, crawl_id string, line_id long, source_file string, url string, "
    "digest binary, text_norm string, buckets array<long>"
)
_CHANGE_KEY = ["line_id", "crawl_id", "url"]
_CHANGE_SCHEMA = "line_id long, crawl_id string, url string, change_kind string"


class IncrementalDedupTable:
    """An append-only table of deduplicated documents.

    Every row that survives exact deduplication on arrival gets an entry. If an exact or near duplicate that sorts
    earlier is found, a tombstone (`withdrawal`) is appended for that row. New documents can only add earlier matches,
    never remove them, so tombstones are permanent. Tombstoned rows are retained because they still eliminate their
    own later matches. The `cleaning` and `similarity` settings are fixed by the first batch.

    Incoming documents are compared only with the stored candidates found in `index`. A missing index is rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cleaning: Cleaning = Cleaning(),
        similarity: Similarity = Similarity(),
    ):
        self.table = WarehouseTable(spark, path, partition_by=None, cluster_by=())
        self.index = KeyIndex(spark, f"{self.table.path}/index", similarity)
        self._cleaning = cleaning
        self._similarity = similarity
        self._schema = StructType.fromDDL(_ENTRY_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current deduplicated documents, excluding tombstoned rows."""
        survivors, tombstones = self._entries()
        active_docs = survivors.join(
            disable_broadcast(tombstones.select("line_id")), "line_id", "left_anti"
        )
        return active_docs.select(
            "line_id", "crawl_id", "source_file", "url", "text_norm"
        )

    def add(self, docs: DataFrame, token: Token | None = None) -> DataFrame:
        """Atomically add a batch of parsed documents. Adding previously seen rows is a no-op.

        Return the `line_id`, `crawl_id`, `url` and `change_kind` ('added' or 'withdrawn') of each changed document.
        """
        if self.table.has_loaded(token):
            return self.table.spark.createDataFrame([], _CHANGE_SCHEMA)
        self._check_settings()
        batch = store(self._survivors_of(docs))
        if self.table.row_count():
            inserts, index_keys, deletes = self._changes(batch)
        else:
            inserts = batch.frame
            index_keys = self.index.keys_of(batch)
            deletes = self._removed(NearCopySearch(batch, self._similarity))
        tombstones = store(deletes).frame.withColumn("withdrawal", lit(True))
        entries = union_by_name(
            [inserts.withColumn("withdrawal", lit(False)), tombstones]
        )

        # Write the index first so that a failure between the two writes cannot leave a stored row unindexed.
        self.index.add(index_keys)
        self.table.load(
            entries.select(*self._schema.names), WriteMode.APPEND, token=token
        )
        self.table.compact(cluster_by=["crawl_id", "withdrawal", "line_id"])

        deltas = entries.groupBy(*_CHANGE_KEY).agg(
            F.sum(when(col("withdrawal"), -1).otherwise(1)).alias("change")
        )
        change_kind = when(col("change") > 0, "added").otherwise("withdrawn")
        return deltas.where("change != 0").select(
            *_CHANGE_KEY, change_kind.alias("change_kind")
        )

    def _check_settings(self) -> None:
        folder = Folder(self.table.spark, self.table.path)
        config = asdict(self._cleaning) | asdict(self._similarity)
        settings_json = json.dumps(
            {name: value for name, value in config.items() if name != "limits"},
            sort_keys=True,
        )
        if not folder.holds(_SETTINGS_FILE):
            folder.publish_text(_SETTINGS_FILE, settings_json)
        elif (stored_json := folder.read_text(_SETTINGS_FILE)) != settings_json:
            raise ValueError(
                f"{folder.uri} was built with other settings: {stored_json}"
            )

    def _entries(self) -> tuple[DataFrame, DataFrame]:
        entries = self.table.read(if_missing=self._schema)
        return entries.where("not withdrawal").drop("withdrawal"), entries.where(
            "withdrawal"
        )

    def _survivors_of(self, docs: DataFrame) -> DataFrame:
        survivors = deduplicate_keep_first(
            with_digest(clean_docs(docs, self._cleaning)), carry=["text_norm"]
        ).drop("copies")
        if self._similarity.minhash is None:
            return survivors.withColumn("buckets", lit(None).cast("array<long>"))
        return with_minhashes(survivors, self._similarity).drop("signature")

    def _changes(
        self, batch: MaterializedFrame
    ) -> tuple[DataFrame, MaterializedFrame, DataFrame]:
        """Return the batch rows to insert, their index keys, and the stored or incoming rows to tombstone."""
        if not self.index.table.exists():
            self.index.add(self.index.keys_of(store(self._entries()[0])))
        crawl_ids = collect_crawl_ids(batch.frame)
        existing, tombstones = (
            entries.where(col("crawl_id").isin(crawl_ids))
            for entries in self._entries()
        )

        aliases = {f"new_{name}": name for name in DOC_ORDER}
        exact_matches = existing.join(
            batch.select(*CRAWL_DEDUP_KEY, **aliases).for_join(), list(CRAWL_DEDUP_KEY)
        )
        is_replaced = struct(
            *(col(alias).alias(name) for alias, name in aliases.items())
        ) < struct(*DOC_ORDER)
        conflicts = store(
            exact_matches.select(
                *_CHANGE_KEY, "new_line_id", is_replaced.alias("displaced")
            )
        )
        duplicate_ids = conflicts.where("not displaced").select(line_id="new_line_id")
        inserts = batch.frame.join(duplicate_ids.for_join(), "line_id", "left_anti")

        index_keys = self.index.keys_of(replace(batch, frame=inserts))
        candidate_ids = self.index.lines_sharing(index_keys, crawl_ids)
        replaced = conflicts.where("displaced").select(*_CHANGE_KEY)
        affected_ids = store(
            candidate_ids.frame.union(replaced.frame.select("line_id"))
        )
        tombstoned = store(
            _filter_by_line_ids(tombstones, affected_ids).select(
                "line_id", "withdrawal"
            )
        ).for_join()

        candidates = _filter_by_line_ids(existing, candidate_ids).join(
            tombstoned, "line_id", "left"
        )
        search_docs = store(
            union_by_name([inserts.withColumn("fresh", lit(True)), candidates])
        )
        search = NearCopySearch(
            search_docs,
            self._similarity,
            probes=isnull("withdrawal"),
            fresh=col("fresh"),
        )
        deletes = union_by_name(
            [
                self._removed(search),
                replaced.frame.join(tombstoned, "line_id", "left_anti"),
            ]
        )
        return inserts, index_keys, deletes.distinct()

    @staticmethod
    def _removed(search: NearCopySearch) -> DataFrame:
        return search.sufficient_matches().selectExpr(
            "line_id_b as line_id", "crawl_id", "url_b as url"
        )


def _filter_by_line_ids(entries: DataFrame, line_ids: MaterializedFrame) -> DataFrame:
    """Return the `entries` whose `line_id` is in `line_ids`, avoiding a shuffle when `line_ids` is small."""
    return push_down_key_filter(entries, line_ids, "line_id").join(
        line_ids.for_join(), "line_id", "left_semi"
    )


def split_by_lateness(
    docs: DataFrame, window: timedelta = timedelta(hours=504)
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into on-time and late rows. On-time rows are within `window` of their crawl's first `parsed_at`."""
    crawl_starts = store(
        docs.groupBy("crawl_id").agg(F.min("parsed_at").alias("started_at"))
    )
    with_start = lookup(docs, crawl_starts, ["crawl_id"], "line_id")
    is_late = unix_micros("parsed_at") - unix_micros(
        "started_at"
    ) > window // timedelta(microseconds=1)
    return with_start.where(~is_late).select(*docs.columns), with_start.where(
        is_late
    ).select(*docs.columns)
