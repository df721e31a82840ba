"""Near-duplicate detection: find documents whose shingle sets have a Jaccard similarity above a threshold."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    isnotnull,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from pagesift.kernels import summaries
from pagesift.kernels.batches import slice_by_bytes, rebatch_by_key
from pagesift.kernels.overlap import find_matches
from pagesift.operators.buckets import (
    similarity_shingles,
    minhash_buckets,
    pack_fingerprints,
    rare_pair_buckets,
    shingle_commonness,
    unpack_fingerprints,
)
from pagesift.operators.candidate_groups import (
    FRESH,
    PROBE,
    TARGET,
    CandidateGroups,
    group_members,
    find_hot_buckets,
)
from pagesift.operators.crowds import HotGroupProfiles
from pagesift.operators.exact_copies import DOC_ORDER
from pagesift.operators.totals import sum_by_key, union_by_name
from pagesift.session import set_default_arrow_batch_size
from pagesift.settings import Similarity
from pagesift.storage.scratch import MaterializedFrame, store, store_by_column

_PAIR_METRICS = {"shared_shingles": IntegerType(), "jaccard_similarity": DoubleType()}
_RESULT_BATCH_ROWS = 10_000
_CHUNK_BYTES = 1 << 20
_MAX_SAMPLE_FRACTION = 0.125
# The sample is sized so that a hot bucket is expected to appear this many times; half as many hits flag it as hot.
_HOT_BUCKET_HITS = 32
# Preliminary rounds continue while each leaves less than this fraction of the unresolved documents.
_PRELIMINARY_ROUND_THRESHOLD = 0.8


@dataclass(frozen=True, eq=False)
class NearCopySearch:
    """Near-duplicate search over materialized documents with a `text_norm`. Remove exact duplicates first.

    In all results, `a` is the earlier document, `b` is the later one, and similarities are exact. Results contain
    `key`, `order` and the columns in `carry`, suffixed with `_a` or `_b`. Only `pairs` produces a row per pair;
    the other methods aggregate within each task and emit a few rows per document and tile.
    A MinHash search finds exactly the matches that share an LSH table key, regardless of the rest of the input. It
    reuses the `buckets` column if the documents were stored `with_minhashes`.

    key: a unique integer column.
    order: the sort columns that define "earlier"; they must uniquely identify a document within a scope.
    scope: only documents with the same value in this column are compared. It appears in results without a suffix.
    probes, targets: predicates selecting the later and the earlier document of a pair; both default to all documents.
    fresh: a predicate selecting new documents. Pairs with no new document are already known and may be omitted.
    """

    docs: MaterializedFrame
    similarity: Similarity = Similarity()
    key: str = "line_id"
    order: Sequence[str] = DOC_ORDER
    scope: str | None = "crawl_id"
    probes: Column | None = None
    targets: Column | None = None
    fresh: Column | None = None

    def __post_init__(self) -> None:
        set_default_arrow_batch_size(self.docs.frame.sparkSession)

    def pairs(
        self,
        carry: Sequence[Column | str] = (),
        probe_keys: MaterializedFrame | None = None,
    ) -> DataFrame:
        """Return each matching pair once, optionally only those whose later document is in `probe_keys`."""
        groups = (
            self._groups
            if probe_keys is None
            else self._groups.probing(probe_keys.select(doc=self.key), listed=True)
        )
        return self._compare(
            groups, groups.tiles, summaries.every_pair, _PAIR_METRICS, "ab", carry
        )

    def best_matches(
        self, prefer: Sequence[str] = (), carry: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return each document's most similar earlier match, if any. Break ties by `prefer`, then by `order`."""
        groups = self._narrowed(prefer)
        return self._best(groups, groups.tiles, prefer, carry)

    def sufficient_matches(
        self, prefer: Sequence[str] = (), carry: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return any one earlier match for the same documents as `best_matches`. Use when only removals matter.

        Members of a hot group are first compared in small subsets, and any that finds an earlier match is resolved.
        Only the few that remain are compared with the whole group, so the cost is linear in the duplicate cluster size.
        """
        groups, round_results = self._groups, []
        unresolved = groups.crowded_probes()
        while unresolved:
            resolved = store(
                self._best(
                    groups,
                    partial(groups.heats, draw=len(round_results)),
                    prefer,
                    carry,
                )
            )
            round_results.append(resolved.frame)
            groups = groups.probing(resolved.select(doc=f"{self.key}_b"), listed=False)
            remaining = groups.crowded_probes()
            unresolved = (
                remaining
                if remaining < unresolved * _PRELIMINARY_ROUND_THRESHOLD
                else 0
            )
        return union_by_name(
            [*round_results, self._best(groups, groups.tiles, prefer, carry)]
        )

    def pair_counts(
        self,
        cuts: Sequence[Fraction] = (),
        inclusive: bool = False,
        compare: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Count matching `pairs` per later document and `level`.

        A pair's level is the number of thresholds in `cuts` that its similarity exceeds, or reaches if `inclusive`.
        `compare` maps names to fixed-length array columns: `<name>_pairs` counts the pairs whose arrays match in at
        least one position, and `<name>_positions` counts all matching positions.
        """
        compare = compare or {}
        count_cols = [
            "pairs",
            *(
                f"{name}_{suffix}"
                for name in compare
                for suffix in ("pairs", "positions")
            ),
        ]
        summarise = partial(
            summaries.pair_counts,
            cuts=[*map(float, cuts)],
            inclusive=inclusive,
            compared=[*compare],
        )
        metrics = dict.fromkeys(["level", *count_cols], LongType())
        inputs = [column.alias(name) for name, column in compare.items()]
        partial_counts = self._compare(
            self._groups, self._groups.tiles, summarise, metrics, "b", inputs=inputs
        )
        keys = [*self._scopes, f"{self.key}_b", "level"]
        return sum_by_key(keys, partial_counts.select(*keys, *count_cols))

    def links(self) -> DataFrame:
        """Return a few edges (`key`, `linked_to`, `matches`) for each matched document.

        The edges form the same connected components as the full set of matching pairs, and a document's `matches`
        sum to the number of pairs it belongs to.
        """
        metrics = {"linked_to": LongType(), "matches": LongType()}
        summarise = partial(summaries.spanning_links, key="doc")
        edges = self._compare(self._groups, self._groups.tiles, summarise, metrics, "b")
        return edges.select(col(f"{self.key}_b").alias(self.key), *metrics)

    @property
    def _scopes(self) -> list[str]:
        return [self.scope] if self.scope else []

    @cached_property
    def _shingles(self) -> Column:
        return similarity_shingles(self.similarity)

    @property
    def _doc(self) -> Column:
        return col(self.key).cast("long").alias("doc")

    @cached_property
    def _minhash_keys(self) -> Column:
        has_buckets = "buckets" in self.docs.frame.columns
        return (
            col("buckets")
            if has_buckets
            else minhash_buckets(self._shingles, self.similarity.minhash)
        )

    @cached_property
    def _bucket_groups(self) -> CandidateGroups:
        return CandidateGroups(
            store(self._members(), release_shuffles=True), self.similarity.limits
        ).merged()

    @cached_property
    def _candidates(self) -> DataFrame:
        """Documents keyed by `doc`. Hot groups need several passes, so if any exist, shingles are materialized."""
        if self._bucket_groups.crowded is None:
            return self.docs.frame.withColumn("doc", self._doc)
        member_ids = self._bucket_groups.members.select("doc").for_join()
        return store_by_column(
            self._shingled(
                self.docs.frame.join(member_ids, col(self.key) == col("doc"))
            )
        ).frame

    def _shingled(self, docs: DataFrame) -> DataFrame:
        if "shingles" in docs.columns:
            return docs
        docs = docs.withColumn("shingles", self._shingles)
        minhash = self.similarity.minhash
        if minhash and "buckets" not in docs.columns:
            return docs.withColumn("buckets", minhash_buckets("shingles", minhash))
        return docs

    @cached_property
    def _crowd(self) -> HotGroupProfiles | None:
        if self._bucket_groups.crowded is None:
            return None
        members = self._candidates.join(self._bucket_groups.crowd().for_join(), "doc")
        scope = xxhash64(lit(0), *self._scopes).alias("scope")
        return HotGroupProfiles.of(
            members.select("doc", "role", scope, "shingles"), self.similarity
        )

    @cached_property
    def _groups(self) -> CandidateGroups:
        if self._crowd is None:
            return self._bucket_groups
        own_groups = group_members(self._crowd.own_buckets(), hot=None)
        return self._bucket_groups.with_templates(
            self._crowd.profiles, own_groups, self.similarity.threshold
        )

    def _narrowed(self, prefer: Sequence[str]) -> CandidateGroups:
        """Return the groups after pruning comparisons that can neither produce a best match nor tie with one.

        Documents outranked by an equivalent document are excluded as targets. If a cluster is still large, a
        preliminary round finds a match for each member, which is then compared only with the targets that could be
        at least as similar.
        """
        if self._crowd is None:
            return self._groups
        groups = self._groups.without_template_targets(
            self._crowd.outdone(self._candidates, self.order, prefer)
        )
        if not groups.crowded_probes():
            return groups
        initial_matches = self._best(groups, partial(groups.heats, draw=0), (), ())
        return groups.reaching(
            store(
                initial_matches.selectExpr(
                    f"{self.key}_b as doc", "jaccard_similarity as floor"
                )
            )
        )

    def _members(self) -> DataFrame:
        """Build the `group_members`, blocking on MinHash keys, rare pairs, or both.

        A single-hash bucket holds a fixed fraction of all documents, regardless of corpus size. Its documents must
        therefore also share a rare key, as every match does, before their shingles are shuffled for comparison.
        """
        docs = self.docs
        limits = self.similarity.limits
        minhash = self.similarity.minhash
        packed_cols, fingerprints = [], None
        if minhash and minhash.hashes_per_table > 1:
            buckets = self._minhash_keys
        else:
            fraction = min(_MAX_SAMPLE_FRACTION, limits.sample_docs / max(docs.rows, 1))
            frequencies = shingle_commonness(
                self._shingles, self._sample(docs, fraction)
            )
            broadcast_frequencies = docs.frame.sparkSession.sparkContext.broadcast(
                frequencies
            )
            buckets = rare_pair_buckets(
                self._shingles, broadcast_frequencies, self.similarity
            )
            if minhash:
                packed_cols = [
                    pack_fingerprints(self._minhash_keys, minhash).alias("marks")
                ]
                fingerprints = unpack_fingerprints("marks", minhash)

        conditions = {PROBE: self.probes, TARGET: self.targets, FRESH: self.fresh}
        role = sum(
            lit(bit) if cond is None else when(cond, bit).otherwise(0)
            for bit, cond in conditions.items()
        )

        def explode_buckets(df: DataFrame) -> DataFrame:
            keyed = df.select(
                self._doc,
                role.alias("role"),
                *self._scopes,
                buckets.alias("bucket"),
                *packed_cols,
            )
            # A plain explode makes Spark filter out empty arrays first, which would compute the keys twice.
            exploded = keyed.withColumn("bucket", explode_outer("bucket")).where(
                isnotnull("bucket")
            )
            return exploded.withColumn("bucket", self._scoped("bucket")).drop(
                *self._scopes
            )

        hot_buckets = None
        if docs.rows > limits.hot_bucket_docs:
            sample = self._sample(
                docs,
                min(_MAX_SAMPLE_FRACTION, _HOT_BUCKET_HITS / limits.hot_bucket_docs),
            )
            hot_buckets = find_hot_buckets(
                explode_buckets(sample), _HOT_BUCKET_HITS // 2
            )
        return group_members(explode_buckets(docs.frame), hot_buckets, fingerprints)

    def _scoped(self, name: str) -> Column:
        return xxhash64(name, *self._scopes).alias(name)

    def _sample(self, docs: MaterializedFrame, fraction: float) -> DataFrame:
        """Return a deterministic sample, used only for planning. It does not affect which documents are searched."""
        return docs.frame.where(
            shiftrightunsigned(xxhash64(self.key), 32) < fraction * 2**32
        )

    def _best(
        self,
        groups: CandidateGroups,
        assign_tiles: Callable,
        prefer: Sequence[str],
        carry: Sequence[Column | str],
    ) -> DataFrame:
        summarise = partial(summaries.best_pairs, prefer=[*prefer, *self.order])
        per_tile = self._compare(
            groups, assign_tiles, summarise, _PAIR_METRICS, "ab", [*prefer, *carry]
        )
        rank = struct(
            -col("jaccard_similarity"),
            *(f"{name}_a" for name in dict.fromkeys([*prefer, *self.order])),
        )
        return (
            per_tile.groupBy(f"{self.key}_b")
            .agg(min_by(struct("*"), rank).alias("best"))
            .select("best.*")
        )

    def _compare(
        self,
        groups: CandidateGroups,
        assign_tiles: Callable[[DataFrame], DataFrame],
        summarise: Callable[..., Iterator[summaries.Columns]],
        metrics: Mapping[str, DataType],
        sides: str,
        carry: Sequence[Column | str] = (),
        inputs: Sequence[Column] = (),
    ) -> DataFrame:
        """Shingle the group members, assign them to tiles, and `summarise` the matches in each tile."""
        docs = self._candidates
        scopes = self._scopes
        threshold = self.similarity.threshold
        carry_exprs = [self.key, *self.order, *carry]
        carry_cols = dict(zip(docs.select(*carry_exprs).columns, carry_exprs))
        comparison_cols = (
            ["shingles", "buckets"] if self.similarity.minhash else ["shingles"]
        )
        membership_cols = [
            name for name in groups.members.frame.columns if name != "doc"
        ]
        members = self._shingled(docs.join(groups.members.for_join(), "doc"))
        members = members.select(
            "doc",
            *scopes,
            *carry_cols.values(),
            *inputs,
            *comparison_cols,
            *membership_cols,
        )
        payload_cols = [name for name in members.columns if name not in membership_cols]
        tiled = assign_tiles(members).select(
            self._scoped("tile"), "probe", "target", "met_in", *payload_cols
        )

        sources = {name: (name, "b") for name in scopes}
        sources |= {
            f"{name}_{side}": (name, side) for name in carry_cols for side in sides
        }
        output_types = {
            alias: members.schema[name].dataType for alias, (name, _) in sources.items()
        } | dict(metrics)

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for batch in batches
                for chunk in slice_by_bytes(batch, _CHUNK_BYTES)
            )
            for tiles in rebatch_by_key(chunks, "tile"):
                for summary in summarise(tiles, find_matches(tiles, threshold)):
                    for rows in pa.table(summary).to_batches(_RESULT_BATCH_ROWS):
                        columns = {
                            alias: tiles[name].take(rows[side])
                            for alias, (name, side) in sources.items()
                        }
                        yield from pa.table(
                            columns | {name: rows[name] for name in metrics}
                        ).to_batches()

        schema = StructType(
            [StructField(name, data_type) for name, data_type in output_types.items()]
        )
        return (
            tiled.repartition("tile")
            .sortWithinPartitions("tile", *self.order)
            .mapInArrow(compare_tiles, schema)
        )
