"""Candidate generation: group bucketed documents into bounded-size tiles without enumerating pairs.

Two near-duplicates share dozens of buckets, so each bucket is labelled with its minimum document ID, and buckets with
the same label form one *group*. A document belongs to a few groups at most, and usually to none. A group too large
for one task is *hot* (see `CandidateGroups.crowded`) and is split into a grid of *tiles* spread across the cluster.

A document's `role` is a bitmask: whether to search for its earlier matches (PROBE), whether it can be such a match
(TARGET), and whether it is new to the search (FRESH).

Once profiled (see `operators.crowds`), hot groups become *templates*, which only handle matches on common shingles.
In a template, each target has an `own` level (its quantised count of rare shingles) and each probe a `slack` level,
and a pair only needs comparing if own <= slack. Both grid axes are sorted by level, so only a staircase-shaped region
of the grid is populated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pagesift.operators.skew import lookup
from pagesift.settings import SearchLimits
from pagesift.storage.scratch import MaterializedFrame, store

PROBE, TARGET, FRESH = 1, 2, 4
ALL_ROLES = PROBE | TARGET | FRESH
_MAX_HOT_BUCKETS = 500_000
_LEVELS = 64


def has_role(role: int) -> Column:
    return col("role").bitwiseAND(role) == role


def find_hot_buckets(sample: DataFrame, min_docs: int) -> DataFrame:
    """Find buckets with at least `min_docs` documents in `sample`, labelling each with its minimum sampled `doc`."""
    bucket_sizes = sample.groupBy("bucket").agg(
        F.count("*").alias("docs"), F.min("doc").alias("hot_group")
    )
    hot_buckets = (
        bucket_sizes.where(col("docs") >= min_docs)
        .orderBy(desc("docs"), "bucket")
        .limit(_MAX_HOT_BUCKETS)
    )
    return broadcast(hot_buckets.drop("docs"))


def group_members(
    entries: DataFrame, hot: DataFrame | None, fingerprints: Column | None = None
) -> DataFrame:
    """Aggregate (`doc`, `role`, `bucket`) rows into (`doc`, `role`, `groups`) for documents that share a bucket.

    This is the search's only large shuffle, with two numbers and a role per row. The `hot` buckets already have a
    group ID, so their keys are salted to avoid skew. If the `fingerprints` array is given, documents in all other
    buckets must also match in at least one of its positions, which requires no extra shuffle.
    """

    def assign_groups(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys)
        has_candidates = (F.count("*").over(window) > 1) & (
            bit_or("role").over(window) == ALL_ROLES
        )
        group_id = when(has_candidates, F.min("doc").over(window))
        assigned_df = df.withColumn(
            "group", group_id if hot is None else coalesce("hot_group", group_id)
        )
        return assigned_df.where(isnotnull("group"))

    if hot is not None:
        salted_bucket = when(isnull("hot_group"), col("bucket")).otherwise(
            xxhash64("bucket", "doc")
        )
        entries = entries.join(hot, "bucket", "left").withColumn(
            "bucket", salted_bucket
        )
    memberships = assign_groups(entries, "bucket")
    if fingerprints is not None:
        memberships = assign_groups(
            memberships.select("*", posexplode(fingerprints).alias("position", "mark")),
            "bucket",
            "position",
            "mark",
        )
    return _collect_groups_by_doc(memberships)


def _collect_groups_by_doc(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("doc", "role").agg(collect_set("group").alias("groups"))


def _quantize_shingle_count(count: Column) -> Column:
    """Map a shingle count to a log-scale level: exact for small counts, coarser for large ones, null if negative."""
    return when(
        count >= 0, least(floor(8 * log2(1 + count / 8)), lit(_LEVELS - 1)).cast("int")
    )


def _max_own_shingle_level(min_similarity: Column) -> Column:
    """Return the highest `own` level at which a target can reach `min_similarity`, allowing for rounding error."""
    return _quantize_shingle_count(
        floor(col("common") / min_similarity - col("size") + 1e-6)
    )


@dataclass(frozen=True)
class CandidateGroups:
    """The materialised output of `group_members`, with methods to partition it into tiles.

    `tiles` and `heats` accept the members with any extra columns and return one row per tile assignment: `tile`,
    `probe`, `target`, `met_in` and the extra columns.
    """

    members: MaterializedFrame
    limits: SearchLimits

    @cached_property
    def crowded(self) -> MaterializedFrame | None:
        """The hot groups that must be split, or None if there are none or all members fit in one tile.

        Each row has the group's `count`, the number of `probes` and `targets` with at least one candidate, and
        cumulative counts by level.
        """
        if self.members.rows <= self.limits.tile_docs:
            return None
        memberships = self._leveled_seats(self.members.frame)
        hot_groups = store(
            memberships.groupBy("group")
            .count()
            .where(col("count") > self.limits.group_docs)
        )
        if not hot_groups.rows:
            return None
        hot_members = lookup(
            memberships,
            hot_groups.select("group"),
            ["group"],
            "doc",
            "left_semi",
            hot_groups.frame,
        )
        level_counts = (
            hot_members.groupBy("group", "own", "slack").count().groupBy("group")
        )
        histograms = level_counts.agg(
            F.sum("count").alias("count"), collect_list(struct("*")).alias("tally")
        )

        def running_total(condition: str) -> Column:
            sum_sql = f"aggregate(tally, 0L, (total, one) -> total + if({condition}, one.count, 0))"
            return expr(f"transform(sequence(0, {_LEVELS}), level -> {sum_sql})")

        totals = {
            "targets_below": running_total("one.own < level"),
            "probes_from": running_total("one.slack >= level"),
        }
        eligible_counts = {
            "probes": coalesce(get("probes_from", array_min("tally.own")), lit(0)),
            "targets": coalesce(
                get("targets_below", array_max("tally.slack") + 1), lit(0)
            ),
        }
        return store(
            histograms.withColumns(totals).withColumns(eligible_counts).drop("tally")
        )

    def crowded_probes(self) -> int:
        """Count probe memberships in groups whose grid has multiple rows and multiple columns."""
        if self.crowded is None:
            return 0
        return (
            self.crowded.frame.where(self._needs_heats).agg(F.sum("probes")).first()[0]
            or 0
        )

    def crowd(self) -> MaterializedFrame:
        """Return the `doc` and `role` of each document that belongs to a hot group."""
        return store(
            self._with_sizes(self._seats(self.members.frame), "left_semi")
            .select("doc", "role")
            .distinct()
        )

    def with_templates(
        self,
        profiles: MaterializedFrame,
        rare_shingle_groups: DataFrame,
        threshold: Fraction,
    ) -> CandidateGroups:
        """Convert hot groups to templates, and add the groups of documents that share rare shingles."""
        sized_df = self._with_sizes(self._seats(self.members.frame), "left").select(
            "doc", "role", "group", "count"
        )
        memberships = sized_df.unionByName(
            self._seats(rare_shingle_groups).drop("groups"), allowMissingColumns=True
        )
        members = memberships.groupBy("doc", "role").agg(
            collect_set(when(isnull("count"), col("group"))).alias("groups"),
            collect_set(when(isnotnull("count"), xxhash64("group"))).alias("templates"),
        )
        levels = {
            "own": _quantize_shingle_count(col("size") - col("common")),
            "slack": _max_own_shingle_level(lit(float(threshold))),
        }
        profiled_df = members.join(
            profiles.select("doc", "size", "common").for_join(), "doc", "left"
        )
        return CandidateGroups(store(profiled_df.withColumns(levels)), self.limits)

    def without_template_targets(self, docs: MaterializedFrame) -> CandidateGroups:
        """Exclude `docs` as targets for matches on common shingles."""
        return self._changed(docs, "own", when(isnull("listed"), col("own")))

    def reaching(self, min_similarities: MaterializedFrame) -> CandidateGroups:
        """Restrict the template candidates of each `doc` to those that can reach its minimum similarity, `floor`."""
        slack = when(isnull("floor"), col("slack")).otherwise(
            _max_own_shingle_level(col("floor"))
        )
        return self._changed(min_similarities, "slack", slack)

    def merged(self) -> CandidateGroups:
        """Merge each hot group into a larger one that already has most of its members, if that saves comparisons.

        A large cluster of near-duplicates falls into several groups that overlap almost entirely. Merging never
        loses a candidate pair, and avoids comparing the cluster several times.
        """
        if self.crowded is None or self.crowded.rows == 1:
            return self
        hot_members = self._with_sizes(self._seats(self.members.frame), "inner")
        largest_group = F.max(struct("count", "group")).alias("home")
        doc_groups = hot_members.groupBy("doc").agg(
            largest_group, collect_list("group").alias("groups")
        )
        overlap_counts = self._seats(doc_groups).groupBy("group", "home").count()
        merge_candidates = overlap_counts.groupBy("group").agg(
            max_by("home", struct("count", "home")).alias("home"),
            F.max("count").alias("at_home"),
            F.sum("count").alias("docs"),
        )
        reduces_cost = (
            "pow(home.count + docs - at_home, 2) < pow(home.count, 2) + pow(docs, 2)"
        )
        group_mapping = store(
            merge_candidates.where(reduces_cost).selectExpr(
                "group", "home.group as home"
            )
        )
        mapped_df = lookup(
            self._seats(self.members.frame),
            group_mapping,
            ["group"],
            "doc",
            "left",
            self.crowded.frame,
        )
        return self._from_seats(
            mapped_df.withColumn("group", coalesce("home", "group"))
        )

    def probing(self, docs: MaterializedFrame, listed: bool) -> CandidateGroups:
        """Keep the PROBE role only for documents in `docs` if `listed` is true, or only for the rest if it is false."""
        role = when(isnotnull("listed") == listed, col("role")).otherwise(
            col("role").bitwiseAND(~PROBE)
        )
        return self._changed(docs, "role", role)

    def tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles so that each probe-target pair in a group shares one tile if its levels require it.

        In a group's grid, a probe is replicated to the leading tiles of one row, and a target to those of one column.
        `met_in` lists the document's lower-ranked groups, because a pair belongs to the lowest group it shares.
        Templates rank above all other groups.
        """
        memberships = self._leveled_seats(members).withColumn(
            "met_in", F.slice("groups", 1, "seat")
        )
        if self.crowded is None:
            single_tile_columns = {
                "tile": xxhash64("group"),
                "probe": has_role(PROBE),
                "target": has_role(TARGET),
            }
            return memberships.withColumns(single_tile_columns)

        def build_position_sql(level: str, start: str, end: str) -> str:
            """Build SQL for a member's position on its grid axis, hashed into its level's range [`start`, `end`)."""
            return f"({start} + pmod(xxhash64(doc), if({level} is null, 1, {end} - {start})))"

        def grid_expr(expression: str, default: str) -> Column:
            return expr(f"if(probes is null, {default}, coalesce({expression}, 0))")

        probe_position = build_position_sql(
            "slack", "probes_from[slack + 1]", "probes_from[slack]"
        )
        target_position = build_position_sql(
            "own", "targets_below[own]", "targets_below[own + 1]"
        )
        grid_shape = {"height": self._cuts("probes"), "width": self._cuts("targets")}
        grid_positions = {
            "grid_row": grid_expr(f"{probe_position} * height div probes", "0"),
            "grid_column": grid_expr(f"{target_position} * width div targets", "0"),
            "along": grid_expr(
                "(targets_below[slack + 1] * width + targets - 1) div targets",
                "int(slack is not null)",
            ),
            "down": grid_expr(
                "(probes_from[own] * height + probes - 1) div probes",
                "int(own is not null)",
            ),
        }
        cells_sql = """array_union(
            if(along > 0, sequence(grid_row * width, grid_row * width + along - 1), array()),
            if(down > 0, sequence(grid_column, grid_column + (down - 1) * width, width), array()))"""
        grid_df = (
            self._with_sizes(memberships, "left")
            .withColumns(grid_shape)
            .where("height > 0 and width > 0")
            .withColumns(grid_positions)
        )
        return grid_df.withColumn("cell", explode(expr(cells_sql))).withColumns(
            {
                "tile": xxhash64("group", "cell"),
                "probe": expr("cell div width = grid_row and cell % width < along"),
                "target": expr("cell % width = grid_column and cell div width < down"),
            }
        )

    def heats(self, members: DataFrame, draw: int) -> DataFrame:
        """Assign each probe counted by `crowded_probes` to one small random tile in its group, seeded by `draw`."""
        memberships = self._with_sizes(self._leveled_seats(members), "inner")
        salt = pmod(
            xxhash64("doc", lit(draw)), ceil(col("probes") / self.limits.group_docs)
        )
        return memberships.where(
            self._needs_heats & expr("targets_below[slack + 1] > 0")
        ).withColumns(
            {
                "tile": xxhash64("group", salt),
                "probe": lit(True),
                "target": has_role(TARGET),
                "met_in": array().cast("array<long>"),
            }
        )

    @property
    def _needs_heats(self) -> Column:
        return least("probes", "targets") > self.limits.group_docs

    @staticmethod
    def _seats(members: DataFrame) -> DataFrame:
        return members.withColumn("group", explode("groups"))

    @staticmethod
    def _leveled_seats(members: DataFrame) -> DataFrame:
        """Explode groups, then templates, into memberships indexed by `seat`. A level is null if its role is not set."""
        if "templates" not in members.columns:
            defaults = {
                "templates": array().cast("array<long>"),
                "own": lit(0),
                "slack": lit(0),
            }
            members = members.withColumns(defaults)
        ranked_df = members.withColumn(
            "groups", concat(sort_array("groups"), sort_array("templates"))
        )
        in_template = col("seat") >= size("groups") - size("templates")
        levels = {
            level: when(has_role(role), when(in_template, col(level)).otherwise(0))
            for level, role in (("own", TARGET), ("slack", PROBE))
        }
        return ranked_df.select(
            "*", posexplode("groups").alias("seat", "group")
        ).withColumns(levels)

    def _changed(
        self, docs: MaterializedFrame, column: str, value: Column
    ) -> CandidateGroups:
        """Set a member column to `value`, which can reference the columns of `docs` and the `listed` match flag."""
        joined_df = self.members.frame.join(
            docs.for_join().withColumn("listed", lit(True)), "doc", "left"
        )
        return CandidateGroups(
            store(
                joined_df.withColumn(column, value).select(*self.members.frame.columns)
            ),
            self.limits,
        )

    def _from_seats(self, memberships: DataFrame) -> CandidateGroups:
        return CandidateGroups(store(_collect_groups_by_doc(memberships)), self.limits)

    def _with_sizes(self, memberships: DataFrame, how: str) -> DataFrame:
        return lookup(
            memberships,
            self.crowded,
            ["group"],
            "doc",
            how,
            key_sizes=self.crowded.frame,
        )

    def _cuts(self, axis: str) -> Column:
        """Return the split count for a grid axis. Splits replicate the other axis, so tiles grow once all cores are busy."""
        target_splits = math.ceil(
            2
            * math.sqrt(self.members.frame.sparkSession.sparkContext.defaultParallelism)
        )
        max_splits, min_splits = (
            ceil(col(axis) / limit)
            for limit in (self.limits.group_docs, self.limits.tile_docs)
        )
        return when(isnull(axis), 1).otherwise(
            least(max_splits, greatest(min_splits, lit(target_splits)))
        )
