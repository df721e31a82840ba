"""Shingle frequency profiles for documents in hot groups, with frequencies counted across all of those documents.

A shingle is *common* if its document frequency exceeds the group size limit, as with menus and templates. The
rest are a document's rare (*own*) shingles. Two matching documents either share a rare shingle, which is cheap to
join on because few documents contain it, or match on common shingles alone. In the latter case their similarity
is at most

    common(b) / (size(b) + own(a))

This upper bound prunes nearly all candidate pairs from a templated site without comparing them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pagesift.operators.buckets import minhash_buckets
from pagesift.operators.skew import lookup
from pagesift.settings import Similarity
from pagesift.storage.scratch import MaterializedFrame, disable_broadcast, store

_DUPLICATES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class HotGroupProfiles:
    """Per-document shingle statistics for hot groups.

    `profiles` has one row per document, with `doc`, `role`, `size`, the number of `common` shingles, and:

    own_keys: keys of the rare, non-unique shingles selected by the prefix filter.
    twins: a hash shared by documents with the same size and the same common shingles (template duplicates).
    common_buckets: bucket keys computed from the common shingles alone (MinHash search only).
    """

    profiles: MaterializedFrame

    @classmethod
    def of(cls, docs: DataFrame, similarity: Similarity) -> HotGroupProfiles:
        """Build profiles from `docs`, which must have the columns `doc`, `role`, `scope` and `shingles`."""
        shingles = docs.select(
            "doc", "role", "scope", explode("shingles").alias("shingle")
        )
        shingles = shingles.withColumn("key", xxhash64("scope", "shingle")).drop(
            "scope"
        )
        counts = store(shingles.groupBy("key").count().where("count > 1"))
        is_common = col("count") > similarity.limits.group_docs
        grouped_by_doc = lookup(
            shingles, counts, ["key"], "doc", "left", counts.frame
        ).groupBy("doc", "role")
        profiles = grouped_by_doc.agg(
            count("*").alias("size"),
            count_if(isnull("count")).alias("unique"),
            bit_xor(when(is_common, col("key"))).alias("template"),
            collect_list(when(is_common, col("shingle"))).alias("common"),
            sort_array(collect_list(when(~is_common, struct("count", "key")))).alias(
                "own"
            ),
        )

        # Prefix filter: with shingles sorted rarest first, any match must share at least one shingle in the prefix.
        numerator = similarity.threshold.numerator
        denominator = similarity.threshold.denominator
        prefix_length = expr(
            f"int(greatest(size - size * {numerator} div {denominator} - `unique`, 0))"
        )
        columns = [
            size("common").alias("common"),
            F.slice("own.key", 1, prefix_length).alias("own_keys"),
            xxhash64("template", "size").alias("twins"),
        ]
        if similarity.minhash:
            columns.append(
                minhash_buckets("common", similarity.minhash).alias("common_buckets")
            )
        return cls(store(profiles.select("doc", "role", "size", *columns)))

    def own_buckets(self) -> DataFrame:
        """Return (`doc`, `role`, `bucket`) rows in which all matches that share a rare shingle share a bucket."""
        return self.profiles.frame.select(
            "doc", "role", explode("own_keys").alias("bucket")
        )

    def outdone(
        self, docs: DataFrame, order: Sequence[str], prefer: Sequence[str]
    ) -> MaterializedFrame:
        """Return each `doc` dominated by an earlier template duplicate that wins every tie-break against it.

        A dominated document is never the best match on common shingles alone. In a MinHash search, where `docs`
        has a `buckets` column, a duplicate is only guaranteed to share a bucket with that document's matches if
        its `buckets` equal its `common_buckets`. Nearly all pages generated from one template are dominated.
        """
        profiles = self.profiles.frame
        can_dominate = expr(
            "common_buckets = buckets"
            if "common_buckets" in profiles.columns
            else "true"
        )
        rank = struct(*dict.fromkeys([*prefer, *order]))
        salt = pmod(
            xxhash64("doc"), lit(self.profiles.rows // _DUPLICATES_PER_TASK + 1)
        )
        preceding_rows = (
            Window.partitionBy("twins", salt)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        profiled_docs = profiles.drop("role", "size", "common", "own_keys").join(
            disable_broadcast(docs), "doc"
        )
        is_dominated = F.min(when(can_dominate, rank)).over(preceding_rows) < rank
        return store(
            profiled_docs.select("doc", is_dominated.alias("beaten"))
            .where("beaten")
            .select("doc")
        )
