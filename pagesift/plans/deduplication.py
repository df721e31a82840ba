"""Per-crawl cleaning and deduplication of parsed documents.

Terminology used throughout the library:

clean: passes the minimum length and URL blocklist filters, and is still long enough after normalisation.
survivor: the first clean document in its crawl with a given normalised text, ordered by file name, URL and line.
removed: a survivor that is a near duplicate of any earlier survivor, whether or not that one is also removed.
kept: a survivor that is not removed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    encode,
    isnotnull,
    length,
    lit,
    nullif,
    when,
)

from pagesift.functions.text import cut, digest
from pagesift.operators.cleaning import clean_docs, passes_filters, with_text_norm
from pagesift.operators.exact_copies import (
    CRAWL_DEDUP_KEY,
    deduplicate_keep_first,
    join_to_survivors,
    with_digest,
)
from pagesift.operators.near_copies import NearCopySearch
from pagesift.settings import Cleaning, Similarity
from pagesift.storage.scratch import MaterializedFrame, store

# Break ties between equally similar matches by ascending URL.
MATCH_PREFERENCE = ("url",)


@dataclass(frozen=True, eq=False)
class Deduplication:
    """Lazily computed deduplication stages for `docs`, which must have the columns of `schemas.PARSED_DOCS`."""

    docs: DataFrame
    cleaning: Cleaning = Cleaning()
    similarity: Similarity = Similarity()

    @cached_property
    def clean(self) -> DataFrame:
        """The clean documents with `text_norm` and its `digest`."""
        return with_digest(clean_docs(self.docs, self.cleaning))

    @cached_property
    def survivors(self) -> MaterializedFrame:
        """The survivors with their number of `copies`. The raw text is dropped to avoid shuffling it."""
        return store(
            deduplicate_keep_first(self.clean, carry=["text_len", "text_norm"]),
            release_shuffles=True,
        )

    @cached_property
    def search(self) -> NearCopySearch:
        return NearCopySearch(self.survivors, self.similarity)

    @cached_property
    def best_matches(self) -> MaterializedFrame:
        """Each removed document with its most similar earlier match."""
        return store(self.search.best_matches(MATCH_PREFERENCE))

    def removed(self) -> DataFrame:
        """Return `crawl_id`, `line_id` and `url` of the removed documents.

        Cheaper than `best_matches` for very large duplicate clusters.
        """
        return self.search.sufficient_matches().selectExpr(
            "crawl_id", "line_id_b as line_id", "url_b as url"
        )

    def kept(self) -> DataFrame:
        return self.survivors.frame.join(
            store(self.removed().select("line_id")).for_join(), "line_id", "left_anti"
        )

    def outcomes(self) -> DataFrame:
        """Return the `outcome` of every input row: filtered, exact_copy, near_copy or kept.

        `copy_of` is the `line_id` of the row it duplicates, and `similarity` is a near duplicate's Jaccard similarity.
        """
        masked = self.docs.withColumn(
            "text", when(passes_filters(self.cleaning), col("text"))
        )
        # Give each filtered row a unique join key, so that these rows do not skew the join.
        key = when(col("long_enough"), digest("text_norm")).otherwise(
            encode(F.hex("line_id"), "utf-8")
        )
        keyed = with_text_norm(masked, self.cleaning).select(
            "line_id", "crawl_id", "long_enough", key.alias("digest")
        )

        duplicated = store(
            self.survivors.where("copies > 1")
            .select(*CRAWL_DEDUP_KEY, "copies", survivor="line_id")
            .frame
        )
        matches = self.best_matches.select(
            line_id="line_id_b", near="line_id_a", similarity="jaccard_similarity"
        )
        joined = join_to_survivors(
            keyed, duplicated, CRAWL_DEDUP_KEY, "line_id", "left"
        )
        joined = joined.join(matches.for_join(), "line_id", "left").withColumn(
            "exact", nullif("survivor", "line_id")
        )
        outcome = (
            when(~col("long_enough"), "filtered")
            .when(isnotnull("exact"), "exact_copy")
            .when(isnotnull("near"), "near_copy")
            .otherwise("kept")
        )
        copy_of = coalesce("exact", "near").alias("copy_of")
        return joined.select(
            "line_id", "crawl_id", outcome.alias("outcome"), copy_of, "similarity"
        )


def deduplicate_corpus(
    corpus: DataFrame,
    key: str = "doc_id",
    cleaning: Cleaning = Cleaning(),
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return deduplication outcomes for any table with a unique integer `key` and a `text` column.

    Smaller keys count as earlier. There are no URLs to filter on, so filtered rows get the outcome 'too_short'.
    """
    docs = corpus.select(
        col(key).alias("line_id"),
        *(lit("").alias(name) for name in ("crawl_id", "source_file", "url")),
        length("text").alias("text_len"),
        cut("text", cleaning.max_chars).alias("text"),
    )
    outcomes = (
        Deduplication(docs, cleaning, similarity)
        .outcomes()
        .replace("filtered", "too_short", "outcome")
    )
    return outcomes.select(
        col("line_id").alias(key), "outcome", "copy_of", "similarity"
    )
