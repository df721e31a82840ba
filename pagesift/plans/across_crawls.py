"""Cross-crawl duplicate handling. The transform leaves these duplicates because it processes each crawl separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)

from pagesift import schemas
from pagesift.functions.shingles import shingle_hashes
from pagesift.operators.buckets import with_signature
from pagesift.operators.cleaning import clean_docs, with_text_norm
from pagesift.operators.exact_copies import (
    DOC_ORDER,
    deduplicate_keep_first,
    filter_new_records,
    with_digest,
)
from pagesift.operators.near_copies import NearCopySearch
from pagesift.operators.numbering import number_rows
from pagesift.operators.per_crawl import collect_crawl_ids
from pagesift.operators.skew import join_many_to_many, lookup
from pagesift.operators.totals import sum_by_key, union_by_name
from pagesift.plans.transform import as_final_docs
from pagesift.settings import MINHASH_SIMILARITY, Cleaning, Similarity
from pagesift.sinks.warehouse import WarehouseTable, WriteMode
from pagesift.storage.scratch import store, store_by_column


def crawl_overlap(published: DataFrame) -> DataFrame:
    """Return the distinct text counts, shared text count and Jaccard overlap for each pair of crawls.

    Texts are first counted by the set of crawls that contain them, so pairs are generated per set rather than per
    text. A set has at most `per_crawl.MAX_CRAWLS` members.
    """
    crawl_ids = lit(collect_crawl_ids(published)).cast("array<string>")
    crawl_sets = (
        with_digest(published)
        .groupBy("digest")
        .agg(sort_array(collect_set("crawl_id")).alias("crawls"))
    )
    set_counts = store(crawl_sets.groupBy("crawls").count()).frame.withColumn(
        "crawl", explode("crawls")
    )

    shared = set_counts.withColumn("other", explode("crawls")).where("crawl < other")
    sizes = (
        set_counts.groupBy("crawl")
        .agg(F.sum("count").alias("texts"))
        .withColumn("other", explode(crawl_ids))
    )
    counts = sum_by_key(
        ["crawl_id_a", "crawl_id_b"],
        sizes.where("crawl < other").selectExpr(
            "crawl as crawl_id_a", "other as crawl_id_b", "texts as texts_a"
        ),
        sizes.where("other < crawl").selectExpr(
            "other as crawl_id_a", "crawl as crawl_id_b", "texts as texts_b"
        ),
        shared.selectExpr(
            "crawl as crawl_id_a", "other as crawl_id_b", "count as shared_texts"
        ),
    )
    return counts.withColumn(
        "overlap", expr("shared_texts / (texts_a + texts_b - shared_texts)")
    )


def page_history(
    published: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Classify each crawl's version of a URL against the previous one: new, unchanged, near_copy or rewritten.

    Rows are deduplicated per URL and crawl, keeping the first by `doc_id` and `text_norm`. They are combined before
    the shuffle, so a URL's window has at most one row per crawl. The similarity is null if a text has no shingles.
    """
    deduplicated = published.groupBy("crawl_id", "url").agg(
        F.min(struct("doc_id", "text_norm")).alias("first")
    )
    url_window = Window.partitionBy("url").orderBy("crawl_id")
    versions = deduplicated.select(
        "crawl_id",
        "url",
        "first.*",
        row_number().over(url_window).alias("version_no"),
        lag("crawl_id").over(url_window).alias("previous_crawl_id"),
        lag("first.text_norm").over(url_window).alias("previous_norm"),
    )
    shingles = {
        name: shingle_hashes(f"{name}_norm", similarity.ngram_size)
        for name in ("text", "previous")
    }
    shingled = versions.withColumns(shingles).withColumn(
        "shared", array_size(array_intersect("text", "previous"))
    )
    sizes = array_size("text"), array_size("previous")
    jaccard = when(least(*sizes) > 0, col("shared") / (sum(sizes) - col("shared")))
    kind = (
        when(col("version_no") == 1, "new")
        .when(col("text_norm") == col("previous_norm"), "unchanged")
        .when(col("jaccard_similarity") > float(similarity.threshold), "near_copy")
        .otherwise("rewritten")
    )
    return shingled.withColumn("jaccard_similarity", jaccard).select(
        "crawl_id",
        "url",
        "doc_id",
        "version_no",
        "previous_crawl_id",
        "jaccard_similarity",
        kind.alias("change_kind"),
    )


def merge_new_docs(
    docs: DataFrame, table: WarehouseTable, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Append the first clean occurrence of each text not already in `table`, and return the inserted documents.

    New ids continue from each crawl's highest id. The merge is idempotent: the append is atomic and new texts are
    identified against the table itself, so a rerun or restart never inserts a text twice.
    """
    existing = table.read(if_missing=schemas.FINAL_DOCS)
    unique = store(
        deduplicate_keep_first(
            with_digest(clean_docs(docs, cleaning)),
            ["digest"],
            ["crawl_id", *DOC_ORDER],
        )
    )
    new = number_rows(
        filter_new_records(unique, with_digest(existing), ["digest"]),
        ["crawl_id"],
        DOC_ORDER,
        "position",
    )

    # Only digests have been shuffled so far. Join the text back for just the new documents.
    texts = with_text_norm(
        docs.join(new.select("line_id", "position", "copies").for_join(), "line_id"),
        cleaning,
    )
    next_ids = store(
        existing.groupBy("crawl_id").agg((F.max("doc_id") + 1).alias("next_id"))
    )
    with_next_id = lookup(texts, next_ids, ["crawl_id"], "line_id", "left")
    numbered = with_next_id.withColumn(
        "doc_id", col("position") + coalesce("next_id", lit(0))
    )
    inserted = store_by_column(with_signature(numbered)).frame
    table.load(as_final_docs(inserted, dedup_method="exact"), WriteMode.APPEND)
    return inserted.selectExpr(
        "line_id", "crawl_id", "source_file", "url", "text_norm", "copies as copy_count"
    )


def find_warehouse_matches(
    docs: DataFrame,
    published: DataFrame,
    cleaning: Cleaning = Cleaning(),
    similarity: Similarity = MINHASH_SIMILARITY,
) -> DataFrame:
    """Find the published documents, in any crawl, that are exact or near duplicates of each survivor of `docs`.

    Published texts are deduplicated before the search, and neither side is compared with itself.
    """
    published = with_digest(published)
    existing = published.select("digest", "text_norm").dropDuplicates(["digest"])
    new = deduplicate_keep_first(
        with_digest(clean_docs(docs, cleaning)), carry=["text_norm"]
    ).select("line_id", "text_norm")
    search_cols = {"is_new": isnotnull("line_id"), "key": monotonically_increasing_id()}
    corpus = store(union_by_name([existing, new]).withColumns(search_cols))
    is_new = col("is_new")
    search = NearCopySearch(
        corpus,
        similarity,
        "key",
        ["is_new", "key"],
        scope=None,
        probes=is_new,
        targets=~is_new,
    )
    pairs = search.pairs(["digest", "line_id"])
    matches = store(
        pairs.selectExpr(
            "digest_a as digest", "line_id_b as line_id", "jaccard_similarity"
        )
    )

    published_ids = published.selectExpr(
        "digest", "crawl_id as published_crawl_id", "doc_id as published_doc_id"
    )
    joined = join_many_to_many(
        published_ids, matches, ["digest"], "published_doc_id", "line_id"
    )
    max_similarity = F.max("jaccard_similarity").alias("jaccard_similarity")
    return joined.groupBy("line_id", "published_crawl_id", "published_doc_id").agg(
        max_similarity
    )
