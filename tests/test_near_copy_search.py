"""Test that near-duplicate search results are unchanged when a cluster far exceeds the per-task size limit."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from pagesift import MinHashTables, SearchLimits, Similarity
from pagesift.functions.shingles import shingle_hashes
from pagesift.operators.buckets import similarity_shingles, minhash_buckets
from pagesift.operators.near_copies import NearCopySearch
from pagesift.plans import near_reports
from pagesift.plans.deduplication import Deduplication
from tests import brute_force, made_up
from tests.support import assert_rows_equal, make_df, session_settings

SMALL_SEARCH_LIMITS = SearchLimits(hot_bucket_docs=50, group_docs=16, tile_docs=32)
PAGES = made_up.shuffle_and_assign_ids(
    [
        made_up.page(text)
        for text in made_up.make_near_duplicates("template", 260, edits=6)
    ]
    + [made_up.page(made_up.words("chain", 60, 3 * step)) for step in range(80)]
    + [
        made_up.page(made_up.words("menu", 45) + " " + made_up.words(f"own{i}", 15))
        for i in range(60)
    ]
)


@pytest.fixture(scope="module")
def true_pairs():
    return brute_force.pairs(PAGES)


@pytest.fixture(
    scope="module", params=[None, MinHashTables(40, 2)], ids=["rare pairs", "minhash"]
)
def crowded(request, spark):
    similarity = Similarity(minhash=request.param, limits=SMALL_SEARCH_LIMITS)
    dedup = Deduplication(make_df(spark, "crawl_docs", PAGES), similarity=similarity)
    assert dedup.search._groups.crowded is not None
    return dedup


def to_pair_rows(pairs):
    return [
        {
            "line_id_a": a["line_id"],
            "line_id_b": b["line_id"],
            "jaccard_similarity": float(score),
        }
        for a, b, score in pairs
    ]


def select_ids_and_similarity(pairs_df):
    return pairs_df.select("line_id_a", "line_id_b", "jaccard_similarity")


def test_each_pair_is_found_once(crowded, true_pairs, as_if_large):
    assert_rows_equal(
        select_ids_and_similarity(crowded.search.pairs()), to_pair_rows(true_pairs)
    )


def test_tile_size_is_bounded(crowded):
    groups = crowded.search._groups
    max_tile_size = (
        groups.tiles(groups.members.frame)
        .groupBy("tile")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_tile_size <= 3 * SMALL_SEARCH_LIMITS.tile_docs


def test_best_matches(spark, crowded, true_pairs):
    worst_first = sorted(
        true_pairs,
        key=lambda pair: (-pair[2], pair[0]["url"], pair[0]["doc_id"]),
        reverse=True,
    )
    best_by_id = {pair[1]["line_id"]: pair for pair in worst_first}
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            select_ids_and_similarity(crowded.search.best_matches(["url"])),
            to_pair_rows(best_by_id.values()),
        )


def test_sufficient_matches_remove_same_documents_as_all_pairs(crowded, true_pairs):
    actual = [
        tuple(row)
        for row in select_ids_and_similarity(
            crowded.search.sufficient_matches()
        ).collect()
    ]
    assert sorted(line_id_b for _, line_id_b, _ in actual) == sorted(
        {b["line_id"] for _, b, _ in true_pairs}
    )
    assert set(actual) <= {tuple(row.values()) for row in to_pair_rows(true_pairs)}


@pytest.mark.parametrize("inclusive", [False, True])
def test_pair_counts(crowded, true_pairs, inclusive):
    threshold = Counter(score for _, _, score in true_pairs).most_common(1)[0][0]
    counts = Counter(
        (b["line_id"], int(score >= threshold if inclusive else score > threshold))
        for _, b, score in true_pairs
    )
    expected = [
        {"line_id_b": line_id_b, "level": level, "pairs": count}
        for (line_id_b, level), count in counts.items()
    ]
    assert_rows_equal(
        crowded.search.pair_counts([threshold], inclusive).drop("crawl_id"), expected
    )


def test_clustering_needs_far_fewer_edges_than_pairs(crowded, true_pairs):
    cluster_by_id = {
        page["line_id"]: [page] for pair in true_pairs for page in pair[:2]
    }
    for a, b, _ in true_pairs:
        if cluster_by_id[a["line_id"]] is not cluster_by_id[b["line_id"]]:
            merged = cluster_by_id[a["line_id"]] + cluster_by_id[b["line_id"]]
            cluster_by_id.update({page["line_id"]: merged for page in merged})
    degree = Counter(page["line_id"] for pair in true_pairs for page in pair[:2])
    expected = [
        {
            "line_id": line_id,
            "family_id": min(members, key=brute_force.place)["line_id"],
            "family_size": len(members),
            "match_count": degree[line_id],
        }
        for line_id, members in cluster_by_id.items()
    ]
    assert_rows_equal(
        near_reports.find_near_dup_families(crowded).drop("crawl_id"), expected
    )
    assert crowded.search.links().count() < len(true_pairs) / 2


def build_single_site_groups(spark, minhash):
    boilerplate = made_up.words("menu", 40)
    pages = made_up.shuffle_and_assign_ids(
        [
            made_up.page(f"{boilerplate} {made_up.words(f'own{i}', 50)}")
            for i in range(300)
        ]
    )
    similarity = Similarity(minhash=minhash, limits=SMALL_SEARCH_LIMITS)
    return Deduplication(
        make_df(spark, "crawl_docs", pages), similarity=similarity
    ).search._groups


def test_shared_boilerplate_produces_no_rare_pair_candidates(spark):
    assert build_single_site_groups(spark, None).members.rows == 0


def count_comparisons(groups, crowded_only=False):
    """Return the number of probe-target pairs, summed over tiles."""
    tile_members_df = groups.tiles(groups.members.frame)
    tile_members_df = (
        tile_members_df.where("probes is not null") if crowded_only else tile_members_df
    )
    pair_counts_df = tile_members_df.groupBy("tile").agg(
        (count_if("probe") * count_if("target")).alias("pairs")
    )
    return pair_counts_df.agg(F.sum("pairs")).first()[0] or 0


def test_shared_boilerplate_needs_no_comparisons_in_oversized_minhash_groups(spark):
    assert (
        count_comparisons(
            build_single_site_groups(spark, MinHashTables(40, 2)), crowded_only=True
        )
        == 0
    )


def build_search(spark, texts, minhash):
    pages = made_up.shuffle_and_assign_ids(
        [made_up.page(text, source_file=f"file{i % 7}") for i, text in enumerate(texts)]
    )
    similarity = Similarity(minhash=minhash, limits=SMALL_SEARCH_LIMITS)
    return (
        pages,
        Deduplication(
            make_df(spark, "crawl_docs", pages), similarity=similarity
        ).search,
    )


@pytest.mark.parametrize(
    "minhash", [None, MinHashTables()], ids=["rare pairs", "minhash"]
)
def test_comparison_count_is_roughly_linear_for_templated_site(spark, minhash):
    template = made_up.words("template", 80)
    unique_suffixes = [made_up.words(f"own{i}", 20) for i in range(900)]
    near_dup_suffixes = [made_up.words(f"own{i}", 18) for i in range(100)] + [
        "nearly bare",
        "almost nothing more",
    ]
    pages, search = build_search(
        spark,
        [f"{template} {suffix}" for suffix in unique_suffixes + near_dup_suffixes],
        minhash,
    )
    assert_rows_equal(
        select_ids_and_similarity(search.pairs()),
        to_pair_rows(brute_force.pairs(pages)),
    )
    assert count_comparisons(search._groups) < 40 * len(pages)


@pytest.mark.parametrize(
    "minhash", [None, MinHashTables()], ids=["rare pairs", "minhash"]
)
def test_best_match_comparison_count_is_roughly_linear_for_near_identical_pages(
    spark, minhash
):
    pages, search = build_search(
        spark, [f"{made_up.words('form', 80)} item{i}" for i in range(600)], minhash
    )
    assert_rows_equal(
        select_ids_and_similarity(search.best_matches(["url"])),
        brute_force.build_duplicate_audit(pages),
    )
    assert count_comparisons(search._narrowed(["url"])) < 40 * len(pages)


def test_minhash_search_finds_exactly_the_matches_sharing_a_key(spark):
    layout = MinHashTables(2, 4)
    pages, search = build_search(
        spark, made_up.make_near_duplicates("template", 150, edits=6), layout
    )
    keyed_df = search.docs.frame.select(
        "line_id", minhash_buckets(shingle_hashes("text_norm"), layout)
    )
    keys_by_id = {
        line_id: set(bucket_keys) for line_id, bucket_keys in keyed_df.collect()
    }
    matches = brute_force.pairs(pages)
    expected = [
        pair
        for pair in matches
        if keys_by_id[pair[0]["line_id"]] & keys_by_id[pair[1]["line_id"]]
    ]
    assert 0 < len(expected) < len(matches)
    for limits in (SMALL_SEARCH_LIMITS, SearchLimits()):
        pairs_df = NearCopySearch(
            search.docs, Similarity(minhash=layout, limits=limits)
        ).pairs()
        assert_rows_equal(select_ids_and_similarity(pairs_df), to_pair_rows(expected))


@pytest.mark.parametrize(
    "minhash", [None, MinHashTables(4, 1)], ids=["no tables", "single hashes"]
)
def test_unrelated_pages_rarely_become_candidates_with_feature_hashing(spark, minhash):
    rng = random.Random(0)
    texts = [
        " ".join(f"word{rng.randrange(5000)}" for _ in range(100)) for _ in range(600)
    ]
    pages_df = make_df(
        spark,
        "crawl_docs",
        made_up.shuffle_and_assign_ids([made_up.page(text) for text in texts]),
    )
    groups = Deduplication(
        pages_df, similarity=Similarity(num_features=16_384, minhash=minhash)
    ).search._groups
    assert groups.tiles(groups.members.frame).count() < len(texts) / 10


@pytest.mark.parametrize(
    ("tables", "limits"),
    [(2, SearchLimits()), (2, SMALL_SEARCH_LIMITS), (8, SearchLimits())],
)
def test_single_hash_tables_find_exactly_the_hashed_feature_matches_sharing_a_key(
    spark, tables, limits
):
    texts = [*made_up.make_near_duplicates("template", 60, edits=6)]
    texts += [
        made_up.words(f"topic{i}", 60, start) for i in range(150) for start in (0, 8)
    ]
    pages_df = make_df(
        spark,
        "crawl_docs",
        made_up.shuffle_and_assign_ids([made_up.page(text) for text in texts]),
    )
    similarity = Similarity(
        num_features=4096, minhash=MinHashTables(tables, 1), limits=limits
    )
    search = Deduplication(pages_df, similarity=similarity).search
    features = similarity_shingles(similarity)
    keyed_df = search.docs.frame.withColumns(
        {"features": features, "keys": minhash_buckets(features, similarity.minhash)}
    )
    docs = keyed_df.orderBy(*search.order).collect()
    candidate_pairs = [
        (a, b) for a, b in combinations(docs, 2) if set(a["keys"]) & set(b["keys"])
    ]
    scored_pairs = [
        (a, b, brute_force.jaccard(set(a.features), set(b.features)))
        for a, b in candidate_pairs
    ]
    expected = [pair for pair in scored_pairs if pair[2] > similarity.threshold]
    assert len(expected) > 150
    assert_rows_equal(select_ids_and_similarity(search.pairs()), to_pair_rows(expected))


def test_search_only_matches_probes_against_targets(crowded, true_pairs):
    is_odd = col("line_id") % 2 != 0
    search = NearCopySearch(
        crowded.survivors, crowded.similarity, probes=is_odd, targets=~is_odd
    )
    expected = [
        pair
        for pair in true_pairs
        if pair[0]["line_id"] % 2 == 0 and pair[1]["line_id"] % 2
    ]
    assert_rows_equal(select_ids_and_similarity(search.pairs()), to_pair_rows(expected))
    assert search.sufficient_matches().count() == len(
        {b["line_id"] for _, b, _ in expected}
    )


@pytest.mark.parametrize(
    ("size", "distance"),
    [(1, Fraction(1, 3)), (2, Fraction(9, 10)), (4, Fraction(1, 20))],
)
def test_custom_ngram_size_and_max_distance(spark, size, distance):
    pages = made_up.make_edge_case_pages()
    dedup = Deduplication(
        make_df(spark, "crawl_docs", pages),
        similarity=Similarity(float(distance), size),
    )
    assert_rows_equal(
        select_ids_and_similarity(dedup.search.pairs()),
        to_pair_rows(brute_force.pairs(pages, size, 1 - distance)),
    )


def test_near_duplicates_of_removed_page_are_also_removed(spark):
    chain = [
        made_up.page(made_up.words("chain", 60, 6 * i), line_id=i, url=f"u{i}")
        for i in range(3)
    ]
    outcomes_df = (
        Deduplication(make_df(spark, "crawl_docs", chain)).outcomes().orderBy("line_id")
    )
    assert outcomes_df.select("outcome", "copy_of").collect() == [
        ("kept", None),
        ("near_copy", 0),
        ("near_copy", 1),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.shuffle.partitions": "1"},
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ansi.enabled": "false",
        },
    ],
)
def test_result_is_independent_of_partitioning_and_session_config(spark, settings):
    pages = made_up.make_edge_case_pages()
    with session_settings(spark, settings):
        deduplicated_df = Deduplication(
            make_df(spark, "crawl_docs", pages[::-1]).repartition(5)
        ).kept()
        assert_rows_equal(
            deduplicated_df.select("line_id"), brute_force.final_docs(pages)
        )
