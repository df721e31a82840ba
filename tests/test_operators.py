"""Tests for skew handling, ranking, sampling and graph operators."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from pagesift.operators.graph import connected_components, resolve_roots
from pagesift.operators.sampling import sample_crawl_files
from pagesift.operators.skew import HOT_KEY_SETTING, top_n_per_group, lookup
from pagesift.storage.scratch import BROADCAST_SETTING, store
from tests.support import get_executed_plan, session_settings


@pytest.fixture
def uncoalesced(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large, uncoalesced, how):
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 500, 1)) as key"
    )
    lookup_df = spark.range(400).selectExpr("id as key", "id * 2 as value")
    with session_settings(spark, {HOT_KEY_SETTING: "50"}):
        joined_df = lookup(skewed_df, store(lookup_df), ["key"], "id", how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max_partition_size(joined_df) < 2500


def test_broadcast_depends_on_measured_size(spark):
    wide_table = store(spark.range(10).selectExpr("id", "repeat('x', 1000) as text"))
    with session_settings(spark, {BROADCAST_SETTING: "5000"}):
        assert "Broadcast" not in get_executed_plan(
            spark.range(10**9).join(wide_table.for_join(), "id")
        )
        assert "Broadcast" in get_executed_plan(
            spark.range(10**9).join(wide_table.select("id").for_join(), "id")
        )


def test_top_n_per_group(spark):
    df = spark.range(5000).selectExpr("id", "nullif(least(id % 50, 2), 0) as key")
    top_rows = top_n_per_group(df, ["key"], [desc("id")], 2).collect()
    assert set(top_rows) == {
        (4950, None, 1),
        (4900, None, 2),
        (4951, 1, 1),
        (4901, 1, 2),
        (4999, 2, 1),
        (4998, 2, 2),
    }


def test_resolve_roots_handles_long_chains(spark):
    edges_df = spark.range(1, 700).selectExpr(
        "string(id % 2) as crawl", "id + 1 as node", "id - 1 as target"
    )
    actual = {
        row.node: (row.root, row.hops)
        for row in resolve_roots(edges_df, "crawl").collect()
    }
    assert actual == {node: (node % 2, node // 2) for node in range(2, 701)}


def test_connected_components_across_partitions(spark, uncoalesced):
    nodes = random.Random(0).sample(range(-500, 500), 1000)
    path, star = nodes[:600], nodes[600:]
    edges = [*zip(path, path[1:]), *((max(star), node) for node in star)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    ).frame.collect()
    assert sorted(actual) == sorted(
        (node, min(comp)) for comp in (path, star) for node in comp if node != min(comp)
    )


def test_sampling_depends_only_on_seed_and_file_names(spark):
    files_df = spark.range(300).selectExpr(
        "string(id % 3) as crawl_id", "string(id) as source_file"
    )

    def sample(df, seed=None):
        sampled_df = sample_crawl_files(df, 10, seed).where("crawl_id = '1'")
        return sorted(sampled_df.select("pick_no", "source_file").collect())

    assert (
        sample(files_df)
        == sample(files_df.where("crawl_id = '1'").repartition(7), seed="1:10")
        != sample(files_df, seed="42")
    )
    assert [name for _, name in sample(files_df)] == sorted(
        name for _, name in sample(files_df)
    )


def test_file_sampling_is_uniform(spark):
    files_df = spark.range(20_000).selectExpr(
        "string(id div 20) as crawl_id", "string(id % 20) as source_file"
    )
    counts = sample_crawl_files(files_df, 5).groupBy("source_file").count().collect()
    assert len(counts) == 20 and all(200 < row["count"] < 300 for row in counts)
