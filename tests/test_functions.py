"""Tests for column functions and settings validation."""

import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import NGram, RegexTokenizer
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, sort_array

from pagesift import Cleaning, MinHashTables, Similarity, TrialCaps
from pagesift.functions import shingles, urls
from pagesift.functions.crawl_time import crawl_date, crawl_timestamp
from pagesift.functions.text import normalized
from pagesift.operators.buckets import minhash_signature
from pagesift.operators.cleaning import with_filter_verdict
from tests import brute_force, made_up
from tests.support import make_df, session_settings


def evaluate_column(spark, column, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return df.select(column.alias("result")).toArrow()["result"].to_pylist()


@pytest.fixture(scope="module")
def jumbled_texts():
    rng = random.Random(0)
    fragments = [
        *"aZ9 \t\n\v\\_.:/éİKßΣ\x85\N{HERB}",
        "ab",
        "12",
        "http://",
        "HTTPS://",
        "WWW.",
        "  ",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ] + ["abc " * 1200]


def test_normalization_matches_reference(spark, jumbled_texts):
    assert evaluate_column(spark, normalized("value"), jumbled_texts) == [
        *map(brute_force.normalize, jumbled_texts)
    ]
    without_links = normalized("value", Cleaning(strip_links=True))
    assert evaluate_column(spark, without_links, jumbled_texts) == [
        *map(brute_force.normalize_without_links, jumbled_texts)
    ]


def test_truncation_runs_after_trim_and_can_be_disabled(spark):
    assert evaluate_column(
        spark, normalized("value", Cleaning(max_chars=4)), [" abc def", None]
    ) == ["abc ", None]
    assert evaluate_column(
        spark, normalized("value", Cleaning(max_chars=None)), ["A" * 9000]
    ) == ["a" * 9000]


@pytest.mark.parametrize("size", [1, 2, 3])
def test_shingles(spark, jumbled_texts, size):
    texts = [*map(brute_force.normalize, jumbled_texts)]
    expected = [sorted(brute_force.shingles(text, size)) for text in texts]
    assert (
        evaluate_column(
            spark, sort_array(shingles.shingles(shingles.tokens("value"), size)), texts
        )
        == expected
    )
    assert evaluate_column(
        spark, F.size(shingles.shingle_hashes("value", size)), texts
    ) == [*map(len, expected)]
    assert evaluate_column(spark, shingles.has_shingles("value", size), texts) == [
        *map(bool, expected)
    ]


def test_shingles_match_spark_ml_transformers(spark, jumbled_texts):
    texts_df = spark.createDataFrame(
        pa.table({"value": [*map(brute_force.normalize, jumbled_texts)]})
    )
    tokenized_df = RegexTokenizer(
        inputCol="value", outputCol="words", pattern=r"\W+", minTokenLength=2
    ).transform(texts_df)
    bigrams_df = NGram(inputCol="words", outputCol="bigrams").transform(tokenized_df)
    assert bigrams_df.where(
        array_distinct("bigrams") != shingles.shingles(shingles.tokens("value"))
    ).isEmpty()


@pytest.mark.parametrize("shift", [5, 20, 40])
def test_minhash_collision_rate_approximates_jaccard_similarity(spark, shift):
    signature = minhash_signature(shingles.shingle_hashes("value"))
    signatures_a, signatures_b = (
        np.array(
            evaluate_column(
                spark,
                signature,
                [made_up.words(f"topic{i}", 61, start) for i in range(1000)],
            )
        )
        for start in (0, shift)
    )
    similarity = (60 - shift) / (60 + shift)
    assert (signatures_a == signatures_b).mean() == pytest.approx(similarity, abs=0.03)
    assert (signatures_a == signatures_b).any(axis=1).mean() == pytest.approx(
        1 - (1 - similarity) ** 4, abs=0.04
    )


def test_domains_are_extracted_without_normalization(spark):
    cases = {
        "http://u@H:8?q": "u@H:8?q",
        "HTTP://h/": "",
        "ftp://a/?to=http://b/c": "b",
        "": "",
        None: None,
    }
    assert evaluate_column(spark, urls.domain("value"), list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("words", "expected"),
    [
        (("c++", "a.b"), [("blocked", "a.b"), ("passed", None)]),
        ((), [("passed", None), ("passed", None)]),
    ],
)
def test_blocked_words_are_matched_literally(spark, words, expected):
    pages_df = make_df(
        spark,
        "crawl_docs",
        [made_up.page("short", url=url) for url in ("x/A.B/c++", "x/aXb/cc/adult")],
    )
    verdicts_df = with_filter_verdict(
        pages_df, Cleaning(min_chars=5, blocked_words=words)
    )
    assert [
        (row.verdict, row.blocked_word) for row in verdicts_df.collect()
    ] == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Auckland"])
def test_crawl_time_is_independent_of_session_time_zone(spark, zone):
    file_names = [
        *made_up.EDGE_CASE_FILE_NAMES,
        made_up.DEFAULT_SOURCE_FILE,
        "CC-MAIN-00000101000000-",
        "CC-MAIN-20250309023000-",
    ]
    expected = [*map(brute_force.timestamp, file_names)]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_column(spark, crawl_timestamp("value"), file_names) == expected
        assert evaluate_column(spark, crawl_date("value"), file_names) == [
            ts and ts.date() for ts in expected
        ]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Cleaning, {"max_chars": 0}),
        (Cleaning, {"blocked_words": "word"}),
        (Cleaning, {"blocked_words": ("",)}),
        (Similarity, {"max_distance": 0}),
        (Similarity, {"max_distance": 1}),
        (Similarity, {"ngram_size": 0}),
        (MinHashTables, {"tables": 0}),
        (TrialCaps, {"max_files": 0}),
    ],
)
def test_invalid_settings_are_rejected(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
