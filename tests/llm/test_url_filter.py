"""Test the temporal URL list join against a per-capture replay of the list history. All sites are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

import pyarrow as pa

from pagesift.llm import url_filter
from pagesift.llm.url_filter import SCOPES, filter_captures, build_validity_intervals
from tests.llm import corpus
from tests.support import assert_rows_equal

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["list_name", "verdict", "scope", "pattern"], "string")
    | {"effective_at": TIMESTAMP_TYPE, "listed": "bool"}
)
HOSTS = [
    "example",
    "a.example",
    "www.a.example",
    "x.www.a.example",
    "nota.example",
    "b.test",
]
PATHS = ["", "/", "/ads", "/ads/", "/adsense", "/ads/1", "/ads/1?page=2", "/Ads"]


def timestamp_at_hour(hour):
    return (
        None
        if hour is None
        else datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hour)
    )


def make_url_lists_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(ENTRY_SCHEMA.names, row)) for row in rows], ENTRY_SCHEMA
        )
    )


def make_captures_df(spark, rows):
    return corpus.frame(
        spark, rows, url="string", fetched_at=TIMESTAMP_TYPE, blocked="string"
    ).drop("text", "doc_id")


def parse_url(url):
    parts = urlsplit(url if "//" in url else f"//{url}")
    return (
        tuple((parts.hostname or "").rstrip(".").split(".")),
        tuple(filter(None, parts.path.split("/"))),
        parts.query,
    )


def expected_verdict(history, url, fetched_at):
    labels, segments, query = parse_url(url or "")
    state = {}
    for list_name, verdict, scope, pattern, effective_at, listed in sorted(
        history, key=lambda row: (row[4] or timestamp_at_hour(-99), row[5])
    ):
        pattern_labels, pattern_segments, pattern_query = parse_url(pattern)
        host_matches = pattern_labels == (
            labels[-len(pattern_labels) :] if scope == "domain" else labels
        )
        path_matches = segments[: len(pattern_segments)] == pattern_segments
        if scope == "url":
            path_matches = (segments, query) == (pattern_segments, pattern_query)
        if (
            host_matches
            and path_matches
            and (None in (effective_at, fetched_at) or effective_at <= fetched_at)
        ):
            state[
                len(pattern_labels),
                len(pattern_segments),
                SCOPES.index(scope),
                verdict,
                list_name,
            ] = listed
    active = sorted(entry for entry, listed in state.items() if listed)
    *_, verdict, list_name = active[-1] if active else (None, None)
    return {
        "blocked": verdict == "block",
        "n_entries": len(active),
        "list_name": list_name,
    }


def test_random_histories_match_reference_on_large_data_code_paths(spark, as_if_large):
    rng = random.Random(6)
    hours = [None, *range(0, 100, 7)]
    choices = [
        ["one", "two"],
        ["block", "block", "allow"],
        SCOPES,
        [host + path for host in HOSTS for path in PATHS],
    ]
    entries = [tuple(map(rng.choice, choices)) for _ in range(40)]
    history = [
        (*rng.choice(entries), timestamp_at_hour(rng.choice(hours)), rng.random() < 0.4)
        for _ in range(400)
    ]
    url_templates = ["https://{}{}", "HTTP://user:secret@{}.:8080{}#top"]
    urls = [
        template.format(host.upper(), path)
        for template in url_templates
        for host in HOSTS
        for path in PATHS
    ]
    urls += [
        None,
        "",
        "https:///ads",
        "https://" + "sub." * 3000 + "a.example" + "/ads" * 3000,
    ]
    rows = [
        {"url": url, "fetched_at": timestamp_at_hour(rng.choice(hours))}
        for url in urls * 8 + urls[:1] * 300
    ]

    expected = [
        row | expected_verdict(history, row["url"], row["fetched_at"])
        for row in corpus.with_passthrough_columns(rows)
    ]
    result = filter_captures(
        make_captures_df(spark, rows), make_url_lists_df(spark, history)
    )
    assert_rows_equal(
        result.drop("scope", "pattern", "valid_from", "valid_to"), expected
    )
    assert {(row["blocked"], row["n_entries"] > 1) for row in expected} >= {
        (True, True),
        (False, True),
        (False, False),
    }


def test_builds_validity_intervals_from_change_history(spark):
    changes = [
        (None, True),
        (1, True),
        (2, False),
        (3, False),
        (30, True),
        (30, False),
        (31, True),
        (60, True),
    ]
    changes += [(61, None), (90, False), (91, True)]
    history = [
        (
            "ads",
            "block",
            "domain",
            "HTTP://A.example./x/",
            timestamp_at_hour(hour),
            listed,
        )
        for hour, listed in changes
    ]
    for verdict, scope, pattern in [
        (None, "host", "b"),
        ("block", "tld", "b"),
        ("block", "host", None),
    ]:
        history.append(("ads", verdict, scope, pattern, None, True))
    expected = [
        {
            "pattern": "a.example/x",
            "valid_from": timestamp_at_hour(start),
            "valid_to": timestamp_at_hour(end),
        }
        for start, end in [(None, 2), (30, 90), (91, None)]
    ]
    assert_rows_equal(
        build_validity_intervals(make_url_lists_df(spark, history * 2)).drop(
            "list_name", "verdict", "scope"
        ),
        expected,
    )


def test_frequently_changing_entry_does_not_cause_join_explosion(spark, monkeypatch):
    history = [
        ("flaky", "block", "host", "a.example", timestamp_at_hour(hour), hour % 2 == 0)
        for hour in range(4000)
    ]
    rows = [
        {"url": "https://a.example/", "fetched_at": timestamp_at_hour(hour + 0.5)}
        for hour in range(4000)
    ]
    joined_dfs = []
    original_lookup = url_filter.lookup
    monkeypatch.setattr(
        url_filter,
        "lookup",
        lambda *args: joined_dfs.append(original_lookup(*args)) or joined_dfs[-1],
    )
    result = filter_captures(
        make_captures_df(spark, rows), make_url_lists_df(spark, history)
    ).select("fetched_at", "blocked")
    assert_rows_equal(
        result, [row | {"blocked": hour % 2 == 0} for hour, row in enumerate(rows)]
    )
    assert max(joined_df.count() for joined_df in joined_dfs) < 20 * len(rows)


def test_empty_tables(spark):
    captures_df = make_captures_df(
        spark, [{"url": "https://a.example/", "fetched_at": timestamp_at_hour(0)}]
    )
    assert filter_captures(captures_df, make_url_lists_df(spark, [])).select(
        "blocked", "n_entries"
    ).collect() == [(False, 0)]
    entry = ("ads", "block", "domain", "a.example", None, True)
    assert (
        filter_captures(
            make_captures_df(spark, []), make_url_lists_df(spark, [entry])
        ).collect()
        == []
    )
