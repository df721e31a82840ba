"""Point-in-time URL filtering: apply blocklists and allowlists as of each capture's fetch time.

Timestamped entries are converted to keyed validity intervals. Each capture generates the few lookup keys that could
match it, so no URL is compared against a full list. The as-of join is an equi-join on the key and a time bin about
as wide as the interval, so a capture joins to only a few of an entry's intervals, however often the entry changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log2,
    md5,
    sequence,
    size,
    split,
    struct,
    to_date,
    transform,
    unhex,
    unix_micros,
    when,
)

from pagesift.llm.frames import PassthroughFrame
from pagesift.llm.urls import url_host, url_query, url_segments
from pagesift.operators.skew import lookup
from pagesift.storage.scratch import store

# Ordered from least to most specific.
SCOPES = ["domain", "host", "url"]
VERDICTS = ["allow", "block"]
_ENTRY_KEY = ["list_name", "verdict", "scope", "pattern", "labels", "depth"]
_REPORTED_COLUMNS = ["list_name", "scope", "pattern", "valid_from", "valid_to"]
# Time bins are 2 ** scale microseconds wide, where scale is a multiple of this step. The top scale covers all time.
_SCALE_STEP = 6
_ALL_TIME = 63


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the lists' change history into one row per entry and validity interval.

    `entries` has these columns:
    list_name, verdict: the list, and the entry's action (`block` or `allow`).
    scope, pattern: a `domain` (including subdomains) or a `host`, each with an optional path prefix, or a single
        `url`. Schemes, ports and fragments are ignored, and hosts are case-insensitive.
    effective_at, listed: when the entry was added to the list (true) or removed from it (false).

    Returns the first four columns, with the pattern normalised, plus `valid_from` (inclusive) and `valid_to`
    (exclusive). A null bound is open-ended, and a change with no timestamp sorts first. Duplicate changes have no
    effect, and an addition takes precedence over a removal with the same timestamp. Rows with no host, a null
    `listed`, or an unknown scope or verdict are ignored.
    """
    return _compute_intervals(entries).drop("labels", "depth")


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Evaluate each capture against the `entries` active at its fetch time (see `build_validity_intervals`).

    Adds `blocked`, `n_entries` (the number of active matching entries), and the deciding entry's `list_name`,
    `scope`, `pattern`, `valid_from` and `valid_to`. The most specific entry takes precedence: longest host, then
    deepest path, then narrowest scope. Ties go to block entries, then to the list name that sorts last.

    Returns one row per input row, so duplicates are preserved. A capture is not blocked if no active entry matches
    it, or if its URL is null or has no host. Captures with no timestamp are evaluated against the current lists.
    Other columns pass through unless an output column has the same name.
    """
    intervals = store(
        _compute_intervals(entries).withColumn(
            "key", concat_ws(" ", "scope", "pattern")
        )
    )
    max_labels, max_depth = intervals.frame.agg(
        F.max("labels"), F.max(expr("if(scope = 'url', 0, depth)"))
    ).first()

    passthrough = PassthroughFrame(
        captures, url=url_column, fetched_at=col(time_column).try_cast("timestamp")
    )
    fetch_time_key = coalesce(unix_micros("fetched_at").cast("string"), lit(""))
    capture_id = unhex(md5(concat_ws(" ", fetch_time_key, "url")))
    keyed_df = passthrough.frame.withColumns(
        {"capture": capture_id, "spread": passthrough.spread}
    )
    url_parts = (
        url_host("url").alias("host"),
        url_segments("url").alias("segments"),
        url_query("url").alias("query"),
    )
    distinct_captures = store(
        keyed_df.groupBy("capture", "fetched_at", *url_parts).count()
    ).frame

    lookup_keys = distinct_captures.where(isnotnull("host")).select(
        "capture",
        "fetched_at",
        explode(_build_lookup_keys(max_labels or 1, max_depth or 0)).alias("key"),
    )
    precedence = struct(
        "labels",
        "depth",
        array_position(lit(SCOPES), col("scope")),
        "verdict",
        *_REPORTED_COLUMNS,
    )
    verdicts = store(
        _join_as_of(lookup_keys, intervals.frame)
        .groupBy("capture")
        .agg(count("*").alias("n_entries"), F.max(precedence).alias("entry"))
        .select(
            "capture",
            "n_entries",
            "entry.verdict",
            *(f"entry.{name}" for name in _REPORTED_COLUMNS),
        )
    )
    return passthrough.restore(
        lookup(keyed_df, verdicts, ["capture"], "spread", "left", distinct_captures),
        {
            "blocked": col("verdict").eqNullSafe("block"),
            "n_entries": coalesce("n_entries", lit(0)),
            **{name: name for name in _REPORTED_COLUMNS},
        },
    )


def _join_as_of(keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture's lookup keys to the validity intervals that contain its fetch time."""

    def to_time_bin(time_column: str) -> Column:
        return expr(
            f"if(scale = {_ALL_TIME}, 0, shiftright(unix_micros({time_column}), scale))"
        )

    scale_steps = ceil(
        log2(unix_micros("valid_to") - unix_micros("valid_from")) / _SCALE_STEP
    )
    scaled_df = intervals.withColumn(
        "scale", least(scale_steps * _SCALE_STEP, lit(_ALL_TIME)).cast("int")
    )
    scales = store(scaled_df.groupBy("key").agg(collect_set("scale").alias("scales")))
    interval_bins = store(
        scaled_df.withColumn(
            "period",
            explode(sequence(to_time_bin("valid_from"), to_time_bin("valid_to"))),
        )
    )

    probes = (
        lookup(keys, scales, ["key"], "capture")
        .withColumn("scale", explode("scales"))
        .drop("scales")
    )
    has_started = coalesce(col("valid_from") <= col("fetched_at"), lit(True))
    not_expired = isnull("valid_to") | (col("fetched_at") < col("valid_to"))
    probe_bins = store(
        probes.withColumn("period", to_time_bin("fetched_at")).where(
            isnotnull("period")
        )
    ).frame
    return lookup(
        probe_bins, interval_bins, ["key", "scale", "period"], "capture"
    ).where(has_started & not_expired)


def _compute_intervals(entries: DataFrame) -> DataFrame:
    host = url_host("pattern")
    segments = url_segments("pattern")
    query = when(col("scope") == "url", url_query("pattern")).otherwise("")
    is_valid = (
        isnotnull(host)
        & isnotnull("listed")
        & col("scope").isin(SCOPES)
        & col("verdict").isin(VERDICTS)
    )
    changes = (
        entries.where(is_valid)
        .groupBy(
            "list_name",
            "verdict",
            "scope",
            concat(concat_ws("/", host, segments), query).alias("pattern"),
            size(split(host, r"\.")).alias("labels"),
            size(segments).alias("depth"),
            col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max(col("listed").cast("boolean")).alias("listed"))
    )
    transitions = store(
        _with_adjacent_value(changes, "listed", "before", -1)
        .where("not (listed <=> before)")
        .drop("before")
    )
    return (
        _with_adjacent_value(transitions.frame, "valid_from", "valid_to", 1)
        .where("listed")
        .drop("listed")
    )


def _with_adjacent_value(
    changes: DataFrame, column: str, name: str, offset: int
) -> DataFrame:
    """Add `name`, the value of `column` in the entry's next (`offset` 1) or previous (`offset` -1) change.

    Changes are first windowed by entry and day. Only each day's first and last rows go through the per-entry window,
    which keeps its partitions small.
    """
    daily_window = Window.partitionBy(*_ENTRY_KEY, to_date("valid_from")).orderBy(
        "valid_from"
    )
    is_boundary = isnull(lag("listed").over(daily_window)) | isnull(
        lead("listed").over(daily_window)
    )
    flagged_df = changes.withColumns(
        {"edge": is_boundary, name: lead(struct(column), offset).over(daily_window)}
    )
    cross_day_value = lead(struct(column), offset).over(
        Window.partitionBy(*_ENTRY_KEY).orderBy("valid_from")
    )
    boundary_df = flagged_df.where("edge").withColumn(
        name, coalesce(name, cross_day_value)
    )
    return (
        flagged_df.where("not edge")
        .union(boundary_df)
        .withColumn(name, col(name)[column])
        .drop("edge")
    )


def _build_lookup_keys(max_labels: int, max_depth: int) -> Column:
    """Build every lookup key that could match the URL, up to the length of the longest entry."""
    labels = split("host", r"\.")
    domain_keys = transform(
        sequence(lit(1), least(size(labels), lit(max_labels))),
        lambda n_labels: concat(
            lit("domain "), array_join(F.slice(labels, -n_labels, n_labels), ".")
        ),
    )
    site_keys = array_append(domain_keys, concat(lit("host "), "host"))
    depths = sequence(lit(0), least(size("segments"), lit(max_depth)))

    def append_path_prefixes(site_key: Column) -> Column:
        return transform(
            depths,
            lambda depth: concat_ws("/", site_key, F.slice("segments", 1, depth)),
        )

    url_key = concat(lit("url "), concat_ws("/", "host", "segments"), "query")
    return array_append(flatten(transform(site_keys, append_path_prefixes)), url_key)
