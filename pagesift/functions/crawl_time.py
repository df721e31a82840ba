"""Parse the crawl time from an archive's file name. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    try_to_timestamp,
    unix_seconds,
    when,
)

# Pattern and format of the start time in an archive's file name. Group 1 captures the timestamp.
TIMESTAMP_PATTERN = r"CC-MAIN-(\d{14})-"
TIMESTAMP_FORMAT = "yyyyMMddHHmmss"
_SECONDS_PER_DAY = 86_400


def crawl_timestamp(file_name: Column | str) -> Column:
    """Parse the first timestamp in the file name as UTC. Return null if it is missing or invalid."""
    timestamp_str = regexp_extract(file_name, TIMESTAMP_PATTERN, 1)
    utc_timestamp_str = when(timestamp_str >= "0001", concat(timestamp_str, lit("Z")))
    return try_to_timestamp(utc_timestamp_str, lit(TIMESTAMP_FORMAT + "X"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def crawl_date(file_name: Column | str) -> Column:
    """Return the UTC date of `crawl_timestamp`."""
    return utc_day(crawl_timestamp(file_name))
