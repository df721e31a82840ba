"""Column expressions that parse URLs without ever raising. The scheme is optional, as most lists omit it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    split,
)

# Capture groups: host, path, query. Scheme, user info, port and fragment are not captured.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)(\?[^#]*)?"


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host without a trailing dot, or null if there is no host."""
    return nullif(rtrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def url_segments(url: Column | str) -> Column:
    """Extract the non-empty path segments."""
    return array_remove(split(rtrim(regexp_extract(url, _URL_PATTERN, 2)), "/"), "")


def url_query(url: Column | str) -> Column:
    """Extract the query string, including the leading `?`, or an empty string if there is none."""
    return rtrim(regexp_extract(url, _URL_PATTERN, 3))
