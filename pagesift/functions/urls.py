"""Domain extraction and blocklist matching for page URLs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract, regexp_like, regexp_substr

# Matches a lowercase HTTP(S) scheme. Group 1 captures everything up to the next slash.
DOMAIN_PATTERN = r"https?://([^/]+)"


def domain(url: Column | str) -> Column:
    """Extract the URL's host, preserving case, port and user info. Return '' if there is none."""
    return regexp_extract(url, DOMAIN_PATTERN, 1)


def is_blocked(url: Column | str, blocked_words: Sequence[str]) -> Column:
    """Check whether the URL contains any of `blocked_words` as a substring. Return null for a null URL."""
    return regexp_like(url, _build_keyword_pattern(blocked_words))


def blocked_word(url: Column | str, blocked_words: Sequence[str]) -> Column:
    """Return the leftmost blocked word in the URL, lowercased, or null if there is none."""
    return lower(regexp_substr(url, _build_keyword_pattern(blocked_words)))


def _build_keyword_pattern(keywords: Sequence[str]) -> Column:
    never_matches = "(?!)"
    return lit("(?i)" + ("|".join(map(re.escape, keywords)) or never_matches))
