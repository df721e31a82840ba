"""Text normalization for duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring,
    trim,
    unhex,
)

from pagesift.settings import PREVIEW_CHARS, Cleaning

# The only non-ASCII characters whose Unicode lowercase form contains an ASCII letter.
_LOWERS_TO_ASCII = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i\N{COMBINING DOT ABOVE}",
    "\N{KELVIN SIGN}": "k",
}

# Patterns to replace with a space, applied in order. \p{Alnum} and (?i) cover ASCII only.
_SEPARATORS = (r"[^\p{Alnum}\\]+",)
_LINKS_NUMBERS_AND_SEPARATORS = (
    r"(?i)https?://\S+",
    r"(?i)www\.\S+",
    r"(?<!\p{Alnum})\d++(?!\p{Alnum})",
    r"\P{Alnum}+",
)


def cut(text: Column | str, max_chars: int | None) -> Column:
    """Truncate text to `max_chars` code points. None means no limit."""
    return substr(text, lit(1)) if max_chars is None else substring(text, 1, max_chars)


def preview(text: Column | str) -> Column:
    """Truncate text to the preview length used in reports."""
    return cut(text, PREVIEW_CHARS)


def normalized(text: Column | str, cleaning: Cleaning = Cleaning()) -> Column:
    """Normalize text to lowercase ASCII words separated by single spaces, trimmed and then truncated.

    Backslashes, numbers and words within URLs are kept unless `cleaning.strip_links` is set. Lowercasing runs
    last, when only ASCII remains, which is faster and locale-independent.
    """
    for upper, lower in _LOWERS_TO_ASCII.items():
        text = replace(text, lit(upper), lit(lower))
    for pattern in (
        _LINKS_NUMBERS_AND_SEPARATORS if cleaning.strip_links else _SEPARATORS
    ):
        text = regexp_replace(text, pattern, " ")
    return F.lower(cut(trim(text), cleaning.max_chars))


def digest(text: Column | str) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as a compact shuffle or join key.

    Null text maps to empty bytes. With a nullable key, a join would hash each text again for its null check.
    """
    return coalesce(unhex(sha2(text, 256)), lit(b""))
