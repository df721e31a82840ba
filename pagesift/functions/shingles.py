"""Tokenization, word n-grams ("shingles") and feature hashing for normalized text, plus signature serialization."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    regexp_like,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pagesift.settings import NUM_HASH_FEATURES, SIGNATURE_LENGTH

# A token is two or more consecutive lowercase letters or digits. Java matches listed characters faster than ranges.
TOKEN_PATTERN = f"[{ascii_lowercase}{digits}]{{2,}}"


def tokens(text_norm: Column | str) -> Column:
    """Extract tokens in order, including duplicates."""
    return regexp_extract_all(text_norm, lit(TOKEN_PATTERN), 0)


def has_shingles(text_norm: Column | str, ngram_size: int = 2) -> Column:
    """Check whether the text has enough tokens for at least one shingle."""
    return regexp_like(text_norm, lit(rf"(?s)\A(?>.*?{TOKEN_PATTERN}){{{ngram_size}}}"))


def shingles(words: Column | str, ngram_size: int = 2) -> Column:
    """Return the distinct n-grams of `ngram_size` tokens as space-separated strings."""
    return array_distinct(
        _ngrams(words, ngram_size, lambda acc, word: concat_ws(" ", acc, word))
    )


def shingle_hashes(text_norm: Column | str, ngram_size: int = 2) -> Column:
    """Return the distinct 64-bit hashes of the text's shingles."""
    if ngram_size == 1:
        return array_distinct(transform(tokens(text_norm), lambda word: xxhash64(word)))
    return array_distinct(
        _ngrams(tokens(text_norm), ngram_size, lambda acc, word: xxhash64(acc, word))
    )


def dedupe_by_feature_index(hashes: Column, num_features: int | None) -> Column:
    """Reduce `shingle_hashes` to one hash per distinct feature index. No-op if `num_features` is None."""
    if num_features is None:
        return hashes
    return array_distinct(
        transform(hashes, lambda value: xxhash64(pmod(value, lit(num_features))))
    )


def feature_indices(
    hashes: Column | str, num_features: int = NUM_HASH_FEATURES
) -> Column:
    """Return the sorted nonzero indices of the binary feature vector for a set of `shingle_hashes`."""
    indices = transform(
        hashes, lambda value: pmod(value, lit(num_features)).cast("int")
    )
    return sort_array(array_distinct(indices))


def signature_json(signature: Column | str) -> Column:
    """Serialize a signature to its JSON storage format, `[[n],[n],...]`."""
    return to_json(transform(signature, lambda value: array(value.cast("double"))))


def parse_signature(json: Column | str, length: int = SIGNATURE_LENGTH) -> Column:
    """Parse a serialized signature. Return null unless it is strict JSON with `length` single-number arrays."""
    whitespace = r"[ \t\r\n]*"
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    entries = ",".join(
        [rf"{whitespace}\[{whitespace}{number}{whitespace}\]{whitespace}"] * length
    )
    is_valid = regexp_like(json, lit(rf"\A{whitespace}\[{entries}\]{whitespace}\z"))
    return when(
        is_valid, regexp_extract_all(json, lit(number), 0).cast("array<double>")
    )


def _ngrams(
    words: Column | str, size: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Build n-grams by reducing each sliding window of `size` words with `combine`."""

    def build_ngrams(word_array: Column) -> Column:
        num_ngrams = greatest(F.size(word_array) - (size - 1), lit(0))
        shifted = (
            F.slice(word_array, offset + 1, num_ngrams) for offset in range(size)
        )
        return reduce(
            lambda acc, next_words: zip_with(acc, next_words, combine), shifted
        )

    return _evaluate_once(words, build_ngrams)


def _evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Pass `value` to `func` as a lambda variable so that Spark does not recompute it for every reference."""
    return transform(array(value), func)[0]
