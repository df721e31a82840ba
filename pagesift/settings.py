"""Cleaning and deduplication settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

PREVIEW_CHARS = 140
NUM_HASH_FEATURES = 65_536
SIGNATURE_LENGTH = 4


class InvalidSetting(ValueError):
    """Raised when a setting has an invalid value."""


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(settings, name)
        if value is not None and value < 1:
            raise InvalidSetting(f"{name} must be at least 1, got {value}")


@dataclass(frozen=True)
class Cleaning:
    """Document filtering and text normalization settings.

    min_chars: minimum text length, both before and after normalization.
    max_chars: length to which stored and normalized texts are truncated; None disables truncation.
    blocked_words: drop documents whose URL contains any of these words (ASCII case-insensitive).
    strip_links: also remove links and standalone numbers during normalization.
    """

    min_chars: int = 200
    max_chars: int | None = 4000
    blocked_words: tuple[str, ...] = ("porn", "xxx", "adult")
    strip_links: bool = False

    def __post_init__(self) -> None:
        _require_positive(self, "max_chars")
        if self.min_chars < 0:
            raise InvalidSetting(
                f"min_chars must not be negative, got {self.min_chars}"
            )
        if isinstance(self.blocked_words, str) or not all(self.blocked_words):
            raise InvalidSetting("blocked_words must be a sequence of non-empty words")


@dataclass(frozen=True)
class MinHashTables:
    """MinHash LSH settings. Two documents are a candidate pair if all their hashes match in at least one table."""

    tables: int = 20
    hashes_per_table: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        _require_positive(self, "tables", "hashes_per_table")

    def recall_at(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.hashes_per_table) ** self.tables


@dataclass(frozen=True)
class SearchLimits:
    """Partitioning limits for the near-duplicate search. They bound task size without affecting recall.

    sample_docs: maximum number of documents sampled to estimate shingle frequencies.
    hot_bucket_docs: approximate document count at which a bucket is too skewed to collect in one task.
    group_docs: groups with more documents than this are split into tiles.
    tile_docs: upper bound on the average number of documents along one side of a tile.
    """

    sample_docs: int = 500_000
    hot_bucket_docs: int = 20_000
    group_docs: int = 2048
    tile_docs: int = 8192

    def __post_init__(self) -> None:
        _require_positive(
            self, "sample_docs", "hot_bucket_docs", "group_docs", "tile_docs"
        )


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate matching criteria and search strategy.

    max_distance: exclusive upper bound on the Jaccard distance between two shingle sets.
    ngram_size: words per shingle.
    num_features: if set, hash shingles into this many features and compare the feature indices instead.
    minhash: MinHash LSH settings for a cheaper search that misses a few pairs; None runs an exact search.
    """

    max_distance: float = 0.25
    ngram_size: int = 2
    num_features: int | None = None
    minhash: MinHashTables | None = None
    limits: SearchLimits = SearchLimits()

    def __post_init__(self) -> None:
        _require_positive(self, "ngram_size", "num_features")
        if not 0 < self.threshold < 1:
            raise InvalidSetting(
                f"max_distance must lie between 0 and 1, got {self.max_distance}"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity a pair must exceed, as a Fraction to avoid floating-point error at the boundary."""
        return 1 - Fraction(self.max_distance).limit_denominator(1_000_000)


MINHASH_SIMILARITY = Similarity(minhash=MinHashTables())


@dataclass(frozen=True)
class TrialCaps:
    """Per-crawl sample limits for trial runs. Each applies independently; None means unlimited."""

    max_files: int | None = None
    max_docs_per_file: int | None = None
    max_survivors: int | None = None

    def __post_init__(self) -> None:
        _require_positive(self, "max_files", "max_docs_per_file", "max_survivors")


NO_CAPS = TrialCaps()
TRIAL_CAPS = TrialCaps(max_files=10, max_docs_per_file=300, max_survivors=2000)
