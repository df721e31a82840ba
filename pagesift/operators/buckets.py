"""Column expressions for bucket keys and MinHash signatures. Only documents that share a bucket become candidates."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    shiftleft,
    shiftright,
)

from pagesift.functions.shingles import dedupe_by_feature_index, shingle_hashes
from pagesift.kernels import buckets as kernel
from pagesift.kernels.batches import slice_by_bytes
from pagesift.kernels.sets import Sets
from pagesift.session import set_default_arrow_batch_size
from pagesift.settings import SIGNATURE_LENGTH, MinHashTables, Similarity

_MAX_COMMON_SHINGLES = 500_000
_SLICE_BYTES = 256 << 10
_FINGERPRINT_BITS = 8


def similarity_shingles(similarity: Similarity) -> Column:
    """Return the shingle set of `text_norm` that is used to compute similarity."""
    return dedupe_by_feature_index(
        shingle_hashes("text_norm", similarity.ngram_size), similarity.num_features
    )


def minhash_buckets(shingles: Column | str, layout: MinHashTables) -> Column:
    """Compute one bucket key per MinHash table. Keys depend only on the document, so they can be stored and reused."""
    return _apply_key_udf(
        "minhash_keys", shingles, lambda sets: kernel.minhash_keys(sets, layout)
    )


def pack_fingerprints(keys: Column, layout: MinHashTables) -> Column:
    """Pack the low bits of each `minhash_buckets` key into a single long that is cheap to shuffle."""
    bits = _fingerprint_bits(layout)
    zero = lit(0).cast("long")
    return aggregate(
        keys,
        zero,
        lambda acc, key: shiftleft(acc, bits).bitwiseOR(key.bitwiseAND(2**bits - 1)),
    )


def unpack_fingerprints(packed: Column | str, layout: MinHashTables) -> Column:
    """Unpack `pack_fingerprints` output into an array. Documents that share a table key match in at least one position."""
    bits = _fingerprint_bits(layout)
    return array(
        *(
            shiftright(packed, bits * table).bitwiseAND(2**bits - 1)
            for table in range(layout.tables)
        )
    )


def _fingerprint_bits(layout: MinHashTables) -> int:
    return min(_FINGERPRINT_BITS, 64 // layout.tables)


def minhash_signature(shingles: Column | str) -> Column:
    """Compute the four-value MinHash signature stored with each document, or null if it has no shingles.

    The hash functions are fixed, so signatures are comparable across rows, crawls and runs.
    """
    return _apply_key_udf(
        "minhash_signature",
        shingles,
        lambda sets: kernel.compute_minhash_signatures(sets, SIGNATURE_LENGTH),
    )


def with_signature(docs: DataFrame, ngram_size: int = 2) -> DataFrame:
    """Add the MinHash `signature` of `text_norm`, unless the column already exists."""
    if "signature" in docs.columns:
        return docs
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "signature", minhash_signature(shingle_hashes("text_norm", ngram_size))
    )


def with_minhashes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Add the `signature` and `buckets` columns for a MinHash search, shingling `text_norm` only once."""
    set_default_arrow_batch_size(docs.sparkSession)
    hashed_df = docs.withColumn(
        "_shingles", shingle_hashes("text_norm", similarity.ngram_size)
    )
    buckets = minhash_buckets(
        dedupe_by_feature_index(col("_shingles"), similarity.num_features),
        similarity.minhash,
    )
    return hashed_df.withColumns(
        {"signature": minhash_signature("_shingles"), "buckets": buckets}
    ).drop("_shingles")


def shingle_commonness(shingles: Column, sample: DataFrame) -> np.ndarray:
    """Build a frequency table (at most 8 MB) of the common shingles in `sample`, such as menu and footer boilerplate."""
    counts = (
        sample.select(explode(shingles).alias("shingle")).groupBy("shingle").count()
    )
    top_shingles = (
        counts.where("count > 1")
        .orderBy(desc("count"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
    )
    return kernel.build_frequency_table(
        top_shingles["shingle"].to_numpy(), top_shingles["count"].to_numpy()
    )


def rare_pair_buckets(
    shingles: Column, frequencies: Broadcast, similarity: Similarity
) -> Column:
    """Build keys from pairs of rare shingles. Given the same `shingle_commonness` table, near-duplicates always share one.

    With feature hashing, keys use triples instead, because no hashed feature stays rare in a large input.
    """
    threshold = similarity.threshold
    use_triples = similarity.num_features is not None
    return _apply_key_udf(
        "rare_pair_keys",
        shingles,
        lambda sets: kernel.rare_pair_keys(
            sets, threshold, frequencies.value, use_triples
        ),
    )


def _apply_key_udf(
    udf_name: str, shingles: Column | str, key_func: Callable[[Sets], Sets]
) -> Column:
    """Apply `key_func` as an Arrow UDF, in chunks that fit the CPU cache. Empty sets yield null."""

    def compute_keys(sets: pa.Array) -> pa.Array:
        parts = [
            key_func(Sets.from_arrow(chunk))
            for chunk in slice_by_bytes(sets, _SLICE_BYTES)
        ]
        keys = Sets(
            np.concatenate([part.sizes for part in parts]),
            np.concatenate([part.values for part in parts]),
        )
        return keys.to_arrow(nulls=pa.array(keys.sizes == 0))

    compute_keys.__name__ = udf_name
    return arrow_udf(compute_keys, "array<long>")(shingles)
