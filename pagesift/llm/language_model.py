"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998), trained in Spark without pruning.

Training first assigns an id to each word. Each order, from highest to lowest, is then counted in one shuffle keyed by
the hash of the full n-gram. Counts are pre-aggregated map-side, so frequent words and contexts cause no skew. Each
reducer writes one shard of sorted hash arrays to the shared folder, where scoring tasks memory-map it.

Kneser-Ney also needs each n-gram's continuation count (the number of distinct preceding words) and the count
distribution of its successors. If all longer n-grams occurred once, both could be derived from the n-gram's raw
count. So only *repeated* n-grams emit corrections for the next lower order, and the many singletons are never
shuffled twice.

Use a *routed* model when the folder cannot be memory-mapped, or the counts are too large for one machine to cache.
It identifies words by hash instead of by vocabulary id, and scoring shuffles the n-grams to their shards. No task
then needs more than one shard, at the cost of larger shuffles. The scores are identical.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, lit, pmod

from pagesift.llm.frames import PassthroughFrame, apply_chunked_udf, chunk_slices
from pagesift.llm.kernels.arrays import (
    to_struct_array,
    concat_ranges,
    reduce_rows,
    find_run_starts,
)
from pagesift.llm.kernels.gram_counts import NgramCounts, get_ngram_order
from pagesift.llm.kernels.hash_arrays import ShardedHashTable, narrowed, hash_rows
from pagesift.llm.kernels.words import LOWER_CASE, split_words
from pagesift.llm.routed_lookup import PrefetchedTable, with_routed_lookups
from pagesift.settings import InvalidSetting
from pagesift.storage.folders import Folder
from pagesift.storage.scratch import (
    create_session_folder,
    short_lived_stores,
    staging_folder,
    store,
)

BASE_SMOOTHING = 0.1
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_BEGIN, _END = 1, 2
_CHUNK_BYTES = 3 << 20
_METADATA_FILE = "model.json"
_BLOCKS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.binary(), "tally": pa.list_(pa.int64())}
)
_BLOCKS_DDL = "shard int, block binary, tally array<long>"
# The `tally` column holds count statistics: the number of entries with count 1, 2, 3, 4 and 5+, then the total count.
_STATS_LENGTH = 6
# The raw count plus the five corrections from the next higher order.
_CORRECTED_COUNTS = 6


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, represented by the location and metadata of its tables.

    `shard_bits` and `discounts` have one entry per order. `vocabulary_size` and `train_tokens` include the end-of-text
    token. Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown token.
    """

    folder: str
    shard_bits: list[int]
    fan_out_bits: int
    discounts: list[list[float]]
    unigram_tally: list[int]
    vocabulary_size: int
    train_tokens: int
    routed: bool = False

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load the model that `train_kneser_ney` saved to `folder`."""
        model_folder = Folder(spark, folder)
        return cls(
            **json.loads(model_folder.read_text(_METADATA_FILE))
            | {"folder": model_folder.uri}
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Score each full text. Only routed models require a shuffle. Adds these columns:

        n_tokens, n_known: the token count (words plus the end token), and how many of them were seen in training.
        score, perplexity: the log10 probability, and 10 ** (-score / n_tokens).
        base_score: the baseline log10 probability under a unigram model with additive smoothing of 0.1.

        A null or empty text consists of just the end token. Rows are scored independently, so duplicates are
        preserved. Other columns pass through, unless an output column has the same name.
        """
        tables = _get_model_tables(self.folder, self.shard_bits, self.fan_out_bits)
        scorer = _Scorer(
            self.discounts,
            self.unigram_tally,
            self.vocabulary_size,
            self.train_tokens,
            self.routed,
        )
        result_schema = (
            "struct<n_tokens long, n_known long, base_score double, score double>"
        )
        passthrough = PassthroughFrame(docs, text=text_column)
        if self.routed:
            scored = with_routed_lookups(
                passthrough.frame,
                passthrough.spread,
                tables,
                scorer.sought,
                scorer.score_chunk,
                result_schema,
                _CHUNK_BYTES,
            )
        else:
            score_fn = partial(scorer.score_chunk, tables)
            scored = passthrough.frame.withColumn(
                "found",
                apply_chunked_udf(
                    score_fn, result_schema, "text", chunk_bytes=_CHUNK_BYTES
                ),
            )
        outputs = {
            name: col("found")[name] for name in scored.schema["found"].dataType.names
        }
        return passthrough.restore(
            scored,
            outputs | {"perplexity": 10 ** (-outputs["score"] / outputs["n_tokens"])},
        )


@dataclass(frozen=True)
class _Scorer:
    """The model parameters and scoring logic that are serialized to executors."""

    discounts: list[list[float]]
    unigram_tally: list[int]
    vocabulary_size: int
    train_tokens: int
    routed: bool

    def sought(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct lookup hashes for each table of a routed model. Its vocabulary uses the unigram hashes."""
        tokens, bounds = _tokenize(texts)
        orders = range(1, len(self.discounts) + 1)
        ngram_hashes = [
            np.sort(hash_rows(_extract_ngrams(tokens, bounds, order)[1]))
            for order in orders
        ]
        return [
            hashes[find_run_starts(hashes)]
            for hashes in (ngram_hashes[0], *ngram_hashes)
        ]

    def score_chunk(
        self, all_tables: Sequence[ShardedHashTable | PrefetchedTable], texts: pa.Array
    ) -> pa.Array:
        vocabulary, *tables = all_tables
        tokens, bounds = _tokenize(texts)
        token_ids, train_counts = _lookup_tokens(tokens, vocabulary)
        singletons, doubletons, *three_plus, total = self.unigram_tally
        probability = np.full(len(tokens), 1 / (self.vocabulary_size + 1))
        context_stats = np.array([[total, singletons, doubletons, sum(three_plus)]])
        context_indices = np.zeros(len(tokens), np.int64)

        for order, (table, discounts) in enumerate(zip(tables, self.discounts), 1):
            starts, words = _extract_ngrams(
                tokens if self.routed else token_ids, bounds, order
            )
            hashes, ngram_idx = np.unique(hash_rows(words), return_inverse=True)
            rows = table.find(hashes)[1]
            discounted_counts = (
                rows[:, 0] - np.array([0, *discounts])[np.minimum(rows[:, 0], 3)]
            )
            inv_totals = np.divide(
                1,
                context_stats[:, 0],
                out=np.zeros(len(context_stats)),
                where=context_stats[:, 0] > 0,
            )
            backoff = np.where(
                inv_totals > 0,
                context_stats[:, 1:] @ np.array(discounts) * inv_totals,
                1,
            )

            context = context_indices[starts]
            last = starts + (order - 1)
            probability[last] = (
                discounted_counts[ngram_idx] * inv_totals[context]
                + backoff[context] * probability[last]
            )
            context_stats, context_indices[starts] = rows[:, 1:], ngram_idx

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[bounds[:-1]] = 0
            return reduce_rows(np.add, values, bounds)

        base_total = self.train_tokens + BASE_SMOOTHING * (self.vocabulary_size + 1)
        return to_struct_array(
            n_tokens=np.diff(bounds) - 1,
            n_known=sum_per_text(np.minimum(train_counts, 1)),
            base_score=sum_per_text(
                np.log10((train_counts + BASE_SMOOTHING) / base_total)
            ),
            score=sum_per_text(np.log10(probability)),
        )


def train_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    text_column: str = "text",
    folder: str | None = None,
    shard_grams: int = 1 << 20,
    fan_out_bits: int = 8,
    routed: bool | None = None,
) -> KneserNeyModel:
    """Train a model on all n-grams in `docs`. Texts are split on ASCII whitespace, with A-Z lowercased.

    folder: an empty or nonexistent folder shared by all executors. Defaults to a session-scoped folder.
    shard_grams: the approximate maximum number of n-grams merged by one task.
    fan_out_bits: limits both the blocks a task splits its counts into and the files per table to 2 ** fan_out_bits,
        which keeps batches large at any scale. Higher shard counts require additional shuffles.
    routed: whether to build a routed model. Defaults to True if the folder is not mounted, e.g. on HDFS or S3.

    Null texts are treated as empty, and duplicate rows are counted each time. An order with too little data to
    estimate discounts uses FALLBACK_DISCOUNTS. With no input rows, every token is unknown and has probability 1.
    """
    if min(order, shard_grams, fan_out_bits) < 1:
        raise InvalidSetting("order, shard_grams and fan_out_bits must be at least 1")
    spark = docs.sparkSession
    model_folder = Folder(
        spark, folder or create_session_folder(spark, "language-model")
    )
    if model_folder.names():
        raise FileExistsError(f"{model_folder.uri} is not empty")
    if routed is None:
        routed = not model_folder.uri.startswith("file:")
    texts = docs.select(col(text_column).alias("text"))
    with short_lived_stores(spark):
        model = _train(
            texts, order, model_folder.uri, shard_grams, fan_out_bits, routed
        )
    model_folder.publish_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def _train(
    texts: DataFrame,
    order: int,
    folder: str,
    shard_grams: int,
    fan_out_bits: int,
    routed: bool,
) -> KneserNeyModel:
    spark = texts.sparkSession
    # Use fewer partitions: the vocabulary is far smaller than the data the session's shuffle setting is sized for.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")) // 4,
    )
    vocab_bits = (num_partitions - 1).bit_length()
    vocabulary = _get_model_tables(folder, [vocab_bits], fan_out_bits)[0]
    word_blocks = _count_into_blocks(texts, _count_words, vocabulary)
    unigrams, word_stats = _build_table(
        vocabulary,
        word_blocks,
        partial(_write_vocabulary_shard, vocabulary.file_bits, routed),
    )
    train_tokens = word_stats[-1]
    numbering = None if routed else vocabulary

    shard_bits = [vocab_bits] + [
        max(vocab_bits, (train_tokens // shard_grams).bit_length())
    ] * (order - 1)
    tables = _get_model_tables(folder, shard_bits, fan_out_bits)
    corrections = None
    stats_by_order = []
    for n in range(order, 0, -1):
        blocks = (
            unigrams
            if n == 1
            else _count_into_blocks(
                texts, partial(_count_ngrams, numbering, n), tables[n]
            )
        )
        blocks = blocks if corrections is None else blocks.union(corrections)
        corrections, stats = _build_table(
            tables[n], blocks, partial(_write_ngram_shard, tables, numbering, n)
        )
        stats_by_order.insert(0, stats)

    discounts = [_estimate_discounts(*stats[:4]) for stats in stats_by_order]
    vocabulary_size = sum(word_stats[:-1])
    return KneserNeyModel(
        folder,
        shard_bits,
        fan_out_bits,
        discounts,
        stats_by_order[0],
        vocabulary_size,
        train_tokens,
        routed,
    )


def _estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        count
        - (count + 1) * ratio * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _get_model_tables(
    folder: str, shard_bits: list[int], fan_out_bits: int
) -> list[ShardedHashTable]:
    """Return the vocabulary table (full hashes and raw counts), followed by one table per order.

    Each n-gram row holds its Kneser-Ney count. Below the highest order, it also holds context statistics: the sum of
    its successors' counts, and the number of successors with count 1, 2 and 3+.
    """
    ngram_tables = [
        ShardedHashTable(
            f"{folder}/order-{order}",
            bits,
            min(bits, fan_out_bits),
            1 if order == len(shard_bits) else 5,
        )
        for order, bits in enumerate(shard_bits, 1)
    ]
    return [
        replace(ngram_tables[0], folder=f"{folder}/words", width=1, stored_bits=64),
        *ngram_tables,
    ]


def _count_into_blocks(
    texts: DataFrame, count: Callable[[pa.Array], NgramCounts], table: ShardedHashTable
) -> DataFrame:
    """Apply `count` to each chunk of texts and serialize the result into one block per file of `table`."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES):
                yield _to_block_batch(count(batch["text"][row_slice]), table.file_bits)

    return texts.mapInArrow(count_chunks, _BLOCKS_DDL)


def _build_table(
    table: ShardedHashTable, blocks: DataFrame, write_shard: Callable
) -> tuple[DataFrame, list[int]]:
    """Run `write_shard` in one task per shard. Return the emitted blocks and the aggregated count statistics."""
    spark = blocks.sparkSession
    num_shards = 1 << table.shard_bits
    if table.file_bits == table.shard_bits:
        return _reduce_shards(
            blocks.repartitionById(num_shards, "shard"), partial(write_shard, table)
        )

    for bits in range(table.file_bits, table.shard_bits, table.file_bits):
        partition_id = col("shard") * (num_shards >> bits) + pmod(
            F.hash("block"), lit(num_shards >> bits)
        )
        reshard = partial(
            _reshard_blocks, min(bits + table.file_bits, table.shard_bits)
        )
        blocks = blocks.repartitionById(num_shards, partition_id).mapInArrow(
            reshard, _BLOCKS_DDL
        )
    with staging_folder(spark, table.folder) as staging:
        staging_table = replace(table, folder=staging, file_bits=table.shard_bits)
        results = _reduce_shards(
            blocks.repartitionById(num_shards, "shard"),
            partial(write_shard, staging_table),
        )
        file_ids = spark.range(
            0, 1 << table.file_bits, numPartitions=1 << table.file_bits
        )
        file_ids.foreach(lambda row: table.gather(row.id, staging_table))
    return results


def _reshard_blocks(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = _iter_blocks(batches)
    if first := next(blocks, None):
        yield _to_block_batch(
            NgramCounts.merged(
                chain([first], blocks), get_ngram_order(first), _CORRECTED_COUNTS
            ),
            bits,
        )


def _reduce_shards(
    partitioned_blocks: DataFrame, write_shard: Callable
) -> tuple[DataFrame, list[int]]:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return write_shard(TaskContext.get().partitionId(), _iter_blocks(batches))

    results = store(
        partitioned_blocks.mapInArrow(reduce_partition, _BLOCKS_DDL),
        release_shuffles=True,
    ).frame
    stats = results.agg(
        *(F.sum(get("tally", position)) for position in range(_STATS_LENGTH))
    ).first()
    return results.where(isnull("tally")), [count or 0 for count in stats]


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    return (block.as_py() for batch in batches for block in batch["block"])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with begin and end tokens around each text, and the text offsets."""
    words = split_words(texts, LOWER_CASE)
    boundary_tokens = np.tile(np.array([_BEGIN, _END], np.uint64), len(texts))
    tokens = np.insert(
        words.hashes(), np.repeat(words.bounds, 2)[1:-1], boundary_tokens
    )
    return tokens, words.bounds + 2 * np.arange(len(words.bounds))


def _lookup_tokens(
    tokens: np.ndarray, vocabulary: ShardedHashTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's vocabulary id and training count. Both are 0 for out-of-vocabulary tokens."""
    codes, hashes = pd.factorize(hash_rows([tokens]), sort=True)
    token_ids, rows = vocabulary.find(hashes)
    return narrowed(token_ids)[codes], rows.ravel()[codes]


def _get_word_ids(tokens: np.ndarray, numbering: ShardedHashTable | None) -> np.ndarray:
    """Return each token's vocabulary id, or its hash if `numbering` is None."""
    return tokens if numbering is None else _lookup_tokens(tokens, numbering)[0]


def _extract_ngrams(
    token_ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - order + 1, 0))
    return starts, [token_ids[offset:][starts] for offset in range(order)]


def _count_words(texts: pa.Array) -> NgramCounts:
    tokens, counts = np.unique(_tokenize(texts)[0], return_counts=True)
    return NgramCounts.summed([tokens], [counts])


def _count_ngrams(
    numbering: ShardedHashTable | None, order: int, texts: pa.Array
) -> NgramCounts:
    tokens, bounds = _tokenize(texts)
    return NgramCounts.summed(
        _extract_ngrams(_get_word_ids(tokens, numbering), bounds, order)[1]
    )


def _write_vocabulary_shard(
    unigram_file_bits: int,
    routed: bool,
    vocabulary: ShardedHashTable,
    shard: int,
    blocks: Iterator[bytes],
) -> Iterator[pa.RecordBatch]:
    """Write one vocabulary shard. Yield its counts keyed by word id for the unigram table, then its statistics."""
    words = NgramCounts.merged(blocks, order=1, width=1)
    vocabulary.write(shard, words.hashes, words.counts)
    ids = (
        words.words[0]
        if routed
        else vocabulary.entry_numbers(shard, np.arange(len(words.hashes)))
    )
    yield _to_block_batch(NgramCounts.summed([ids], words.counts), unigram_file_bits)
    yield _to_stats_batch(words.counts[0][words.words[0] != _BEGIN])


def _write_ngram_shard(
    tables: list[ShardedHashTable],
    numbering: ShardedHashTable | None,
    order: int,
    target: ShardedHashTable,
    shard: int,
    blocks: Iterator[bytes],
) -> Iterator[pa.RecordBatch]:
    """Write one n-gram shard from its raw counts and the corrections from `_compute_count_corrections`."""
    is_highest_order = order == len(tables) - 1
    ngrams = NgramCounts.merged(
        blocks, order, width=1 if is_highest_order else _CORRECTED_COUNTS
    )
    raw_counts = ngrams.counts[0]
    if is_highest_order:
        columns = [raw_counts]
    else:
        repeats, successor_repeats, non_singletons, doubletons, three_plus = (
            ngrams.counts[1:]
        )
        columns = [
            raw_counts - repeats,
            raw_counts - successor_repeats,
            raw_counts - non_singletons,
            doubletons,
            three_plus,
        ]
    target.write(shard, ngrams.hashes, columns)

    if order > 1:
        yield _to_block_batch(
            _compute_count_corrections(ngrams.words, raw_counts, columns[0]),
            tables[order - 1].file_bits,
        )
        yield _to_stats_batch(columns[0])
    else:
        begin_id = _get_word_ids(np.array([_BEGIN], np.uint64), numbering)
        yield _to_stats_batch(columns[0][ngrams.words[0] != begin_id])


def _compute_count_corrections(
    words: list[np.ndarray], raw_counts: np.ndarray, counts: np.ndarray
) -> NgramCounts:
    """Compute the corrections that repeated n-grams contribute to the raw counts of the next lower order.

    For its suffix, an n-gram counts as one preceding word regardless of frequency. For its context, it counts as one
    successor with its Kneser-Ney count, rather than one singleton successor per occurrence.
    """
    repeated = np.flatnonzero(raw_counts > 1)
    words, raw_counts, counts = (
        [column[repeated] for column in words],
        raw_counts[repeated],
        counts[repeated],
    )
    zeros = np.zeros(len(repeated), np.uint8)
    suffix_columns = [*words[1:], zeros, raw_counts - 1, zeros, zeros, zeros, zeros]
    context_columns = [
        *words[:-1],
        zeros,
        zeros,
        raw_counts - counts,
        raw_counts - (counts == 1),
        counts == 2,
        counts > 2,
    ]
    columns = [np.concatenate(pair) for pair in zip(suffix_columns, context_columns)]
    return NgramCounts.summed(columns[: len(words) - 1], columns[len(words) - 1 :])


def _to_block_batch(counts: NgramCounts, shard_bits: int) -> pa.RecordBatch:
    rows = [
        {"shard": shard, "block": block} for shard, block in counts.packed(shard_bits)
    ]
    return pa.RecordBatch.from_pylist(rows, _BLOCKS_SCHEMA)


def _to_stats_batch(counts: np.ndarray) -> pa.RecordBatch:
    counts_of_counts = np.bincount(
        np.minimum(counts, _STATS_LENGTH - 1).astype(np.uint8), minlength=_STATS_LENGTH
    )
    return pa.RecordBatch.from_pylist(
        [{"tally": [*counts_of_counts[1:].tolist(), int(counts.sum())]}], _BLOCKS_SCHEMA
    )
