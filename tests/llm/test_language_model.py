"""Test the Kneser-Ney model against a reference implementation of the textbook formulas."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyarrow import fs

from pagesift.llm import language_model
from pagesift.llm.kernels import hash_arrays
from pagesift.llm.language_model import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    train_kneser_ney,
)
from tests.llm import corpus
from tests.support import rows_of

BEGIN, END = " begin", " end"
RNG = random.Random(3)
TRAINING_TEXTS = [
    corpus.make_random_text(RNG, RNG.randrange(80), 900) for _ in range(150)
] + corpus.EDGE_CASE_TEXTS[:-1]
TRAINING_TEXTS += TRAINING_TEXTS[:9]
HELD_OUT_TEXTS = [
    corpus.make_random_text(RNG, 60, 1200) for _ in range(20)
] + corpus.EDGE_CASE_TEXTS[-1:]


def tokens(text):
    return [BEGIN, *corpus.split_words(corpus.lower(text)), END]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter(
            tuple(words[start : start + length])
            for words in map(tokens, texts)
            for length in range(1, order + 1)
            for start in range(len(words) - length + 1)
        )
        del raw_counts[BEGIN,]
        self.words = Counter(
            {ngram[0]: count for ngram, count in raw_counts.items() if len(ngram) == 1}
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(Counter)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == BEGIN
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = [
            self.estimate(counts_of_counts[length]) for length in range(1, order + 1)
        ]
        self.sums = {
            context: (
                counts.total(),
                sum(self.discount(context, count) for count in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if not all(n[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = [
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def discount(self, context, count):
        return count and self.discounts[len(context)][min(count, 3) - 1]

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context][word],
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def measures(self, text):
        words = tokens(text)
        contexts = (
            tuple(words[max(i - self.order + 1, 0) : i]) for i in range(1, len(words))
        )
        total = self.words.total() + 0.1 * (len(self.words) + 1)
        score = sum(
            math.log10(self.probability(context, word))
            for context, word in zip(contexts, words[1:])
        )
        return {
            "n_tokens": len(words) - 1,
            "n_known": sum(word in self.words for word in words[1:]),
            "base_score": sum(
                math.log10((self.words[word] + 0.1) / total) for word in words[1:]
            ),
            "score": score,
            "perplexity": 10 ** (-score / (len(words) - 1)),
        }


def assert_scores(spark, model, reference_model):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids(TRAINING_TEXTS + HELD_OUT_TEXTS), "w0 w1"
    )
    scored_rows = rows_of(model.score(corpus.frame(spark, rows)))
    assert Counter((row["doc_id"], row["text"]) for row in scored_rows) == Counter(
        tuple(row.values()) for row in rows
    )
    for row in scored_rows:
        expected = reference_model.measures(row["text"])
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert all(row[name] == name for name in corpus.CONFLICTING_COLUMNS)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(TRAINING_TEXTS, 3)
    for context in [
        (BEGIN,),
        (BEGIN, "w0"),
        ("w0", "w1"),
        ("never", "w0"),
        ("never", "seen"),
    ]:
        assert sum(
            model.probability(context, word) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "fan_out_bits", "texts"),
    [
        (1, 8, TRAINING_TEXTS),
        (3, 2, TRAINING_TEXTS),
        (5, 8, TRAINING_TEXTS),
        (3, 8, []),
    ],
)
def test_scores_match_reference_model(spark, tmp_path, order, fan_out_bits, texts):
    training_df = corpus.frame(spark, corpus.make_rows_with_ids(texts))
    model = train_kneser_ney(
        training_df,
        order,
        folder=str(tmp_path),
        shard_grams=500,
        fan_out_bits=fan_out_bits,
    )
    reference_model = ReferenceNgramModel(texts, order)
    assert (model.train_tokens, model.vocabulary_size) == (
        reference_model.words.total(),
        len(reference_model.words),
    )
    assert np.allclose(model.discounts, reference_model.discounts)
    assert_scores(spark, KneserNeyModel.load(spark, str(tmp_path)), reference_model)
    with pytest.raises(FileExistsError):
        train_kneser_ney(training_df, folder=str(tmp_path))


@pytest.mark.parametrize("texts", [TRAINING_TEXTS, []], ids=["texts", "no texts"])
def test_routed_model_does_not_load_full_table(
    spark, tmp_path, monkeypatch, as_if_large, texts
):
    non_mmap_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays, "locate", lambda uri: (non_mmap_fs, uri.removeprefix("file:/"))
    )
    monkeypatch.setattr(hash_arrays, "_MAX_UNMAPPED_BYTES", 0)
    training_df = corpus.frame(spark, corpus.make_rows_with_ids(texts))
    train_kneser_ney(
        training_df, folder=str(tmp_path), shard_grams=500, fan_out_bits=3, routed=True
    )

    monkeypatch.setattr(language_model, "_CHUNK_BYTES", 20_000)
    model = KneserNeyModel.load(spark, str(tmp_path))
    assert_scores(spark, model, ReferenceNgramModel(texts, 3))
    assert model.score(corpus.frame(spark, [])).collect() == []


@pytest.mark.parametrize("entries", [0, 1, 5, 100_000])
def test_sharded_hash_table_round_trip(tmp_path, entries):
    rng = np.random.default_rng(entries)
    hashes = np.unique(rng.integers(0, 2**64, 2 * entries + 10, np.uint64))
    counts = rng.integers(1, 300, len(hashes)) * (
        rng.permutation(len(hashes)) < entries
    )
    table = hash_arrays.ShardedHashTable(
        f"file:{tmp_path}", shard_bits=2, file_bits=2, width=1
    )
    for shard in range(4):
        shard_mask = (counts > 0) & (hashes >> 62 == shard)
        table.write(shard, hashes[shard_mask], [counts[shard_mask]])
    entry_ids, values = table.find(hashes)
    assert values[:, 0].tolist() == counts.tolist()
    assert len(set(entry_ids) - {0}) == entries
    assert (
        sum(file.stat().st_size for file in tmp_path.iterdir()) < 7 * entries + 20_000
    )

    merged_table = hash_arrays.ShardedHashTable(
        f"file:{tmp_path}/gathered", shard_bits=2, file_bits=0, width=1
    )
    merged_table.gather(0, table)
    assert all(
        np.array_equal(*pair)
        for pair in zip(merged_table.find(hashes), (entry_ids, values))
    )
    for hash_table, shard in product([table, merged_table], range(4)):
        lookup_indices = rng.permutation(
            np.flatnonzero(hash_table.shards_of(hashes) == shard)
        )
        assert np.array_equal(
            hash_table.open_shard(shard)(hashes[lookup_indices]), values[lookup_indices]
        )


def test_table_without_mmap_support_loads_only_within_size_limit(tmp_path, monkeypatch):
    bucket_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays, "locate", lambda uri: (bucket_fs, uri.removeprefix("s3://"))
    )
    table = hash_arrays.ShardedHashTable("s3://models", 0, 0, width=1)
    hashes = np.array([1 << 60], np.uint64)
    table.write(0, hashes, [np.array([7])])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="mounted folder"):
        patch.setattr(hash_arrays, "_MAX_UNMAPPED_BYTES", 10)
        table.find(hashes)
    assert table.find(hashes)[1].tolist() == [[7]]
