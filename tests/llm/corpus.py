"""Helpers for building small test corpora with edge-case rows. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "count",
    "row",
    "text_hash",
    "position",
    "lines",
    "found",
    "first",
    "_carried_0",
    "_salt",
    "a.b",
    "spread",
]


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_topic_text(topic, count, start=0):
    """Generate a text of `count` distinct words that are unique to `topic`."""
    return " ".join(f"{topic}w{word_id}" for word_id in range(start, start + count))


def make_random_text(rng, count, vocab_size=50):
    """Generate a text of `count` words sampled from a small vocabulary with a Zipf distribution."""
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    return " ".join(
        f"w{word_id}" for word_id in rng.choices(range(vocab_size), weights, k=count)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}t\N{NO-BREAK SPACE}é \x00 \x1c \N{HERB} 漢字",
    "x" * 20_000,
    "again " * 3000,
    make_topic_text("long", 30_000),
]


def make_rows_with_ids(texts, seed=0):
    """Build rows from the shuffled texts, with non-contiguous negative and positive IDs."""
    texts = random.Random(seed).sample(texts, len(texts))
    return [
        {"doc_id": 7 * index - 100, "text": text} for index, text in enumerate(texts)
    ]


def with_null_and_duplicate_ids(rows, *texts):
    """Return `rows` with some duplicated, plus each of `texts` once with a null ID and once with an existing ID."""
    invalid_id_rows = [
        {"doc_id": doc_id, "text": text}
        for text in texts
        for doc_id in (None, rows[-1]["doc_id"])
    ]
    return rows + rows[::9] + invalid_id_rows


def frame(spark, rows, **extra_fields):
    """Build a documents DataFrame from `rows`, adding CONFLICTING_COLUMNS with each column's name as its value."""
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            **extra_fields,
            **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(with_passthrough_columns(rows), schema)
    ).repartition(3)


def with_passthrough_columns(rows):
    return [{name: name for name in CONFLICTING_COLUMNS} | row for row in rows]
