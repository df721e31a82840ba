"""Test BPE against the tokenizers library, and the segment trees against a naive linear scan."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm import bpe
from pagesift.llm.kernels.arrays import sizes_to_offsets, from_binary_array
from pagesift.llm.kernels.merge_trees import REMOVED_ID, MergeRules
from pagesift.settings import InvalidSetting
from tests.llm import corpus
from tests.support import assert_rows_equal, get_executed_plan

deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
PIECES = st.lists(st.integers(0, 1), min_size=1, max_size=40)
FRAGMENTS = [
    *"ast1é漢!'\n\t \x1c\x85\xa0　\N{HERB}",
    "'s",
    "'re",
    "'ll",
    "'T",
    "  ",
    "the",
    "<|endoftext|>",
    "<|end",
]


def encode_texts(codec, texts):
    ids, offsets = codec.encode(*from_binary_array(pa.array(texts, pa.string())))
    assert codec.decode(ids, offsets) == texts
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference_tokenizer(codec, library, texts):
    assert encode_texts(codec, texts) == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


@deterministic_settings
@given(st.lists(PIECES, min_size=1), st.sampled_from([1, 16]), st.randoms())
def test_merges_leftmost_lowest_rank_pair_first(pieces, num_copies, rng):
    pairs = rng.sample([(left, right) for left in range(4) for right in range(4)], 10)
    rules = [(*pair, rng.randrange(4)) for pair in pairs]

    def merge_by_linear_scan(ids):
        while candidates := [
            (pairs.index(pair), index)
            for index, pair in enumerate(zip(ids, ids[1:]))
            if pair in pairs
        ]:
            rank, index = min(candidates)
            ids = [*ids[:index], rules[rank][2], *ids[index + 2 :]]
        return ids

    merged = MergeRules(rules).merge(
        np.concatenate(pieces * num_copies),
        sizes_to_offsets([*map(len, pieces)] * num_copies),
    )
    assert (
        merged[merged != REMOVED_ID].tolist()
        == [symbol for piece in pieces for symbol in merge_by_linear_scan(piece)]
        * num_copies
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(spark, codec, library, packed):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids([*corpus.EDGE_CASE_TEXTS, "a<|endoftext|>b"]), "stray"
    )
    expected = []
    for row in corpus.with_passthrough_columns(rows):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        expected_ids = np.array(ids, "<u4").tobytes() if packed else ids
        expected.append(
            row
            | {
                "token_ids": expected_ids,
                "n_tokens": len(ids),
                "decoded_text": row["text"] or "",
            }
        )
    docs = corpus.frame(spark, rows, n_tokens="string")
    result = bpe.decode(bpe.encode(docs, codec, packed=packed), codec)
    assert get_executed_plan(result).count("Exchange") == get_executed_plan(docs).count(
        "Exchange"
    )
    assert_rows_equal(result, expected)
    single_pass_result = bpe.encode(docs, codec, packed=packed, decode_again=True)
    assert get_executed_plan(single_pass_result).count("ArrowEvalPython") == 1
    assert_rows_equal(single_pass_result, expected)
    assert (
        bpe.decode(
            bpe.encode(corpus.frame(spark, []), codec, packed=packed), codec
        ).collect()
        == []
    )


def test_decoding_edge_case_ids_matches_reference_tokenizer(spark, codec, library):
    emoji_ids = library.encode("\N{HERB}").ids
    id_lists = [
        emoji_ids[:1],
        emoji_ids[1:] + emoji_ids,
        [50256, 64],
        [64, 999_999, 65],
        [],
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -5, 64]]], "token_ids array<int>"
    )
    assert [row.decoded_text for row in bpe.decode(df, codec).collect()] == expected


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer_dir):
    codec = bpe.BytePairCodec.from_file(
        tokenizer_dir / "byte_bpe_50k.json", match_special_tokens=False
    )
    assert 50256 not in encode_texts(codec, ["<|endoftext|>"])[0]


def test_rejects_unsupported_tokenizer_types(tokenizer_dir):
    with pytest.raises(InvalidSetting):
        bpe.BytePairCodec.from_file(tokenizer_dir / "word_bpe_49k.json")
