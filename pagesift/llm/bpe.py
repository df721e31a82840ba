"""Byte-level BPE encoding and decoding that produces the same ids as the tokenizers library for the same file.

Both operations are row-wise, so they need no shuffle and a failed task can simply be retried. Each task deduplicates
the pre-tokenized pieces in a chunk of texts and merges each one once, using the segment trees in `kernels.merge_trees`.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from pagesift.llm.frames import PassthroughFrame, apply_chunked_udf
from pagesift.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
)
from pagesift.llm.kernels.merge_trees import REMOVED_ID, MergeRules
from pagesift.llm.kernels.pieces import PreTokenizer
from pagesift.settings import InvalidSetting

ENCODE_CHUNK_BYTES = 2 << 20

# Byte-level vocabularies map these bytes to themselves and all other bytes, in order, to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 0x100)
)


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE encoder and decoder. Its size is independent of the corpus, and it is serialized with tasks."""

    byte_ids: np.ndarray
    rules: MergeRules
    token_bytes: pa.Array
    special_ids: dict[str, int]
    cutter: PreTokenizer

    @classmethod
    def from_file(
        cls, path: str | Path, match_special_tokens: bool = True
    ) -> BytePairCodec:
        """Load a `tokenizer.json`. Raises InvalidSetting unless it describes plain byte-level BPE.

        If `match_special_tokens` is False, special tokens that appear in a text are encoded as ordinary text.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        added_tokens = config.get("added_tokens") or []
        special_ids = {
            token["content"]: token["id"]
            for token in added_tokens
            if match_special_tokens or not token["special"]
        }

        id_to_bytes = {token["id"]: token["content"].encode() for token in added_tokens}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(_CODE_POINT_TO_BYTE).encode(
                    "latin-1"
                )
        return cls(
            byte_ids=np.array(
                [
                    vocab[chr(code)]
                    for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
                ]
            ),
            rules=MergeRules(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merge_pairs
                ]
            ),
            token_bytes=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 2)
                ],
                pa.large_binary(),
            ),
            special_ids=special_ids,
            cutter=PreTokenizer(special_ids),
        )

    def encode(
        self, data: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the UTF-8 texts in `data`, returning the flattened token ids and each text's offsets into them."""
        piece_offsets = self.cutter.piece_bounds(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        piece_bytes, offsets = from_binary_array(pieces.dictionary)
        merged_ids = self.rules.merge(
            self.byte_ids[np.frombuffer(piece_bytes, np.uint8)], offsets
        )
        for token, token_id in self.special_ids.items():
            if (piece_idx := pc.index(pieces.dictionary, token.encode()).as_py()) >= 0:
                merged_ids[offsets[piece_idx] : offsets[piece_idx + 1]] = REMOVED_ID
                merged_ids[offsets[piece_idx]] = token_id

        keep_mask = merged_ids != REMOVED_ID
        ids_by_piece = to_list_array(
            merged_ids[keep_mask].astype(np.int32), sizes_to_offsets(keep_mask)[offsets]
        )
        ids, id_offsets = from_list_array(ids_by_piece.take(pieces.indices))
        return ids.to_numpy(), id_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token ids. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        unknown_id = len(self.token_bytes) - 1
        data, token_offsets = from_binary_array(
            self.token_bytes.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        text_offsets = token_offsets[offsets].tolist()
        return [
            data[start:end].decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]


def encode(
    docs_df: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding `token_ids` and `n_tokens` columns. No special tokens are inserted.

    packed: return the ids as one binary value of little-endian uint32s, the format that data loaders read.
    decode_again: also add the output of `decode` for these ids. This avoids the second Python worker per task that
        a separate `decode` call would need.

    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently,
    so duplicates are preserved. Other columns pass through unless an output column has the same name.
    """

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(*from_binary_array(texts))
        token_ids = (
            to_binary_array(ids.astype("<u4"), 4 * offsets).cast(pa.binary())
            if packed
            else to_list_array(ids, offsets)
        )
        decoded = (
            {"decoded_text": _decode_chunk(codec, token_ids)} if decode_again else {}
        )
        return to_struct_array(
            token_ids=token_ids, n_tokens=np.diff(offsets), **decoded
        )

    output_types = {
        "token_ids": "binary" if packed else "array<int>",
        "n_tokens": "long",
    }
    if decode_again:
        output_types["decoded_text"] = "string"
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    passthrough = PassthroughFrame(docs_df, text=text_column)
    encoded_col = apply_chunked_udf(
        encode_chunk, schema, make_valid_utf8("text"), chunk_bytes=ENCODE_CHUNK_BYTES
    )
    return passthrough.restore(
        passthrough.frame.withColumn("found", encoded_col),
        {name: f"found.{name}" for name in output_types},
    )


def decode(
    df: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded_text` from token ids in either format that `encode` produces. Special tokens are kept in the text.

    A null or empty list decodes to an empty string, null and unknown ids are skipped, and incomplete UTF-8
    sequences become U+FFFD. Other columns pass through unless the output column has the same name.
    """
    passthrough = PassthroughFrame(df, ids=ids_column)
    return passthrough.restore(
        passthrough.frame,
        {
            "decoded_text": apply_chunked_udf(
                partial(_decode_chunk, codec), "string", "ids"
            )
        },
    )


def _decode_chunk(codec: BytePairCodec, lists: pa.Array) -> pa.Array:
    if pa.types.is_list(lists.type):
        ids, offsets = from_list_array(lists)
        return pa.array(
            codec.decode(ids.fill_null(REMOVED_ID).to_numpy(), offsets), pa.string()
        )
    data, offsets = from_binary_array(lists)
    if (offsets % 4).any():
        raise ValueError("Packed token ids must have four bytes each")
    return pa.array(codec.decode(np.frombuffer(data, "<u4"), offsets // 4), pa.string())


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token.get(flag)
            for token in config.get("added_tokens") or []
            for flag in unsupported_token_flags
        )
    ):
        raise InvalidSetting(
            "Only byte-level BPE without normaliser, affixes or dropout is supported"
        )
