"""Queries that run each corpus operator with production settings on a directory of `<table>.parquet` files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from pagesift.llm import bpe
from pagesift.llm.decontamination import flag_contaminated
from pagesift.llm.language_model import train_kneser_ney
from pagesift.llm.line_dedup import drop_repeated_lines
from pagesift.llm.near_dedup import group_near_duplicates
from pagesift.llm.nearest_neighbours import find_neighbours
from pagesift.llm.quality import classify_quality
from pagesift.llm.substring_dedup import remove_repeated_passages
from pagesift.llm.token_counts import count_section_tokens, line_sections
from pagesift.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
HELD_OUT_FOLDS = 10
QUERY_ID_STRIDE = 100


def load_production_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.BytePairCodec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Kneser-Ney trigram model fitted on the 90% training split."""
    is_held_out = crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    docs = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = train_kneser_ney(docs.where("not held_out"))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents; return each document's line counts and remaining text hash."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 50-word passages seen in earlier documents; return each document's word counts and remaining text hash."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    single_spaced = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and whether it is kept.

    The documents have no URLs, so `source` is used as the host and `lang` as the path.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "source", "lang", "text")
    return classify_quality(
        docs, read_table(spark, data_dir, "labels"), host="source", path="lang"
    ).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    codec = load_production_codec(tokenizer_dir)
    decoded = bpe.encode(
        _read_documents(spark, data_dir), codec, packed=True, decode_again=True
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        _sha256("decoded_text").alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_ID_STRIDE == 0)
    ).rows


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of any benchmark item, in any order."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document as a whole and count the BPE tokens that belong to each line."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return count_section_tokens(
        docs, load_production_codec(tokenizer_dir), "text", line_sections("text")
    ).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def _sha256(text: Column | str) -> Column:
    return sha2(coalesce(text, lit("")), 256)
