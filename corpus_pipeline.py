"""Pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.

Spark sends text to Python in Arrow batches of up to 64 MB and keeps several off-heap copies of each. The stages
lower the batch size to the recommended value unless the session sets it explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from pagesift.llm import bpe
from pagesift.llm.decontamination import flag_contaminated
from pagesift.llm.frames import PassthroughFrame
from pagesift.llm.line_dedup import drop_repeated_lines
from pagesift.llm.near_dedup import group_near_duplicates
from pagesift.llm.quality import classify_quality
from pagesift.llm.queries import load_production_codec
from pagesift.session import ARROW_BATCH_SETTING, RECOMMENDED_SETTINGS
from pagesift.sources.tables import read_table
from pagesift.storage.folders import Folder
from pagesift.storage.scratch import create_session_folder, short_lived_stores


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, using `source` as the host and `lang` as the path."""
    _set_default_arrow_batch_size(spark)
    passthrough = PassthroughFrame(
        docs, doc_id="doc_id", text="text", source="source", lang="lang"
    )
    classified_df = classify_quality(
        passthrough.frame,
        read_table(spark, sf_dir, "labels"),
        host="source",
        path="lang",
    )
    return passthrough.restore(classified_df.where("kept"), {})


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are repeated across many documents and recompute `n_chars`."""
    passthrough = PassthroughFrame(docs, doc_id="doc_id", text="text")
    deduped_df = drop_repeated_lines(passthrough.frame)
    return passthrough.restore(
        deduped_df, {"text": "text", "n_chars": length("text").cast("long")}
    )


def keep_one_per_near_duplicate_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    _set_default_arrow_batch_size(spark)
    passthrough = PassthroughFrame(docs, doc_id="doc_id", text="text")
    return passthrough.restore(
        group_near_duplicates(passthrough.frame).where("kept"), {}
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    _set_default_arrow_batch_size(spark)
    passthrough = PassthroughFrame(docs, doc_id="doc_id", text="text")
    flagged_df = flag_contaminated(
        passthrough.frame, read_table(spark, sf_dir, "benchmark")
    )
    return passthrough.restore(flagged_df.where("not contaminated"), {})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `decodes_to_text` (whether the ids decode back to the original text)."""
    _set_default_arrow_batch_size(spark)
    passthrough = PassthroughFrame(docs, text="text")
    encoded_df = bpe.encode(
        passthrough.frame, load_production_codec(), decode_again=True
    )
    is_lossless = col("decoded_text") == coalesce("text", lit(""))
    return passthrough.restore(
        encoded_df,
        {
            "token_ids": "token_ids",
            "n_tokens": "n_tokens",
            "decodes_to_text": is_lossless,
        },
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, RECOMMENDED_SETTINGS[ARROW_BATCH_SETTING])


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_per_near_duplicate_group),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output as Parquet.

    By default, checkpoints are kept in the shared folder until the application ends. With an explicit `folder` they
    persist, and an interrupted run resumes after its last completed stage. Use a new folder when the input tables or
    the stages change.

    Each attempt writes to a new path that includes the id of its upstream attempt, so nothing is overwritten and
    rerunning a stage also reruns all downstream stages. A stage's intermediate tables are released once its output
    is written.
    """
    docs = read_table(spark, sf_dir, "documents", spread_by="doc_id")
    attempt_id = "documents"
    folder = folder or create_session_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{folder}/{name}/from-{attempt_id}")
        attempt_id = min(
            (
                entry
                for entry in stage_dir.names()
                if stage_dir.holds(f"{entry}/_SUCCESS")
            ),
            default=None,
        )
        if attempt_id is None:
            attempt_id = uuid.uuid4().hex
            with short_lived_stores(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{stage_dir.uri}/{attempt_id}"
                )
        docs = spark.read.parquet(f"{stage_dir.uri}/{attempt_id}")
    return docs
