"""Multi-label document classification using logistic regression, trained on a bounded labelled sample."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, desc, explode, lit

from pagesift.llm.frames import bounded_sample, apply_chunked_udf
from pagesift.llm.kernels.arrays import to_list_array
from pagesift.llm.kernels.text_features import Lexicon, TextFeatures
from pagesift.storage.scratch import short_lived_stores, store, store_by_column

_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class DocumentClassifier:
    """A logistic classifier. `weights` has a column per target: the intercept, then a weight per `lexicon` feature."""

    targets: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels: DataFrame,
        targets: Sequence[str],
        max_training_docs: int = 20_000,
        max_words: int = 100_000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DocumentClassifier:
        """Train on the binary (0/1) `targets` columns of `labels`, joined to `docs_df` on `id_column`.

        max_training_docs: maximum size of the training sample, drawn by hashing the id. Only its features are
            collected to the driver.
        max_words: maximum size of the lexicon, which keeps the sample's words with the highest document frequency.

        Null labels and null ids are ignored. For duplicate ids, labels are averaged and the lexicographically
        smallest text is used. A target with no labels gets log-odds of 0 for every text.
        """
        label_columns = [f"label_{i}" for i in range(len(targets))]
        texts = docs_df.select(id_column, text_column).toDF("doc_id", "text")
        labels_df = labels.select(
            id_column, *(col(name).cast("double") for name in targets)
        ).toDF("doc_id", *label_columns)
        avg_labels_df = (
            labels_df.dropna(how="all", subset=label_columns)
            .groupBy("doc_id")
            .agg(*(avg(name).alias(name) for name in label_columns))
            .join(texts.select("doc_id"), "doc_id", "left_semi")
        )
        with short_lived_stores(docs_df.sparkSession):
            sampled_df = texts.join(
                bounded_sample(
                    store(avg_labels_df).frame, max_training_docs, "doc_id"
                ).for_join(),
                "doc_id",
            )
            train_df = store_by_column(
                sampled_df.groupBy("doc_id", *label_columns).agg(
                    F.min("text").alias("text")
                )
            ).frame
            lexicon = _build_lexicon(train_df, label_columns, max_words)
            features = apply_chunked_udf(
                partial(_extract_training_features, lexicon),
                "array<double>",
                "text",
                array(*label_columns),
            )
            examples = (
                train_df.select("doc_id", *label_columns, features)
                .toArrow()
                .sort_by("doc_id")
            )

        num_features = lexicon.features(pa.array([""])).shape[1]
        feature_matrix = (
            examples.columns[-1]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_features)
        )
        weights = [
            _fit_logistic_regression(feature_matrix, examples[name].to_numpy())
            for name in label_columns
        ]
        return cls(tuple(targets), lexicon, np.column_stack(weights))

    def log_odds(self, text: Column | str) -> Column:
        """Return an array of log-odds per target, under the training sample's class priors. Null counts as empty."""
        lexicon, weights = self.lexicon, self.weights

        def predict(texts: pa.Array) -> pa.Array:
            return _matrix_to_list_array(
                weights[0] + lexicon.features(texts) @ weights[1:]
            )

        return apply_chunked_udf(predict, "array<double>", text)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _extract_training_features(
    lexicon: Lexicon, texts: pa.Array, labels: pa.Array
) -> pa.Array:
    return _matrix_to_list_array(
        lexicon.features(
            texts,
            labels.flatten().to_numpy(zero_copy_only=False).reshape(len(texts), -1),
        )
    )


def _build_lexicon(
    train_df: DataFrame, label_columns: list[str], max_words: int
) -> Lexicon:
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        text_features = TextFeatures.of(texts)
        return to_list_array(text_features.words, text_features.bounds)

    label_aggs = [
        *map(count, label_columns),
        *(coalesce(F.sum(name), lit(0)) for name in label_columns),
    ]
    top_words = (
        train_df.select(
            *label_columns,
            apply_chunked_udf(extract_distinct_words, "array<long>", "text").alias(
                "words"
            ),
        )
        .select(*label_columns, explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("docs"), *label_aggs)
        .where("docs > 1")
        .orderBy(desc("docs"), "word")
        .limit(max_words)
        .toArrow()
    )
    counts = np.array([column.to_numpy() for column in top_words.columns[2:]], float)
    num_labelled, num_positive = np.split(
        np.array(train_df.agg(*label_aggs).first(), float), 2
    )
    return Lexicon(
        pd.Index(top_words["word"].to_numpy()),
        *np.split(counts, 2),
        (num_positive + 1) / (num_labelled + 2),
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the intercept and weights fitted by Newton's method, with an L2 penalty on standardised features."""
    features = features[np.isfinite(labels)]
    labels = labels[np.isfinite(labels)]
    weights = np.zeros(features.shape[1] + 1)
    if not len(labels):
        return weights
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - _L2_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return np.append(weights[0] - (mean / scale) @ weights[1:], weights[1:] / scale)
