"""Document quality scoring from text and site signals using hierarchical empirical Bayes.

Each host's rate of good documents follows a Beta distribution centred on the corpus rate, and each path's rate follows
one centred on its host's rate. The concentration of these distributions is estimated from the corpus by the method of
moments. Sites with few documents are therefore shrunk toward their parent, while large sites rely on their own data.
The path's leave-one-out posterior is used as the prior for each document and combined with that document's evidence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    tanh,
    try_divide,
    when,
    xxhash64,
)

from pagesift.llm.document_classifier import DocumentClassifier
from pagesift.llm.frames import PassthroughFrame
from pagesift.llm.urls import url_host, url_segments
from pagesift.operators.skew import lookup
from pagesift.storage.scratch import store

# Bounds on the within-site correlation, which keep the prior weight between one and a million documents.
_CORRELATION_BOUNDS = (1e-6, 0.5)
_MIN_RATE = 1e-6
_ROUNDING_DIGITS = 9


def url_site(url: Column | str) -> tuple[Column, Column]:
    """Return the host and top-level directory of a URL. The directory is empty for root-level pages."""
    segments = url_segments(url)
    return url_host(url), when(size(segments) > 1, segments[0]).otherwise("")


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    max_training_docs: int = 20_000,
) -> DataFrame:
    """Fit `quality` and `toxic` on `labels`, score `docs` (`doc_id`, `text`) with site priors, and add a `kept` flag.

    A document is rejected if its quality probability is below 0.5 or its toxic probability is above 0.5. With no
    labels, all are kept. The classifier trains on at most `max_training_docs` documents; site rates use all documents.
    """
    classifier = DocumentClassifier.fit(
        docs, labels, ["quality", "toxic"], max_training_docs
    )
    scored = score_with_sites(docs, classifier, host, path)
    return scored.withColumn(
        "kept", (col("quality_probability") >= 0.5) & (col("toxic_probability") <= 0.5)
    )


def score_with_sites(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column | str,
    path: Column | str,
    text_column: str = "text",
) -> DataFrame:
    """Add the following probability columns for each classifier target:

    <target>_by_text: the classifier's prediction from the text alone.
    <target>_of_host, <target>_of_path: the leave-one-out posterior rates of the document's host and path.
    <target>_probability: the text evidence combined with the path rate.

    Returns one row per input row, and duplicate rows are each counted. Null text is treated as empty. A null host
    falls back to the corpus rate, and a null path to the host rate. Other columns pass through unless an output
    column has the same name.

    Texts are classified twice, once for the site aggregates and once for the output, so no id or per-document storage
    is needed. Sums are partially aggregated before the shuffle, and skewed sites are split when joining back.
    """
    passthrough = PassthroughFrame(docs, text=text_column, host=host, path=path)
    df = passthrough.frame.withColumns(
        {
            "host_key": xxhash64(isnull("host"), "host"),
            "path_key": xxhash64(isnull("host"), "host", isnull("path"), "path"),
            "has_host": isnotnull("host"),
            "has_path": isnotnull("host") & isnotnull("path"),
            "spread": passthrough.spread,
            "log_odds": classifier.log_odds("text"),
        }
    )
    targets = range(len(classifier.targets))
    text_probs = [_sigmoid(col("log_odds")[target]) for target in targets]

    aggs = {"docs": count("*")}
    for target, prob in enumerate(text_probs):
        aggs |= {
            f"sum_{target}": F.sum(prob),
            f"doubt_{target}": F.sum(prob * (1 - prob)),
        }
    per_path = df.groupBy("host_key", "has_host", "path_key", "has_path")
    path_stats = store(
        per_path.agg(*(expr.alias(f"path_{name}") for name, expr in aggs.items()))
    ).frame
    per_host = path_stats.groupBy("host_key", "has_host")
    host_stats = store(
        per_host.agg(*(F.sum(f"path_{name}").alias(f"host_{name}") for name in aggs))
    )
    host_sums = host_stats.select("host_key", *(f"host_{name}" for name in aggs))
    site_stats = store(lookup(path_stats, host_sums, ["host_key"], "path_key"))

    totals = host_stats.frame.agg(
        F.sum("host_docs"), *(F.sum(f"host_sum_{target}") for target in targets)
    ).first()
    corpus_rates = [
        lit(((total or 0) + 0.5) / ((totals[0] or 0) + 1)) for total in totals[1:]
    ]
    host_weights = _estimate_prior_weights(
        host_stats.frame.where("has_host"), "host", corpus_rates
    )
    host_rates = [
        _posterior_mean("host", target, corpus_rates[target], host_weights[target])
        for target in targets
    ]
    path_weights = _estimate_prior_weights(
        site_stats.frame.where("has_path"), "path", host_rates
    )

    outputs = {}
    for target, name in enumerate(classifier.targets):
        host_rate = _posterior_mean(
            "host",
            target,
            corpus_rates[target],
            host_weights[target],
            without=text_probs[target],
        )
        path_rate = _posterior_mean(
            "path", target, host_rate, path_weights[target], without=text_probs[target]
        )
        training_rate = classifier.lexicon.rates[target]
        log_likelihood_ratio = col("log_odds")[target] - math.log(
            training_rate / (1 - training_rate)
        )
        scores = {
            "by_text": text_probs[target],
            "of_host": host_rate,
            "of_path": path_rate,
        }
        scores["probability"] = _sigmoid(log_likelihood_ratio + _logit(path_rate))
        outputs |= {
            f"{name}_{metric}": F.round(value, _ROUNDING_DIGITS)
            for metric, value in scores.items()
        }
    site_sums = site_stats.select(
        "path_key", *(f"{level}_{name}" for level in ("host", "path") for name in aggs)
    )
    key_sizes = site_stats.frame.selectExpr("path_key", "path_docs as count")
    return passthrough.restore(
        lookup(df, site_sums, ["path_key"], "spread", "left", key_sizes), outputs
    )


def _posterior_mean(
    level: str, target: int, prior: Column, weight: float, without: Column | None = None
) -> Column:
    """Shrink a site's rate toward `prior` by `weight` pseudo-counts, leaving out the document score in `without`."""
    doc_count = col(f"{level}_docs")
    total = col(f"{level}_sum_{target}")
    if without is not None:
        doc_count, total = doc_count - 1, total - without
    has_site = col(f"has_{level}").cast("int")
    return (weight * prior + has_site * total) / (weight + has_site * doc_count)


def _estimate_prior_weights(
    site_stats: DataFrame, level: str, priors: list[Column]
) -> list[float]:
    """Estimate each target's prior weight, in documents, from the overdispersion of sites around their parent rate.

    With correlation `rho`, the number of good documents in a site has variance n p (1 - p) (1 + (n - 1) rho).
    """
    doc_count = col(f"{level}_docs")

    def estimate_correlation(target: int, prior: Column) -> Column:
        squared_error = (col(f"{level}_sum_{target}") - doc_count * prior) ** 2 + col(
            f"{level}_doubt_{target}"
        )
        bernoulli_var = prior * (1 - prior)
        return try_divide(
            F.sum(squared_error / doc_count - bernoulli_var),
            F.sum(bernoulli_var * (doc_count - 1)),
        )

    correlations = site_stats.agg(
        *(estimate_correlation(target, prior) for target, prior in enumerate(priors))
    ).first()
    return [
        1 / min(max(rho or 0, _CORRELATION_BOUNDS[0]), _CORRELATION_BOUNDS[1]) - 1
        for rho in correlations
    ]


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _logit(rate: Column) -> Column:
    return 2 * atanh((2 * rate - 1) * (1 - 2 * _MIN_RATE))
