"""Test the quality classifier's held-out accuracy and the effect of site-level priors."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import stddev

from pagesift.llm.document_classifier import DocumentClassifier
from pagesift.llm.quality import classify_quality, score_with_sites, url_site
from pagesift.sources.tables import read_table
from tests.llm import corpus
from tests.support import rows_of

RNG = random.Random(4)
AMBIGUOUS_TEXT = "Could be either."
SITE_COLUMNS = {"host": "string", "path": "string"}
EDGE_CASE_LABELS = [
    (-100, 1, None),
    (-100, 1, 0),
    (None, 0, 1),
    (-93, None, None),
    (5000, 0, 1),
]


def good():
    return corpus.make_random_text(RNG, 40, 300) + "."


def junk():
    """Generate synthetic, deliberately corrupted text."""
    return corpus.make_random_text(RNG, 40, 300).replace(" ", "$$$ ")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        (make_text(), label) for make_text, label in [(good, 1), (junk, 0)] * 150
    ] + [(AMBIGUOUS_TEXT, 0), (AMBIGUOUS_TEXT, 1)] * 2
    docs_df = corpus.frame(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, (text, _) in enumerate(examples)],
    )
    labels_df = labels(
        spark, [(doc_id, label, 0) for doc_id, (_, label) in enumerate(examples)]
    )
    return DocumentClassifier.fit(docs_df, labels_df, ["quality"])


def test_held_out_accuracy(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df = read_table(spark, data_dir, "documents", "doc_id")
    labels_df = read_table(spark, data_dir, "labels")
    classified_df = classify_quality(
        docs_df,
        labels_df.where("doc_id % 4 != 0"),
        "source",
        "lang",
        max_training_docs=2500,
    )
    metrics_df = classified_df.join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    ).selectExpr(
        "avg(int((quality_probability >= 0.5) = (quality = 1)))",
        "avg(if(quality = 1 and toxic = 0, int(kept), null))",
        "avg(if(quality = 0 or toxic = 1, int(not kept), null))",
    )
    quality_accuracy, recall, specificity = metrics_df.first()
    assert quality_accuracy > 0.95 and recall > 0.995 and specificity > 0.95


def test_sites_shift_the_prior_with_shrinkage_for_sparse_sites(
    spark, classifier, as_if_large
):
    sites = {
        ("fine", "a"): [good] * 60,
        ("farm", "a"): [junk] * 60,
        ("tiny", "a"): [junk],
        ("new", "a"): [],
    }
    sites |= {
        ("mixed", "blog"): [good] * 40,
        ("mixed", "ads"): [junk] * 40,
        ("mixed", None): [junk] * 5,
    }
    sites |= {(None, "a"): [junk] * 5, ("other", "a"): [good] * 11}
    rows = [
        {"doc_id": None, "host": host, "path": path, "text": text}
        for (host, path), text_factories in sites.items()
        for text in [AMBIGUOUS_TEXT, *(make_text() for make_text in text_factories)]
    ]
    scored_rows = rows_of(
        score_with_sites(
            corpus.frame(spark, rows, **SITE_COLUMNS), classifier, "host", "path"
        )
    )
    global_prior = (sum(row["quality_by_text"] for row in scored_rows) + 0.5) / (
        len(rows) + 1
    )
    ambiguous = {
        (row["host"], row["path"]): row
        for row in scored_rows
        if row["text"] == AMBIGUOUS_TEXT
    }

    probabilities = [
        ambiguous[host, "a"]["quality_probability"]
        for host in ("farm", "tiny", "new", "fine")
    ]
    assert (
        probabilities == sorted(set(probabilities))
        and probabilities[0] < 0.5 < probabilities[-1]
    )
    assert (
        ambiguous["mixed", "ads"]["quality_probability"]
        < 0.5
        < ambiguous["mixed", "blog"]["quality_probability"]
    )
    assert ambiguous["mixed", None]["quality_of_path"] == pytest.approx(
        ambiguous["mixed", None]["quality_of_host"]
    )
    assert [
        ambiguous[host, "a"]["quality_of_path"] for host in ("new", None)
    ] == pytest.approx([global_prior] * 2)


def test_sites_differing_only_by_sampling_noise_are_fully_shrunk(spark, classifier):
    texts = [
        (f"host{i}", make_text())
        for i in range(20)
        for make_text in [good] * (4 + i % 3) + [junk] * 5
    ]
    rows = [{"host": host, "path": "", "text": text} for host, text in texts]
    scored_df = score_with_sites(
        corpus.frame(spark, rows, **SITE_COLUMNS), classifier, "host", "path"
    )
    assert scored_df.agg(stddev("quality_of_path")).first()[0] < 1e-4


@pytest.mark.parametrize("verdicts", [[], EDGE_CASE_LABELS])
def test_keeps_all_edge_case_rows_with_empty_or_edge_case_labels(spark, verdicts):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids(corpus.EDGE_CASE_TEXTS), "stray"
    )
    docs_df = corpus.frame(spark, rows, **SITE_COLUMNS, kept="string")
    actual = rows_of(classify_quality(docs_df, labels(spark, verdicts), "host", "path"))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        tuple(row.values()) for row in rows
    )
    assert all(
        row["kept"] is True and row[name] == name
        for row in actual
        for name in corpus.CONFLICTING_COLUMNS
    )


def test_empty_input(spark):
    assert (
        classify_quality(
            corpus.frame(spark, [], **SITE_COLUMNS),
            labels(spark, [(1, 1, 0)]),
            "host",
            "path",
        ).collect()
        == []
    )


def test_url_site_extracts_host_and_top_level_directory(spark):
    urls_df = spark.createDataFrame(
        [("HTTPS://Me@A.example:8/blog/1?x=/y",), ("a.example/page",), (None,)],
        "url string",
    )
    assert urls_df.select(*url_site("url")).collect() == [
        ("a.example", "blog"),
        ("a.example", ""),
        (None, ""),
    ]
