"""Tests for the quality classifier on held-out documents, and for its factorisation machine."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailmart.llm.arrays import matrix_to_ragged
from retailmart.llm.corpus import read_table
from retailmart.llm.factorisation import (
    FactorisationMachine,
    SparseFeatures,
    TrainingConfig,
)
from retailmart.llm.jobs import is_held_out, quality_scores, standard_classifier
from retailmart.llm.quality import fit_quality_classifier
from tests.building import multiset, values
from tests.llm.corpora import with_conflicting_columns, make_documents, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_accurately(spark, large_sample):
    labels = read_table(spark, large_sample, "labels")
    rows = quality_scores(spark, large_sample).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    acceptance_rates = {
        quality: np.mean(
            [row.predicted for row in rows if row.held_out and row.quality == quality]
        )
        for quality in (0, 1)
    }
    assert acceptance_rates[1] > 0.99
    assert acceptance_rates[0] < 0.05


def test_scores_ignore_held_out_labels_and_metadata_columns(spark, small_sample):
    docs, labels = (
        read_table(spark, small_sample, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", F.abs(F.col("quality") - is_held_out().cast("int"))
    )
    masked_docs = docs.withColumns(
        {"lang": F.lit("?"), "source": F.lit("?")}
    ).repartition(3)
    baseline_scores = docs.select(standard_classifier(docs, labels).score())
    masked_scores = masked_docs.drop("doc_id").select(
        standard_classifier(masked_docs, flipped_labels).score()
    )
    assert sorted(values(baseline_scores).elements()) == pytest.approx(
        sorted(values(masked_scores).elements())
    )


def test_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 60) if n % 2 else "BUY!! NOW!! " * 30) for n in range(40)
    ]
    rows += [(1, rows[1][1]), (40, None), (41, ""), (None, rows[3][1])]
    rows += [(42, random_text(rng, 60) + " BUY!! NOW!!" * 100_000)]
    label_rows = [
        *((n, n % 2) for n in range(30)),
        (1, 1),
        (30, None),
        (31, 7),
        (None, 0),
        (99, 0),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    classifier = fit_quality_classifier(
        docs, spark.createDataFrame(label_rows, LABELS_SCHEMA), [F.col("lang")]
    )
    scores = dict(docs.select("doc_id", classifier.score()).collect())
    assert 0 <= scores[40] == scores[41] <= 1
    accepted_docs = classifier.accepted(docs, 0.5).where("text <> ''")
    assert accepted_docs.columns == docs.columns
    assert values(accepted_docs, "doc_id") == multiset(1, None, *range(1, 40, 2))


def test_empty_documents_and_labels(spark):
    empty_docs = make_documents(spark, [])
    classifier = fit_quality_classifier(
        empty_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert classifier.accepted(empty_docs, 0.3).collect() == []
    assert values(
        make_documents(spark, [(1, "text")]).select(classifier.score())
    ) == multiset(0.5)


def test_scores_match_explicit_sum_of_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(*(rng.normal(size=s) for s in (1, 9, (3, 9))))
    indices = np.array([0, 2, 3, 8])
    feature_values = rng.random(4)
    logit = model.bias[0] + model.weights[indices] @ feature_values
    for (a, x), (b, y) in combinations(zip(indices, feature_values), 2):
        logit += model.factors[:, a] @ model.factors[:, b] * x * y
    actual = model.probabilities(
        SparseFeatures(matrix_to_ragged(indices[None]), feature_values)
    )
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])


def test_factorisation_machine_learns_xor():
    pairs = np.array([[0, 2], [0, 3], [1, 2], [1, 3]] * 20)
    features = SparseFeatures(matrix_to_ragged(pairs), np.ones(pairs.size))
    labels = np.array([0, 1, 1, 0] * 20)
    model = FactorisationMachine.fit(
        features, labels, np.full(4, 0.1), TrainingConfig()
    )
    assert np.abs(model.probabilities(features) - labels).max() < 0.1
