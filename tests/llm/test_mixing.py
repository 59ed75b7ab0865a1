"""Tests for source mixing against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailmart.llm.corpus import read_table, word_count
from retailmart.llm.jobs import mixture_word_counts, standard_mixture
from retailmart.llm.mixing import fixed_weights, plan_mixture
from tests.building import multiset, values
from tests.llm.corpora import with_conflicting_columns, make_documents


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


def test_sample_meets_source_targets(spark, sample):
    docs = read_table(spark, sample, "documents")
    rows = mixture_word_counts(spark, sample).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len(row.text.encode().split())
        assert row.taken in [row.size * copies for copies in range(4)]
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    for source in sizes:
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_edge_cases(spark):
    rows = [(n, "w " * 10, "big") for n in range(100)] + [(200, "w " * 50_000, "é")]
    rows += [(201, None, "Blank"), (202, "", "Blank"), (None, "a b", "")]
    rows += [(203, "a\xa0b", None)] * 2
    docs = with_conflicting_columns(make_documents(spark, rows))
    mixture = standard_mixture(docs, word_count())
    actual = dict(mixture.annotate(docs).select("source", "target").collect())
    sizes = {"big": 1000, "é": 50_000, "Blank": 0, "": 2, None: 2}
    assert actual == pytest.approx(reference_targets(sizes))
    sampled = mixture.sample(docs)
    assert sampled.columns == docs.columns
    assert values(sampled, "doc_id") == multiset(
        200, *[203, 203, None, *range(100)] * 3
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_samples_are_nested_and_meet_budgets_within_tolerance(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice("aab?"), rng.randint(0, 20)) for n in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    budgets = (0.1, 0.4, 1.2)
    mixture = plan_mixture(
        docs, F.col("size"), fixed_weights({"a": 3, "b": 1}), budgets
    )
    samples = [values(mixture.sample(docs, budget)) for budget in budgets]
    assert samples[0] < samples[1] < samples[2]
    total = sum(size for *_, size in rows)
    for budget, sampled in zip(budgets, samples):
        for name, share in {"a": 0.75, "b": 0.25, "?": 0}.items():
            sampled_size = sum(
                size for _, source, size in sampled.elements() if source == name
            )
            assert abs(sampled_size - budget * total * share) <= 10.5
    with pytest.raises(ValueError, match="planned for the budgets"):
        mixture.sample(docs, 0.5)


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert standard_mixture(docs, word_count()).sample(docs).collect() == []
