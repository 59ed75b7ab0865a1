"""Tests for near-duplicate documents, key collisions and union-find against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from retailmart.llm.collisions import find_key_collisions
from retailmart.llm.corpus import read_table
from retailmart.llm.jobs import cluster_documents
from retailmart.llm.near_duplicates import (
    cluster_near_duplicates,
    remove_near_duplicates,
)
from retailmart.llm.union_find import compute_connected_components
from retailmart.llm.workspace import Workspace
from tests.building import multiset, values
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents,
    replace_random_words,
    jaccard,
    reference_components,
    random_text,
    random_words,
)


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[pos : pos + 5])
        for pos in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force(rows, threshold):
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    docs_with_id = [pair for pair in doc_shingles if pair[0] is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if jaccard(x, y) >= threshold
    ]
    roots = reference_components(dict(docs_with_id), edges)
    return multiset(
        *(
            (doc_id, len(shingles), roots.get(doc_id), roots.get(doc_id) == doc_id)
            for doc_id, shingles in doc_shingles
        )
    )


def test_sample_matches_brute_force(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    assert values(cluster_documents(spark, sample)) == brute_force(rows, 0.85)


def test_edge_cases(spark):
    rng = random.Random(1)
    boundary_words = random_words(rng, 24)
    long_text = random_text(rng, 150_000)
    other_text = random_text(rng, 50)
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "ONE\ttwo ",
        "É",
        "é",
        "two one",
        "a\xa0b",
        "a b",
    ]
    # A Jaccard similarity of 17/20 exactly meets the threshold; 14/17 falls below it.
    texts += [" ".join(boundary_words[:count]) for count in (24, 21, 18)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        long_text[:300_000] + random_text(rng, 100_000),
        "x " * 900,
    ]
    rows = [
        *enumerate(texts, -3),
        (7, texts[10]),
        (None, texts[10]),
        (0, other_text),
        (2**62, other_text),
    ]
    # Many texts share one doc_id, and each has its own near-duplicate.
    for doc_id in range(100, 130):
        text = random_text(rng, 150)
        rows += [(99, text), (doc_id, replace_random_words(rng, text, 1))]
    docs = with_conflicting_columns(make_documents(spark, rows))
    clusters = cluster_near_duplicates(docs, 0.85)
    expected = brute_force(rows, 0.85)
    assert values(clusters) == expected
    deduplicated = remove_near_duplicates(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == multiset(
        *(row[0] for row in expected.elements() if row[3])
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_posting_lists_match_brute_force(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 120)]
    for _ in range(250):
        parent = texts[0] if rng.random() < 0.6 else rng.choice(texts)
        texts.append(replace_random_words(rng, parent, rng.randint(0, 3)))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force(rows, 0.85)
    assert 20 < len({row[2] for row in expected}) < 200
    assert (
        values(
            cluster_near_duplicates(make_documents(spark, rows), 0.85, block_rows=12)
        )
        == expected
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_union_find_merges_components_across_tasks(spark):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (-1, -1),
    ]
    with Workspace() as workspace:
        components = compute_connected_components(
            workspace, spark.createDataFrame(edges, "one long, other long"), 40
        )
        assert dict(components.collect()) == reference_components(sum(edges, ()), edges)


@pytest.mark.parametrize("fan_out", [7, 1000])
def test_key_collisions_require_two_distinct_owners(spark, fan_out):
    postings = [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
        (-3, 5),
        *((7, owner) for owner in range(300)),
    ]

    def extract_postings(batches):
        return ((np.array(batch["key"]), np.array(batch["owner"])) for batch in batches)

    postings_df = spark.createDataFrame(postings, "key long, owner long").repartition(5)
    actual = {
        tuple(row)
        for row in find_key_collisions(
            postings_df, extract_postings, len(postings), fan_out
        ).collect()
    }
    assert actual == {posting for posting in postings if posting[0] in (2, 7)}
