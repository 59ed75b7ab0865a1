"""Tests for I-Match fingerprints against their underlying term sets."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailmart.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.building import multiset, values
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents,
    random_text,
    random_words,
)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hashes_match_iff_lexicon_terms_match(spark):
    rng = random.Random(1)
    originals = [random_words(rng, 40) for _ in range(150)]
    texts = [" ".join(["the", *words]) for words in originals]
    texts += [
        ", ".join(originals[n][::-1] * 2).upper() + f" typo{n}" for n in range(30)
    ]
    texts += [" ".join(words[1:]) for words in originals[:60]]
    docs = make_documents(spark, enumerate(texts))
    fingerprints = dict(fingerprint_documents(docs, build_lexicon(docs)).collect())
    hashes = [fingerprints[doc_id].split("-") for doc_id in range(len(texts))]

    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    lexicon = {
        term
        for term, n in doc_freqs.items()
        if n > 1 and math.log(len(texts) / n) >= 1.5
    }
    filtered_terms = [frozenset(terms & lexicon) for terms in term_sets]
    full_lexicon_hashes = [doc_hashes[0] for doc_hashes in hashes]
    assert "the" not in lexicon
    assert (
        len(set(zip(filtered_terms, full_lexicon_hashes)))
        == len(set(filtered_terms))
        == len(set(full_lexicon_hashes))
    )
    assert hashes[150:180] == hashes[:30]
    n_matched_pairs = sum(
        bool(set(hashes[n]) & set(hashes[180 + n])) for n in range(60)
    )
    assert n_matched_pairs >= 50
    assert (
        len({value for doc_hashes in hashes[:150] for value in doc_hashes}) == 150 * 8
    )


def test_edge_cases(spark):
    rng = random.Random(2)
    long_text = "filler " * 200_000
    suffix = random_text(rng, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, "!!"),
        (4, "few"),
        (4, "few"),
        (None, "few"),
        (5, "other"),
    ]
    rows += [
        (6, long_text + suffix),
        (7, suffix),
        (8, long_text),
        *((n, "filler") for n in range(10, 20)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = fingerprint_documents(docs, build_lexicon(docs))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    result_rows = result.collect()
    fingerprints = dict(result_rows)
    assert len(result_rows) == len(rows) - 1
    assert (fingerprints[1], fingerprints[4], fingerprints[6]) == (
        fingerprints[2],
        fingerprints[None],
        fingerprints[7],
    )
    assert len({fingerprints[doc_id] for doc_id in (2, 3, 4, 5, 6, 8)}) == 6


def test_similarity_is_fraction_of_matching_lexicon_hashes(spark):
    pairs = spark.createDataFrame(
        [("a-b-c-d",), ("a-x-d-c",), ("w-x-y-z",)], "other string"
    )
    assert values(
        pairs.select(fingerprint_similarity(F.lit("a-b-c-d"), "other"))
    ) == multiset(1.0, 0.25, 0.0)


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert fingerprint_documents(docs, build_lexicon(docs)).collect() == []
