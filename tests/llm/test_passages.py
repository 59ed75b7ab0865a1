"""Tests for passage-level deduplication against a brute-force reference."""

import hashlib
import random
from itertools import groupby

import pytest

from retailmart.llm.corpus import read_table
from retailmart.llm.jobs import passage_removals
from retailmart.llm.passages import remove_repeated_passages
from tests.building import multiset, values
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents,
    replace_random_words,
    random_text,
)


def brute_force(rows, window=50):
    """Yield (doc_id, original bytes, removed spans, retained bytes) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, content in sorted(row for row in encoded if row[0] is not None):
        for pos in range(len(content) - window + 1):
            first_doc_ids.setdefault(content[pos : pos + window], doc_id)
    for doc_id, content in encoded:
        removal_mask = bytearray(len(content))
        for pos in range(len(content) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[content[pos : pos + window]] < doc_id:
                removal_mask[pos : pos + window] = b"\1" * window
        runs = groupby(range(len(content)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield doc_id, content, tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), kept_bytes


def assert_matches(deduplicated, rows, window=50):
    actual = [
        (
            row.doc_id,
            tuple((s.start, s.stop) for s in row.removed_spans),
            bytes(row.kept_bytes),
        )
        for row in deduplicated.collect()
    ]
    assert multiset(*actual) == multiset(
        *((doc_id, *rest) for doc_id, _, *rest in brute_force(rows, window))
    )


def test_sample_matches_brute_force(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(content),
            len(content) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, content, spans, kept_bytes in brute_force(rows)
    ]
    assert values(passage_removals(spark, sample)) == multiset(*expected)


def test_edge_cases(spark):
    rng = random.Random(1)
    digits = "".join(rng.choices("0123456789", k=130))
    long_text = random_text(rng, 40_000)
    texts = [None, "", "short", "short", digits, digits[:49] + "x", f"<{digits[:50]}>"]
    # Adjacent passages, a false match across a document boundary, and a split UTF-8 character.
    texts += [
        digits[60:110] + digits[:50],
        "y" * 30,
        "y" * 30,
        "y" * 60,
        "é" * 30,
        "é" * 25 + "è",
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        "z" * 5000,
        "z" * 70 + "\0" * 70,
        "\0" * 50,
    ]
    repeated_text = random_text(rng, 20)
    rows = [
        *enumerate(texts, -5),
        (20, repeated_text * 2),
        (20, repeated_text * 2),
        (20, repeated_text),
        (None, digits),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = remove_repeated_passages(docs)
    assert deduplicated.columns == [*docs.columns, "removed_spans"]
    assert_matches(deduplicated, rows)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_buckets_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 200)))) for n in range(300)]
    deduplicated = remove_repeated_passages(
        make_documents(spark, rows), window=18, bucket_suffixes=200
    )
    assert_matches(deduplicated, rows, window=18)


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
