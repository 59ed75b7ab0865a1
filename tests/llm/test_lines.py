"""Tests for line-level deduplication against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from retailmart.llm.corpus import read_table
from retailmart.llm.hashing import character_shingles, minhashes
from retailmart.llm.jobs import line_removals
from retailmart.llm.lines import remove_repeated_lines
from tests.building import multiset, values
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents,
    replace_random_words,
    jaccard,
    reference_components,
    random_text,
)


def brute_force(rows):
    first_positions = {}
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.split("\n")):
            if line.strip():
                first_positions.setdefault(line.strip(" "), (doc_id, line_number))
    shingles = {
        position: {line[i : i + 5] for i in range(max(len(line) - 4, 1))}
        for line, position in first_positions.items()
    }
    by_size = sorted(shingles, key=lambda position: len(shingles[position]))
    edges = [
        (a, b)
        for a, b in combinations(by_size, 2)
        if len(shingles[a]) >= 0.79 * len(shingles[b])
        and jaccard(shingles[a], shingles[b]) >= 0.8
    ]
    roots = set(reference_components(shingles, edges).values())

    def deduplicate_lines(doc_id, text):
        lines = enumerate(text.split("\n"))
        return "\n".join(
            line for n, line in lines if not line.strip() or (doc_id, n) in roots
        )

    return multiset(
        *((doc_id, deduplicate_lines(doc_id, text)) for doc_id, text in rows)
    )


def test_sample_matches_brute_force(spark, small_sample):
    rows = (
        read_table(spark, small_sample, "documents").select("doc_id", "text").collect()
    )
    assert values(line_removals(spark, small_sample), "doc_id", "text") == brute_force(
        rows
    )


def test_edge_cases(spark):
    rng = random.Random(1)
    footer = random_text(rng, 20)
    unique_line = random_text(rng, 9)
    long_line = random_text(rng, 60_000)
    rows = [
        (5, f"{footer}!\n\n{unique_line}\n \t\nok"),
        (-2, f"ok\n{footer}\n\n  ok \nOK\n"),
        (6, f"{long_line}\n{replace_random_words(rng, long_line, 50)}"),
        (7, footer),
        (8, None),
        (9, ""),
        (10, "ok\n😀"),
        (10, "ok\n😀"),
        (11, "first\nok"),
        (11, "ok\nsecond"),
        (None, footer),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = remove_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "text") == multiset(
        (5, f"\n{unique_line}\n \t"),
        (-2, f"ok\n{footer}\n\nOK\n"),
        (6, long_line),
        (7, ""),
        (8, None),
        (9, ""),
        (10, "😀"),
        (10, "😀"),
        (11, "first"),
        (11, "second"),
        (None, footer),
    )
    assert deduplicated.where("doc_id = 5").first().removed_lines == [0, 4]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_buckets_match_brute_force(spark):
    rng = random.Random(2)
    banner = random_text(rng, 30)
    rows = [
        (
            doc_id,
            f"{replace_random_words(rng, banner, rng.randint(0, 4))}\n{random_text(rng, 8)}",
        )
        for doc_id in range(200)
    ]
    deduplicated = remove_repeated_lines(
        make_documents(spark, rows), bands=32, rows=3, block_rows=12
    )
    assert values(deduplicated, "doc_id", "text") == brute_force(rows)


def test_all_isolated_pairs_sharing_an_lsh_band_are_deduplicated(spark):
    # Each synthetic line has one near-duplicate, so transitive matches cannot mask a missed edge.
    rng, pairs = random.Random(3), []
    while len(pairs) < 5000:
        line = random_text(rng, 14)
        pair = (line, replace_random_words(rng, line, 1))
        shingles = [{text[i : i + 5] for i in range(len(text) - 4)} for text in pair]
        if 0.8 <= jaccard(*shingles) < 0.85:
            pairs.append(pair)
    lines = [line for pair in pairs for line in pair]
    bands = minhashes(character_shingles(pa.array(lines), 5), 120, np.uint32).reshape(
        -1, 20, 6
    )
    shares_band = (bands[::2] == bands[1::2]).all(axis=2).any(axis=1)
    assert shares_band.mean() >= 0.998

    deduplicated = remove_repeated_lines(make_documents(spark, enumerate(lines)))
    removed_ids = sorted(
        row.doc_id for row in deduplicated.where("text = ''").collect()
    )
    assert len(removed_ids) == shares_band.sum()
    assert removed_ids == (2 * np.flatnonzero(shares_band) + 1).tolist()


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []
