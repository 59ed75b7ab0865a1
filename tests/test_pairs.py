"""Test fuzzy matching and frequent-pair mining against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from retailmart.operators import cooccurrence, fuzzy
from retailmart.operators.fuzzy import find_similar_texts
from tests.building import multiset, values


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[column] + 1)
            )
    return costs[-1]


def generate_misspellings():
    """Generate strings, from empty to long, by applying a few random edits to base strings."""
    rng = random.Random(5)
    texts = {""}
    for base in ("", "AB", "ABÇAB", "ABABABAB", "CLIENTE SEM NOME 00", "AÇ💍B" * 12):
        for _ in range(35):
            chars = list(base)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                    ["", "A", "B", "Ç", "💍"]
                )
            texts.add("".join(chars))
    return sorted(texts)


@pytest.mark.parametrize("bucket_size", [1000, 3])
def test_similar_texts(spark, bucket_size):
    texts = generate_misspellings()
    rows = [("x", text) for text in [*texts, *texts[:9], None]] + [
        ("y", "AB"),
        ("z", "ABA"),
    ]
    df = spark.createDataFrame(rows, "block string, name string")
    matches = find_similar_texts(df, ["block"], "name", bucket_size).collect()
    distances = {pair: edit_distance(*pair) for pair in combinations(texts, 2)}
    assert multiset(
        *((*sorted([row.text_a, row.text_b]), row.distance) for row in matches)
    ) == multiset(
        *((*pair, distance) for pair, distance in distances.items() if distance <= 2)
    )


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(plan.plan())
    child_total = sum(
        count_shuffled_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )
    if node_type == "ShuffleExchangeExec":
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_total


def test_texts_are_not_shuffled_once_per_bucket(spark, as_on_a_cluster):
    rng = random.Random(7)
    texts = ["".join(rng.choices("ABCDEFGHIJ", k=24)) for _ in range(500)]
    rows = [("x", text) for text in [*texts, texts[0] + "K"]]
    matches_df = find_similar_texts(
        spark.createDataFrame(rows, ["block", "name"]), ["block"], "name"
    )
    assert matches_df.collect() == [("x", texts[0], texts[0] + "K", 1)]
    assert (
        0
        < count_shuffled_rows(matches_df._jdf.queryExecution().executedPlan())
        < 4 * len(rows)
    )


def test_similar_texts_in_groups_too_large_for_a_task(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(fuzzy, "_GROUP_ROWS", 15)
    texts = generate_misspellings()
    df = spark.createDataFrame(
        [("x", text) for text in texts], "block string, name string"
    )
    matches = find_similar_texts(df, ["block"], "name").collect()
    distances = {pair: edit_distance(*pair) for pair in combinations(texts, 2)}
    assert multiset(
        *((*sorted([row.text_a, row.text_b]), row.distance) for row in matches)
    ) == multiset(
        *((*pair, distance) for pair, distance in distances.items() if distance <= 2)
    )


def create_basket_items_df(spark, baskets):
    rows = [
        ("shop", basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return spark.createDataFrame(rows, "tenant string, basket int, item int")


@pytest.mark.parametrize(
    ("min_together", "huge_basket"), [(3, 200), (3, 4), (2, 1), (1, 4)]
)
def test_frequent_pairs(spark, min_together, huge_basket):
    rng = random.Random(6)
    sizes = [25, 20, 20, 12] + [rng.randint(1, 5) for _ in range(40)]
    baskets = [sorted(rng.sample(range(25), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    items_df = create_basket_items_df(spark, baskets)
    result = cooccurrence.find_frequent_pairs(
        items_df, ["tenant"], min_together, huge_basket
    )
    assert values(
        result, "item_a", "item_b", "together", "baskets_a", "baskets_b"
    ) == multiset(
        *(
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_together
        )
    )


def test_two_full_catalog_baskets_do_not_cause_pair_explosion(spark, monkeypatch):
    left_row_counts = []

    def tiled_join_spy(left, *args):
        left_row_counts.append(left.count())
        return original_tiled_join(left, *args)

    original_tiled_join = cooccurrence.tiled_join
    monkeypatch.setattr(cooccurrence, "tiled_join", tiled_join_spy)
    adjacent_pairs = [(item, item + 1) for item in range(0, 1000, 2)]
    items_df = create_basket_items_df(
        spark, [range(1000), range(1000), *adjacent_pairs]
    )
    result = cooccurrence.find_frequent_pairs(items_df, ["tenant"], 3)
    assert values(result, "item_a", "item_b") == multiset(*adjacent_pairs)
    assert left_row_counts == [1000]
