"""Products bought together and factors of new shoppers, against plain definitions."""

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa

from aislerec.operators import baskets as basket_ops
from aislerec.operators.baskets import bought_together
from aislerec.operators.fold_in import fold_in_users


def test_pairs_of_long_and_short_baskets_equal_brute_force(spark):
    rng = random.Random(1)
    baskets = {f"u{i}": {f"p{rng.randrange(12)}" for _ in range(rng.randrange(5))} for i in range(40)}
    baskets["heavy"] = {f"p{i}" for i in range(60)}
    rows = [(user, product) for user, basket in baskets.items() for product in basket]
    table = spark.createDataFrame(rows + rows[:9] + [("u1", None), (None, "p1")], "user_id string, product_id string")
    shoppers = Counter(pair for basket in baskets.values() for pair in permutations(basket, 2))
    want = set()
    for product in {a for a, _ in shoppers}:
        others = sorted((-n, b) for (a, b), n in shoppers.items() if a == product)
        want |= {(product, rank, b, -n) for rank, (n, b) in enumerate(others[:3], 1)}
    for section in (7, 1000):  # the heavy basket in nine sections and in one
        assert {tuple(row) for row in bought_together(table, section=section).collect()} == want


def test_a_task_hands_on_each_pair_once_while_its_totals_fit(monkeypatch):
    monkeypatch.setattr(basket_ops, "HELD_PAIRS", 4)
    batch = pa.record_batch({"one": pa.array([[3, 1, 2]] * 5, pa.list_(pa.int64())),
                             "other": pa.array([None] * 5, pa.list_(pa.int64()))})
    totals = [tuple(row.values()) for found in basket_ops._count_pairs([batch]) for row in found.to_pylist()]
    assert sorted(totals) == [(1, 2, 5), (1, 3, 5), (2, 3, 5)]


def test_pairs_are_summed_by_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(basket_ops, "SUMMED_PAIRS", 10)
    sizes = spark.createDataFrame([("u", 20), ("v", 3)], "user_id string, products bigint")
    assert basket_ops._summing_tasks(sizes, 100) == 20  # 190 and 3 pairs
    assert basket_ops._summing_tasks(sizes, 12) == 7  # 66 different ones at most


def test_folded_in_factors_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(2)
    items = {i: rng.normal(size=3).tolist() for i in range(20)}
    ratings = [(int(u), int(i), float(s)) for u, i, s in zip(rng.integers(0, 6, 80), rng.integers(0, 25, 80), rng.uniform(0, 5, 80))]
    odd = [(1, 2, math.nan), (1, 3, None), (7, 99, 3.0), (None, 1, 3.0), ratings[0]]
    table = spark.createDataFrame(ratings + odd, "user_id bigint, product_id bigint, score double")
    factors = spark.createDataFrame([*items.items()], "id bigint, features array<double>")
    found = {row.id: row.features for row in fold_in_users(table, factors, 3).collect()}
    rated = [row for row in [*ratings, ratings[0]] if row[1] in items]
    assert set(found) == {u for u, _, _ in rated}
    for user, features in found.items():
        g = np.array([items[i] for u, i, _ in rated if u == user])
        score = np.array([s for u, _, s in rated if u == user])
        # The penalty as extra rows of an ordinary least-squares problem
        penalty = math.sqrt(0.1 * len(g)) * np.eye(3)
        want = np.linalg.lstsq(np.vstack([g, penalty]), np.concatenate([score, np.zeros(3)]), rcond=None)[0]
        assert np.allclose(features, want)
