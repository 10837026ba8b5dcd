"""Factors for shoppers that a trained model doesn't know, from its item factors.

With the item factors fixed, a shopper's factor is one small least-squares
problem over their own ratings.  Its sums are ordinary aggregates, so ratings
are added up before they are shuffled and a shopper with very many of them is
no burden to any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGULARIZATION = 0.1


def _solve(regularization: float):
    def run(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            if not len(batch):
                continue
            n, right = batch["n"].to_numpy(dtype=np.float64), np.array([*batch["right"]])
            left = np.array([*batch["left"]]).reshape(len(batch), right.shape[1], right.shape[1])
            left += regularization * n[:, None, None] * np.eye(right.shape[1])
            yield pd.DataFrame({"id": batch["user_id"], "features": [*np.linalg.solve(left, right[..., None])[..., 0]]})

    return run


def fold_in_users(ratings: DataFrame, item_factors: DataFrame, rank: int,
                  regularization: float = REGULARIZATION) -> DataFrame:
    """User factors (id, features) for the users of ``ratings``.

    A factor f minimises the sum of (score - f.g)^2 over the user's n ratings
    plus ``regularization`` * n * |f|^2, as when the model itself is trained.
    ``ratings`` has (user_id, product_id, score); repeated pairs count each
    time.  Null and not finite scores and items without a factor are left out,
    and users without other ratings give no row.
    """
    items = item_factors.select(F.col("id").alias("product_id"), F.col("features").cast("array<double>").alias("g"))
    score = F.col("score").cast("double")
    rated = (ratings.filter(F.col("user_id").isNotNull() & (F.abs(score) < float("inf")))
             .join(items, "product_id").select("user_id", score.alias("score"), "g"))
    g = lambda i: F.col("g")[i]
    sums = rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(g(i) * F.col("score")).alias(f"r{i}") for i in range(rank)],
        *[F.sum(g(i) * g(j)).alias(f"l{i}_{j}") for i in range(rank) for j in range(i, rank)])
    left = F.array(*[f"l{min(i, j)}_{max(i, j)}" for i in range(rank) for j in range(rank)])
    return sums.select(F.col("user_id").cast("bigint").alias("user_id"), "n", left.alias("left"),
                       F.array(*[f"r{i}" for i in range(rank)]).alias("right")).mapInPandas(
        _solve(regularization), "id bigint, features array<double>")
