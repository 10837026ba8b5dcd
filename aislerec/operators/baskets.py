"""Which products the same shoppers buy.

Pairs are counted inside tasks and only each task's totals move on, so a common
pair costs little however many shoppers have it.  The totals are dealt out over
as many tasks as their number needs.  A long basket is cut into sections.  Each pair of its sections is a piece of work of its own, so one
shopper with very many products occupies many tasks, and nobody is left out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislerec.operators.numbering import number_rows
from aislerec.session import run_folder

#: Products in one section of a basket, about.
SECTION = 1000
#: Pairs that a task counts at once, and totals that it holds before it hands them on.
HELD_PAIRS = 1 << 22
#: Different pairs that one task adds up and ranks, about.
SUMMED_PAIRS = 1 << 20


def _count_pairs(batches):
    """(one, other) lists of product codes to (low, high, shoppers) totals.

    A null ``other`` stands for all pairs within ``one``.
    """
    import numpy as np
    import pyarrow as pa

    def merged(*parts):
        pairs = np.concatenate([part[0] for part in parts])
        order = np.argsort(pairs, kind="stable")
        pairs, shoppers = pairs[order], np.concatenate([part[1] for part in parts])[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[first], np.add.reduceat(shoppers, first)

    def batches_of(pairs, shoppers):
        for begin in range(0, len(pairs), 1 << 17):
            some = pairs[begin:begin + (1 << 17)]
            yield pa.record_batch({"low": pa.array(some >> 32), "high": pa.array(some & 0xFFFFFFFF),
                                   "shoppers": pa.array(shoppers[begin:begin + (1 << 17)])})

    held, size, totals = [], 0, None
    for batch in batches:
        for one, other in zip(batch.column("one"), batch.column("other")):
            a = np.sort(one.values.to_numpy())
            if other.is_valid:
                b = other.values.to_numpy()
                low, high = np.minimum.outer(a, b).ravel(), np.maximum.outer(a, b).ravel()
            else:
                i, j = np.triu_indices(len(a), 1)
                low, high = a[i], a[j]
            if not len(low):
                continue
            held.append(low << 32 | high)
            size += len(low)
            if size >= HELD_PAIRS:
                counted = np.unique(np.concatenate(held), return_counts=True)
                totals = merged(totals, counted) if totals else counted
                held, size = [], 0
                if len(totals[0]) >= HELD_PAIRS:
                    yield from batches_of(*totals)
                    totals = None
    if held:
        counted = np.unique(np.concatenate(held), return_counts=True)
        totals = merged(totals, counted) if totals else counted
    if totals:
        yield from batches_of(*totals)


def _summing_tasks(sizes: DataFrame, products: int) -> int:
    """Tasks over which the totals of all pairs are dealt out."""
    size = F.col("products").cast("double")
    pairs = sizes.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    different = min(pairs, products * (products - 1) / 2)
    return max(sizes.sparkSession.sparkContext.defaultParallelism, math.ceil(different / SUMMED_PAIRS))


def bought_together(purchases: DataFrame, n: int = 3, section: int = SECTION) -> DataFrame:
    """For each product, the ``n`` others that most of its buyers bought too.

    ``purchases`` has (user_id, product_id); null products are left out, and
    repeated purchases count once.  Ties go to the smaller product id.  Products
    that nobody bought with another give no row.
    """
    # Written once, because sizes, codes and baskets all read it
    path = run_folder(purchases.sparkSession, "baskets")
    purchases.select("user_id", "product_id").filter(
        F.col("product_id").isNotNull() & F.col("user_id").isNotNull()).distinct().write.parquet(path)
    bought = purchases.sparkSession.read.parquet(path)
    # Codes in the order of the ids, so that ties can be settled by code
    codes = number_rows(bought.select("product_id").distinct(), [], ["product_id"], "code")
    sizes = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("products")).filter(F.col("products") > 1)
    sections = F.ceil(F.col("products") / section).cast("int")
    parts = (bought.join(sizes, "user_id").join(codes, "product_id")
             .groupBy("user_id", sections.alias("sections"), F.pmod(F.xxhash64("code"), sections).cast("int").alias("part"))
             .agg(F.collect_list("code").alias("one")))
    within = parts.select("one", F.lit(None).cast("array<bigint>").alias("other"))
    long = parts.filter(F.col("sections") > 1)
    later = long.filter(F.col("part") + 1 < F.col("sections")).select(
        "user_id", "one", F.explode(F.sequence(F.col("part") + 1, F.col("sections") - 1)).alias("part"))
    across = later.join(long.select("user_id", "part", F.col("one").alias("other")), ["user_id", "part"]).select("one", "other")
    counted = within.unionByName(across.repartition(F.xxhash64("one", "other"))).mapInArrow(
        _count_pairs, "low bigint, high bigint, shoppers bigint")
    pairs = (counted.repartition(_summing_tasks(sizes, codes.count()), "low", "high")
             .groupBy("low", "high").agg(F.sum("shoppers").alias("shoppers")))
    both = pairs.select("shoppers", F.explode(F.array(
        F.struct(F.col("low").alias("code"), F.col("high").alias("other")),
        F.struct(F.col("high").alias("code"), F.col("low").alias("other")))).alias("p")).select("p.*", "shoppers")
    order = Window.partitionBy("code").orderBy(F.col("shoppers").desc(), "other")
    top = both.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    others = codes.select(F.col("code").alias("other"), F.col("product_id").alias("other_product_id"))
    return top.join(codes, "code").join(others, "other").select("product_id", "rank", "other_product_id", "shoppers")
