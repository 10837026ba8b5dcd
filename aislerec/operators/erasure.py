"""Right to erasure: which rows of a table belong to which shopper.

A table's rows are first marked with their owner.  Rows of requested shoppers
then leave by an anti join, so all others stay as they are, repeated ones
included, and rows without a readable owner never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWNER = "_owner"


def remaining_rows(table: DataFrame, owner: Column, users: DataFrame) -> DataFrame:
    """``table`` without the rows whose ``owner`` is among ``users`` (user_id)."""
    requested = users.select(F.col("user_id").alias(OWNER)).distinct()
    return table.withColumn(OWNER, owner).join(requested, OWNER, "left_anti").drop(OWNER)


def removed_rows(table: DataFrame, owner: Column, users: DataFrame) -> DataFrame:
    """(user_id, removed_rows) of the requested shoppers that own any row.

    Rows are counted per owner before the join, so a very active shopper is one row in it.
    """
    counts = table.groupBy(owner.alias("user_id")).agg(F.count(F.lit(1)).alias("removed_rows"))
    return counts.join(users.select("user_id").distinct(), "user_id", "left_semi")
