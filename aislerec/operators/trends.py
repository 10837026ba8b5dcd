"""Which products catch on: weights per day, and the lists made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days that a list sums up, and as many before them that it compares with.
PERIOD = 7


def product_days(weighted: DataFrame) -> DataFrame:
    """Weighted clicks and purchases of a product, by the date of their ts.

    Events without a ts belong to no day and are left out.
    """
    return (weighted.filter(F.col("interaction_type").isin("click", "purchase") & F.col("product_id").isNotNull()
                            & F.col("ts").isNotNull())
            .select("seq", F.to_date("ts").alias("day"), "product_id", "weight"))


def daily_weights(rows: DataFrame) -> DataFrame:
    """Summed weight per (day, product_id)."""
    return rows.groupBy("day", "product_id").agg(F.sum("weight").alias("weight"))


def trending_products(daily: DataFrame, n: int = 3) -> DataFrame:
    """For every day in ``daily``, the ``n`` products whose weight over the seven
    days up to it rose most against the seven days before those.

    Ties go to the lower product id.  Each daily weight is added to the 14
    dates that it counts for, so the work is proportional to ``daily`` and a
    popular product's rows are combined before the shuffle.
    """
    days = daily.select("day").distinct()
    later = F.explode(F.sequence(F.lit(0), F.lit(2 * PERIOD - 1))).alias("later")
    recent = F.col("later") < PERIOD
    sums = (daily.select("day", "product_id", "weight", later)
            .groupBy(F.date_add("day", F.col("later")).alias("day"), "product_id")
            .agg(F.sum(F.when(recent, F.col("weight")).otherwise(0)).alias("weight"),
                 F.sum(F.when(recent, F.col("weight")).otherwise(-F.col("weight"))).alias("rise"))
            .filter(F.col("weight") > 0).join(days, "day", "left_semi"))
    order = Window.partitionBy("day").orderBy(F.col("rise").desc(), F.col("product_id"))
    return (sums.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
            .select("day", "rank", "product_id", "weight", "rise"))
