"""Trending products, kept current as events stream in.

Everything lies in folders with one partition per day:

    rows/day=<date>/batch=<n>/  weighted clicks and purchases of batch n
    daily/day=<date>/           weight per product
    lists/day=<date>/           the products that rose most

A batch adds its rows, sums up anew the days that they fall on, and rewrites the
lists that look back on those days.  It reads and writes no other partitions,
however late its events come.  Copies of an event share its day, so a
redelivered one is dropped when the day is summed up, without a look at the
rest of the history.  A replayed batch overwrites its own rows and arrives at
the same lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from aislerec.operators import interactions as ops
from aislerec.operators import trends

ROWS = "seq bigint, product_id string, weight bigint, day date, batch bigint"
DAILY = "product_id string, weight bigint, day date"
LISTS = "rank int, product_id string, weight bigint, rise bigint, day date"


def _replace_days(df: DataFrame, folder: str, *partitions: str) -> None:
    """Overwrite only the partitions that ``df`` has rows for."""
    (df.hint("rebalance", *map(F.col, partitions)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(folder))


def _days(spark: SparkSession, folder: str, schema: str, days: set[dt.date]) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).filter(F.col("day").isin(sorted(days)))


def update_trends(batch: DataFrame, batch_id: int, root: str, n: int = 3) -> None:
    """Bring the lists under ``root`` up to date with a batch of posted events."""
    spark = batch.sparkSession
    rows = trends.product_days(ops.weight_interactions(batch)).withColumn("batch", F.lit(batch_id).cast("bigint"))
    rows = rows.persist()
    # At most one value per calendar day
    touched = {row.day for row in rows.select("day").distinct().collect()}
    if touched:
        _replace_days(rows, f"{root}/rows", "day", "batch")
        seen_once = _days(spark, f"{root}/rows", ROWS, touched).dropDuplicates(["day", "seq"])
        _replace_days(trends.daily_weights(seen_once), f"{root}/daily", "day")

        span = range(2 * trends.PERIOD)
        changed = {day + dt.timedelta(days=i) for day in touched for i in span}
        needed = {day - dt.timedelta(days=i) for day in changed for i in span}
        lists = trends.trending_products(_days(spark, f"{root}/daily", DAILY, needed), n)
        _replace_days(lists.filter(F.col("day").isin(sorted(changed))), f"{root}/lists", "day")
    rows.unpersist()


def start_trends(events: DataFrame, root: str, available_now: bool = True, n: int = 3) -> StreamingQuery:
    """Keep the lists under ``root`` current with a stream of posted events."""
    writer = (events.writeStream.foreachBatch(lambda batch, batch_id: update_trends(batch, batch_id, root, n))
              .option("checkpointLocation", f"{root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_trends(spark: SparkSession, root: str) -> DataFrame:
    """The current lists: (day, rank, product_id, weight, rise); none before the first event."""
    try:
        lists = spark.read.schema(LISTS).parquet(f"{root}/lists")
    except AnalysisException:
        lists = spark.createDataFrame([], LISTS)
    return lists.select("day", "rank", "product_id", "weight", "rise")
