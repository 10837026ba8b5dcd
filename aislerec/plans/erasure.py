"""Remove everything stored about given shoppers from the shop's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislerec.functions.text import parse_int64
from aislerec.operators import catalog
from aislerec.operators.erasure import remaining_rows, removed_rows
from aislerec.sources.store import write_table
from aislerec.sources.tables import read_table, table_path
from aislerec.sources.topic import decode_trigger_messages

# Tables whose rows carry their shopper's id, as a number or as text.
BY_ID = ["accounts", "catalog_ratings", "recommendation_store", "recommendation_writes"]
BY_TEXT = ["interaction_events", "interaction_profiles"]


def erase_shoppers(spark: SparkSession, root: str, users: DataFrame, out: str) -> DataFrame:
    """Write the tables under ``root`` to ``out``, a new folder, without the
    rows of ``users`` (user_id), and report what was removed.

    Sign-ups belong to every account of exactly their name.  Topic messages
    that can't be decoded may name anyone, so all of them go, reported under a
    NULL user.  Products are known from ratings only; ``<out>/products.parquet``
    therefore keeps every product's record and item code, also where all its
    ratings go.

    The result holds one version of each table.  ``root`` isn't changed:
    whoever runs the job moves readers to ``out`` and then deletes ``root``,
    without which the erasure isn't complete.  Running it on ``out`` with the
    same users removes nothing.  Returns (table_name, user_id, removed_rows).
    """
    users = users.select(F.col("user_id").cast("bigint").alias("user_id")).filter("user_id is not null").distinct()
    reports = []

    def report(name: str, removed: DataFrame) -> None:
        reports.append(removed.select(F.lit(name).alias("table_name"), "user_id", "removed_rows"))

    history = read_table(spark, root, "catalog_ratings")
    codes = catalog.item_code_dictionary(history).select("id", "code")
    write_table(catalog.distinct_products(history).join(codes, "id", "left"), table_path(out, "products"))

    owners = {**{name: F.col("user_id") for name in BY_ID}, **{name: parse_int64("user_id") for name in BY_TEXT}}
    for name, owner in owners.items():
        table = read_table(spark, root, name)
        write_table(remaining_rows(table, owner, users), table_path(out, name))
        report(name, removed_rows(table, owner, users))

    registrations = read_table(spark, root, "registrations")
    named = read_table(spark, root, "accounts").join(users, "user_id", "left_semi").select("user_id", "username")
    write_table(registrations.join(named, "username", "left_anti").select(*registrations.columns),
                table_path(out, "registrations"))
    sign_ups = registrations.groupBy("username").agg(F.count(F.lit(1)).alias("rows"))
    report("registrations", sign_ups.join(named, "username").groupBy("user_id")
           .agg(F.sum("rows").alias("removed_rows")))

    messages = read_table(spark, root, "trigger_messages").select(F.struct("*").alias("message"))
    decoded = decode_trigger_messages(messages.select("message", "message.*"), "message")
    readable = decoded.filter(F.col("reject_reason").isNull())
    write_table(remaining_rows(readable, F.col("user_id"), users).select("message.*"),
                table_path(out, "trigger_messages"))
    report("trigger_messages", removed_rows(readable, F.col("user_id"), users))
    refused = decoded.filter(F.col("reject_reason").isNotNull())
    report("trigger_messages", refused.groupBy(F.lit(None).cast("bigint").alias("user_id"))
           .agg(F.count(F.lit(1)).alias("removed_rows")))

    write_table(reduce(DataFrame.unionByName, reports), f"{out}/report")
    return spark.read.parquet(f"{out}/report")
