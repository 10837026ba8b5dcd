"""Streams equal batch: any cut into batches, redelivered copies, a replayed
batch and a stop and restart give the rows of the batch operators."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from aislerec.sources.schemas import INTERACTION_EVENTS, RECOMMENDATION_STORE, REGISTRATIONS, TRIGGER_MESSAGES
from aislerec.sources.tables import stream_folder
from aislerec.streaming import  registration

T0 = dt.datetime(2026, 9, 1)
TYPES = ["click", "purchase", "search", "Click", "view"]


def made_up_events(spark, n=400):
    """Events of a few users over a handful of products, with copies."""
    rows = []
    for s in range(n):
        user = str(s % 7) if s % 11 else f" {s % 7}"
        kind = TYPES[(s * 7) % 5] if s % 13 else "click"
        product = None if kind == "search" else f"EL{(s * 31) % 9}"
        query = f"q{s % 4}" if kind == "search" else None
        rows.append((s, T0 + dt.timedelta(minutes=(s * 37) % 500), user, kind, product, query,
                     1.0))
    copies = [rows[i] for i in range(0, n, 17)]
    return spark.createDataFrame(rows + copies, INTERACTION_EVENTS)


def feed_parts(df, folder, cuts):
    """Append seq ranges [cuts[i], cuts[i + 1]) as one file each; copies of
    a seq are also written into the next part to cross a batch cut."""
    for lo, hi in zip(cuts, cuts[1:]):
        part = df.filter((F.col("seq") >= lo) & (F.col("seq") < hi))
        redelivered = df.filter((F.col("seq") >= lo - 5) & (F.col("seq") < lo))
        part.unionByName(redelivered).coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_registration_stream_numbers_across_batches(spark, scratch):
    accounts = spark.createDataFrame([(4, "ann", "a@x")],
                                     "user_id bigint, username string, email string")
    history = spark.createDataFrame([(9,)], "user_id bigint")
    names = ["bob", "ann", "cy", "bob", "dee", "cy", "eve"]
    signups = spark.createDataFrame(
        [(i + 1, T0, n, f"{n}@x", True) for i, n in enumerate(names)], REGISTRATIONS)
    source = f"{scratch}/signups"
    sink = f"{scratch}/sink"
    for lo, hi in [(1, 3), (3, 6), (6, 8)]:
        signups.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode(
            "append").parquet(source)
        registration.start_registration_stream(
            stream_folder(spark, source, "registrations"), accounts, history, sink,
            f"{sink}/checkpoint").awaitTermination()
    from aislerec.plans.users import read_outcomes
    out = {r.seq: (r.user_id, r.reject_reason) for r in read_outcomes(spark, sink).collect()}
    assert out == {1: (10, None), 2: (None, "username_taken"), 3: (11, None),
                   4: (None, "username_taken"), 5: (12, None), 6: (None, "username_taken"),
                   7: (13, None)}


def test_second_registration_run_keeps_the_first(spark, scratch):
    from aislerec.plans import users

    accounts = spark.createDataFrame([(4, "ann", "a@x")], "user_id bigint, username string, email string")
    history = spark.createDataFrame([(9,)], "user_id bigint")
    for day, name in enumerate(["bob", "cy"]):
        requests = spark.createDataFrame([(day, T0, name, f"{name}@x", True)], REGISTRATIONS)
        users.register_batch(spark, requests, accounts, history, f"{scratch}/sink",
                             users.next_batch(spark, f"{scratch}/sink"))
    assert sorted_rows(users.read_outcomes(spark, f"{scratch}/sink"), ["username", "user_id"]) == [("bob", 10), ("cy", 11)]


def serving_tables(spark, root):
    """A shop of three products, where users 1 to 3 have rated something."""
    ratings = [(i, f"EL{i}", f"thing {i}", None, None, None, i, i, 4.0) for i in (1, 2, 3)]
    spark.createDataFrame(ratings, "row_seq bigint, id string, name string, categories string, image string, brand string, "
                                   "user_id bigint, encoded_product_id bigint, interaction double"
                          ).write.mode("overwrite").parquet(f"{root}/catalog_ratings.parquet")
    names = [(i, f"thing {i}") for i in (1, 2, 3)]
    spark.createDataFrame(names, "item_id_numeric bigint, name string").write.mode("overwrite").parquet(
        f"{root}/product_names.parquet")
    return spark.createDataFrame([], RECOMMENDATION_STORE)


def message(spark, offset, user, hours, **members):
    value = json.dumps({"user_id": user, "product_scores": {}, **members})
    when = (T0 + dt.timedelta(hours=hours)).replace(tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(None, value.encode(), "t", 0, offset, when, 0)], TRIGGER_MESSAGES)
