"""Replayed refusals, erasure, search results and trending products on small made-up tables."""

import datetime as dt
import random
from collections import Counter

import pytest

from aislerec.operators import catalog, trends
from aislerec.plans import interactions
from aislerec.plans.erasure import erase_shoppers
from aislerec.sources.schemas import TABLE_SCHEMAS
from aislerec.sources.tables import read_table
from aislerec.streaming import trends as trend_stream

T0 = dt.datetime(2026, 9, 1, 12)


def events(spark, rows):
    """rows: (seq, days after T0, user, type, product, query)."""
    return spark.createDataFrame([(s, T0 + dt.timedelta(days=d), *rest, 1.0) for s, d, *rest in rows],
                                 TABLE_SCHEMAS["interaction_events"])


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_second_replay_adds_nothing(spark, scratch):
    rows = [(1, 0, "7", "click", "A", None), (2, 1, "7", " CLICK ", "A", None), (3, 0, "7", "Search", None, ""),
            (4, 0, "7", "view", "A", None), (5, 0, "8", "\tclick", "A", None), (6, 0, "8", "Search", None, "cam"),
            (6, 0, "8", "Search", None, "cam")]
    events(spark, rows).write.parquet(f"{scratch}/interaction_events.parquet")
    once = found(interactions.replay_refused_events(spark, scratch, f"{scratch}/out"))
    assert once == [("7", "click", "A", None, 2, T0 + dt.timedelta(days=1), 1, 2),
                    ("8", "search", None, "cam", 3, T0, 6, 1)]
    again = interactions.replay_quarantine(spark, f"{scratch}/out/replayed", f"{scratch}/out/again")
    assert found(again) == once
    kept = spark.read.parquet(f"{scratch}/out/again/quarantine").select("seq", "interaction_type", "reject_reason")
    assert found(kept) == [(3, "Search", "invalid_type"), (4, "view", "invalid_type"), (5, "\tclick", "invalid_type")]


def test_erasure_takes_only_rows_of_the_requested(spark, scratch):
    message = lambda offset, text: (None, text.encode(), "t", 0, offset, T0, 0)
    tables = {
        "accounts": [(1, "ann", None), (2, "Ann", None), (3, "bob", None)],
        "registrations": [(1, T0, "ann", None, True), (2, T0, "ann", None, True), (3, T0, "Ann", None, True),
                          (4, T0, None, None, True)],
        "catalog_ratings": [(1, "A", "Lamp", None, None, None, 1, 10, 5.0), (2, "B", "Desk", None, None, None, None, 11, 1.0)],
        "interaction_events": [(1, T0, " 1", "click", "A", None, 1.0), (2, T0, "x1", "click", "A", None, 1.0),
                               (3, T0, None, "click", "A", None, 1.0), (3, T0, None, "click", "A", None, 1.0)],
        "interaction_profiles": [("+1", [], 0), ("2", None, 0)],
        "trigger_messages": [message(0, '{"user_id": "1", "product_scores": {}}'), message(1, "1"), message(1, "1"),
                             message(2, '{"user_id": 2, "product_scores": {"A": 1}}')],
        "recommendation_store": [(3, [], T0)],
        "recommendation_writes": [(1, 1, [], T0), (1, 1, [], T0), (2, 3, [], T0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{scratch}/old/{name}.parquet")
    users = spark.createDataFrame([(1,), (1,), (99,), (None,)], "user_id bigint")
    report = erase_shoppers(spark, f"{scratch}/old", users, f"{scratch}/new")
    assert found(report) == sorted([
        ("accounts", 1, 1), ("registrations", 1, 2), ("catalog_ratings", 1, 1), ("interaction_events", 1, 1),
        ("interaction_profiles", 1, 1), ("trigger_messages", 1, 1), ("trigger_messages", None, 2),
        ("recommendation_writes", 1, 2)], key=str)
    kept = {name: read_table(spark, f"{scratch}/new", name) for name in tables}
    assert {name: df.count() for name, df in kept.items()} == {
        "accounts": 2, "registrations": 2, "catalog_ratings": 1, "interaction_events": 3, "interaction_profiles": 1,
        "trigger_messages": 1, "recommendation_store": 1, "recommendation_writes": 1}
    assert all(df.columns == TABLE_SCHEMAS[name].names for name, df in kept.items())
    assert found(spark.read.parquet(f"{scratch}/new/products.parquet").select("id", "name", "code")) == [
        ("A", "Lamp", 10), ("B", "Desk", 11)]
    assert erase_shoppers(spark, f"{scratch}/new", users, f"{scratch}/newer").count() == 0


def test_search_results_equal_a_plain_search(spark):
    draw = random.Random(5)
    word = lambda n: "".join(draw.choice("abA%_. É") for _ in range(n))
    names = [word(draw.randrange(9)) for _ in range(60)] + [None, "", "aaa", "AAA", "émile 😀 b"]
    texts = sorted({word(draw.randrange(1, 6)) for _ in range(60)} | {"😀", " ", "zzz", "aaa", "ÉMILE 😀 B"})
    products = spark.createDataFrame([(str(i), name) for i, name in enumerate(names)], "id string, name string")
    terms = spark.createDataFrame([(text, 1) for text in texts], "search_query string, searches bigint")
    want = sorted((t, 1, sum(n is not None and t.lower() in n.lower() for n in names)) for t in texts)
    assert found(catalog.count_search_results(terms, products)) == sorted(want, key=str)


def plain_trends(rows):
    """Every day's three products, counted one by one."""
    weight = {"click": 1, "purchase": 5}
    seen = {s: ((T0 + dt.timedelta(days=d)).date(), p, weight[t]) for s, d, _, t, p, _ in rows if t in weight and p}
    lists = []
    for day in {d for d, _, _ in seen.values()}:
        now, before = Counter(), Counter()
        for other, product, w in seen.values():
            age = (day - other).days
            (now if 0 <= age < 7 else before if 7 <= age < 14 else Counter())[product] += w
        ranked = sorted((before[p] - now[p], p) for p in now)[:3]
        lists += [(day, i + 1, p, now[p], -fall) for i, (fall, p) in enumerate(ranked)]
    return sorted(lists, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_trends_do_not_depend_on_arrival(spark, scratch, seed):
    draw = random.Random(seed)
    rows = [(s, draw.randrange(40), "7", draw.choice(["click", "purchase", "search", "view"]),
             draw.choice(["A", "B", "C", "D", "a", None]), "q") for s in range(150)]
    shuffled = rows + draw.sample(rows, 30)
    draw.shuffle(shuffled)
    cuts = [shuffled[:70], shuffled[70:75], [], shuffled[75:]]
    assert trend_stream.read_trends(spark, f"{scratch}/none").count() == 0
    for i, part in enumerate(cuts):
        trend_stream.update_trends(events(spark, part), i, scratch)
    trend_stream.update_trends(events(spark, cuts[3]), 3, scratch)  # a batch is run again after a failure
    assert found(trend_stream.read_trends(spark, scratch)) == plain_trends(rows)


def test_trends_of_no_events(spark):
    assert trends.trending_products(spark.createDataFrame([], "day date, product_id string, weight bigint")).count() == 0
