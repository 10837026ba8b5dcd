"""Hand-derived cases for the shop's rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aislerec.operators import catalog as cat
from aislerec.operators import interactions as ev
from aislerec.operators import recommend as rec
from aislerec.operators import triggers as trig
from aislerec.operators import users as us
from aislerec.operators.numbering import number_rows, running_total
from aislerec.sources.schemas import (CATALOG_RATINGS, IMAGE_ASSETS, INTERACTION_EVENTS,
                                      PRODUCT_NAMES, REGISTRATIONS)

T0 = dt.datetime(2026, 9, 1)


def events_df(spark, rows):
    """rows: (seq, user, type, product, query, score); ts follows seq."""
    full = [(s, T0 + dt.timedelta(minutes=s), u, t, p, q, sc) for s, u, t, p, q, sc in rows]
    return spark.createDataFrame(full, INTERACTION_EVENTS)


# The ledger, counter and trigger walk-through: users 7, 8 and 9.
WALK = [
    (1, "7", "click", "A", None, 1.0), (2, "7", "click", "A", None, 1.0),
    (3, "7", "search", None, "cam", 3.0), (4, "7", "purchase", "A", None, 5.0),
    (5, "7", "purchase", "B", None, 5.0), (6, "7", "click", "B", None, 1.0),
    (7, "7", "click", "B", None, 1.0), (8, "7", "search", None, "Cam", 3.0),
    (9, "7", "purchase", "A", None, 5.0),
    (10, "8", "search", None, "a", 3.0), (11, "8", "search", None, "b", 3.0),
    (12, "8", "search", None, "c", 3.0), (13, "8", "search", None, "d", 3.0),
    (14, "8", "search", None, "e", 3.0),
] + [(15 + i, "9", "click", "A", None, 1.0) for i in range(6)]


def test_ledger_counts_keys_exactly(spark):
    ledger = ev.interaction_ledger(ev.weight_interactions(events_df(spark, WALK + WALK[:3])))
    got = {(r.user_id, r.interaction_type, r.product_id, r.search_query): (r.score, r.events)
           for r in ledger.collect()}
    assert got[("7", "click", "A", None)] == (2, 2)
    assert got[("7", "purchase", "A", None)] == (10, 2)
    assert got[("7", "click", "B", None)] == (2, 2)
    assert got[("7", "search", None, "cam")] == (3, 1)
    assert got[("7", "search", None, "Cam")] == (3, 1)
    assert got[("9", "click", "A", None)] == (6, 6)
    profiles = {r.user_id: r.action_count for r in ev.user_profiles(ledger).collect()}
    assert profiles == {"7": 1, "8": 0, "9": 1}


def test_trigger_sees_only_earlier_events(spark):
    weighted = ev.weight_interactions(events_df(spark, WALK))
    rows = {(r.user_id, r.trigger_no): (r.trigger_seq, r.product_scores)
            for r in trig.trigger_product_scores(weighted, ev.interaction_ledger(weighted)).collect()}
    assert rows == {("7", 1): (6, {"A": 5, "B": 1}), ("8", 1): (14, {})}


def test_last_arrival_wins_for_last_ts(spark):
    late = [(1, "1", "click", "A", None, 1.0), (2, "1", "click", "A", None, 1.0)]
    df = events_df(spark, late).withColumn(
        "ts", F.when(F.col("seq") == 2, F.lit(T0).cast("timestamp_ntz")).otherwise(F.col("ts")))
    row = ev.interaction_ledger(ev.weight_interactions(df)).first()
    assert row.last_ts == T0 and row.first_seq == 1


@pytest.mark.parametrize("user,etype,product,query,score,reason,weight", [
    ("1", "click", "A", None, 99.0, None, 1),
    ("0", "purchase", "A", None, -1.0, None, 5),
    ("1", "click", None, None, 1.0, None, 1),
    ("1", "search", "A", "tv", 3.0, None, 3),
    ("1", "click", "A", None, 0.0, "missing_fields", None),
    ("", "view", "A", None, 1.0, "missing_fields", None),
    ("1", "search", None, "", 3.0, "missing_search_query", None),
    ("1", "Click", "A", None, 1.0, "invalid_type", None),
    ("1", "click ", "A", None, 1.0, "invalid_type", None),
    (" 5", "click", "A", None, 1.0, None, 1),
])
def test_validation_order(spark, user, etype, product, query, score, reason, weight):
    df = events_df(spark, [(1, user, etype, product, query, score)])
    assert ev.validate_interactions(df).first().reject_reason == reason
    weighted = ev.weight_interactions(df).collect()
    assert [r.weight for r in weighted] == ([] if weight is None else [weight])
    if weighted and etype == "search":
        assert weighted[0].product_id is None and weighted[0].search_query == query


def test_copies_count_once(spark):
    df = events_df(spark, WALK[:2] + WALK[:2])
    assert ev.validate_interactions(df).count() == 2


def test_copies_are_looked_for_only_among_accepted_rows_that_meet(spark, capsys):
    def before_shuffle(frame):
        frame.explain()
        return capsys.readouterr().out.rpartition("Exchange")[2]

    events = events_df(spark, WALK)
    assert "Sort" not in before_shuffle(ev.validate_interactions(events))
    accepted = before_shuffle(ev.weight_interactions(events))
    assert "Sort" not in accepted and "Filter" in accepted


def test_numbering_splits_hot_group(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 4 > 0, F.lit("hot")).otherwise((F.col("id") % 7).cast("string"))
        .alias("g"), (F.col("id") * 7919 % 5003).alias("o"), (F.col("id") % 3).alias("v"))
    got = number_rows(df, ["g"], ["o"], "k", num_partitions=6)
    want = df.withColumn("k", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    sums = running_total(df, ["g"], ["o"], "s", value="v", num_partitions=5)
    want_sums = df.withColumn("s", F.sum("v").over(
        Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)))
    assert sums.exceptAll(want_sums).count() == 0
    everything = number_rows(df, [], [F.col("o").desc()], "k", num_partitions=7)
    assert sorted(r.k for r in everything.collect()) == list(range(1, 5001))
    sized_by_data = number_rows(df, ["g"], ["o"], "k")
    assert sized_by_data.exceptAll(want).count() == 0 and want.exceptAll(sized_by_data).count() == 0


@pytest.mark.parametrize("count,page,positions,total", [
    (50, 1, list(range(1, 14)), 4), (50, 2, list(range(13, 25)), 5), (50, 5, [49, 50], 5),
    (50, 6, [], 5), (13, 1, list(range(1, 14)), 1), (13, 2, [13], 2), (0, 1, [], 0),
])
def test_listing_pages(spark, count, page, positions, total):
    listed = spark.createDataFrame([(i,) for i in range(1, count + 1)], "position int")
    rows = cat.listing_page(listed, page).collect()
    assert sorted(r.position for r in rows) == positions
    assert all(r.total_pages == total for r in rows)


def test_page_below_one_is_refused():
    with pytest.raises(ValueError):
        cat.page_bounds(0)


def test_paginate_puts_13_on_two_pages(spark):
    positions = spark.createDataFrame([(i,) for i in range(1, 27)], "position bigint")
    pages = {(r.page, r.position) for r in cat.paginate(positions).collect()}
    assert (1, 13) in pages and (2, 13) in pages and (3, 25) in pages and len(pages) == 27


def test_names_search_dedupe_and_images(spark):
    products = spark.createDataFrame(
        [(1, "p1", "Cam"), (2, "p2", "Hub"), (3, "p3", "Cam"), (4, "p4", "Dash Cam"),
         (5, "p5", "50% off. cam"), (6, "p6", None), (7, "p7", "Lens f/1.8"), (8, "p8", "a😀")],
        "position bigint, id string, name string").withColumn(
        "description", F.lit(None).cast("string")).withColumn(
        "image", F.lit(None).cast("string")).withColumn("brand", F.lit(None).cast("string"))
    deduped = {r.name: (r.position, r.id) for r in cat.dedupe_by_name(products).collect()}
    assert deduped["Cam"] == (1, "p3") and deduped["Hub"] == (2, "p2")
    assert {r.id for r in cat.search_products(products, "CAM").collect()} == {"p1", "p3", "p4",
                                                                              "p5"}
    assert {r.id for r in cat.search_products(products, "% off.").collect()} == {"p5"}
    assert cat.search_products(products, "").count() == 8
    assets = spark.createDataFrame([(1, "Lens f:1.8.jpg"), (2, "Hub.jpg.jpg"), (3, "Cam.JPG")],
                                   IMAGE_ASSETS)
    names = products.select("name").filter(F.col("name").isNotNull()).distinct()
    images = {r.name: r.image_file for r in cat.resolve_images(names, assets).collect()}
    assert images["Lens f/1.8"] == "Lens f:1.8.jpg"
    assert images["Hub"] == "placeholder.jpg" and images["Cam"] == "placeholder.jpg"
    keys = {r.key: r.filename for r in cat.asset_keys(assets).collect()}
    assert keys == {"Lens f:1.8": "Lens f:1.8.jpg", "Hub.jpg": "Hub.jpg.jpg", "Cam.JPG": "Cam.JPG"}
    lengths = dict(cat.with_name_length(products).select("name", "name_length").collect())
    assert lengths["a😀"] == 2


def test_earliest_row_gives_the_record(spark):
    history = spark.createDataFrame(
        [(5, "E1", "late", "x", None, "b", 1, 1, 1.0), (2, "E1", None, "y", "i.jpg", None, 1, 1, 2.0)],
        CATALOG_RATINGS)
    row = cat.distinct_products(history).first()
    assert (row.name, row.description, row.image, row.brand) == (None, "y", "i.jpg", None)
    detail = cat.lookup_products(history.withColumn("image", F.lit(None).cast("string")),
                                 spark.createDataFrame([("E1",), ("E9",)], "id string")).collect()
    assert len(detail) == 1 and detail[0].image == ""


def test_three_routes(spark):
    items = spark.createDataFrame([(10, [1.0, 0.0]), (11, [0.0, 1.0]), (12, [1.0, 1.0]),
                                   (13, [-1.0, 0.0])], "id int, features array<float>")
    users = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 2.0])], "id int, features array<float>")
    history = spark.createDataFrame([(0,), (1,), (2,)], "user_id bigint")
    names = spark.createDataFrame(
        [(10, "ten")] * 4 + [(13, "thirteen")] * 3 + [(11, "eleven")] * 2 + [(12, "twelve")],
        PRODUCT_NAMES)
    dictionary = spark.createDataFrame([("P10", 10), ("P11", 11), ("P12", 12), ("P13", 13)],
                                       "id string, code bigint")
    scores = spark.createDataFrame(
        [("1", 1, {"P13": 1}), ("2", 1, {"P10": 1, "P11": 1, "P13": 1}), ("2", 2, {}),
         ("3", 1, {"P12": 5})], "user_id string, trigger_no bigint, product_scores map<string,bigint>")
    display = rec.item_display_names(names)
    popular = rec.popular_items(names)
    assert [r.item_id_numeric for r in popular.orderBy("rank").collect()] == [10, 13, 11]
    routes = rec.route_requests(rec.parse_requests(scores), history, users)
    assert {(r.raw_user_id, r.trigger_no): r.route for r in routes.collect()} == {
        ("1", 1): "model", ("2", 1): "proxy", ("2", 2): "popular", ("3", 1): "popular"}
    interacted = rec.interacted_items(scores, dictionary)
    top = rec.model_top_items(routes, users, items)
    model = rec.model_route_recommendations(routes, top, interacted, display)
    proxy = rec.proxy_recommendations(routes.filter(F.col("route") == "proxy"), interacted, users,
                                      items, popular, display)
    routed = rec.routed_recommendations(routes, model, proxy, popular)
    lists = {(r.raw_user_id, r.trigger_no): [x.item_id_numeric for x in r.recommendations]
             for r in rec.pack_recommendations(routes, routed).collect()}
    assert lists == {("1", 1): [12, 11, 10], ("2", 1): [10, 13], ("2", 2): [10, 13, 11],
                     ("3", 1): [10, 13, 11]}


def test_registration_order(spark):
    accounts = spark.createDataFrame([(4, "ann", "a@x")], "user_id bigint, username string, email string")
    signups = spark.createDataFrame(
        [(1, T0, "bob", None, True), (2, T0, "ann", "a@y", True), (3, T0, "cy", "c@y", True),
         (4, T0, "bob", "b@y", True), (5, T0, "cy", "c@z", True), (6, T0, "Ann", "x@y", False)],
        REGISTRATIONS)
    out = {r.seq: (r.user_id, r.reject_reason) for r in us.register(signups, accounts, 4).collect()}
    assert out == {1: (None, "missing_fields"), 2: (None, "username_taken"), 3: (5, None),
                   4: (6, None), 5: (None, "username_taken"), 6: (None, "missing_fields")}


def test_placeholder_prices_repeat(spark):
    rows = spark.createDataFrame([(1, 0, None), (1, 1, 0.0), (2, 0, 12.5)],
                                 "user_id bigint, idx int, price double")
    from aislerec.operators.display import fill_missing_prices
    a = fill_missing_prices(rows, seed=3).orderBy("user_id", "idx").collect()
    b = fill_missing_prices(rows, seed=3).orderBy("user_id", "idx").collect()
    assert a == b and a[2].price == 12.5 and not a[2].is_placeholder
    for r in a[:2]:
        assert r.is_placeholder and 10.0 <= r.price <= 100.0 and round(r.price, 2) == r.price


def test_arrival_stamp_only_fills_missing_ts(spark):
    df = events_df(spark, WALK[:2]).withColumn(
        "ts", F.when(F.col("seq") == 1, F.lit(None)).otherwise(F.col("ts")).cast("timestamp_ntz"))
    stamped = {r.seq: r.ts for r in ev.stamp_interactions(df, "2026-12-01 00:00:00").collect()}
    assert stamped == {1: dt.datetime(2026, 12, 1), 2: T0 + dt.timedelta(minutes=2)}


def test_hot_keys_keep_null_and_empty_apart(spark):
    from aislerec.operators.interactions import hot_key_report

    rows = [("1", "click", None, None), ("1", "click", "", None), ("1", "click", "A", None), ("2", "search", None, "q")]
    weighted = spark.createDataFrame(
        rows, "user_id string, interaction_type string, product_id string, search_query string")
    got = {(r.dimension, r.rank): (r.value, r.events, r.share) for r in hot_key_report(weighted).collect()}
    assert got == {("shopper", 1): ("1", 3, 0.75), ("shopper", 2): ("2", 1, 0.25),
                   ("product", 1): ("", 1, 0.25), ("product", 2): ("A", 1, 0.25),
                   ("ledger_key", 1): ("1|click|A|", 1, 0.25), ("ledger_key", 2): ("1|click||", 1, 0.25),
                   ("ledger_key", 3): ("1|click||", 1, 0.25), ("ledger_key", 4): ("2|search||q", 1, 0.25)}

def test_refused_events_are_kept_once_with_their_reason(spark, capsys):
    # Events made up for this test; the second one has no type that the shop accepts
    rows = [(1, "u", "click", "p", None, 1.0), (2, "u", "view", "p", None, 1.0)]
    events = spark.createDataFrame(
        rows + rows, "seq bigint, user_id string, interaction_type string, product_id string, search_query string, score double")
    refused = ev.refused_interactions(events)
    assert [(r.seq, r.reject_reason) for r in refused.collect()] == [(2, ev.INVALID_TYPE)]
    refused.explain()
    assert "Filter" in capsys.readouterr().out.rpartition("Exchange")[2]
