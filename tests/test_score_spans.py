"""Score maps kept as spans: the same maps, routes and picks as map by map,
for shoppers with more refresh points than one block holds."""

import random

import pytest
from pyspark.sql import functions as F

from aislerec.operators import interactions as ev
from aislerec.operators import recommend as rec
from aislerec.operators import triggers as trig
from aislerec.plans import recommend as jobs


@pytest.fixture(scope="module")
def scores(spark):
    """Made-up events: shopper 1 has over 100 refresh points, the others few."""
    draw = random.Random(5)
    rows = []
    for seq in range(1500):
        user = draw.choice("1111111123x")
        kind = draw.choice(["click", "purchase", "search"])
        rows.append((seq, user, kind, f"P{draw.randrange(400)}", f"q{seq}", 1.0))
    events = spark.createDataFrame(rows, "seq bigint, user_id string, interaction_type string, product_id string, "
                                         "search_query string, score double").withColumn(
        "ts", F.lit("2026-09-01").cast("timestamp_ntz"))
    weighted = ev.weight_interactions(events).persist()
    found = trig.trigger_scores(weighted, ev.interaction_ledger(weighted))
    return rows, trig.TriggerScores(found.points.persist(), found.spans.persist())


@pytest.fixture(scope="module")
def maps(scores):
    return trig.score_maps(scores[1]).persist()


def test_maps_equal_a_replay_of_the_events(scores, maps):
    keys, created, want = {}, {}, {}
    for seq, user, kind, product, query, _ in scores[0]:
        key = (user, kind, query if kind == "search" else product)
        keys[key] = keys.get(key, 0) + ev.TYPE_WEIGHTS[kind]
        if key in created:
            continue
        created[key] = seq
        mine = [k for k in created if k[0] == user]
        if len(mine) % 5 == 0:
            # Later keys overwrite earlier ones of the same product
            want[user, len(mine) // 5] = seq, {k[2]: keys[k] for k in mine if k[1] != "search"}
    assert {(r.user_id, r.trigger_no): (r.trigger_seq, r.product_scores) for r in maps.collect()} == want
    assert max(number for _, number in want) > trig.BLOCK


def test_spans_do_not_outnumber_the_events(scores, maps):
    entries = maps.agg(F.sum(F.size("product_scores"))).first()[0]
    assert scores[1].spans.count() <= len(scores[0]) < entries / 5


def test_spans_are_worked_out_once_for_all_readers(spark, scores, scratch):
    columns = "seq bigint, user_id string, interaction_type string, product_id string, search_query string, score double"
    spark.createDataFrame(scores[0], columns).withColumn("ts", F.lit("2026-09-01").cast("timestamp_ntz")).write.parquet(
        f"{scratch}/interaction_events.parquet")
    found = jobs.event_trigger_scores(spark, scratch)
    assert rows_of(found.spans) == rows_of(scores[1].spans)
    assert all("/score-spans/" in name for name in found.spans.inputFiles())


def test_map_sizes(scores, maps):
    sizes = {tuple(r) for r in trig.map_sizes(scores[1]).collect()}
    assert sizes == {(r.user_id, r.trigger_no, len(r.product_scores)) for r in maps.collect()}


@pytest.fixture(scope="module")
def both_ways(spark, scores, maps):
    """Requests with their interacted items per request and as spans."""
    dictionary = spark.range(380).select(F.format_string("P%d", "id").alias("id"), (F.col("id") * 7 % 380).alias("code"))
    return (rec.parse_requests(trig.map_sizes(scores[1])).persist(), rec.interacted_items(maps, dictionary).persist(),
            rec.interacted_items(scores[1].spans, dictionary).persist())


def rows_of(frame):
    return sorted(map(tuple, frame.select(*sorted(frame.columns)).collect()))


def test_interacted_items_at_each_trigger(both_ways):
    _, single, spans = both_ways
    assert rows_of(rec.at_each_trigger(spans)) == rows_of(single)


def test_proxy_picks(spark, both_ways):
    requests, single, spans = both_ways
    users = spark.createDataFrame([(0, [1.0, -0.5])], "id int, features array<float>")
    # Many equal scores, so that ties count
    items = spark.range(380).select(F.col("id").cast("int").alias("id"), F.array(
        (F.col("id") % 11 - 5).cast("float"), (F.col("id") % 3).cast("float")).alias("features"))
    want, got = (rows_of(rec.proxy_picks(requests, found, users, items)) for found in (single, spans))
    assert got == want and len(want) > 300


def test_model_route(spark, both_ways):
    requests, single, spans = both_ways
    routes = requests.withColumn("route", F.lit(rec.MODEL))
    # The picks are partly unnamed and partly among the lowest interacted codes
    top = requests.select("raw_user_id", "user_id", "trigger_no", F.explode(F.array(
        F.struct(F.lit(1).alias("rank"), F.lit(7).cast("bigint").alias("item_id_numeric")),
        F.struct(F.lit(2).alias("rank"), F.lit(5).cast("bigint").alias("item_id_numeric")))).alias("p")).select(
        "raw_user_id", "user_id", "trigger_no", "p.*")
    names = spark.range(380).filter("id % 5 > 0").select(F.col("id").alias("item_id_numeric"), F.lit("n").alias("name"))
    want, got = (rows_of(rec.model_route_recommendations(routes, top, found, names)) for found in (single, spans))
    assert got == want and len(want) > 300
