"""Refresh points and the product-score map as of each of them.

A user's ledger keys are numbered 1, 2, ... in creation order (first_seq).
Every fifth new key is a refresh point ("trigger"): trigger t is key 5t and
happens at that key's first_seq.  At a trigger the shop sends the user's
product-to-score map, built from click and purchase keys only, where for a
product with both a click and a purchase key the key created last wins.

The map of trigger t must not see events after it.  Instead of joining every
event to every later trigger (quadratic per user), one ordered scan over each
user's timeline (key creations and product events, by seq) numbers the keys
and places every event in the first trigger that covers it (its "bucket");
weights are summed per (key, bucket), and a running sum over each key's
buckets gives its value at each trigger.  The timeline scan uses
``running_total``, which splits hot users over tasks; the per-key window
holds at most one row per refresh point of the key's user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislerec.operators.interactions import TRIGGER_EVERY
from aislerec.operators.numbering import number_rows, running_total
from aislerec.sources.schemas import PRODUCT_SCORES

PRODUCT_KEY = ["user_id", "interaction_type", "product_id"]
#: Neighbouring triggers of a user that are worked out together.
BLOCK = 64


def number_ledger_keys(ledger: DataFrame) -> DataFrame:
    """Add ``key_no``: each user's keys numbered by creation order."""
    return number_rows(ledger, ["user_id"], ["first_seq"], "key_no")


def points_from_numbered(numbered: DataFrame, every: int = TRIGGER_EVERY) -> DataFrame:
    return (numbered.filter(F.col("key_no") % every == 0)
            .select("user_id", (F.col("key_no") / every).cast("bigint").alias("trigger_no"),
                    F.col("first_seq").alias("trigger_seq")))


def trigger_points(ledger: DataFrame, every: int = TRIGGER_EVERY) -> DataFrame:
    """One row per refresh point: (user_id, trigger_no, trigger_seq)."""
    return points_from_numbered(number_ledger_keys(ledger.select("user_id", "first_seq")), every)


def product_events(weighted: DataFrame) -> DataFrame:
    """Accepted click and purchase entries that name a product."""
    return weighted.filter(F.col("interaction_type").isin("click", "purchase")
                           & F.col("product_id").isNotNull())


def empty_scores():
    return F.create_map().cast(PRODUCT_SCORES)


@dataclass
class Timeline:
    """One ordered scan of users' key creations and product events."""

    keys: DataFrame      # user_id, first_seq, key_no
    events: DataFrame    # user_id, interaction_type, product_id, seq, weight, bucket


def scan_timeline(keys: DataFrame, product_rows: DataFrame,
                  every: int = TRIGGER_EVERY) -> Timeline:
    """Number keys and bucket product events in one pass per user.

    ``keys`` are (user_id, first_seq) of every ledger key of the users;
    ``product_rows`` are (user_id, interaction_type, product_id, seq, weight).
    At equal seq an event sorts before the key it creates, so the running
    count at an event is the number of keys created strictly before it, and
    the event belongs to trigger ``floor(count / every) + 1``.
    """
    creations = keys.select(
        "user_id", F.lit(None).cast("string").alias("interaction_type"),
        F.lit(None).cast("string").alias("product_id"), F.col("first_seq").alias("seq"),
        F.lit(0).cast("bigint").alias("weight"), F.lit(1).alias("kind"))
    events = product_rows.select("user_id", "interaction_type", "product_id", "seq", "weight",
                                 F.lit(0).alias("kind"))
    scanned = running_total(creations.unionByName(events), ["user_id"], ["seq", "kind"],
                            "_run", value="kind")
    numbered = scanned.filter(F.col("kind") == 1).select(
        "user_id", F.col("seq").alias("first_seq"), F.col("_run").alias("key_no"))
    bucketed = scanned.filter(F.col("kind") == 0).select(
        "user_id", "interaction_type", "product_id", "seq", "weight",
        (F.floor(F.col("_run") / every) + 1).cast("bigint").alias("bucket"))
    return Timeline(keys=numbered, events=bucketed)


@dataclass
class TriggerScores:
    """The score maps of all refresh points, written down once per change.

    A span says that ``product_id`` has ``map_score`` in the user's maps from
    trigger ``since`` to trigger ``until``.  A product that is in a user's map
    stays in all later ones, so its spans follow each other without a gap.
    There are never more spans than events, while the maps of a very active
    shopper hold the square of that.
    """

    points: DataFrame    # user_id, trigger_no, trigger_seq
    spans: DataFrame     # user_id, product_id, map_score, since, until


def score_spans(bucketed: DataFrame, points: DataFrame) -> DataFrame:
    """The spans of every point's score map from bucketed product events.

    Weights are summed per (key, bucket), which leaves at most one row per
    refresh point of the key's user.  A window over those rows gives each
    key's running value and the bucket where it next changes; the value
    holds for every trigger until then.  Contributions from buckets before a
    user's first listed point are carried into it.
    """
    partial = bucketed.groupBy(*PRODUCT_KEY, "bucket").agg(
        F.sum("weight").alias("w"), F.min("seq").alias("fs"))
    per_user = points.groupBy("user_id").agg(F.min("trigger_no").alias("first"),
                                             F.max("trigger_no").alias("last"))
    # One shuffle by (user, product) serves every window below, and the order
    # of the first one serves the others too: each task sorts its rows once.
    product = Window.partitionBy("user_id", "product_id")
    key = Window.partitionBy("user_id", "product_id", "interaction_type")
    by_bucket = key.orderBy("bucket")
    valued = (partial.repartition("user_id", "product_id")
              .withColumn("value", F.sum("w").over(
                  by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("next_bucket", F.lead("bucket").over(by_bucket)))
    # A product's click and purchase keys: the one created later takes over
    # from its first bucket on, so the earlier key's value stops before it.
    takeover = F.max_by(F.struct("first_seq", "start"), "first_seq").over(product)
    running = (valued
               .withColumn("first_seq", F.min("fs").over(key))
               .withColumn("start", F.min("bucket").over(key))
               .withColumn("_later", takeover)
               .join(per_user, "user_id"))
    lo = F.greatest(F.col("bucket"), F.col("first"))
    hi = F.least(F.coalesce(F.col("next_bucket") - 1, F.col("last")), F.col("last"),
                 F.when(F.col("_later.first_seq") > F.col("first_seq"),
                        F.col("_later.start") - 1).otherwise(F.col("last")))
    return running.filter(lo <= hi).select(
        "user_id", "product_id", F.col("value").alias("map_score"), lo.alias("since"), hi.alias("until"))


def trigger_block(trigger_no: str) -> Column:
    """The block of neighbouring triggers that a trigger number belongs to."""
    return F.floor(F.col(trigger_no) / BLOCK).cast("bigint")


def score_maps(scores: TriggerScores) -> DataFrame:
    """Every refresh point with its product-score map.

    Spans travel once per block of triggers that they touch, and the maps are
    built where a block's points and spans meet.  So no map is ever shuffled,
    and the points of one shopper are spread over tasks.
    """
    span = F.struct("product_id", "map_score", "since", "until")
    touched = F.explode(F.sequence(F.floor(F.col("since") / BLOCK), F.floor(F.col("until") / BLOCK)))
    rows = scores.spans.select("user_id", touched.alias("block"), span.alias("span")).unionByName(
        scores.points.select("user_id", trigger_block("trigger_no").alias("block"),
                             F.struct("trigger_no", "trigger_seq").alias("point")),
        allowMissingColumns=True)
    blocks = rows.groupBy("user_id", "block").agg(F.sort_array(F.collect_list("span")).alias("spans"),
                                                  F.collect_list("point").alias("points"))
    held = F.filter("spans", lambda s: (s["since"] <= F.col("point.trigger_no"))
                    & (s["until"] >= F.col("point.trigger_no")))
    entries = F.transform(held, lambda s: F.struct(s["product_id"], s["map_score"]))
    return (blocks.select("user_id", "spans", F.explode("points").alias("point"))
            .select("user_id", "point.trigger_no", "point.trigger_seq",
                    F.map_from_entries(entries).cast(PRODUCT_SCORES).alias("product_scores")))


def map_sizes(scores: TriggerScores) -> DataFrame:
    """Every refresh point with the number of products in its map."""
    entered = scores.spans.groupBy("user_id", "product_id").agg(F.min("since").alias("trigger_no"))
    changes = (scores.points.select("user_id", "trigger_no", F.lit(0).alias("new"))
               .unionByName(entered.select("user_id", "trigger_no", F.lit(1).alias("new")))
               .groupBy("user_id", "trigger_no").agg(F.sum("new").alias("new")))
    so_far = Window.partitionBy("user_id").orderBy("trigger_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return changes.select("user_id", "trigger_no", F.sum("new").over(so_far).cast("int").alias("map_size"))


def scores_at_points(bucketed: DataFrame, points: DataFrame) -> DataFrame:
    """The product-score map of every point from bucketed product events."""
    return score_maps(TriggerScores(points, score_spans(bucketed, points)))


def trigger_scores(weighted: DataFrame, ledger: DataFrame) -> TriggerScores:
    """The scores of every trigger of the users, as spans.

    ``weighted`` are accepted weighted entries (one per seq) and ``ledger``
    their ledger.
    """
    timeline = scan_timeline(ledger.select("user_id", "first_seq"),
                             product_events(weighted).select(*PRODUCT_KEY, "seq", "weight"))
    points = points_from_numbered(timeline.keys)
    return TriggerScores(points, score_spans(timeline.events, points))


def trigger_product_scores(weighted: DataFrame, ledger: DataFrame) -> DataFrame:
    """For every trigger, the user's product-score map as of that trigger."""
    return score_maps(trigger_scores(weighted, ledger))


def latest_trigger_per_user(points: DataFrame) -> DataFrame:
    """Each user text's last refresh point."""
    return points.groupBy("user_id").agg(
        F.max("trigger_no").alias("trigger_no"), F.max("trigger_seq").alias("trigger_seq"))


def scores_as_of(weighted: DataFrame, requests: DataFrame) -> DataFrame:
    """The product-score map of each request (user_id, trigger_seq, ...) as of
    its trigger_seq: one pass over the user's events, no expansion.

    Used when only one trigger per user matters, such as a refresh.
    """
    cut = (product_events(weighted)
           .join(requests.select("user_id", "trigger_seq"), "user_id")
           .filter(F.col("seq") <= F.col("trigger_seq"))
           .select(*PRODUCT_KEY, "seq", "weight")
           .repartition("user_id", "product_id"))
    keys = cut.groupBy(*PRODUCT_KEY).agg(F.sum("weight").alias("value"),
                                         F.min("seq").alias("first_seq"))
    per_product = keys.groupBy("user_id", "product_id").agg(
        F.max_by("value", "first_seq").alias("value"))
    maps = per_product.groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("product_id", "value"))))
        .alias("product_scores"))
    return (requests.join(maps, "user_id", "left")
            .withColumn("product_scores",
                        F.coalesce(F.col("product_scores"), empty_scores())))
