"""Shopper events: validation, weights, the per-key ledger and profiles.

A posted event is (seq, ts, user_id, interaction_type, product_id,
search_query, score).  Redelivered copies share a ``seq``; every operator
counts a seq once.  Accepted events are weighted by type only (click 1,
search 3, purchase 5) and folded into a ledger keyed by
(user_id, interaction_type, product_id, search_query), where values compare
exactly and NULL is a key value of its own.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislerec.functions.text import is_blank_or_null

# Event types the shop accepts and the weight each adds to its ledger key.
TYPE_WEIGHTS = {"click": 1, "search": 3, "purchase": 5}

# Reasons an event is refused, in the order they are checked.
MISSING_FIELDS = "missing_fields"
MISSING_SEARCH_QUERY = "missing_search_query"
INVALID_TYPE = "invalid_type"

LEDGER_KEY = ["user_id", "interaction_type", "product_id", "search_query"]
LEDGER_COLUMNS = LEDGER_KEY + ["score", "last_ts", "first_seq", "events"]
PROFILE_ENTRY_FIELDS = ["interaction_type", "score", "timestamp", "product_id", "search_query"]

# Every N-th new ledger key of a user is a recommendation refresh point.
TRIGGER_EVERY = 5


def stamp_interactions(events: DataFrame, now: str | None = None) -> DataFrame:
    """Give events without a ``ts`` their arrival time (naive UTC).

    ``now`` is a timestamp text fixed by the caller, so a replayed batch gets
    the same stamp; without it the session's local time (UTC) is used.
    Events that carry a ts keep it.
    """
    arrival = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    return events.withColumn("ts", F.coalesce(F.col("ts"), arrival))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies are identical, keep any one.

    Copies are rare, so looking for them before the shuffle would only sort
    whole input files.  They are dropped where the rows of a seq meet.
    """
    return events.repartition("seq").dropDuplicates(["seq"])


def reject_reason(user_id: Column, interaction_type: Column, search_query: Column,
                  score: Column) -> Column:
    """The first check an event fails, or NULL when it is accepted."""
    missing = (is_blank_or_null(user_id) | is_blank_or_null(interaction_type)
               | score.isNull() | (score == F.lit(0.0)))
    no_query = (interaction_type == F.lit("search")) & is_blank_or_null(search_query)
    bad_type = ~interaction_type.isin(*TYPE_WEIGHTS)
    return (F.when(missing, F.lit(MISSING_FIELDS))
            .when(no_query, F.lit(MISSING_SEARCH_QUERY))
            .when(bad_type, F.lit(INVALID_TYPE)))


def check_interactions(events: DataFrame) -> DataFrame:
    """Events with ``reject_reason`` (NULL when accepted), copies included."""
    return events.withColumn(
        "reject_reason",
        reject_reason(F.col("user_id"), F.col("interaction_type"), F.col("search_query"),
                      F.col("score")))


def validate_interactions(events: DataFrame) -> DataFrame:
    """Distinct events with ``reject_reason`` (NULL when accepted)."""
    return check_interactions(distinct_events(events))


def type_weight(interaction_type: Column) -> Column:
    expr = None
    for name, weight in TYPE_WEIGHTS.items():
        expr = (F.when(interaction_type == name, F.lit(weight)) if expr is None
                else expr.when(interaction_type == name, F.lit(weight)))
    return expr.cast("bigint")


def weight_accepted(validated: DataFrame) -> DataFrame:
    """Accepted rows of ``check_interactions`` as weighted entries.

    The client's score plays no part.  Searches keep only their query and
    other types only their product.
    """
    is_search = F.col("interaction_type") == F.lit("search")
    return (validated.filter(F.col("reject_reason").isNull())
            .select("seq", "ts", "user_id", "interaction_type",
                    F.when(is_search, F.lit(None).cast("string"))
                    .otherwise(F.col("product_id")).alias("product_id"),
                    F.when(is_search, F.col("search_query"))
                    .otherwise(F.lit(None).cast("string")).alias("search_query"),
                    type_weight(F.col("interaction_type")).alias("weight")))


def weight_interactions(events: DataFrame) -> DataFrame:
    """Raw events to weighted accepted entries (one per distinct seq).

    Copies share their outcome, so only accepted entries are compared."""
    return distinct_events(weight_accepted(check_interactions(events)))


def refused_interactions(events: DataFrame) -> DataFrame:
    """Distinct refused events with their ``reject_reason``."""
    return distinct_events(check_interactions(events).filter(F.col("reject_reason").isNotNull()))


def recheck_refused(refused: DataFrame) -> DataFrame:
    """Refused events with the type they were meant to have.

    ``corrected_type`` is set where an event was refused for its type alone
    and passes all checks once blanks around the type are removed and its
    ASCII letters are small.  It is NULL where the event stays refused.
    """
    spelled = F.translate(F.trim("interaction_type"), ascii_uppercase, ascii_lowercase)
    passes = reject_reason(F.col("user_id"), spelled, F.col("search_query"), F.col("score")).isNull()
    return refused.withColumn(
        "corrected_type", F.when((F.col("reject_reason") == INVALID_TYPE) & passes, spelled))


def interaction_ledger(weighted: DataFrame) -> DataFrame:
    """Fold weighted entries into one row per ledger key.

    ``last_ts`` is the ts of the last arrival (largest seq), even when an
    earlier arrival carries a later ts.  ``last_seq``, ``min_ts`` and
    ``max_ts`` are kept for merging and per-user reports.  The aggregation is
    partial on the map side, so a hot key collapses before the shuffle.
    """
    return weighted.groupBy(*LEDGER_KEY).agg(
        F.sum("weight").alias("score"),
        F.max_by("ts", "seq").alias("last_ts"),
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("events"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"))


def merge_ledger(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold the ledger of a new batch into an existing ledger.

    Known keys add score and events, keep their first_seq and take the
    batch's last arrival; new keys are appended.  Both inputs carry
    ``last_seq``, so the merge is the same aggregation as the ledger itself
    and merging in any order gives the ledger of all events.
    """
    cols = LEDGER_COLUMNS + ["last_seq", "min_ts", "max_ts"]
    return fold_ledger(existing.select(*cols).unionByName(batch.select(*cols)))


def fold_ledger(rows: DataFrame) -> DataFrame:
    """One ledger row per key from the rows of any number of ledgers."""
    return rows.groupBy(*LEDGER_KEY).agg(
        F.sum("score").alias("score"),
        F.max_by("last_ts", "last_seq").alias("last_ts"),
        F.min("first_seq").alias("first_seq"),
        F.sum("events").alias("events"),
        F.max("last_seq").alias("last_seq"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"))


def user_profiles(ledger: DataFrame) -> DataFrame:
    """One profile document per user: entries in creation order and the
    number of new keys since the last refresh point (keys mod 5)."""
    entry = F.struct(F.col("first_seq"), F.col("interaction_type"), F.col("score"),
                     F.col("last_ts").alias("timestamp"), F.col("product_id"),
                     F.col("search_query"))
    nested = ledger.groupBy("user_id").agg(
        F.array_sort(F.collect_list(entry)).alias("_entries"),
        F.count(F.lit(1)).alias("_keys"))
    return nested.select(
        "user_id",
        F.transform("_entries", lambda e: F.struct(*[e[f].alias(f) for f in PROFILE_ENTRY_FIELDS]))
        .alias("interactions"),
        (F.col("_keys") % TRIGGER_EVERY).cast("int").alias("action_count"))


def shopper_top_interests(ledger: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` ledger keys with the highest score (then oldest).

    The rank filter lets Spark keep only ``n`` rows per user in every map
    task before the shuffle, so a very active user stays cheap.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("first_seq"))
    return (ledger.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int"), "interaction_type", "product_id",
                    "search_query", "score"))


def trigger_rate_per_user(ledger: DataFrame) -> DataFrame:
    """Per user: keys created, refresh points reached, keys pending."""
    per_user = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("events").alias("events"),
        F.min("min_ts").alias("first_ts"), F.max("max_ts").alias("last_ts"))
    return per_user.select(
        "user_id", "keys", F.floor(F.col("keys") / TRIGGER_EVERY).cast("bigint").alias("triggers"),
        (F.col("keys") % TRIGGER_EVERY).cast("int").alias("pending"), "events", "first_ts",
        "last_ts")


def rejected_event_summary(validated: DataFrame) -> DataFrame:
    """Daily count of accepted and refused events by reason."""
    return (validated
            .withColumn("day", F.to_date("ts"))
            .withColumn("outcome", F.coalesce(F.col("reject_reason"), F.lit("accepted")))
            .groupBy("day", "outcome")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


def product_interest_totals(weighted: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id: clicks, purchases, summed weight and distinct shoppers,
    named from the catalog when the id is known."""
    rows = weighted.filter(F.col("interaction_type").isin("click", "purchase")
                           & F.col("product_id").isNotNull())
    totals = rows.groupBy("product_id").agg(
        F.count_if(F.col("interaction_type") == "click").alias("clicks"),
        F.count_if(F.col("interaction_type") == "purchase").alias("purchases"),
        F.sum("weight").alias("weight"),
        F.countDistinct("user_id").alias("shoppers"))
    names = products.select(F.col("id").alias("product_id"), "name")
    return totals.join(names, "product_id", "left").select(
        "product_id", "name", "clicks", "purchases", "weight", "shoppers")


def search_term_totals(weighted: DataFrame) -> DataFrame:
    """Per exact search text: searches, summed weight and distinct shoppers."""
    return (weighted.filter(F.col("interaction_type") == "search")
            .groupBy("search_query")
            .agg(F.count(F.lit(1)).alias("searches"), F.sum("weight").alias("weight"),
                 F.countDistinct("user_id").alias("shoppers")))


def hot_key_report(weighted: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` shoppers, products and ledger keys with the most accepted
    events, with their share of all accepted events.

    Each list is a per-partition top-k merged on one task (at most k rows
    per partition), so the report never sorts the whole table.
    """
    ledger_key = ["user_id", "interaction_type", "product_id", "search_query"]
    dimensions = {"shopper": ["user_id"], "product": ["product_id"], "ledger_key": ledger_key}
    total = weighted.agg(F.count("*").alias("all_events")).withColumn(
        "dimension", F.explode(F.array(*map(F.lit, dimensions))))
    order = [F.col("events").desc(), F.col("value").asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in ledger_key]]
    counted = None
    for name, columns in dimensions.items():
        value = F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in columns])
        keys = weighted if len(columns) > 1 else weighted.filter(F.col(columns[0]).isNotNull())
        part = keys.groupBy(*columns).agg(F.count("*").alias("events")).select(
            F.lit(name).alias("dimension"), value.alias("value"), "events",
            *[F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in ledger_key])
        ranked = part.orderBy(*order).limit(k).withColumn(
            "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        counted = ranked if counted is None else counted.unionByName(ranked)
    return counted.join(F.broadcast(total), "dimension").select(
        "dimension", "rank", "value", "events", (F.col("events") / F.col("all_events")).alias("share"))
