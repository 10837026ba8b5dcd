"""Recommendation operators: routing, three routes, packing and storage.

A request is one refresh point: (raw_user_id, user_id, trigger_no,
product_scores), where raw_user_id is the user id text as posted and user_id
its integer value.  Every operator here works on all requests at once.

A model is a pair of factor tables, ``user_factors`` and ``item_factors``,
each ``(id INT, features ARRAY<FLOAT>)``; an ``ALSModel``'s ``userFactors``
and ``itemFactors`` fit directly.  A request is routed:

* ``popular`` when the user has no historical rating,
* ``model``   when the model has a factor for the user,
* ``proxy``   when it has not but the request's score map is not empty,
* ``popular`` otherwise.

Model route: the user's top items by dot product, then the items of the
user's own score map (by code), first occurrence of a code kept, cut to n.
Proxy route: the map's items scored with a stand-in user's factor (user 0),
positive scores only, topped up with the popular list minus what was picked;
the list may stay short.  Popular route: the n items with the most rows in
the name table.  Codes without a name row are never recommended by the
model and proxy routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislerec.functions.text import is_blank_or_null, parse_int64, utc_wall_time
from aislerec.functions.vectors import dot
from aislerec.operators.top_items import ItemBlocks, top_items, write_item_blocks
from aislerec.operators.triggers import trigger_block
from aislerec.sources.schemas import RECOMMENDATION_LIST

TOP_N = 3
PROXY_USER = 0
REQUEST = ["raw_user_id", "trigger_no"]

MODEL = "model"
PROXY = "proxy"
POPULAR = "popular"


# --- names and popularity -------------------------------------------------

def item_display_names(product_names: DataFrame) -> DataFrame:
    """One name per item code: the smallest non-null name in code-point order."""
    return product_names.groupBy("item_id_numeric").agg(F.min("name").alias("name"))


def item_popularity(product_names: DataFrame) -> DataFrame:
    """Rows per item code in the name table; ratings play no part."""
    return product_names.groupBy("item_id_numeric").agg(F.count(F.lit(1)).alias("rows"))


def popular_items(product_names: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most popular codes, ranked 1..n, with their names.

    ``orderBy().limit(n)`` keeps at most n rows per partition before merging,
    and the ranked list has at most n rows, so it is safe to broadcast.
    """
    order = [F.col("rows").desc(), F.col("item_id_numeric").asc()]
    top = item_popularity(product_names).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(item_display_names(product_names), "item_id_numeric", "left").select(
        "rank", "item_id_numeric", "name", "rows")


# --- requests and routing -------------------------------------------------

def parse_requests(trigger_scores: DataFrame) -> DataFrame:
    """Refresh points whose user id text parses as an integer, as requests.

    They come with their ``product_scores`` or with its ``map_size`` alone."""
    scores = "map_size" if "map_size" in trigger_scores.columns else "product_scores"
    return (trigger_scores
            .select(F.col("user_id").alias("raw_user_id"),
                    parse_int64("user_id").alias("user_id"), "trigger_no", scores)
            .filter(F.col("user_id").isNotNull()))


def known_users(history: DataFrame) -> DataFrame:
    """Distinct user ids with a historical rating."""
    return history.select("user_id").distinct()


def route_requests(requests: DataFrame, history: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Add in_history, in_model, map_size and route to every request.

    ``history`` needs a ``user_id`` column (ratings or ``known_users``)."""
    known = known_users(history).withColumn("in_history", F.lit(True))
    modeled = (user_factors.select(F.col("id").cast("bigint").alias("user_id")).distinct()
               .withColumn("in_model", F.lit(True)))
    size = F.col("map_size") if "map_size" in requests.columns else F.size("product_scores")
    routed = (requests.join(known, "user_id", "left").join(modeled, "user_id", "left")
              .withColumn("in_history", F.coalesce(F.col("in_history"), F.lit(False)))
              .withColumn("in_model", F.coalesce(F.col("in_model"), F.lit(False)))
              .withColumn("map_size", F.coalesce(size, F.lit(0)).cast("int")))
    route = (F.when(~F.col("in_history"), F.lit(POPULAR))
             .when(F.col("in_model"), F.lit(MODEL))
             .when(F.col("map_size") > 0, F.lit(PROXY))
             .otherwise(F.lit(POPULAR)))
    return routed.withColumn("route", route)


# --- scoring ---------------------------------------------------------------

def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Predict (user_id, item_id_numeric) pairs; unknown ids give no row."""
    users = user_factors.select(F.col("id").cast("bigint").alias("user_id"),
                                F.col("features").alias("_uf"))
    items = item_factors.select(F.col("id").cast("bigint").alias("item_id_numeric"),
                                F.col("features").alias("_if"))
    return (pairs.join(users, "user_id").join(items, "item_id_numeric")
            .withColumn("prediction", dot(F.col("_uf"), F.col("_if")))
            .drop("_uf", "_if"))


def top_items_for_users(users: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                        n: int = TOP_N, blocks: ItemBlocks | None = None) -> DataFrame:
    """Each user's ``n`` best items by dot product, ties by lower code.

    ``users`` has a ``user_id`` column; users without a factor give no row.
    ``blocks`` are the item factors as ``write_item_blocks`` wrote them.
    """
    vectors = (users.select("user_id").distinct()
               .join(user_factors.select(F.col("id").cast("bigint").alias("user_id"),
                                         "features"), "user_id"))
    return top_items(vectors, blocks or write_item_blocks(item_factors), n)


def model_top_items(routes: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                    n: int = TOP_N, blocks: ItemBlocks | None = None) -> DataFrame:
    """Top-n items of every request whose user the model knows.

    Scoring runs once per distinct user, however many requests it has.
    """
    modeled = routes.filter(F.col("in_model"))
    top = top_items_for_users(modeled.select("user_id"), user_factors, item_factors, n,
                              blocks=blocks)
    return modeled.select("raw_user_id", "user_id", "trigger_no").join(top, "user_id").select(
        "raw_user_id", "user_id", "trigger_no", "rank", "item_id_numeric", "score")


def interacted_items(trigger_scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Codes of the product ids in each request's score map.

    ``trigger_scores`` has (user_id text, trigger_no, product_scores), or the
    spans of ``triggers.TriggerScores``, which stay spans: then ``since`` and
    ``until`` stand in place of trigger_no.  ``dictionary`` has (id, code).
    Ids missing from the dictionary vanish.
    """
    if "since" in trigger_scores.columns:
        when, entries = ["since", "until"], trigger_scores
    else:
        when = ["trigger_no"]
        entries = trigger_scores.select(
            "user_id", "trigger_no", F.explode("product_scores").alias("product_id", "map_score"))
    codes = dictionary.select(F.col("id").alias("product_id"),
                              F.col("code").alias("item_id_numeric"))
    return entries.join(codes, "product_id").select(
        "user_id", *when, "product_id", "item_id_numeric", "map_score")


def at_each_trigger(spans: DataFrame) -> DataFrame:
    """One row per trigger that a span covers, ``trigger_no`` in place of its ends."""
    others = [c for c in spans.columns if c not in ("user_id", "since", "until")]
    return spans.select("user_id", F.explode(F.sequence("since", "until")).alias("trigger_no"), *others)


def best_held_items(held: DataFrame, requests: DataFrame, n: int) -> DataFrame:
    """Per request, the ``n`` best items of its score map by (score desc, code).

    ``held`` has (raw_user_id, item_id_numeric, score, since): an item is in
    every map of the user from trigger ``since`` on.  A request is compared
    with the items that came in its own block of triggers and with the ``n``
    best of all blocks before, so the work follows the number of items, not
    the size of the maps.
    """
    item = F.struct(F.struct("score", (-F.col("item_id_numeric")).alias("code")).alias("key"), "since")
    rows = (held.select("raw_user_id", trigger_block("since").alias("block"), item.alias("item"))
            .unionByName(requests.select("raw_user_id", trigger_block("trigger_no").alias("block"),
                                         F.struct("user_id", "trigger_no").alias("request")),
                         allowMissingColumns=True))
    best = lambda keys: F.slice(F.sort_array(keys, asc=False), 1, n)
    before = Window.partitionBy("raw_user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("raw_user_id", "block")
              .agg(F.collect_list("item").alias("items"), F.collect_list("request").alias("requests"))
              .withColumn("top", best(F.col("items.key")))
              .withColumn("earlier", best(F.flatten(F.collect_list("top").over(before)))))
    own = F.filter("items", lambda i: i["since"] <= F.col("request.trigger_no"))
    return (blocks.select("raw_user_id", "items", "earlier", F.explode("requests").alias("request"))
            .select("raw_user_id", "request.user_id", "request.trigger_no",
                    F.posexplode(best(F.concat("earlier", F.transform(own, lambda i: i["key"])))).alias("pos", "key"))
            .select("raw_user_id", "user_id", "trigger_no", (-F.col("key.code")).alias("item_id_numeric"),
                    F.col("key.score").alias("score"), (F.col("pos") + 1).alias("pick")))


def _held_since(interacted: DataFrame) -> DataFrame:
    """Spans of interacted items as (raw_user_id, item_id_numeric, since)."""
    return interacted.groupBy(F.col("user_id").alias("raw_user_id"), "item_id_numeric").agg(
        F.min("since").alias("since"))


# --- the three routes ------------------------------------------------------

def _rank_candidates(candidates: DataFrame, names: DataFrame, n: int) -> DataFrame:
    """Keep named codes, first occurrence per request, best ``n`` by
    (priority, order), numbered 1..n and named.

    The ranking deals rows out anew after the join on the code, so the join
    can split the popular codes that most lists share."""
    first = candidates.groupBy("raw_user_id", "user_id", "trigger_no", "item_id_numeric").agg(
        F.min(F.struct("priority", "ord")).alias("_k")).join(names, "item_id_numeric")
    order = Window.partitionBy(*REQUEST).orderBy(F.col("_k.priority"), F.col("_k.ord"))
    return (first.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= n)
            .select("raw_user_id", "user_id", "trigger_no", "rank", "item_id_numeric", "name"))


def model_route_recommendations(routes: DataFrame, top_items: DataFrame, interacted: DataFrame,
                                names: DataFrame, n: int = TOP_N) -> DataFrame:
    """The model's picks, then the request's interacted codes, cut to ``n``.

    ``interacted`` comes from ``interacted_items``, per request or as spans."""
    requests = routes.filter(F.col("route") == MODEL).select("raw_user_id", "user_id",
                                                             "trigger_no")
    picks = top_items.join(requests, ["raw_user_id", "user_id", "trigger_no"], "left_semi").select(
        "raw_user_id", "user_id", "trigger_no", "item_id_numeric",
        F.lit(0).alias("priority"), F.col("rank").cast("bigint").alias("ord"))
    if "since" in interacted.columns:
        # At most n of the lowest codes can be among the n picks already
        named = _held_since(interacted).join(names.select("item_id_numeric"), "item_id_numeric")
        held = best_held_items(named.withColumn("score", F.lit(0)), requests, 2 * n)
    else:
        held = interacted.withColumnRenamed("user_id", "raw_user_id").join(requests, REQUEST)
    own = (held
           .select("raw_user_id", "user_id", "trigger_no", "item_id_numeric",
                   F.lit(1).alias("priority"), F.col("item_id_numeric").alias("ord")))
    return _rank_candidates(picks.unionByName(own), names, n)


def proxy_picks(requests: DataFrame, interacted: DataFrame, user_factors: DataFrame,
                item_factors: DataFrame, n: int = TOP_N,
                proxy_user: int = PROXY_USER) -> DataFrame:
    """Interacted codes scored with the proxy user's factor: positive scores,
    best ``n`` per request by (score desc, code).

    ``interacted`` comes from ``interacted_items``, per request or as spans."""
    # One user's factor: a handful of numbers, inlined as a literal array.
    proxy = user_factors.filter(F.col("id") == proxy_user).select("features").first()
    if proxy is None or proxy["features"] is None:
        return requests.select("raw_user_id", "user_id", "trigger_no",
                               F.lit(None).cast("bigint").alias("item_id_numeric"),
                               F.lit(None).cast("double").alias("score"),
                               F.lit(None).cast("int").alias("pick")).limit(0)
    vector = F.array(*[F.lit(float(x)) for x in proxy["features"]])
    liked = (item_factors.select(F.col("id").cast("bigint").alias("item_id_numeric"),
                                 dot(vector, F.col("features")).alias("score"))
             .filter(F.col("score") > 0))
    if "since" in interacted.columns:
        return best_held_items(_held_since(interacted).join(liked, "item_id_numeric"), requests, n)
    codes = (interacted.withColumnRenamed("user_id", "raw_user_id")
             .join(requests.select(*REQUEST, "user_id"), REQUEST)
             .select("raw_user_id", "user_id", "trigger_no", "item_id_numeric").distinct())
    order = Window.partitionBy(*REQUEST).orderBy(F.col("score").desc(), F.col("item_id_numeric"))
    items = item_factors.select(F.col("id").cast("bigint").alias("item_id_numeric"),
                                F.col("features").alias("_if"))
    return (codes.join(items, "item_id_numeric")
            .withColumn("score", dot(vector, F.col("_if"))).filter(F.col("score") > 0)
            .withColumn("pick", F.row_number().over(order)).filter(F.col("pick") <= n)
            .select("raw_user_id", "user_id", "trigger_no", "item_id_numeric", "score", "pick"))


def recommendation_shortfall(requests: DataFrame, picks: DataFrame, n: int = TOP_N) -> DataFrame:
    """Picks found and slots left for the popular list, per request."""
    counts = picks.groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("_picks"))
    return (requests.select("raw_user_id", "user_id", "trigger_no").join(counts, REQUEST, "left")
            .select("raw_user_id", "user_id", "trigger_no",
                    F.coalesce(F.col("_picks"), F.lit(0)).cast("int").alias("picks"))
            .withColumn("missing", (F.lit(n) - F.col("picks")).cast("int")))


def _slots(requests: DataFrame, count: Column) -> DataFrame:
    """One row per (request, rank) for ranks 1..count (none when count < 1)."""
    return (requests.filter(count >= 1)
            .withColumn("rank", F.explode(F.sequence(F.lit(1), count.cast("int")))))


def proxy_recommendations(requests: DataFrame, interacted: DataFrame, user_factors: DataFrame,
                          item_factors: DataFrame, popular: DataFrame, names: DataFrame,
                          n: int = TOP_N, proxy_user: int = PROXY_USER) -> DataFrame:
    """Proxy-scored picks, then the top ``missing`` popular items not picked."""
    picks = proxy_picks(requests, interacted, user_factors, item_factors, n, proxy_user)
    shortfall = recommendation_shortfall(requests, picks, n)
    fill = (_slots(shortfall, F.col("missing"))
            .join(F.broadcast(popular.select("rank", "item_id_numeric")), "rank")
            .join(picks.select(*REQUEST, "item_id_numeric"), REQUEST + ["item_id_numeric"],
                  "left_anti")
            .select("raw_user_id", "user_id", "trigger_no", "item_id_numeric",
                    F.lit(1).alias("priority"), F.col("rank").cast("bigint").alias("ord")))
    chosen = picks.select("raw_user_id", "user_id", "trigger_no", "item_id_numeric",
                          F.lit(0).alias("priority"), F.col("pick").cast("bigint").alias("ord"))
    return _rank_candidates(chosen.unionByName(fill), names, n)


def popular_recommendations(requests: DataFrame, popular: DataFrame, n: int = TOP_N) -> DataFrame:
    """The popular list, slot by slot, for every request."""
    return (_slots(requests.select("raw_user_id", "user_id", "trigger_no"), F.lit(n))
            .join(F.broadcast(popular.select("rank", "item_id_numeric", "name")), "rank")
            .select("raw_user_id", "user_id", "trigger_no", "rank", "item_id_numeric", "name"))


def routed_recommendations(routes: DataFrame, model_recs: DataFrame, proxy_recs: DataFrame,
                           popular: DataFrame, n: int = TOP_N) -> DataFrame:
    """Every request's list from the route that applies to it."""
    keys = ["raw_user_id", "user_id", "trigger_no"]
    cols = keys + ["route", "rank", "item_id_numeric", "name"]
    by_route = routes.select(*keys, "route")
    model = model_recs.join(by_route.filter(F.col("route") == MODEL), keys)
    proxy = proxy_recs.join(by_route.filter(F.col("route") == PROXY), keys)
    popular_rows = popular_recommendations(
        by_route.filter(F.col("route") == POPULAR), popular, n).withColumn("route", F.lit(POPULAR))
    return model.select(*cols).unionByName(proxy.select(*cols)).unionByName(
        popular_rows.select(*cols))


def empty_recommendations() -> Column:
    return F.array().cast(RECOMMENDATION_LIST)


def pack_recommendations(requests: DataFrame, routed: DataFrame,
                         keys: list[str] | None = None) -> DataFrame:
    """Fold ranked rows into the stored list shape, ordered by rank; a
    request without rows gets an empty list."""
    keys = keys or ["raw_user_id", "trigger_no"]
    packed = routed.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id_numeric", "name"))).alias("_r"))
    lists = packed.select(*keys, F.transform(
        "_r", lambda r: F.struct(r["item_id_numeric"].alias("item_id_numeric"),
                                 r["name"].alias("name"))).alias("recommendations"))
    return (requests.join(lists, keys, "left")
            .withColumn("recommendations",
                        F.coalesce(F.col("recommendations"), empty_recommendations())))


def route_mix(routes: DataFrame, routed: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per route: requests, requests with fewer than ``n`` items, items."""
    per_request = routed.groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("_items"))
    joined = routes.join(per_request, REQUEST, "left").withColumn(
        "_items", F.coalesce(F.col("_items"), F.lit(0)))
    return joined.groupBy("route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_items") < n).alias("short_lists"),
        F.sum("_items").cast("bigint").alias("items"))


# --- the stored lists -------------------------------------------------------

def upsert_lists(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace or insert the lists of ``updates`` (user_id, recommendations,
    updated_at); every other stored row is kept as it is."""
    cols = ["user_id", "recommendations", "updated_at"]
    kept = store.join(updates.select("user_id"), "user_id", "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def serve_recommendations(requested: DataFrame, store: DataFrame) -> DataFrame:
    """Stored list per requested user id text, with a status.

    ``requested`` has one column ``request``.  'missing' for NULL or '',
    'invalid' when the trimmed text is not a 64-bit integer, else 'ok' with
    the stored list or an empty one.
    """
    parsed = requested.distinct().withColumn("user_id", parse_int64("request"))
    status = (F.when(is_blank_or_null("request"), F.lit("missing"))
              .when(F.col("user_id").isNull(), F.lit("invalid"))
              .otherwise(F.lit("ok")))
    stored = store.select("user_id", F.col("recommendations").alias("_stored"))
    joined = parsed.withColumn("status", status).join(stored, "user_id", "left")
    return joined.select(
        "request", "status",
        F.when(F.col("status") == "ok", F.col("user_id")).alias("user_id"),
        F.when(F.col("status") == "ok",
               F.coalesce(F.col("_stored"), empty_recommendations())).alias("recommendations"))


def recommendation_coverage(store: DataFrame, names: DataFrame) -> DataFrame:
    """Per stored item code: users whose list holds it, lists where it is
    first, and its display name."""
    elements = store.select("user_id", F.posexplode("recommendations").alias("pos", "rec")).select(
        "user_id", "pos", F.col("rec.item_id_numeric").alias("item_id_numeric")).filter(
        F.col("item_id_numeric").isNotNull())
    counts = elements.groupBy("item_id_numeric").agg(
        F.countDistinct("user_id").alias("users"),
        F.count_if(F.col("pos") == 0).alias("first_slot"))
    return counts.join(names, "item_id_numeric", "left").select(
        "item_id_numeric", "name", "users", "first_slot")


def refresh_lag(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Users whose stored list predates their latest accepted message."""
    stored = store.select("user_id", F.col("updated_at").alias("stored_at"))
    messages = latest.select("user_id",
                             utc_wall_time("timestamp").alias("latest_message_at"))
    joined = stored.join(messages, "user_id", "full_outer")
    behind = (F.col("latest_message_at").isNotNull()
              & (F.col("stored_at").isNull() | (F.col("latest_message_at") > F.col("stored_at"))))
    return joined.select("user_id", "stored_at", "latest_message_at", behind.alias("behind"))
