"""Recommendation jobs.

Jobs that score take the model as two factor tables (``user_factors``,
``item_factors``: id, features), so the same code serves a freshly trained
ALS model, a loaded model version or any other factor source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislerec.functions.text import parse_int64
from aislerec.llm.workspace import Workspace
from aislerec.operators import catalog as catalog_ops
from aislerec.operators import display as display_ops
from aislerec.operators import interactions as events_ops
from aislerec.operators import recommend as ops
from aislerec.operators import triggers as trig
from aislerec.operators.fold_in import fold_in_users
from aislerec.operators.top_items import ItemBlocks, top_items, write_item_blocks
from aislerec.session import run_folder
from aislerec.sources import models
from aislerec.sources import store as versions
from aislerec.sources.schemas import RECOMMENDATION_STORE
from aislerec.sources.tables import read_table


@dataclass
class Model:
    """A factor model plus the id-to-code dictionary it was trained with."""

    user_factors: DataFrame
    item_factors: DataFrame
    dictionary: DataFrame


def load_model(spark: SparkSession, model_root: str, version: str | None = None) -> Model:
    """A saved model version (default: the current one) as the factor
    tables and dictionary the scoring jobs take."""
    version = version or models.current_model_version(spark, model_root)
    if version is None:
        raise ValueError(f"no model version under {model_root}")
    return Model(*models.read_factors(spark, model_root, version))


@dataclass
class Recommendations:
    routes: DataFrame
    routed: DataFrame
    cached: tuple = ()

    def release(self) -> None:
        """Drop the cached intermediates once the results are written."""
        for frame in self.cached:
            frame.unpersist()


@dataclass
class Serving:
    """Everything a recommendation run reads besides its requests, prepared
    once: known users, display names, the popular list and the files of item
    factors.  Streams reuse it as long as none of that changes."""

    model: Model
    known_users: DataFrame
    names: DataFrame
    popular: DataFrame
    blocks: ItemBlocks


def _serving_tables(spark: SparkSession, root: str, n: int) -> dict[str, DataFrame]:
    product_names = read_table(spark, root, "product_names")
    return {"known_users": ops.known_users(read_table(spark, root, "catalog_ratings")).persist(),
            "names": ops.item_display_names(product_names).persist(),
            "popular": ops.popular_items(product_names, n).persist()}


def prepare_serving(spark: SparkSession, root: str, model: Model,
                    n: int = ops.TOP_N) -> Serving:
    return Serving(model=model, blocks=write_item_blocks(model.item_factors),
                   **_serving_tables(spark, root, n))


class ServingCache:
    """Serving inputs of a long-running job, which follow their tables.

    Known users, names and the popular list are prepared again as soon as the
    tables they come from have other files.  A model's item files are written
    once, and the inputs of the last few models are kept.
    """

    HELD_MODELS = 4

    def __init__(self, spark: SparkSession, root: str, n: int = ops.TOP_N):
        self._spark, self._root, self._n = spark, root, n
        self._files: list | None = None
        self._tables: dict[str, DataFrame] = {}
        self._models: dict = {}

    def get(self, version: str | None, load: Callable[[], Model]) -> Serving:
        """The inputs for a model version, which ``load`` reads if it is new."""
        files = [sorted(read_table(self._spark, self._root, name).inputFiles())
                 for name in ("catalog_ratings", "product_names")]
        if files != self._files:
            for table in self._tables.values():
                table.unpersist()
            self._tables, self._files = _serving_tables(self._spark, self._root, self._n), files
        if version not in self._models:
            if len(self._models) >= self.HELD_MODELS:
                self._models.pop(next(iter(self._models)))
            model = load()
            self._models[version] = model, write_item_blocks(model.item_factors)
        model, blocks = self._models[version]
        return Serving(model=model, blocks=blocks, **self._tables)


def display_names(spark: SparkSession, root: str) -> DataFrame:
    return ops.item_display_names(read_table(spark, root, "product_names"))


def item_display_names(spark: SparkSession, root: str) -> DataFrame:
    return display_names(spark, root)


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    return ops.item_popularity(read_table(spark, root, "product_names"))


def popular_items(spark: SparkSession, root: str, n: int = ops.TOP_N) -> DataFrame:
    return ops.popular_items(read_table(spark, root, "product_names"), n)


def catalog_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The shared id-to-code dictionary (id, code) of the catalog."""
    return catalog_ops.item_code_dictionary(read_table(spark, root, "catalog_ratings")).select(
        "id", "code")


def event_trigger_scores(spark: SparkSession, root: str) -> trig.TriggerScores:
    """The score maps of all refresh points of the posted events, as spans.

    The spans are written once, since routing and every route read them."""
    weighted = events_ops.weight_interactions(read_table(spark, root, "interaction_events"))
    scores = trig.trigger_scores(weighted, events_ops.interaction_ledger(weighted))
    return trig.TriggerScores(scores.points, Workspace(spark, "score-spans").keep(scores.spans))


def interacted_items(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the products in each refresh point's score map."""
    spans = event_trigger_scores(spark, root).spans
    return ops.at_each_trigger(ops.interacted_items(spans, catalog_dictionary(spark, root)))


def recommend(spark: SparkSession, root: str, trigger_scores: DataFrame | trig.TriggerScores, model: Model,
              n: int = ops.TOP_N, serving: Serving | None = None) -> Recommendations:
    """Route every request of ``trigger_scores`` (user_id text, trigger_no,
    product_scores) and compute its list.  For all refresh points of the
    shoppers, ``TriggerScores`` spare their maps.

    Requests and routes are persisted once because every route reads them.
    """
    serving = serving or prepare_serving(spark, root, model, n)
    in_spans = isinstance(trigger_scores, trig.TriggerScores)
    requests = ops.parse_requests(trig.map_sizes(trigger_scores) if in_spans else trigger_scores).persist()
    routes = ops.route_requests(requests, serving.known_users, model.user_factors).persist()
    if in_spans:
        scores = trigger_scores.spans
    else:
        # Only model and proxy requests read their interacted items.
        scored = routes.filter(F.col("route") != ops.POPULAR).select(
            F.col("raw_user_id").alias("user_id"), "trigger_no")
        scores = trigger_scores.join(scored, ["user_id", "trigger_no"], "left_semi")
    interacted = ops.interacted_items(scores, model.dictionary)
    top = ops.model_top_items(routes.filter(F.col("route") == ops.MODEL), model.user_factors,
                              model.item_factors, n, blocks=serving.blocks)
    model_recs = ops.model_route_recommendations(routes, top, interacted, serving.names, n)
    proxy_requests = routes.filter(F.col("route") == ops.PROXY)
    proxy_recs = ops.proxy_recommendations(proxy_requests, interacted, model.user_factors,
                                           model.item_factors, serving.popular, serving.names, n)
    routed = ops.routed_recommendations(routes, model_recs, proxy_recs, serving.popular, n)
    return Recommendations(routes=routes, routed=routed, cached=(requests, routes))


def latest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per integer user, the refresh point with the largest trigger_seq over
    all of its id texts, with its score map as of that point.

    Only the latest point per user is materialized: one pass over the
    user's events up to it, not every snapshot.
    """
    weighted = events_ops.weight_interactions(read_table(spark, root, "interaction_events"))
    points = trig.trigger_points(events_ops.interaction_ledger(weighted))
    last = trig.latest_trigger_per_user(points)
    with_int = last.withColumn("_int", parse_int64("user_id")).filter(F.col("_int").isNotNull())
    winner = with_int.groupBy("_int").agg(
        F.max_by(F.struct("user_id", "trigger_no", "trigger_seq"), "trigger_seq").alias("w"))
    requests = winner.select("w.user_id", "w.trigger_no", "w.trigger_seq")
    trigger_ts = weighted.select(F.col("seq").alias("trigger_seq"), F.col("ts").alias("updated_at"))
    return (trig.scores_as_of(weighted, requests).join(trigger_ts, "trigger_seq", "left"))


def refresh_store(spark: SparkSession, root: str, model: Model, store_root: str | None = None,
                  n: int = ops.TOP_N) -> DataFrame:
    """Batch refresh: every user's latest refresh point is recommended and
    its list upserted into a new version of the store.

    The stored time of a refreshed list is the time of its refresh event,
    so a rerun over the same input writes the same store.
    """
    store_root = store_root or run_folder(spark, "recommendation_store")
    requests = latest_requests(spark, root).persist()
    recs = recommend(spark, root, requests.select("user_id", "trigger_no", "product_scores"),
                     model, n)
    packed = ops.pack_recommendations(recs.routes, recs.routed)
    times = requests.select(F.col("user_id").alias("raw_user_id"), "trigger_no", "updated_at")
    updates = packed.join(times, ["raw_user_id", "trigger_no"]).select(
        "user_id", "recommendations", "updated_at")
    current = versions.read_current(spark, store_root, schema=RECOMMENDATION_STORE)
    base = current if current is not None else read_table(spark, root, "recommendation_store")
    seq = versions.next_seq(spark, store_root)
    versions.write_version(ops.upsert_lists(base, updates), store_root,
                           versions.new_version_name(), seq)
    recs.release()
    requests.unpersist()
    return versions.read_current(spark, store_root, schema=RECOMMENDATION_STORE).select(
        "user_id", "recommendations")


def serve_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The stored list for every user id text shoppers sent."""
    requested = read_table(spark, root, "interaction_events").select(
        F.col("user_id").alias("request"))
    return ops.serve_recommendations(requested, read_table(spark, root, "recommendation_store"))


def recommendation_cards(spark: SparkSession, root: str) -> DataFrame:
    return display_ops.recommendation_cards(read_table(spark, root, "recommendation_store"))


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ops.recommendation_coverage(read_table(spark, root, "recommendation_store"),
                                       display_names(spark, root))


def recommend_to_new_shoppers(ratings: DataFrame, model: Model, rank: int, n: int = ops.TOP_N,
                              factor_path: str | None = None) -> DataFrame:
    """Personal picks for shoppers whom the model doesn't know yet.

    Each gets a factor from their own ratings and the model's item factors,
    which stay as they are.  The new factors are saved for serving, and every
    item is a candidate.  Scores are rounded to 6 decimals.
    """
    spark = ratings.sparkSession
    known = model.user_factors.select(F.col("id").cast("bigint").alias("user_id"))
    factors = fold_in_users(ratings.join(known, "user_id", "left_anti"), model.item_factors, rank)
    factor_path = factor_path or f"{run_folder(spark, 'new-shoppers')}/userFactors"
    factors.write.parquet(factor_path)
    vectors = spark.read.parquet(factor_path).withColumnRenamed("id", "user_id")
    return top_items(vectors, write_item_blocks(model.item_factors), n, decimals=6)
