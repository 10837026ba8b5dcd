"""Jobs over posted shopper events.

Each job takes the session and the folder holding the shop's tables and
returns a DataFrame; jobs with outputs also write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislerec.functions.text import parse_int64
from aislerec.operators import catalog as catalog_ops
from aislerec.operators import interactions as ops
from aislerec.operators import triggers as trig
from aislerec.operators.numbering import number_rows
from aislerec.session import run_folder
from aislerec.sources.store import write_table
from aislerec.sources.tables import read_table


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interaction_events")


def validate_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct posted event with the reason it is refused (or NULL)."""
    return ops.validate_interactions(events(spark, root)).select(
        "seq", "user_id", "interaction_type", "product_id", "search_query", "score",
        "reject_reason")


def weight_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted events weighted by type."""
    return ops.weight_interactions(events(spark, root))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The full internal ledger (with merge and report columns)."""
    return ops.interaction_ledger(ops.weight_interactions(events(spark, root)))


def interaction_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user, type, product, query) key of accepted events."""
    return ledger(spark, root).select(*ops.LEDGER_COLUMNS)


def ingest_interactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Batch ingest: validate, quarantine rejects, write the ledger.

    Writes ``<out>/quarantine`` (refused events with their reason) and
    ``<out>/ledger`` (with the columns that merging needs); both are
    overwritten as a whole, so a rerun over the same input leaves them
    unchanged.  Returns the written ledger.
    """
    out = out or run_folder(spark, "ingest_interactions")
    posted = events(spark, root)
    write_table(ops.refused_interactions(posted), f"{out}/quarantine")
    write_table(ops.interaction_ledger(ops.weight_interactions(posted)), f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger").select(*ops.LEDGER_COLUMNS)


def replay_quarantine(spark: SparkSession, ingested: str, out: str) -> DataFrame:
    """Accept the events of a quarantine that were refused for the spelling of
    their type, and fold them into the ledger beside it.

    Reads the folder ``ingested`` that ``ingest_interactions`` or an earlier
    replay wrote, and writes the same two tables to ``out``, another folder.
    Nothing that is read changes, so a replay that broke off is simply run
    again.  Events that stay refused stay in quarantine as they are, which is
    why replaying ``out`` adds nothing.  Returns the written ledger.
    """
    rechecked = ops.recheck_refused(spark.read.parquet(f"{ingested}/quarantine"))
    accepted = (rechecked.filter(F.col("corrected_type").isNotNull())
                .withColumns({"interaction_type": F.col("corrected_type"),
                              "reject_reason": F.lit(None).cast("string")}))
    merged = ops.merge_ledger(spark.read.parquet(f"{ingested}/ledger"),
                              ops.interaction_ledger(ops.weight_accepted(accepted)))
    write_table(merged, f"{out}/ledger")
    write_table(rechecked.filter(F.col("corrected_type").isNull()).drop("corrected_type"),
                f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ledger").select(*ops.LEDGER_COLUMNS)


def replay_refused_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the posted events, then replay what was refused for a misspelled type."""
    out = out or run_folder(spark, "replay_refused_events")
    ingest_interactions(spark, root, f"{out}/ingested")
    return replay_quarantine(spark, f"{out}/ingested", f"{out}/replayed")


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_profiles(ledger(spark, root))


def trigger_points(spark: SparkSession, root: str) -> DataFrame:
    return trig.trigger_points(ledger(spark, root))


def trigger_product_scores(spark: SparkSession, root: str) -> DataFrame:
    weighted = ops.weight_interactions(events(spark, root))
    return trig.trigger_product_scores(weighted, ops.interaction_ledger(weighted))


def lower_median_seq(seqs: DataFrame) -> int:
    """The lower median of distinct seq values, by parallel numbering."""
    distinct = seqs.select("seq").distinct()
    numbered = number_rows(distinct, [], ["seq"], "k")
    total = numbered.agg(F.max("k")).first()[0] or 0
    if total == 0:
        return 0
    target = (total - 1) // 2 + 1
    return numbered.filter(F.col("k") == target).first()["seq"]


def merge_ledger(spark: SparkSession, root: str, split_seq: int | None = None) -> DataFrame:
    """Ledger of events before ``split_seq`` merged with the ledger of the
    rest; equals the ledger of all events for every split."""
    weighted = ops.weight_interactions(events(spark, root))
    split = split_seq if split_seq is not None else lower_median_seq(events(spark, root))
    existing = ops.interaction_ledger(weighted.filter(F.col("seq") < split))
    batch = ops.interaction_ledger(weighted.filter(F.col("seq") >= split))
    return ops.merge_ledger(existing, batch).select(*ops.LEDGER_COLUMNS)


def parse_event_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct posted user id text, parsed to an integer when valid."""
    texts = events(spark, root).select(F.col("user_id").alias("raw_user_id")).filter(
        F.col("raw_user_id").isNotNull()).distinct()
    parsed = texts.withColumn("user_id", parse_int64("raw_user_id"))
    return parsed.withColumn("valid", F.col("user_id").isNotNull())


def shopper_top_interests(spark: SparkSession, root: str) -> DataFrame:
    return ops.shopper_top_interests(ledger(spark, root))


def trigger_rate_per_user(spark: SparkSession, root: str) -> DataFrame:
    return ops.trigger_rate_per_user(ledger(spark, root))


def rejected_event_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.rejected_event_summary(ops.validate_interactions(events(spark, root)))


def product_interest_totals(spark: SparkSession, root: str) -> DataFrame:
    products = catalog_ops.distinct_products(read_table(spark, root, "catalog_ratings"))
    return ops.product_interest_totals(ops.weight_interactions(events(spark, root)), products)


def search_term_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.search_term_totals(ops.weight_interactions(events(spark, root)))


def search_result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per searched text, how many products of the whole catalog it finds."""
    products = catalog_ops.distinct_products(read_table(spark, root, "catalog_ratings"))
    terms = search_term_totals(spark, root).select("search_query", "searches")
    return catalog_ops.count_search_results(terms, products)


def hot_key_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Where accepted events concentrate: top shoppers, products and keys."""
    return ops.hot_key_report(ops.weight_interactions(events(spark, root)), k)
