"""Trigger-topic jobs: decoding, entries, latest messages and refresh lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerec.operators import interactions as events_ops
from aislerec.operators import triggers as trig
from aislerec.operators.recommend import refresh_lag
from aislerec.sources import topic
from aislerec.sources.tables import read_table


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    return topic.decode_trigger_messages(
        topic.distinct_records(read_table(spark, root, "trigger_messages"))).drop("trigger_seq")


def decode_trigger_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct topic record decoded, or refused with a reason."""
    return decoded_messages(spark, root)


def product_score_entries(spark: SparkSession, root: str) -> DataFrame:
    return topic.product_score_entries(decoded_messages(spark, root))


def latest_trigger_messages(spark: SparkSession, root: str) -> DataFrame:
    return topic.latest_trigger_messages(decoded_messages(spark, root))


def computed_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Refresh points of the posted events with their as-of score maps."""
    weighted = events_ops.weight_interactions(read_table(spark, root, "interaction_events"))
    return trig.trigger_product_scores(weighted, events_ops.interaction_ledger(weighted))


def encode_trigger_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages the event stream publishes, one per refresh point."""
    return topic.encode_trigger_messages(computed_triggers(spark, root).drop("trigger_seq"))


def stored_list_refresh_lag(spark: SparkSession, root: str) -> DataFrame:
    """Users whose stored list is older than their latest accepted message."""
    return refresh_lag(read_table(spark, root, "recommendation_store"),
                       topic.latest_trigger_messages(decoded_messages(spark, root)))
