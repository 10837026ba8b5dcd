"""Shaping stored lists for display: cards, image pairing and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislerec.operators.catalog import PLACEHOLDER_IMAGE

UNNAMED = "Unnamed Product"
NOT_AVAILABLE = "N/A"

# Placeholder prices lie in [PRICE_LOW, PRICE_HIGH] with two decimals.
PRICE_LOW = 10.0
PRICE_HIGH = 100.0


def recommendation_cards(store: DataFrame) -> DataFrame:
    """One display card per stored list element, with the storefront's
    defaults: ``rec-<idx>`` ids, 'N/A' for a missing code and for the price,
    'Unnamed Product' for a missing or empty name.  Code 0 is kept."""
    elements = store.select("user_id", F.posexplode("recommendations").alias("idx", "rec"))
    return elements.select(
        "user_id", F.col("idx").cast("int"),
        F.concat(F.lit("rec-"), F.col("idx").cast("string")).alias("card_id"),
        F.coalesce(F.col("rec.item_id_numeric").cast("string"), F.lit(NOT_AVAILABLE))
        .alias("item_code"),
        F.coalesce(F.nullif(F.col("rec.name"), F.lit("")), F.lit(UNNAMED)).alias("name"),
        F.lit(NOT_AVAILABLE).alias("price"))


def zip_recommendation_arrays(paired: DataFrame) -> DataFrame:
    """Pair ``details`` (price, name) with ``image_urls`` by position.

    A missing, NULL or empty URL becomes the placeholder; arrays of
    different lengths never fail (``get`` gives NULL past the end).
    """
    elements = paired.select("user_id", "image_urls",
                             F.posexplode("details").alias("idx", "detail"))
    url = F.get(F.col("image_urls"), F.col("idx"))
    return elements.select(
        "user_id", F.col("idx").cast("int"), F.col("detail.price").alias("price"),
        F.col("detail.name").alias("name"),
        F.coalesce(F.nullif(url, F.lit("")), F.lit(PLACEHOLDER_IMAGE)).alias("image_url"))


def fill_missing_prices(products: DataFrame, seed: int = 0, key_cols=("user_id", "idx")) -> DataFrame:
    """Replace a NULL or zero price by a repeatable placeholder price.

    The value depends only on (seed, key columns): a 64-bit hash picks one
    of the 9,001 cent values between 10.00 and 100.00.  Rows are flagged
    with ``is_placeholder``.
    """
    cents = int(round((PRICE_HIGH - PRICE_LOW) * 100)) + 1
    hashed = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    placeholder = (F.lit(PRICE_LOW) + F.pmod(hashed, F.lit(cents)) / F.lit(100.0)).cast("double")
    missing = F.col("price").isNull() | (F.col("price") == 0)
    return (products.withColumn("is_placeholder", missing)
            .withColumn("price", F.when(missing, F.round(placeholder, 2)).otherwise(F.col("price"))))
