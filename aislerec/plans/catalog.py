"""Catalog jobs: listing, paging, search, detail lookups and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislerec.operators import catalog as ops
from aislerec.sources.tables import read_table

DEFAULT_SEARCH_TERM = "cam"


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_ratings")


def products(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_products(history(spark, root))


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """One record per catalog id from its earliest rating row."""
    return products(spark, root)


def shortest_named_products(spark: SparkSession, root: str) -> DataFrame:
    """The 50 products with the shortest names, as the listing orders them."""
    return ops.shortest_named_products(products(spark, root)).select(
        "position", "id", "name", "name_length")


def paginate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every product of the uncapped catalog on each page it appears on."""
    positions = ops.catalog_positions(products(spark, root))
    # The positions are checkpointed, so their count is one cheap scan; it is
    # a single number, not data, that comes back to the driver.
    count = positions.agg(F.max("position")).first()[0] or 0
    total = -(-count // ops.PAGE_SIZE)
    return ops.paginate(positions).select(
        F.col("page").cast("int"), "position", "id", F.lit(total).cast("int").alias("total_pages"))


def search_products(spark: SparkSession, root: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Products whose name contains ``term``, ignoring case."""
    return ops.search_products(products(spark, root), term).select("id", "name")


def dedupe_products_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The positioned catalog collapsed to one entry per display name."""
    positions = ops.catalog_positions(products(spark, root))
    return ops.dedupe_by_name(positions)


def asset_keys(spark: SparkSession, root: str) -> DataFrame:
    return ops.asset_keys(read_table(spark, root, "image_assets"))


def resolve_product_images(spark: SparkSession, root: str) -> DataFrame:
    """The image file of every distinct product name, or the placeholder."""
    names = products(spark, root).select("name").filter(F.col("name").isNotNull()).distinct()
    return ops.resolve_images(names, read_table(spark, root, "image_assets")).select(
        "name", "image_file")


def item_code_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return ops.item_code_dictionary(history(spark, root))


def catalog_listing(spark: SparkSession, root: str, page: int = 1) -> DataFrame:
    """One storefront listing page: capped at 50 products, 13 then 12 per page."""
    ops.page_bounds(page)
    top = ops.shortest_named_products(products(spark, root))
    return ops.listing_page(top, page).select(
        "position", "id", "name", "description", "image", "brand", "total_pages")


def product_detail(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records for every product id shoppers sent."""
    requested = (read_table(spark, root, "interaction_events")
                 .select(F.col("product_id").alias("id")).filter(F.col("id").isNotNull()))
    return ops.lookup_products(history(spark, root), requested).select(*ops.PRODUCT_COLUMNS)


def catalog_screen(spark: SparkSession, root: str, page: int = 1, term: str = "") -> DataFrame:
    """What the storefront shows for a page and search term: the listing
    page, filtered, deduplicated by name, with each product's image file."""
    ops.page_bounds(page)
    top = ops.shortest_named_products(products(spark, root))
    shown = ops.search_products(ops.listing_page(top, page), term)
    deduped = ops.dedupe_by_name(shown)
    imaged = ops.resolve_images(deduped, read_table(spark, root, "image_assets"))
    return imaged.select(
        F.col("position").cast("int"), "id", "name", "description", "brand",
        F.when(F.col("name").isNull(), F.lit(ops.PLACEHOLDER_IMAGE))
        .otherwise(F.col("image_file")).alias("image_file"))
