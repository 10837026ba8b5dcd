"""Catalog operators: distinct products, ordering, paging, search, names and
images.

The catalog is not stored on its own: every historical rating row carries a
copy of its product's attributes, and copies disagree.  A product's record is
the copy on its earliest row (lowest ``row_seq``), taken as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislerec.functions.text import (asset_key, asset_lookup_key, contains_ignoring_case,
                                     name_length)
from aislerec.operators.numbering import number_rows

PRODUCT_COLUMNS = ["id", "name", "description", "image", "brand"]

# The storefront listing: at most 50 products; page 1 shows 13, later pages 12
# each, starting at position 12 * (page - 1) + 1, so position 13 is on both
# page 1 and page 2.
LISTING_CAP = 50
PAGE_SIZE = 12
FIRST_PAGE_SIZE = 13

# Characters of the pieces by which search texts find names.
PIECE = 3

PLACEHOLDER_IMAGE = "placeholder.jpg"


def distinct_products(history: DataFrame) -> DataFrame:
    """One record per product id from its lowest-row_seq row.

    ``min_by`` over a struct keeps the record's fields together and plans as
    a partial aggregation, so a popular product collapses map-side.
    """
    record = F.struct("name", "categories", "image", "brand")
    return (history.groupBy("id").agg(F.min_by(record, "row_seq").alias("r"))
            .select("id", F.col("r.name").alias("name"),
                    F.col("r.categories").alias("description"),
                    F.col("r.image").alias("image"), F.col("r.brand").alias("brand")))


def listing_order():
    """Shortest names first (code points), NULL names last, then id."""
    return [F.col("name_length").asc_nulls_last(), F.col("id").asc()]


def with_name_length(products: DataFrame) -> DataFrame:
    return products.withColumn("name_length", name_length("name"))


def shortest_named_products(products: DataFrame, k: int = LISTING_CAP) -> DataFrame:
    """The ``k`` products with the shortest names, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition, so the full catalog is never sorted.
    """
    top = with_name_length(products).orderBy(*listing_order()).limit(k)
    # At most k rows remain, so one window over all of them is cheap.
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(*listing_order())).cast("int"))


def catalog_positions(products: DataFrame) -> DataFrame:
    """Every product with its position in the uncapped listing order."""
    return number_rows(with_name_length(products), [], listing_order(), "position")


def page_bounds(page: int, page_size: int = PAGE_SIZE,
                first_size: int = FIRST_PAGE_SIZE) -> tuple[int, int]:
    """First and last position shown on ``page`` (1-based)."""
    if page < 1:
        raise ValueError(f"page must be 1 or more, got {page}")
    start = (page - 1) * page_size + 1
    size = first_size if page == 1 else page_size
    return start, start + size - 1


def paginate(positions: DataFrame, page_size: int = PAGE_SIZE,
             first_size: int = FIRST_PAGE_SIZE) -> DataFrame:
    """Assign positioned rows to every page they appear on.

    Page P >= 2 starts at ``(P - 1) * page_size + 1``; page 1 holds the first
    ``first_size`` positions, so with 13 and 12 position 13 appears twice.
    """
    pos = F.col("position")
    regular = F.ceil(pos / F.lit(page_size)).cast("int")
    pages = F.when(pos <= first_size,
                   F.array_distinct(F.array(F.lit(1), regular))).otherwise(F.array(regular))
    return positions.withColumn("page", F.explode(pages))


def listing_page(listed: DataFrame, page: int, page_size: int = PAGE_SIZE,
                 first_size: int = FIRST_PAGE_SIZE) -> DataFrame:
    """Rows of a numbered listing on ``page`` with the page total.

    The total follows the storefront: ``ceil(n / first_size)`` on page 1 and
    ``ceil(n / page_size)`` on later pages.
    """
    start, end = page_bounds(page, page_size, first_size)
    per_page = first_size if page == 1 else page_size
    # ``listed`` is the capped listing (at most 50 rows), so a global count
    # window over it is bounded.
    counted = listed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    return (counted.filter(F.col("position").between(start, end))
            .withColumn("total_pages", F.ceil(F.col("_n") / F.lit(per_page)).cast("int"))
            .drop("_n"))


def search_products(products: DataFrame, term: str) -> DataFrame:
    """Products whose name contains ``term`` ignoring case; '' keeps all."""
    if term == "":
        return products
    return products.filter(contains_ignoring_case("name", term))


def _pieces(text: str) -> Column:
    """Every distinct substring of up to ``PIECE`` characters."""
    at_place = lambda i: F.array(*[F.substring(text, i, F.lit(n)) for n in range(1, PIECE + 1)])
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), at_place)))


def count_search_results(terms: DataFrame, products: DataFrame) -> DataFrame:
    """``terms`` (column ``search_query``) with ``products``: how many names
    contain the text, ignoring case; 0 where none does.

    Each text is compared only with the names that hold its rarest piece of
    three characters (shorter texts are a piece themselves), so this is an
    equality join whatever the number of texts and names.  Names that differ
    only in case, and texts likewise, are compared once.
    """
    names = (products.groupBy(F.lower("name").alias("name")).agg(F.count(F.lit(1)).alias("products"))
             .filter(F.length("name") > 0))
    name_pieces = names.select("name", "products", F.explode(_pieces("name")).alias("piece"))
    texts = terms.select(F.lower("search_query").alias("text")).filter(F.length("text") > 0).distinct()
    text_pieces = (texts.select("text", F.explode(_pieces("text")).alias("piece"))
                   .filter(F.length("piece") == F.least(F.length("text"), F.lit(PIECE))))
    frequency = (name_pieces.select("piece").join(text_pieces.select("piece"), "piece", "left_semi")
                 .groupBy("piece").agg(F.count(F.lit(1)).alias("names")))
    # A text with a piece that no name holds finds nothing
    rarest = (text_pieces.join(frequency, "piece", "left").groupBy("text")
              .agg(F.min_by("piece", F.coalesce("names", F.lit(0))).alias("piece")))
    found = (name_pieces.join(rarest, "piece").filter(F.contains("name", "text"))
             .groupBy("text").agg(F.sum("products").alias("products")))
    return (terms.withColumn("text", F.lower("search_query")).join(found, "text", "left")
            .withColumn("products", F.coalesce("products", F.lit(0))).drop("text"))


def dedupe_by_name(positioned: DataFrame) -> DataFrame:
    """One row per exact name: the last row's values at the first position.

    NULL names form one group.  A plain aggregation, so a name shared by many
    products is combined map-side.
    """
    last = F.struct("id", "description", "image", "brand")
    return (positioned.groupBy("name")
            .agg(F.min("position").alias("position"), F.max_by(last, "position").alias("r"))
            .select("position", "name", F.col("r.id").alias("id"),
                    F.col("r.description").alias("description"), F.col("r.image").alias("image"),
                    F.col("r.brand").alias("brand")))


def asset_keys(assets: DataFrame) -> DataFrame:
    """Image files by lookup key; the later entry (larger seq) wins."""
    return (assets.withColumn("key", asset_key("filename"))
            .groupBy("key").agg(F.max_by("filename", "seq").alias("filename")))


def resolve_images(names: DataFrame, assets: DataFrame) -> DataFrame:
    """``names`` (column ``name``) with ``image_file``: the asset for the
    name's lookup key, else the placeholder."""
    keys = asset_keys(assets)
    looked_up = names.withColumn("_key", asset_lookup_key("name"))
    return (looked_up.join(keys, looked_up["_key"] == keys["key"], "left")
            .withColumn("image_file", F.coalesce(F.col("filename"), F.lit(PLACEHOLDER_IMAGE)))
            .drop("_key", "key", "filename"))


def item_code_dictionary(history: DataFrame) -> DataFrame:
    """Catalog id to integer item code (smallest code seen); ``codes`` > 1
    flags an id seen with several codes."""
    return (history.filter(F.col("encoded_product_id").isNotNull())
            .groupBy("id")
            .agg(F.min("encoded_product_id").alias("code"),
                 F.countDistinct("encoded_product_id").alias("codes")))


def lookup_products(history: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog records for the requested ids (column ``id``); unknown ids
    give no row and a missing image becomes ''.

    The semi join runs before the aggregation, so only requested products
    are reduced.
    """
    requested = history.join(ids.select("id").distinct(), "id", "left_semi")
    return distinct_products(requested).withColumn(
        "image", F.coalesce(F.col("image"), F.lit("")))
