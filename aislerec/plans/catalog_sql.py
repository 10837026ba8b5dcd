"""Reference SQL (DuckDB dialect) stating what the catalog jobs return."""

_PRODUCTS = """
products AS (
  SELECT id, r.name AS name, r.categories AS description, r.image AS image, r.brand AS brand
  FROM (SELECT id, arg_min(struct_pack(name := name, categories := categories, image := image,
                                       brand := brand), row_seq) AS r
        FROM catalog_ratings GROUP BY id) g
)"""

_POSITIONS = _PRODUCTS + """,
positions AS (
  SELECT *, CAST(length(name) AS INTEGER) AS name_length,
    row_number() OVER (ORDER BY length(name) ASC NULLS LAST, id) AS position
  FROM products
)"""

_ASSETS = """
assets AS (
  SELECT key, arg_max(filename, seq) AS filename
  FROM (SELECT seq, filename,
          CASE WHEN strpos(filename, '.jpg') > 0
               THEN substr(filename, 1, strpos(filename, '.jpg') - 1)
                    || substr(filename, strpos(filename, '.jpg') + 4)
               ELSE filename END AS key
        FROM image_assets) k
  GROUP BY key
)"""

DISTINCT_PRODUCTS_SQL = "WITH " + _PRODUCTS + " SELECT * FROM products"

SHORTEST_NAMED_PRODUCTS_SQL = "WITH " + _POSITIONS + """
SELECT CAST(position AS INTEGER) AS position, id, name, name_length
FROM positions WHERE position <= 50"""

PAGINATE_CATALOG_SQL = "WITH " + _POSITIONS + """,
pages AS (
  SELECT CAST(ceil(position / 12) AS INTEGER) AS page, position, id FROM positions
  UNION ALL
  SELECT 1, position, id FROM positions WHERE position = 13
)
SELECT page, CAST(position AS BIGINT) AS position, id,
  CAST(ceil((SELECT count(*) FROM products) / 12) AS INTEGER) AS total_pages
FROM pages"""

SEARCH_PRODUCTS_SQL = "WITH " + _PRODUCTS + """
SELECT id, name FROM products WHERE contains(lower(name), 'cam')"""

DEDUPE_PRODUCTS_BY_NAME_SQL = "WITH " + _POSITIONS + """
SELECT CAST(min(position) AS BIGINT) AS position, name,
  arg_max(id, position) AS id, arg_max(struct_pack(d := description), position).d AS description,
  arg_max(struct_pack(i := image), position).i AS image,
  arg_max(struct_pack(b := brand), position).b AS brand
FROM positions GROUP BY name"""

ASSET_KEYS_SQL = "WITH " + _ASSETS + " SELECT key, filename FROM assets"

RESOLVE_PRODUCT_IMAGES_SQL = "WITH " + _PRODUCTS + ", " + _ASSETS + """
SELECT n.name, coalesce(a.filename, 'placeholder.jpg') AS image_file
FROM (SELECT DISTINCT name FROM products WHERE name IS NOT NULL) n
LEFT JOIN assets a ON a.key = replace(n.name, '/', ':')"""

ITEM_CODE_DICTIONARY_SQL = """
SELECT id, min(encoded_product_id) AS code,
  CAST(count(DISTINCT encoded_product_id) AS BIGINT) AS codes
FROM catalog_ratings WHERE encoded_product_id IS NOT NULL GROUP BY id"""

CATALOG_LISTING_SQL = "WITH " + _POSITIONS + """
SELECT CAST(position AS INTEGER) AS position, id, name, description, image, brand,
  CAST(ceil((SELECT least(count(*), 50) FROM products) / 13) AS INTEGER) AS total_pages
FROM positions WHERE position <= 13"""

PRODUCT_DETAIL_SQL = "WITH " + _PRODUCTS + """
SELECT id, name, description, coalesce(image, '') AS image, brand
FROM products WHERE id IN (SELECT product_id FROM interaction_events)"""

CATALOG_SCREEN_SQL = "WITH " + _POSITIONS + ", " + _ASSETS + """,
page AS (SELECT * FROM positions WHERE position <= 13),
deduped AS (
  SELECT min(position) AS position, name, arg_max(id, position) AS id,
    arg_max(struct_pack(d := description), position).d AS description,
    arg_max(struct_pack(b := brand), position).b AS brand
  FROM page GROUP BY name
)
SELECT CAST(d.position AS INTEGER) AS position, d.id, d.name, d.description, d.brand,
  coalesce(a.filename, 'placeholder.jpg') AS image_file
FROM deduped d LEFT JOIN assets a ON a.key = replace(d.name, '/', ':')"""
