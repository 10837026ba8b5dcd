"""Reference SQL (DuckDB dialect) for the serving and store jobs."""

from aislerec.plans.interactions_sql import _TRIGGER_ENTRIES

ITEM_DISPLAY_NAMES_SQL = """
SELECT item_id_numeric, min(name) AS name FROM product_names GROUP BY item_id_numeric"""

ITEM_POPULARITY_SQL = """
SELECT item_id_numeric, CAST(count(*) AS BIGINT) AS rows FROM product_names GROUP BY item_id_numeric"""

POPULAR_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c.rows DESC, c.item_id_numeric) AS INTEGER) AS rank,
  c.item_id_numeric, n.name, c.rows
FROM (SELECT item_id_numeric, CAST(count(*) AS BIGINT) AS rows, min(name) AS name
      FROM product_names GROUP BY item_id_numeric) c
JOIN (SELECT item_id_numeric, min(name) AS name FROM product_names GROUP BY item_id_numeric) n
  USING (item_id_numeric)
ORDER BY c.rows DESC, c.item_id_numeric LIMIT 3"""

INTERACTED_ITEMS_SQL = "WITH " + _TRIGGER_ENTRIES + """
SELECT t.user_id, t.trigger_no, t.product_id, d.code AS item_id_numeric, t.value AS map_score
FROM tps t JOIN (SELECT id, min(encoded_product_id) AS code FROM catalog_ratings
                 WHERE encoded_product_id IS NOT NULL GROUP BY id) d ON d.id = t.product_id"""

SERVE_RECOMMENDATIONS_SQL = """
SELECT r.request, r.status, CASE WHEN r.status = 'ok' THEN r.uid END AS user_id,
  CASE WHEN r.status = 'ok' THEN coalesce(s.recommendations, []) END AS recommendations
FROM (
  SELECT request, uid,
    CASE WHEN request IS NULL OR request = '' THEN 'missing'
         WHEN uid IS NULL THEN 'invalid' ELSE 'ok' END AS status
  FROM (SELECT request,
          CASE WHEN regexp_matches(trim(request), '^[+-]?[0-9]+$')
               THEN TRY_CAST(trim(request) AS BIGINT) END AS uid
        FROM (SELECT DISTINCT user_id AS request FROM interaction_events) d) p
) r LEFT JOIN recommendation_store s ON s.user_id = r.uid"""

RECOMMENDATION_CARDS_SQL = """
SELECT user_id, CAST(pos - 1 AS INTEGER) AS idx, 'rec-' || CAST(pos - 1 AS VARCHAR) AS card_id,
  coalesce(CAST(rec.item_id_numeric AS VARCHAR), 'N/A') AS item_code,
  coalesce(nullif(rec.name, ''), 'Unnamed Product') AS name, 'N/A' AS price
FROM (SELECT user_id, unnest(recommendations) AS rec,
             unnest(generate_series(1, len(recommendations))) AS pos
      FROM recommendation_store WHERE len(recommendations) > 0) u"""

RECOMMENDATION_COVERAGE_SQL = """
SELECT c.item_id_numeric, n.name, c.users, c.first_slot
FROM (
  SELECT rec.item_id_numeric AS item_id_numeric, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(count_if(pos = 1) AS BIGINT) AS first_slot
  FROM (SELECT user_id, unnest(recommendations) AS rec,
               unnest(generate_series(1, len(recommendations))) AS pos
        FROM recommendation_store WHERE len(recommendations) > 0) u
  WHERE rec.item_id_numeric IS NOT NULL GROUP BY 1
) c LEFT JOIN (SELECT item_id_numeric, min(name) AS name FROM product_names
               GROUP BY item_id_numeric) n USING (item_id_numeric)"""
