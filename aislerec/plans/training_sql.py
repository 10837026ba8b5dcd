"""Reference SQL (DuckDB dialect) for the deterministic retraining jobs."""

_FLAT = """
flat AS (
  SELECT user_id, CAST(u.pos AS INTEGER) AS pos, u.e.interaction_type AS interaction_type,
         u.e.product_id AS product_id, CAST(u.e.score AS DOUBLE) AS score
  FROM (SELECT user_id, unnest(interactions) AS e,
               unnest(generate_series(1, len(interactions))) AS pos
        FROM interaction_profiles WHERE len(interactions) > 0) u
),
dict AS (SELECT id, min(encoded_product_id) AS code FROM catalog_ratings
         WHERE encoded_product_id IS NOT NULL GROUP BY id),
extended AS (
  SELECT id, code, false AS is_new FROM dict
  UNION ALL
  SELECT id, (SELECT max(code) FROM dict) + row_number() OVER (ORDER BY id), true
  FROM (SELECT DISTINCT product_id AS id FROM flat WHERE product_id IS NOT NULL
        AND product_id NOT IN (SELECT id FROM dict)) n
)"""

_RATINGS = """
ratings AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, CAST(encoded_product_id AS INTEGER) AS product_id,
         CAST(interaction AS FLOAT) AS score
  FROM catalog_ratings
  WHERE user_id IS NOT NULL AND encoded_product_id IS NOT NULL AND interaction IS NOT NULL
    AND user_id BETWEEN -2147483648 AND 2147483647
    AND encoded_product_id BETWEEN -2147483648 AND 2147483647
)"""

FLATTEN_PROFILES_SQL = "WITH " + _FLAT + " SELECT * FROM flat"

ENCODE_ITEM_IDS_SQL = "WITH " + _FLAT + " SELECT id, CAST(code AS BIGINT) AS code, is_new FROM extended"

PREPARE_RATINGS_SQL = "WITH " + _RATINGS + " SELECT * FROM ratings"

TRAINING_SET_SQL = "WITH " + _FLAT + ", " + _RATINGS + """
SELECT 'history' AS source, user_id, product_id, score FROM ratings
UNION ALL
SELECT 'profile', CAST(trim(f.user_id) AS INTEGER), CAST(x.code AS INTEGER), CAST(f.score AS FLOAT)
FROM flat f JOIN extended x ON x.id = f.product_id
WHERE f.product_id IS NOT NULL AND regexp_matches(trim(f.user_id), '^[+-]?[0-9]+$')
  AND TRY_CAST(trim(f.user_id) AS INTEGER) IS NOT NULL"""

WEEKLY_DICTIONARY_GROWTH_SQL = """
WITH e AS (SELECT DISTINCT * FROM interaction_events),
w AS (
  SELECT product_id, ts FROM e
  WHERE user_id IS NOT NULL AND user_id <> '' AND interaction_type IN ('click', 'purchase')
    AND score IS NOT NULL AND score <> 0 AND product_id IS NOT NULL
),
dict AS (SELECT id, min(encoded_product_id) AS code FROM catalog_ratings
         WHERE encoded_product_id IS NOT NULL GROUP BY id),
firsts AS (
  SELECT product_id AS id, min(date_trunc('week', ts)) AS week_start FROM w
  WHERE product_id NOT IN (SELECT id FROM dict) GROUP BY product_id
)
SELECT id, CAST((SELECT max(code) FROM dict) + row_number() OVER (ORDER BY week_start, id) AS BIGINT)
         AS code, CAST(week_start AS TIMESTAMP) AS week_start
FROM firsts"""
