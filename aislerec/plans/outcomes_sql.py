"""Reference SQL (DuckDB dialect) for the outcome reports."""

from aislerec.plans.interactions_sql import _WEIGHTED

SEARCH_OUTCOMES_SQL = "WITH " + _WEIGHTED + """,
searches AS (
  SELECT user_id, seq, search_query,
    lead(seq) OVER (PARTITION BY user_id ORDER BY seq) AS next_seq
  FROM weighted WHERE interaction_type = 'search'
),
outcomes AS (
  SELECT s.user_id, s.seq, s.search_query,
    coalesce(bool_or(a.interaction_type = 'click'), false) AS clicked,
    coalesce(bool_or(a.interaction_type = 'purchase'), false) AS purchased
  FROM searches s LEFT JOIN weighted a
    ON a.user_id = s.user_id AND a.interaction_type <> 'search'
    AND a.seq > s.seq AND (s.next_seq IS NULL OR a.seq < s.next_seq)
  GROUP BY ALL
)
SELECT search_query, count(*) AS searches, CAST(count_if(clicked) AS BIGINT) AS clicked,
  CAST(count_if(purchased) AS BIGINT) AS purchased,
  CAST(count_if(NOT clicked AND NOT purchased) AS BIGINT) AS abandoned
FROM outcomes GROUP BY search_query"""

# Each write of a list once, however often it was retried.
_WRITES = """
writes AS (SELECT DISTINCT version, user_id, written_at, recommendations FROM recommendation_writes)"""

# Counts the users in the store at each version by looking at all earlier writes.
STORE_VERSION_CHANGES_SQL = "WITH " + _WRITES + """,
stored AS (
  SELECT v.version, w.user_id, max(w.version) AS written, min(w.version) AS first_written
  FROM (SELECT DISTINCT version FROM writes) v JOIN writes w ON w.version <= v.version
  GROUP BY ALL
),
changes AS (
  SELECT s.version, s.first_written = s.version AS inserted,
    s.written = s.version AND s.first_written < s.version
      AND now.recommendations IS DISTINCT FROM (
        SELECT arg_max(b.recommendations, b.version) FROM writes b
        WHERE b.user_id = s.user_id AND b.version < s.version) AS replaced
  FROM stored s JOIN writes now ON now.user_id = s.user_id AND now.version = s.written
)
SELECT version, CAST(count_if(inserted) AS BIGINT) AS inserted,
  CAST(count_if(replaced) AS BIGINT) AS replaced,
  CAST(count_if(NOT inserted AND NOT replaced) AS BIGINT) AS unchanged
FROM changes GROUP BY version"""

RECOMMENDATION_HITS_SQL = "WITH " + _WEIGHTED + "," + _WRITES + """,
actions AS (
  SELECT w.seq, w.ts, w.interaction_type, d.code,
    CASE WHEN regexp_matches(trim(w.user_id), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(w.user_id) AS BIGINT) END AS user_id
  FROM weighted w JOIN (SELECT id, min(encoded_product_id) AS code FROM catalog_ratings
                        WHERE encoded_product_id IS NOT NULL GROUP BY id) d ON d.id = w.product_id
  WHERE w.interaction_type IN ('click', 'purchase')
),
met AS (
  SELECT a.seq, a.interaction_type, a.code, s.version, s.recommendations
  FROM actions a JOIN writes s ON s.user_id = a.user_id AND s.written_at <= a.ts
  QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY s.written_at DESC, s.version DESC) = 1
),
judged AS (
  SELECT version, interaction_type AS kind,
    len(list_filter(recommendations, lambda r: r.item_id_numeric = code)) > 0 AS hit
  FROM met
)
SELECT version, CAST(count_if(kind = 'click') AS BIGINT) AS clicks,
  CAST(count_if(kind = 'click' AND hit) AS BIGINT) AS click_hits,
  CAST(count_if(kind = 'purchase') AS BIGINT) AS purchases,
  CAST(count_if(kind = 'purchase' AND hit) AS BIGINT) AS purchase_hits
FROM judged GROUP BY version"""

BOUGHT_TOGETHER_SQL = "WITH " + _WEIGHTED + """,
bought AS (
  SELECT DISTINCT user_id, product_id FROM weighted
  WHERE interaction_type = 'purchase' AND product_id IS NOT NULL
),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shoppers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shoppers DESC, other_product_id) AS INTEGER) AS rank,
  other_product_id, shoppers
FROM pairs QUALIFY rank <= 3"""
