"""Reference SQL (DuckDB dialect) for the trigger-topic jobs."""

# Distinct topic records decoded to (user_id, product_scores) or a reason.
_DECODED = """
decoded_raw AS (
  SELECT "partition", "offset", "timestamp", TRY(decode("value")) AS v
  FROM (SELECT DISTINCT ON ("partition", "offset") * FROM trigger_messages) t
),
shaped AS (
  SELECT *, coalesce(json_type(TRY_CAST(v AS JSON)) = 'OBJECT', false) AS is_object
  FROM decoded_raw
),
parts AS (
  SELECT "partition", "offset", "timestamp", is_object,
    CASE WHEN is_object THEN json_exists(v, '$.product_scores') END AS has_scores,
    CASE WHEN is_object THEN json_type(v, '$.product_scores') END AS scores_type,
    CASE WHEN is_object THEN TRY(json_transform_strict(json_extract(v, '$.product_scores'),
                                                      '"MAP(VARCHAR, BIGINT)"')) END AS scores,
    CASE WHEN is_object THEN json_extract_string(v, '$.user_id') END AS user_text
  FROM shaped
),
decoded AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN reason IS NULL THEN uid END AS user_id,
    CASE WHEN reason IS NULL THEN scores END AS product_scores, reason AS reject_reason
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(trim(user_text), '^[+-]?[0-9]+$')
           THEN TRY_CAST(trim(user_text) AS BIGINT) END AS uid,
      CASE WHEN NOT is_object THEN 'malformed'
           WHEN has_scores AND (scores_type <> 'OBJECT' OR scores IS NULL) THEN 'malformed'
           WHEN user_text IS NULL OR NOT has_scores THEN 'missing_fields'
           WHEN NOT coalesce(regexp_matches(trim(user_text), '^[+-]?[0-9]+$'), false)
                OR TRY_CAST(trim(user_text) AS BIGINT) IS NULL THEN 'invalid_user'
      END AS reason
    FROM parts
  ) x
)"""

DECODE_TRIGGER_MESSAGES_SQL = "WITH " + _DECODED + """
SELECT "partition", "offset", "timestamp", user_id, product_scores, reject_reason FROM decoded"""

PRODUCT_SCORE_ENTRIES_SQL = "WITH " + _DECODED + """
SELECT "partition", "offset", user_id, unnest(map_keys(product_scores)) AS product_id,
  unnest(map_values(product_scores)) AS score
FROM decoded WHERE reject_reason IS NULL"""

_LATEST = _DECODED + """,
latest AS (
  SELECT user_id, "partition", "offset", "timestamp", product_scores FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS k
    FROM decoded WHERE reject_reason IS NULL) t
  WHERE k = 1
)"""

LATEST_TRIGGER_MESSAGES_SQL = "WITH " + _LATEST + " SELECT * FROM latest"

STORED_LIST_REFRESH_LAG_SQL = "WITH " + _LATEST + """
SELECT coalesce(s.user_id, l.user_id) AS user_id, s.updated_at AS stored_at,
  timezone('UTC', l."timestamp") AS latest_message_at,
  coalesce(l."timestamp" IS NOT NULL AND (s.updated_at IS NULL
           OR timezone('UTC', l."timestamp") > s.updated_at), false) AS behind
FROM recommendation_store s FULL OUTER JOIN latest l ON s.user_id = l.user_id"""

REKEY_TRIGGER_TOPIC_SQL = "WITH " + _DECODED + """
SELECT "partition" AS source_partition, "offset" AS source_offset, CAST(user_id AS VARCHAR) AS key, user_id,
       product_scores
FROM decoded WHERE reject_reason IS NULL"""
