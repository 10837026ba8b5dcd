"""Reference SQL (DuckDB dialect) stating what the event jobs return.

Each constant runs over the shop's tables registered as views under their
own names; the test suite compares the Spark jobs with them.
"""

# Distinct events with their validation outcome.
_VALIDATED = """
validated AS (
  SELECT seq, ts, user_id, interaction_type, product_id, search_query, score,
    CASE
      WHEN user_id IS NULL OR user_id = '' OR interaction_type IS NULL OR interaction_type = ''
           OR score IS NULL OR score = 0 THEN 'missing_fields'
      WHEN interaction_type = 'search' AND (search_query IS NULL OR search_query = '')
           THEN 'missing_search_query'
      WHEN interaction_type NOT IN ('click', 'search', 'purchase') THEN 'invalid_type'
    END AS reject_reason
  FROM (SELECT DISTINCT * FROM interaction_events) e
)"""

# Accepted events weighted by type.
_WEIGHTED = _VALIDATED + """,
weighted AS (
  SELECT seq, ts, user_id, interaction_type,
    CASE WHEN interaction_type = 'search' THEN NULL ELSE product_id END AS product_id,
    CASE WHEN interaction_type = 'search' THEN search_query END AS search_query,
    CAST(CASE interaction_type WHEN 'click' THEN 1 WHEN 'search' THEN 3 ELSE 5 END AS BIGINT)
      AS weight
  FROM validated WHERE reject_reason IS NULL
)"""

# The per-key ledger.
_LEDGER = _WEIGHTED + """,
ledger AS (
  SELECT user_id, interaction_type, product_id, search_query,
    CAST(sum(weight) AS BIGINT) AS score, arg_max(ts, seq) AS last_ts,
    min(seq) AS first_seq, CAST(count(*) AS BIGINT) AS events,
    min(ts) AS min_ts, max(ts) AS max_ts
  FROM weighted GROUP BY ALL
)"""

_POINTS = _LEDGER + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_seq) AS key_no FROM ledger
),
points AS (
  SELECT user_id, CAST(key_no / 5 AS BIGINT) AS trigger_no, first_seq AS trigger_seq
  FROM numbered WHERE key_no % 5 = 0
)"""

# One row per (refresh point, product entry of its map); points with an empty
# map keep one row with a NULL product.
_TRIGGER_ENTRIES = _POINTS + """,
cut AS (
  SELECT p.user_id, p.trigger_no, w.interaction_type, w.product_id,
         sum(w.weight) AS value, min(w.seq) AS first_seq
  FROM points p JOIN weighted w ON w.user_id = p.user_id AND w.seq <= p.trigger_seq
  WHERE w.interaction_type IN ('click', 'purchase') AND w.product_id IS NOT NULL
  GROUP BY ALL
),
per_product AS (
  SELECT user_id, trigger_no, product_id, CAST(arg_max(value, first_seq) AS BIGINT) AS value
  FROM cut GROUP BY ALL
),
tps AS (
  SELECT p.user_id, p.trigger_no, p.trigger_seq, pp.product_id, pp.value
  FROM points p LEFT JOIN per_product pp USING (user_id, trigger_no)
)"""

VALIDATE_INTERACTIONS_SQL = "WITH " + _VALIDATED + """
SELECT seq, user_id, interaction_type, product_id, search_query, score, reject_reason
FROM validated"""

WEIGHT_INTERACTIONS_SQL = "WITH " + _WEIGHTED + """
SELECT * FROM weighted"""

INTERACTION_LEDGER_SQL = "WITH " + _LEDGER + """
SELECT user_id, interaction_type, product_id, search_query, score, last_ts, first_seq, events
FROM ledger"""

USER_PROFILES_SQL = "WITH " + _LEDGER + """
SELECT user_id,
  list(struct_pack(interaction_type := interaction_type, score := score,
                   "timestamp" := last_ts, product_id := product_id,
                   search_query := search_query) ORDER BY first_seq) AS interactions,
  CAST(count(*) % 5 AS INTEGER) AS action_count
FROM ledger GROUP BY user_id"""

TRIGGER_POINTS_SQL = "WITH " + _POINTS + """
SELECT * FROM points"""

TRIGGER_PRODUCT_SCORES_SQL = "WITH " + _POINTS + """,
cut AS (
  SELECT p.user_id, p.trigger_no, w.interaction_type, w.product_id,
         sum(w.weight) AS value, min(w.seq) AS first_seq
  FROM points p JOIN weighted w ON w.user_id = p.user_id AND w.seq <= p.trigger_seq
  WHERE w.interaction_type IN ('click', 'purchase') AND w.product_id IS NOT NULL
  GROUP BY ALL
),
per_product AS (
  SELECT user_id, trigger_no, product_id, CAST(arg_max(value, first_seq) AS BIGINT) AS value
  FROM cut GROUP BY ALL
),
maps AS (
  SELECT user_id, trigger_no, map_from_entries(list((product_id, value) ORDER BY product_id)) AS m
  FROM per_product GROUP BY ALL
)
SELECT p.user_id, p.trigger_no, p.trigger_seq,
       coalesce(m.m, MAP {}::MAP(VARCHAR, BIGINT)) AS product_scores
FROM points p LEFT JOIN maps m USING (user_id, trigger_no)"""

MERGE_LEDGER_SQL = INTERACTION_LEDGER_SQL

INGEST_INTERACTIONS_SQL = INTERACTION_LEDGER_SQL

# The ledger of all events once misspelled types are corrected.
REPLAY_REFUSED_EVENTS_SQL = """WITH spelled AS (
  SELECT *, translate(trim(interaction_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz') AS meant
  FROM interaction_events
),
corrected AS (
  SELECT seq, ts, user_id, product_id, search_query, score,
    CASE WHEN meant IN ('click', 'search', 'purchase') THEN meant ELSE interaction_type END
      AS interaction_type
  FROM spelled
),""" + _LEDGER.replace("interaction_events", "corrected") + """
SELECT user_id, interaction_type, product_id, search_query, score, last_ts, first_seq, events
FROM ledger"""

PARSE_EVENT_USER_IDS_SQL = """
SELECT raw_user_id, user_id, user_id IS NOT NULL AS valid
FROM (
  SELECT raw_user_id,
    CASE WHEN regexp_matches(trim(raw_user_id), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(raw_user_id) AS BIGINT) END AS user_id
  FROM (SELECT DISTINCT user_id AS raw_user_id FROM interaction_events
        WHERE user_id IS NOT NULL) t
) p"""

SHOPPER_TOP_INTERESTS_SQL = "WITH " + _LEDGER + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, interaction_type, product_id, search_query, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, first_seq) AS rank
      FROM ledger) r
WHERE rank <= 3"""

TRIGGER_RATE_PER_USER_SQL = "WITH " + _LEDGER + """
SELECT user_id, CAST(count(*) AS BIGINT) AS keys, CAST(count(*) // 5 AS BIGINT) AS triggers,
  CAST(count(*) % 5 AS INTEGER) AS pending, CAST(sum(events) AS BIGINT) AS events,
  min(min_ts) AS first_ts, max(max_ts) AS last_ts
FROM ledger GROUP BY user_id"""

REJECTED_EVENT_SUMMARY_SQL = "WITH " + _VALIDATED + """
SELECT CAST(ts AS DATE) AS day, coalesce(reject_reason, 'accepted') AS outcome,
  CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM validated GROUP BY ALL"""

SEARCH_TERM_TOTALS_SQL = "WITH " + _WEIGHTED + """
SELECT search_query, CAST(count(*) AS BIGINT) AS searches, CAST(sum(weight) AS BIGINT) AS weight,
  CAST(count(DISTINCT user_id) AS BIGINT) AS shoppers
FROM weighted WHERE interaction_type = 'search' GROUP BY search_query"""

SEARCH_RESULT_COUNTS_SQL = "WITH " + _WEIGHTED + """,
products AS (
  SELECT id, arg_min(struct_pack(name := name), row_seq).name AS name
  FROM catalog_ratings GROUP BY id
),
terms AS (
  SELECT search_query, count(*) AS searches FROM weighted
  WHERE interaction_type = 'search' GROUP BY search_query
)
SELECT search_query, CAST(searches AS BIGINT) AS searches,
  CAST(count(p.id) AS BIGINT) AS products
FROM terms t LEFT JOIN products p ON contains(lower(p.name), lower(t.search_query))
GROUP BY ALL"""

# Every date with clicks or purchases, with the products that rose most
# against the seven dates before its own seven.
STREAM_TRENDING_PRODUCTS_SQL = "WITH " + _WEIGHTED + """,
daily AS (
  SELECT CAST(ts AS DATE) AS day, product_id, sum(weight) AS weight FROM weighted
  WHERE interaction_type IN ('click', 'purchase') AND product_id IS NOT NULL GROUP BY ALL
),
sums AS (
  SELECT d.day, w.product_id,
    coalesce(sum(w.weight) FILTER (w.day > d.day - 7), 0) AS weight,
    coalesce(sum(w.weight) FILTER (w.day <= d.day - 7), 0) AS before
  FROM (SELECT DISTINCT day FROM daily) d
  JOIN daily w ON w.day BETWEEN d.day - 13 AND d.day
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY weight - before DESC, product_id) AS rank
  FROM sums WHERE weight > 0
)
SELECT day, CAST(rank AS INTEGER) AS rank, product_id, CAST(weight AS BIGINT) AS weight,
  CAST(weight - before AS BIGINT) AS rise
FROM ranked WHERE rank <= 3"""

PRODUCT_INTEREST_TOTALS_SQL = "WITH " + _WEIGHTED + """,
products AS (
  SELECT id, arg_min(struct_pack(name := name), row_seq).name AS name
  FROM catalog_ratings GROUP BY id
)
SELECT t.product_id, p.name, t.clicks, t.purchases, t.weight, t.shoppers
FROM (
  SELECT product_id,
    CAST(count_if(interaction_type = 'click') AS BIGINT) AS clicks,
    CAST(count_if(interaction_type = 'purchase') AS BIGINT) AS purchases,
    CAST(sum(weight) AS BIGINT) AS weight, CAST(count(DISTINCT user_id) AS BIGINT) AS shoppers
  FROM weighted
  WHERE interaction_type IN ('click', 'purchase') AND product_id IS NOT NULL
  GROUP BY product_id
) t LEFT JOIN products p ON p.id = t.product_id"""

STREAM_VALIDATE_INTERACTIONS_SQL = "WITH " + _WEIGHTED + """
SELECT seq, ts, user_id, interaction_type, product_id, search_query, weight,
  CAST(NULL AS VARCHAR) AS reject_reason
FROM weighted
UNION ALL
SELECT seq, ts, user_id, interaction_type, product_id, search_query, CAST(NULL AS BIGINT),
  reject_reason
FROM validated WHERE reject_reason IS NOT NULL"""

STREAM_RECOMMENDATION_TRIGGERS_SQL = TRIGGER_PRODUCT_SCORES_SQL

HOT_KEY_REPORT_SQL = "WITH " + _WEIGHTED + """,
d AS (
  SELECT 'shopper' AS dimension, user_id AS value, NULL AS a, NULL AS b, NULL AS c, NULL AS d FROM weighted
  UNION ALL
  SELECT 'product', product_id, NULL, NULL, NULL, NULL FROM weighted WHERE product_id IS NOT NULL
  UNION ALL
  SELECT 'ledger_key', concat_ws('|', user_id, interaction_type, coalesce(product_id, ''),
                                 coalesce(search_query, '')),
         user_id, interaction_type, product_id, search_query FROM weighted
),
c AS (SELECT dimension, value, a, b, c, d, count(*) AS events FROM d GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY events DESC, value, a, b, c, d) AS rank
  FROM c
)
SELECT dimension, CAST(rank AS INTEGER) AS rank, value, CAST(events AS BIGINT) AS events,
  events / (SELECT count(*) FROM weighted) AS share
FROM r WHERE rank <= 20"""
