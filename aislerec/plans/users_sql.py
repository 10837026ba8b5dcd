"""Reference SQL (DuckDB dialect) stating what the registration jobs return."""

_CHECKED = """
checked AS (
  SELECT seq, username, email,
    CASE WHEN username IS NULL OR username = '' OR email IS NULL OR email = ''
              OR NOT coalesce(has_password, false) THEN 'missing_fields' END AS reject_reason
  FROM registrations
),
decided AS (
  SELECT c.seq, c.username, c.email,
    (c.username IN (SELECT username FROM accounts WHERE username IS NOT NULL))
      OR c.seq > min(c.seq) OVER (PARTITION BY c.username) AS taken
  FROM checked c WHERE c.reject_reason IS NULL
),
accepted AS (
  SELECT seq, username, email,
    (SELECT max(u) FROM (SELECT max(user_id) AS u FROM accounts
                         UNION ALL SELECT max(user_id) FROM catalog_ratings) m)
      + row_number() OVER (ORDER BY seq) AS user_id
  FROM decided WHERE NOT taken
)"""

VALIDATE_SIGNUPS_SQL = "WITH " + _CHECKED + """
SELECT seq, username, email, reject_reason FROM checked"""

NEW_USERNAMES_SQL = "WITH " + _CHECKED + """
SELECT seq, username, taken FROM decided"""

ASSIGN_USER_IDS_SQL = "WITH " + _CHECKED + """
SELECT seq, CAST(user_id AS BIGINT) AS user_id, username, email FROM accepted"""

REGISTER_USERS_SQL = "WITH " + _CHECKED + """
SELECT c.seq, c.username, CAST(a.user_id AS BIGINT) AS user_id,
  coalesce(c.reject_reason, CASE WHEN d.taken THEN 'username_taken' END) AS reject_reason
FROM checked c LEFT JOIN decided d USING (seq) LEFT JOIN accepted a USING (seq)"""

STREAM_REGISTER_USERS_SQL = REGISTER_USERS_SQL

LOGIN_LOOKUP_SQL = """
SELECT r.username, CAST(min(a.user_id) AS VARCHAR) AS user_id, min(a.user_id) IS NOT NULL AS found
FROM (SELECT DISTINCT username FROM registrations WHERE username IS NOT NULL) r
LEFT JOIN accounts a ON a.username = r.username
GROUP BY r.username"""
