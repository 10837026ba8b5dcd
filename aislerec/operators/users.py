"""Sign-ups: validation, name uniqueness, id assignment and login lookup.

Requests are processed in arrival order (``seq``).  A request needs a
non-empty username and email and a password; its name must not equal,
exactly and case-sensitively, an existing account's or an earlier accepted
request's.  Accepted users get consecutive ids after the current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislerec.functions.text import is_blank_or_null
from aislerec.operators.numbering import number_rows

MISSING_FIELDS = "missing_fields"
USERNAME_TAKEN = "username_taken"


def validate_signups(signups: DataFrame) -> DataFrame:
    """Every request with ``reject_reason`` 'missing_fields' or NULL."""
    missing = (is_blank_or_null("username") | is_blank_or_null("email")
               | ~F.coalesce(F.col("has_password"), F.lit(False)))
    return signups.withColumn("reject_reason",
                              F.when(missing, F.lit(MISSING_FIELDS)).cast("string"))


def new_usernames(valid: DataFrame, taken_names: DataFrame) -> DataFrame:
    """Valid requests with ``taken``: the name is already registered, or an
    earlier valid request asked for it first.

    ``taken_names`` has a ``username`` column.  The first request per name is
    a grouped minimum (partial aggregation), joined back on the name.
    """
    registered = taken_names.select("username").distinct().withColumn("_registered", F.lit(True))
    first = valid.groupBy("username").agg(F.min("seq").alias("_first_seq"))
    return (valid.join(first, "username", "left").join(registered, "username", "left")
            .withColumn("taken", F.coalesce(F.col("_registered"), F.lit(False))
                        | (F.col("seq") > F.col("_first_seq")))
            .drop("_registered", "_first_seq"))


def assign_user_ids(accepted: DataFrame, last_id: int) -> DataFrame:
    """Ids ``last_id + 1, last_id + 2, ...`` in seq order, without gaps."""
    numbered = number_rows(accepted, [], ["seq"], "_k")
    return numbered.withColumn("user_id", (F.lit(last_id) + F.col("_k")).cast("bigint")).drop("_k")


def max_user_id(*tables: DataFrame) -> int:
    """The largest ``user_id`` over the given tables (0 when all are empty)."""
    best = 0
    for table in tables:
        value = table.agg(F.max("user_id")).first()[0]
        if value is not None:
            best = max(best, int(value))
    return best


def register(signups: DataFrame, accounts: DataFrame, last_id: int) -> DataFrame:
    """Outcome of every request: (seq, username, email, user_id, reject_reason).

    Accepted requests get ids after ``last_id``; refused ones a reason and no id.
    """
    checked = validate_signups(signups)
    valid = checked.filter(F.col("reject_reason").isNull())
    decided = new_usernames(valid, accounts)
    accepted = assign_user_ids(decided.filter(~F.col("taken")), last_id)
    outcome = (checked.join(decided.select("seq", "taken"), "seq", "left")
               .join(accepted.select("seq", "user_id"), "seq", "left"))
    return outcome.select(
        "seq", "username", "email", "user_id",
        F.coalesce(F.col("reject_reason"),
                   F.when(F.col("taken"), F.lit(USERNAME_TAKEN))).alias("reject_reason"))


def resolve_users(usernames: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each requested username (column ``username``) with the smallest
    matching account id as text, and whether one was found."""
    ids = accounts.groupBy("username").agg(F.min("user_id").alias("_id"))
    return (usernames.select("username").distinct().join(ids, "username", "left")
            .select("username", F.col("_id").cast("string").alias("user_id"),
                    F.col("_id").isNotNull().alias("found")))
