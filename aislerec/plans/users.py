"""Registration and login jobs.

Registration appends accepted users to an account log under a sink folder:

    <sink>/outcomes/batch=<n>/   every decided request with its reason or id
    <sink>/appended/batch=<n>/   accepted users (user_id, username, email, seq)

Batch ``n`` only reads the log of batches before it, and each batch folder
is overwritten as a whole, so a replayed batch writes the same rows again.
Requests already decided by an earlier batch are skipped, so a rerun over
the same requests appends nothing twice.  The streaming registration job
calls the same batch step for every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aislerec.operators import users as ops
from aislerec.session import run_folder
from aislerec.sources.tables import read_table


def signups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registrations")


def validate_signups(spark: SparkSession, root: str) -> DataFrame:
    return ops.validate_signups(signups(spark, root)).select(
        "seq", "username", "email", "reject_reason")


def new_usernames(spark: SparkSession, root: str) -> DataFrame:
    valid = ops.validate_signups(signups(spark, root)).filter(F.col("reject_reason").isNull())
    return ops.new_usernames(valid, read_table(spark, root, "accounts")).select(
        "seq", "username", "taken")


def default_last_id(spark: SparkSession, root: str) -> int:
    """Largest user id of accounts and historical shoppers together."""
    return ops.max_user_id(read_table(spark, root, "accounts"),
                           read_table(spark, root, "catalog_ratings"))


def assign_user_ids(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    accounts = read_table(spark, root, "accounts")
    valid = ops.validate_signups(signups(spark, root)).filter(F.col("reject_reason").isNull())
    accepted = ops.new_usernames(valid, accounts).filter(~F.col("taken"))
    start = default_last_id(spark, root) if last_id is None else last_id
    return ops.assign_user_ids(accepted, start).select("seq", "user_id", "username", "email")


def _read_log(spark: SparkSession, folder: str, before_batch: int) -> DataFrame | None:
    try:
        log = spark.read.option("basePath", folder).parquet(folder)
    except AnalysisException:
        return None
    return log.filter(F.col("batch") < before_batch).drop("batch")


def next_batch(spark: SparkSession, sink: str) -> int:
    """The number after the last batch that ``sink`` holds."""
    try:
        log = spark.read.option("basePath", f"{sink}/outcomes").parquet(f"{sink}/outcomes")
    except AnalysisException:
        return 0
    last = log.agg(F.max("batch")).first()[0]
    return 0 if last is None else last + 1


def register_batch(spark: SparkSession, requests: DataFrame, accounts: DataFrame,
                   history: DataFrame, sink: str, batch_id: int,
                   base_last_id: int | None = None) -> None:
    """Decide ``requests`` against the base accounts and everything earlier
    batches appended, then write this batch's outcomes and new accounts.

    ``base_last_id`` is the largest id of ``accounts`` and ``history``; a
    stream computes it once instead of scanning both every batch.
    """
    prior_outcomes = _read_log(spark, f"{sink}/outcomes", batch_id)
    prior_appended = _read_log(spark, f"{sink}/appended", batch_id)
    pending = requests
    if prior_outcomes is not None:
        pending = pending.join(prior_outcomes.select("seq"), "seq", "left_anti")
    taken = accounts.select("username")
    last_id = ops.max_user_id(accounts, history) if base_last_id is None else base_last_id
    if prior_appended is not None:
        taken = taken.unionByName(prior_appended.select("username"))
        last_id = max(last_id, ops.max_user_id(prior_appended))
    decided = ops.register(pending, taken.toDF("username"), last_id).persist()
    decided.select("seq", "username", "user_id", "reject_reason").write.mode("overwrite").parquet(
        f"{sink}/outcomes/batch={batch_id}")
    (decided.filter(F.col("user_id").isNotNull())
     .select("user_id", "username", "email", "seq")
     .write.mode("overwrite").parquet(f"{sink}/appended/batch={batch_id}"))
    decided.unpersist()


def read_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.option("basePath", f"{sink}/outcomes").parquet(f"{sink}/outcomes").select(
        "seq", "username", "user_id", "reject_reason")


def accounts_with_appended(spark: SparkSession, root: str, sink: str) -> DataFrame:
    """The account table as it stands after registration: base plus appended."""
    base = read_table(spark, root, "accounts")
    appended = _read_log(spark, f"{sink}/appended", 1 << 62)
    if appended is None:
        return base
    return base.unionByName(appended.select("user_id", "username", "email"))


def register_users(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Registration job over all sign-up requests; returns every outcome.

    A run on a sink that earlier runs wrote to appends to it: their requests
    stay decided, and their names and ids stay taken.
    """
    sink = sink or run_folder(spark, "register_users")
    register_batch(spark, signups(spark, root), read_table(spark, root, "accounts"),
                   read_table(spark, root, "catalog_ratings"), sink, next_batch(spark, sink))
    return read_outcomes(spark, sink)


def login_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each requested username resolved to its account id as text."""
    requested = signups(spark, root).select("username").filter(F.col("username").isNotNull())
    return ops.resolve_users(requested, read_table(spark, root, "accounts"))
