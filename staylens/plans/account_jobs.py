"""Account jobs: validate sign-ups and bulk-load the good ones with unique e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import accounts as A
from staylens.operators.dense_index import build_dense_index
from staylens.plans.common import Workspace
from staylens.sources import versioned
from staylens.sources.storage import is_committed, join
from staylens.sources.tables import read_table

STATUS_COLUMNS = ["submitted_at", "name", "age", "email", "status", "errors"]
ACCOUNT_COLUMNS = ["id", "name", "age", "email"]


def load_signups(signups: DataFrame, accounts_root: str, batch_id: str, batch_root: str) -> DataFrame:
    """Append the valid, new sign-ups of one batch to the versioned account table.

    Returns the status of every sign-up row. The batch is staged with stable
    row ids first, so statuses and inserts agree even if a task is retried.
    Inserted accounts get ids above the current maximum, e-mails are stored
    trimmed and lower-cased, and no password is ever stored. A batch already
    loaded is not applied again: its stored statuses are returned.
    """
    spark = signups.sparkSession
    batch_dir = join(batch_root, f"batch={batch_id}")
    status_path = join(batch_dir, "statuses")
    if is_committed(spark, status_path):
        return spark.read.parquet(status_path).select(*STATUS_COLUMNS)
    accounts = versioned.latest(spark, accounts_root)
    checked_path = join(batch_dir, "checked")
    if not is_committed(spark, checked_path):
        staged_path = join(batch_dir, "staged")
        signups.withColumn("row_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(staged_path)
        A.signup_statuses(spark.read.parquet(staged_path), accounts).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    # After a crash the checked statuses stand, and accounts that were already added are not added again.
    known = accounts.select(A.normalized_email().alias("_known"))
    inserted = checked.where(F.col("status") == A.INSERTED).join(known, A.normalized_email() == F.col("_known"), "left_anti")
    max_id = accounts.agg(F.max("id")).first()[0] or 0
    order = build_dense_index(inserted, "row_id", join(batch_dir, "new_ids"))
    new_rows = inserted.join(order, "row_id").select(
        (F.lit(max_id) + 1 + F.col("idx")).cast("bigint").alias("id"),
        F.regexp_replace(F.col("name"), r"^\s+|\s+$", "").alias("name"),
        "age",
        A.normalized_email().alias("email"),
    )
    versioned.write_next(accounts.select(*ACCOUNT_COLUMNS).unionByName(new_rows), accounts_root)
    checked.select(*STATUS_COLUMNS).write.mode("overwrite").parquet(status_path)
    return spark.read.parquet(status_path)


def batch_name(signups: DataFrame) -> str:
    """A name that stands for the rows of a batch: equal for unchanged rows, in any order."""
    row = F.xxhash64(*signups.columns)
    parts = signups.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 32)))).first()
    return "-".join(str(p or 0).replace("-", "m") for p in parts)


def account_table(spark: SparkSession, data_dir: str, ws: Workspace) -> str:
    """The workspace's versioned account table, seeded from the accounts table on first use."""
    root = ws.path("tables", "accounts")
    if versioned.latest(spark, root) is None:
        versioned.write_next(read_table(spark, data_dir, "accounts").select(*ACCOUNT_COLUMNS), root)
    return root


# ---------------------------------------------------------------- query entry points
def account_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors of every sign-up row."""
    return A.validate_accounts(read_table(spark, data_dir, "signups"))


def account_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of the sign-up batch after appending the good rows to the account table."""
    ws = Workspace(spark, data_dir)
    root = account_table(spark, data_dir, ws)
    signups = read_table(spark, data_dir, "signups")
    return load_signups(signups, root, batch_name(signups), ws.path("batches", "signups"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
SIGNUP_ERRORS_SQL = """
SELECT submitted_at, name, age, email, list_filter([
  CASE WHEN name IS NULL OR length(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) = 0 OR length(name) > 15
       THEN 'name' END,
  CASE WHEN age IS NULL OR age < 18 OR age > 99 THEN 'age' END,
  CASE WHEN email IS NULL OR length(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) = 0 THEN 'email' END
], lambda x: x IS NOT NULL) AS errors
FROM signups"""

SIGNUP_STATUSES_SQL = """
WITH checked AS (
  SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS norm FROM (""" + SIGNUP_ERRORS_SQL + """)
),
ranked AS (
  SELECT *, CASE WHEN len(errors) = 0
                 THEN row_number() OVER (PARTITION BY norm, len(errors) = 0 ORDER BY submitted_at) END AS rn
  FROM checked
),
taken AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS norm FROM accounts)
SELECT submitted_at, name, age, email,
       CASE WHEN len(errors) > 0 THEN 'INVALID'
            WHEN norm IN (SELECT norm FROM taken) THEN 'DUPLICATE_EMAIL'
            WHEN rn = 1 THEN 'USER_INSERTED' ELSE 'DUPLICATE_EMAIL' END AS status,
       errors
FROM ranked"""
