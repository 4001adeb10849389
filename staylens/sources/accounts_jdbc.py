"""Account table over JDBC: bulk read in parallel ranges and bulk append.

The account table lives in a relational database in production. Reads are
split on the numeric id into ``num_partitions`` ranges so every executor reads
a slice; appends go through the JDBC batch writer. Passwords are never read or
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_COLUMNS = ["id", "name", "age", "email"]


def read_accounts_jdbc(spark: SparkSession, url: str, table: str, lower_id: int, upper_id: int,
                       num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read (id, name, age, email) split into ``num_partitions`` id ranges."""
    query = f"(SELECT {', '.join(ACCOUNT_COLUMNS)} FROM {table}) accounts"
    return spark.read.jdbc(
        url, query, column="id", lowerBound=lower_id, upperBound=upper_id,
        numPartitions=num_partitions, properties=properties or {},
    )


def append_accounts_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append account rows (id, name, age, email) to ``table``."""
    df.select(*ACCOUNT_COLUMNS).write.jdbc(url, table, mode="append", properties=properties or {})
