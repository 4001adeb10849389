"""Typed parsing that keeps the rows it cannot parse, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_or_reject(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Cast columns to ``types``; return (good rows, rejected rows with ``reasons``).

    A value that is present but does not cast rejects its row, with the
    column name as reason; nulls stay nulls. Good + rejected = input.
    """
    casts = {c: F.col(c).try_cast(t) for c, t in types.items()}
    reasons = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & casts[c].isNull(), F.lit(c)) for c in types])
    )
    marked = df.withColumn("reasons", reasons)
    good = marked.where(F.size("reasons") == 0).drop("reasons").withColumns(casts)
    return good, marked.where(F.size("reasons") > 0)
