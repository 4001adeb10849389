"""Column expressions for calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first: the labels of the occupancy chart.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_label(month: Column | str) -> Column:
    """'Jan' … 'Dec' for a month number 1–12."""
    m = (F.col(month) if isinstance(month, str) else month).cast("int")
    # Null or out-of-range months give null (element_at alone would not).
    return F.when(m.between(1, 12), F.element_at(F.array(*[F.lit(x) for x in MONTH_LABELS]), m))


def is_available(col: Column | str) -> Column:
    """A calendar day is available only when the flag is exactly 't'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit("t"), F.lit(False))


def parse_day(col: Column | str) -> Column:
    """A date from 'yyyy-MM-dd' text, null when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "yyyy-MM-dd")


def with_month(df, col: str = "date"):
    """Add ``month`` (1–12) and ``month_label`` ('Jan' … 'Dec') from a date or 'yyyy-MM-dd' text column."""
    day = F.col(col) if dict(df.dtypes).get(col) == "date" else parse_day(col)
    return df.withColumn("month", F.month(day)).withColumn("month_label", month_label(F.month(day)))
