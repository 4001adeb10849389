"""Column expressions for money, bedroom counts and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price after cleaning must be a plain non-negative decimal number.
_DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"

# Wide enough to hold prices as they are written; only reports of single prices round them.
PRICE_TYPE = "decimal(38,10)"


def strip_spaces(col: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks); inner text is untouched."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_price_text(col: Column | str) -> Column:
    """Drop '$' and ',' and surrounding white space from a price such as ' $1,250.00 '."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_spaces(F.regexp_replace(c, r"[$,]", ""))


def parse_price(col: Column | str, compat: bool = False) -> Column:
    """Parse a listing price into decimal(38,10); null when it is not a non-negative number.

    ``compat=True`` keeps thousands separators in place, so '$1,250.00' fails to
    parse, as in the legacy loader.
    """
    c = F.col(col) if isinstance(col, str) else col
    if compat:
        text = strip_spaces(F.regexp_replace(c, r"\$", " "))
    else:
        text = clean_price_text(c)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(PRICE_TYPE))


def bedroom_bucket(col: Column | str, compat: bool = False) -> Column:
    """Bedroom count as a chart label: 1, 2, 3 → one, two, three; anything else → fourPlus."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c == 1, F.lit("one"))
        .when(c == 2, F.lit("two"))
        .when(c == 3, F.lit("three"))
        .when(c.isNotNull(), F.lit("fourPlus"))
    )


def percent(part: Column | str, total: Column | str, compat: bool = False) -> Column:
    """100 × part / total as a double; null when total is 0.

    ``compat=True`` reproduces 32-bit float arithmetic (2 of 3 gives 66.66667175292969).
    """
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    if compat:
        ratio = F.try_divide(p.cast("float"), t.cast("float")).cast("float")
        return (ratio.cast("double") * F.lit(100.0)).cast("float").cast("double")
    return F.try_divide(p.cast("double") * F.lit(100.0), t.cast("double"))
