"""Column expressions for the request and reply message formats.

A request carries three preference digits, e.g. '357'. A reply carries ranked
listing ids, written either as 'List(11, 42)' or as a JSON array '[11,42]'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly three ASCII digits 1–9 and nothing else.
PREFERENCE_PATTERN = r"\A[1-9]{3}\z"
# The two reply layouts, with any white space between items.
_REPLY_LIST = r"\A\s*+List\(\s*+(?:-?[0-9]++\s*+(?:,\s*+-?[0-9]++\s*+)*+)?\)\s*+\z"
_REPLY_JSON = r"\A\s*+\[\s*+(?:-?[0-9]++\s*+(?:,\s*+-?[0-9]++\s*+)*+)?\]\s*+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid_preference(key: Column | str, value: Column | str) -> Column:
    """A request is usable when it has a key and a value of exactly three digits 1–9."""
    v = _c(value)
    return _c(key).isNotNull() & F.coalesce(v.rlike(PREFERENCE_PATTERN), F.lit(False))


def request_problem(key: Column | str, value: Column | str) -> Column:
    """Why a request is quarantined: 'null_key', 'null_value', 'bad_value'; null when valid."""
    k, v = _c(key), _c(value)
    return (
        F.when(k.isNull(), F.lit("null_key"))
        .when(v.isNull(), F.lit("null_value"))
        .when(~v.rlike(PREFERENCE_PATTERN), F.lit("bad_value"))
    )


def preference_digits(value: Column | str) -> Column:
    """array<struct<slot:int, rating:double>> of the three preference digits."""
    v = _c(value)
    return F.array(
        *[
            F.struct(F.lit(i).alias("slot"), F.substring(v, i, 1).cast("double").alias("rating"))
            for i in (1, 2, 3)
        ]
    )


def reply_ids(value: Column | str) -> Column:
    """The listing ids of a reply in order, as array<bigint>; null when the value is unreadable or an id does not fit a bigint."""
    v = _c(value)
    readable = v.rlike(_REPLY_LIST) | v.rlike(_REPLY_JSON)
    ids = F.transform(F.regexp_extract_all(v, F.lit(r"-?[0-9]+"), 0), lambda x: x.try_cast("bigint"))
    return F.when(readable & ~F.exists(ids, lambda x: x.isNull()), ids)


def list_text(ids: Column | str) -> Column:
    """Encode ids as the reply text 'List(1, 2)'; an empty array gives 'List()'."""
    arr = _c(ids)
    return F.concat(
        F.lit("List("),
        F.array_join(F.transform(arr, lambda x: x.cast("string")), ", "),
        F.lit(")"),
    )


def json_ids(ids: Column | str) -> Column:
    """Encode ids as a JSON array such as '[1,2]'."""
    return F.to_json(_c(ids))
