"""Sign-up validation and bulk account loading with unique e-mails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.prices import strip_spaces

MAX_NAME_LENGTH = 15
MIN_AGE, MAX_AGE = 18, 99
INSERTED, DUPLICATE, INVALID = "USER_INSERTED", "DUPLICATE_EMAIL", "INVALID"


def _blank(c: Column) -> Column:
    return c.isNull() | (F.length(strip_spaces(c)) == 0)


def validation_errors() -> Column:
    """array<string> of failed sign-up rules, in the order name, age, email; empty when valid."""
    name, age, email = F.col("name"), F.col("age"), F.col("email")
    return F.array_compact(
        F.array(
            F.when(_blank(name) | (F.length(name) > MAX_NAME_LENGTH), F.lit("name")),
            F.when(age.isNull() | ~age.between(MIN_AGE, MAX_AGE), F.lit("age")),
            F.when(_blank(email), F.lit("email")),
        )
    )


def validate_accounts(signups: DataFrame) -> DataFrame:
    """Every sign-up row (repeats included) with its list of validation errors."""
    return signups.select("submitted_at", "name", "age", "email", validation_errors().alias("errors"))


def normalized_email(col: str = "email") -> Column:
    """E-mails compare after trimming and lower-casing."""
    return F.lower(strip_spaces(F.col(col)))


def signup_statuses(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Status of each staged sign-up (with a unique ``row_id``) against existing accounts.

    Invalid rows are 'INVALID'. A valid row is 'DUPLICATE_EMAIL' when its
    e-mail belongs to an account or to an earlier valid sign-up, else
    'USER_INSERTED'. The earliest row per e-mail is found with a grouped min
    (pre-aggregated per task), so a much-repeated e-mail does not pin one task.
    """
    marked = staged.withColumn("errors", validation_errors()).withColumn("_email", normalized_email())
    valid = marked.where(F.size("errors") == 0)
    first = valid.groupBy("_email").agg(F.min(F.struct("submitted_at", "row_id")).alias("_first"))
    taken = accounts.select(normalized_email().alias("_email")).distinct().withColumn("_taken", F.lit(True))
    status = (
        F.when(F.size("errors") > 0, F.lit(INVALID))
        .when(F.coalesce(F.col("_taken"), F.lit(False)), F.lit(DUPLICATE))
        .when(F.col("_first.row_id") == F.col("row_id"), F.lit(INSERTED))
        .otherwise(F.lit(DUPLICATE))
    )
    # Invalid rows need no look-up, so a mass of null or blank e-mails meets in no task.
    joined = valid.join(first, "_email", "left").join(taken, "_email", "left")
    invalid = marked.where(F.size("errors") > 0)
    return joined.unionByName(invalid, allowMissingColumns=True).select("row_id", "submitted_at", "name", "age", "email", status.alias("status"), "errors")
