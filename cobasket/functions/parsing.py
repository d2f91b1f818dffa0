"""Column expressions that parse the text formats.

All of them are Spark built-ins, so they stay inside whole-stage code
generation.  Ids are strict: a value that is not a decimal integer raises an
error instead of turning into a null, because a silently dropped viewer would
change every support.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A header line of a rating file: the title id followed by a colon.
HEADER_PATTERN = r"^[0-9]+:$"
DIGITS_PATTERN = r"^[0-9]+$"
DATE_FORMAT = "yyyy-MM-dd"


def clean_line(value: Column) -> Column:
    """The line without a trailing carriage return and surrounding blanks."""
    return F.trim(F.regexp_replace(value, r"\r$", ""))


def is_header(line: Column) -> Column:
    return line.rlike(HEADER_PATTERN)


def header_id(line: Column, what: str = "title id") -> Column:
    """The id of a header line ``T:``; fails when it is not a header."""
    digits = F.regexp_extract(line, r"^([0-9]+):$", 1)
    return F.when(line.rlike(HEADER_PATTERN), digits.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"bad {what} header: "), F.coalesce(line, F.lit("null"))))
    )


def strict_id(text: Column, what: str) -> Column:
    """A decimal id as BIGINT ('07' is 7); anything else fails the job."""
    t = F.trim(text)
    return F.when(t.rlike(DIGITS_PATTERN), t.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit(f"non-numeric {what}: "), F.coalesce(text, F.lit("null"))))
    )


def loose_int(text: Column) -> Column:
    """An integer field; null when empty or not a number."""
    t = F.trim(text)
    return F.when(t.rlike(r"^-?[0-9]{1,9}$"), t.cast("int"))


def loose_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` date; null when it is not a valid calendar date."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(t, F.lit(DATE_FORMAT)).cast("date"))


def rating_fields(line: Column) -> tuple[Column, Column, Column]:
    """Viewer, rating and date of a rating line.

    Training lines are ``viewer,rating,yyyy-MM-dd``; holdout lines are
    ``viewer,yyyy-MM-dd``.  The rating is the middle of three fields and null
    otherwise; the date is the last field.
    """
    fields = F.split(line, ",")
    n = F.size(fields)
    viewer = strict_id(F.get(fields, 0), "viewer id")
    rating = F.when(n == 3, loose_int(F.get(fields, 1)))
    rated_on = F.when(n >= 2, loose_date(F.get(fields, n - 1)))
    return viewer, rating, rated_on
