"""Reading texts: which are numbers, what double they denote, how to print one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric reading: decimal or exponent text with an optional sign, or NaN or
# (signed) Infinity, with blanks allowed around it. Decimal commas, hex,
# type suffixes such as "12d", lower-case "nan"/"inf" and words are not numbers.
NUMERIC_TEXT = r"^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def is_numeric_text(value: Column) -> Column:
    """True when the text reads as a double, false otherwise (null for null)."""
    return value.rlike(NUMERIC_TEXT)


def parse_reading(value: Column) -> Column:
    """The double a reading text denotes, or null when it is not a number.

    The pattern gate runs first so Spark's more lenient string-to-double cast
    (which takes "inf", "nan" and Java type suffixes) only sees accepted text.
    """
    return F.when(is_numeric_text(value), F.trim(value).try_cast("double"))


def double_text(v: Column) -> Column:
    """The shortest digits that read back exactly, in Java's forms (``2.0``, ``1.0E7``, ``NaN``).

    Before version 19, Java gives some doubles digits too many: 2e23 as
    ``1.9999999999999998E23``. Only numbers from 2^53 on are affected, so the
    others don't pay for trying fewer digits.
    """
    large = F.when((F.abs(v) >= 2.0**53) & (F.abs(v) < float("inf")), F.sequence(F.lit(1), F.lit(16)))
    tried = F.transform(large, lambda n: F.call_function("format_string", F.concat(F.lit("%."), n, F.lit("e")), v))
    shortest = F.get(F.filter(tried, lambda text: text.cast("double") == v), F.lit(0))
    return F.coalesce(F.replace(shortest, F.lit("e+"), F.lit("E")), v.cast("string"))


def reading_text(v: Column, stat: Column | str | None = None) -> Column:
    """Text form of a statistic as published: integer text for COUNT, Java
    double text (``2.0``, ``1.0E7``, ``NaN``) for the others."""
    as_double = double_text(v.cast("double"))
    if stat is None:
        return as_double
    stat_col = F.col(stat) if isinstance(stat, str) else stat
    return F.when(stat_col == F.lit("COUNT"), v.cast("long").cast("string")).otherwise(as_double)
