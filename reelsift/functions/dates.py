"""Strict date parsing, independent of the session's time zone, locale and parser policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_YEAR = r"(?!0000)[0-9]{4}"
_ENGLISH_DATE_PATTERN = rf"(?i)\A[0-9]{{1,2}} (?:{'|'.join(MONTH_NAMES)}) {_YEAR}\z"
_NUMERIC_DATE_PATTERN = rf"\A{_YEAR}(?:-[0-9]{{2}}){{0,2}}\z"


def english_date(text: Column) -> Column:
    """Parse a date like ``7 March 2011``, ignoring case. Return null for padded, malformed or invalid dates."""
    parts = F.split(F.lower(text), " ")
    month = F.array_position(F.split(F.lit(" ".join(MONTH_NAMES)), " "), parts[1])
    return F.when(
        text.rlike(_ENGLISH_DATE_PATTERN),
        F.concat_ws("-", parts[2], month, parts[0]).try_cast("date"),
    )


def mixed_date(text: Column) -> Column:
    """Parse ``1992-06-05``, ``1993-03``, ``1994`` or ``10 February 2006``. A missing month or day defaults to 1."""
    return F.when(text.rlike(_NUMERIC_DATE_PATTERN), text.try_cast("date")).otherwise(
        english_date(text)
    )


def calendar_features(date: Column) -> dict[str, Column]:
    """Return the year, month and day of a review date, keyed by column name."""
    return {
        "review_year": F.year(date),
        "review_month": F.month(date),
        "review_day": F.dayofmonth(date),
    }


def time_features(timestamp: Column) -> dict[str, Column]:
    """Return the day of week (Monday is 0) and time of day of a date or timestamp, keyed by column name."""
    return {
        "day_of_week": F.weekday(timestamp),
        "review_time": F.regexp_extract(
            timestamp.cast("timestamp_ntz").cast("string"), r"\d\d:\d\d:\d\d", 0
        ),
    }
