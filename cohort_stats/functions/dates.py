"""Birth dates given as text: parsing, validation and ages.

A usable birth date has exactly the form ``yyyy-M-d``: four ASCII digits, a
dash, a month 1-12, a dash and a day 1-31, month and day with an optional
leading zero and nothing else around them (no white space, no time).
Anything else - other layouts, padded text, full-width digits, five-digit
years - has no birth year.

Two policies decide what an impossible day such as ``1991-9-31`` means:

* ``LENIENT`` rolls the day over inside its year, so the year still counts.
  Rolling over never leaves the year because December has 31 days.
* ``STRICT`` accepts only days that exist in that month of that year under
  Gregorian leap-year rules; other dates have no birth year.

All expressions are built-in column functions, so they run inside
whole-stage code generation and never raise on bad input, even with ANSI
mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact birth-date text: year, month 1-12 and day 1-31, optional leading zeros.
# \z anchors at the very end, so a trailing line break does not match.
BIRTH_DATE_PATTERN = r"^([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])\z"

LENIENT = "lenient"
STRICT = "strict"
POLICIES = (LENIENT, STRICT)

# Validation outcomes of one birth date.
MISSING = "missing"
VALID = "valid"
ROLLED_OVER = "rolled_over"
UNREADABLE = "unreadable"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_date_form(text: Column | str) -> Column:
    """True when the text has the exact ``yyyy-M-d`` form (null for null)."""
    return _col(text).rlike(BIRTH_DATE_PATTERN)


def _part(text: Column, index: int) -> Column:
    """Year (1), month (2) or day (3) of text already known to have the exact form."""
    if index == 1:
        piece = F.substring(text, 1, 4)
    elif index == 2:
        piece = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    else:
        piece = F.substring_index(text, "-", -1)
    return piece.try_cast("int")


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a month under Gregorian leap-year rules."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def day_exists(text: Column | str) -> Column:
    """For text of the exact form: whether its day exists in its month and year."""
    text = _col(text)
    year, month, day = _part(text, 1), _part(text, 2), _part(text, 3)
    return day <= days_in_month(year, month)


def birth_year(text: Column | str, policy: str = LENIENT) -> Column:
    """Birth year of a birth-date text under a date policy, else null."""
    if policy not in POLICIES:
        raise ValueError(f"unknown date policy {policy!r}; use one of {POLICIES}")
    text = _col(text)
    year = F.substring(text, 1, 4).cast("int")
    if policy == LENIENT:
        return F.when(has_date_form(text), year)
    return F.when(has_date_form(text), F.when(day_exists(text), year))


def birth_date_status(text: Column | str) -> Column:
    """Classify a birth-date text: missing, valid, rolled_over or unreadable."""
    text = _col(text)
    return (
        F.when(text.isNull(), F.lit(MISSING))
        .when(~has_date_form(text), F.lit(UNREADABLE))
        .when(day_exists(text), F.lit(VALID))
        .otherwise(F.lit(ROLLED_OVER))
    )


def age_in_years(birth_year_col: Column | str, as_of_year: int | Column) -> Column:
    """Whole calendar years from the birth year to the as-of year; birthdays ignored.

    Negative for future birth years, null when the birth year is null.
    """
    year = as_of_year if isinstance(as_of_year, Column) else F.lit(int(as_of_year))
    return (year - _col(birth_year_col)).cast("int")
