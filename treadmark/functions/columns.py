"""Scalar helpers: ZIP keys, calendar arithmetic and guarded ratios."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip5(zip_code: Column) -> Column:
    """First five characters of a ZIP or ZIP+4 code, as stored."""
    return F.substring(zip_code, 1, 5)


def zip3_number(zip_code: Column) -> Column:
    """The three-digit ZIP prefix as an integer, NULL unless it is all digits."""
    prefix = F.substring(zip_code, 1, 3)
    return F.when(prefix.rlike("^[0-9]+$"), prefix.try_cast("long"))


def shift_months(day: date, months: int) -> date:
    """``day`` moved by whole months, clamped to the end of a shorter month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(day.day, last))


def first_of_next_month(as_of: date) -> date:
    return shift_months(as_of.replace(day=1), 1)


def last_day_of_window(as_of: date, months: int) -> date:
    """Last day of the ``months`` whole months that start after ``as_of``."""
    return shift_months(first_of_next_month(as_of), months) - timedelta(days=1)


def positive_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the denominator is above 0, else 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))


def clean_zip5(zip_code: Column) -> Column:
    """Five-digit ZIP with feed damage undone: surrounding spaces trimmed,
    the +4 part dropped and lost leading zeros restored; NULL unless the
    code starts with one to five digits."""
    digits = F.regexp_extract(F.trim(zip_code), r"^([0-9]{1,5})(-[0-9]*)?$", 1)
    return F.when(digits != "", F.lpad(digits, 5, "0"))


def repaired_zip5(zip_code: Column) -> Column:
    """The five digits that a ZIP stands for, NULL for any other text.

    Spaces around it are dropped, a +4 part must have four digits, and one to
    four digits alone lost their leading zeros. Five digits stay as they are.
    """
    digits = F.regexp_extract(F.trim(zip_code), r"\A(?:([0-9]{5})(?:-[0-9]{4})?|[0-9]{1,4})\z", 0)
    return F.when(digits != "", F.lpad(F.substring(digits, 1, 5), 5, "0"))


def month_start(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")
