"""Date keys and the amount text format used by reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date masks of the date dimension: the whole key, then its day, month and year.
DATE_KEY_PATTERN = "ddMMyyyy"
DAY_PATTERN = "dd"
MONTH_PATTERN = "MM"
YEAR_PATTERN = "yyyy"

# Width of a formatted amount: ten digits, three group commas and a sign.
AMOUNT_WIDTH = 14
# Smallest magnitude that no longer fits ten digits.
AMOUNT_OVERFLOW = 10 ** 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(date) -> Column:
    """A date as ``DDMMYYYY`` text, for example ``05032011``."""
    return F.date_format(_col(date), DATE_KEY_PATTERN)


def date_from_key(key) -> Column:
    """Inverse of :func:`date_key`."""
    return F.to_date(_col(key), DATE_KEY_PATTERN)


def in_year(date, year: int) -> Column:
    """Whether a date falls in ``year``, as a half-open date range, which
    (unlike ``year(date) = y``) the Parquet scan can use to skip row groups.
    NULL for a NULL date."""
    col = _col(date)
    return (col >= F.lit(dt.date(year, 1, 1))) & (col < F.lit(dt.date(year + 1, 1, 1)))


def year_from_key(key) -> Column:
    """The year of a :func:`date_key` key, read from its last four
    characters rather than by parsing the whole date."""
    return F.substring(_col(key), 5, 4).cast("int")


def format_amount(amount) -> Column:
    """An amount as whole-number text with thousands separators.

    Rounds half away from zero, keeps a minus sign, left-pads with blanks to
    14 characters (``       123,457``) and shows 14 ``#`` characters when the
    rounded magnitude reaches ten billion.  NULL stays NULL.
    """
    rounded = F.round(_col(amount), 0)
    text = F.lpad(F.format_number(rounded, 0), AMOUNT_WIDTH, " ")
    return (F.when(rounded.isNull(), F.lit(None).cast("string"))
            .when(F.abs(rounded) >= F.lit(AMOUNT_OVERFLOW), F.lit("#" * AMOUNT_WIDTH))
            .otherwise(text))
