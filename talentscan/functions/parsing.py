"""Lenient text parsing as Column expressions.

Scraped text is messy: dates carry time suffixes or are impossible, heights
come as ``183.0`` or `` 183 ``. These parsers never raise (they work with ANSI
mode on), turn anything unparseable into NULL and never drop a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType

# A leading year-month-day with a 4-digit year, not followed by another digit.
DATE_HEAD = r"^(\d{4}-\d{1,2}-\d{1,2})(?!\d)"

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. No exponent, no thousands separators.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c: Column | str) -> Column:
    """Date from text that starts with ``yyyy-M-d`` naming a real calendar day.

    Spaces around the text are ignored and anything after the date is too, so
    ``2004-03-05 00:00:00``, ``2004-3-5`` and ``2004-03-05T00:00:00Z`` all give
    2004-03-05, while ``2004`` and ``2001-02-30`` give NULL.
    """
    head = F.regexp_extract(F.trim(_col(c)), DATE_HEAD, 1)
    return F.when(head != "", head).try_cast(DateType())


def lenient_number(c: Column | str) -> Column:
    """Double from trimmed plain decimal text, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(DoubleType()))


def lenient_int(c: Column | str) -> Column:
    """Integer from trimmed plain decimal text, truncated toward zero.

    Exponents, junk and values outside the int range give NULL.
    """
    return lenient_number(c).try_cast(IntegerType())
