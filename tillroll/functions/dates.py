"""Date and timestamp parsing that tolerates dirty text.

Spark runs with ANSI mode on, where a failed ``to_date`` raises. These helpers
use the ``try_`` forms, so text that does not fit becomes NULL and can be
counted or quarantined instead of failing the job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date formats of the transaction log, tried in this order.
PURCHASE_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "dd-MM-yyyy")

# The date format of the flat sales extract.
STORE_DATE_FORMAT = "M/d/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(col: Column | str, fmt: str = STORE_DATE_FORMAT) -> Column:
    """Text to date with one pattern; NULL where the text does not fit."""
    return F.try_to_date(_col(col), fmt)


def parse_date_multi(col: Column | str, formats=PURCHASE_DATE_FORMATS,
                     trim: bool = True) -> Column:
    """Text to date with the first of ``formats`` that fits the whole text."""
    c = F.trim(_col(col)) if trim else _col(col)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def parse_timestamp_multi(col: Column | str, formats) -> Column:
    """Text to timestamp with the first of ``formats`` that fits."""
    c = F.trim(_col(col))
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def parse_timestamp(df, col: str, out: str = "event_time", fmt: str | None = None):
    """Replace text column ``col`` with timestamp ``out``; text that does not
    parse becomes NULL (count failures with :func:`parse_failed` first)."""
    c = F.col(col)
    parsed = F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
    return df.withColumn(out, parsed).drop(col)


def parse_failed(text: Column | str, parsed: Column) -> Column:
    """True where text was present but nothing parsed; NULL input is no failure."""
    return _col(text).isNotNull() & parsed.isNull()


def year_range(col: Column | str, year: int) -> Column:
    """``year(col) == year`` written as a half-open date range.

    A range on the raw column can be pushed to the Parquet reader and skip
    row groups by their min/max statistics; ``year(col)`` cannot.
    """
    c = _col(col)
    return (c >= F.lit(date(year, 1, 1))) & (c < F.lit(date(year + 1, 1, 1)))
