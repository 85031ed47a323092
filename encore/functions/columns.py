"""Column expressions shared by the store reports.

Everything here builds a ``Column``; nothing triggers a job. Money stays in
exact decimals, and every rounded ratio goes through :func:`exact_ratio`,
which rounds half away from zero on integers rather than on an already
rounded decimal quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output type of money sums and rounded money values.
MONEY = "decimal(20,2)"

# The store's fill-in values for missing data.
UNKNOWN_COMPANY = "Unknown"
NO_STATE = "None"
NO_PHONE = "+0 000 000 0000"
UNKNOWN_COMPOSER = "Unknown"
NO_MANAGER = 0
MISSING_STATE_LABEL = "n.a"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Money of one invoice line: unit price times quantity, exact."""
    return col(price) * col(quantity)


def country_key(c: str | Column) -> Column:
    """Country value used for grouping: case is ignored, so it is lower-cased."""
    return F.lower(col(c))


def in_market(c: str | Column, market: str) -> Column:
    """True where the country equals ``market`` ignoring case; NULL never matches."""
    return F.lower(col(c)) == F.lit(market.lower())


def outside_market(c: str | Column, market: str) -> Column:
    """True where the country is known and differs from ``market`` ignoring case."""
    return col(c).isNotNull() & (F.lower(col(c)) != F.lit(market.lower()))


def money(c: str | Column) -> Column:
    """Cast a money sum to the report type, rounding half away from zero."""
    return F.round(col(c), 2).cast(MONEY)


def null_count(c: str | Column) -> Column:
    """Number of NULLs in a column; NULL over no rows, like ``SUM`` of flags."""
    return F.sum(F.when(col(c).isNull(), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _cents(c: Column) -> Column:
    """An exact decimal with at most two places, as an integral decimal of cents."""
    return (c.cast("decimal(30,2)") * F.lit(100)).cast("decimal(32,0)")


def exact_ratio(
    numerator: str | Column,
    denominator: str | Column,
    *,
    factor: int = 1,
    scale: int = 2,
    out_type: str = MONEY,
) -> Column:
    """``round(factor * numerator / denominator, scale)``, rounded half away from zero.

    Both inputs must be exact numbers with at most two decimal places (money or
    counts). The quotient is formed on integers, so a mean that ends in exactly
    half a unit always rounds away from zero, however many rows it covers.
    NULL when the denominator is zero or NULL.
    """
    num = _cents(col(numerator))
    den = _cents(col(denominator))
    unit = F.lit(factor * 10**scale).cast("decimal(12,0)")
    top = (F.lit(2).cast("decimal(1,0)") * F.abs(num) * unit + F.abs(den)).cast("decimal(38,0)")
    bottom = (F.lit(2).cast("decimal(1,0)") * F.abs(den)).cast("decimal(38,0)")
    whole = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when(F.signum(num) * F.signum(den) < 0, -whole).otherwise(whole)
    value = (signed / F.lit(10**scale).cast("decimal(12,0)")).cast(out_type)
    return F.when(den != 0, value)


def months_before(ts: str | Column, months: int) -> Column:
    """Calendar months back from a timestamp; the day clamps to the month end."""
    return col(ts) - F.make_ym_interval(F.lit(0), F.lit(months))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from ``start`` to ``end``.

    A month counts only once ``end`` reaches the day and time of day of
    ``start``: from 31 January 10:00 to 1 March 09:00 it is one.
    """

    def in_month(ts: Column) -> Column:
        return F.struct(F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.extract(F.lit("SECOND"), ts))

    start, end = col(start), col(end)
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return months - F.when(in_month(end) < in_month(start), 1).otherwise(0)
