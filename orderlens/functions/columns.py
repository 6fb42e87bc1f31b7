"""Column expressions shared by the reports.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(ts: Column | str) -> Column:
    """Calendar month of a zone-less timestamp as ``yyyy-MM``.

    The timestamp is cast to a date first, so no time zone or daylight-saving
    rule can move a value into another month.
    """
    return F.date_format(col_of(ts).cast("date"), "yyyy-MM")


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, floored.

    Exact interval arithmetic, untouched by the session's time zone: 23 hours
    is 0, minus one hour is -1. NULL when either end is NULL.
    """
    elapsed = col_of(end) - col_of(start)
    days = F.extract(F.lit("DAY"), elapsed)  # rounded towards zero
    return (days - F.when(elapsed < F.make_dt_interval(days), 1).otherwise(0)).cast("bigint")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from ``start`` to ``end``, fractions kept, whatever the session's time zone."""
    return (col_of(end) - col_of(start)).cast("interval second").cast("decimal(18,6)").cast("double")


def item_revenue(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Revenue of one order line: price plus freight, NULL when either is NULL.

    Summing this per line (never ``sum(price) + sum(freight)``) is what makes a
    line with a missing part contribute nothing.
    """
    return col_of(price) + col_of(freight)


def as_double(c: Column | str) -> Column:
    return col_of(c).cast("double")


def round_ratio(numerator: Column | str, denominator: Column | str, places: int = 2,
                numerator_scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half away from zero, exactly.

    The quotient is never materialised as a float: for an integral numerator
    n (after shifting out ``numerator_scale`` decimal places) and a positive
    denominator d, the result is ``sign(n) * ((2 * 10^p * |n| + d) div 2d) /
    10^p``. NULL when the denominator is 0 or NULL, as SQL division is.
    """
    shift = 10 ** numerator_scale
    n = (col_of(numerator) * F.lit(shift)).cast("decimal(38,0)")
    d = (col_of(denominator) * F.lit(shift)).cast("decimal(38,0)")
    factor = 10 ** places
    top = (F.lit(2 * factor) * F.abs(n) + d).cast("decimal(38,0)")
    bottom = (F.lit(2) * d).cast("decimal(38,0)")
    # top - pmod(top, bottom) is a multiple of bottom, so this division is exact.
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    return F.when(d > 0, F.signum(n) * quotient.cast("double") / F.lit(float(factor)))


def mask_id(c: Column | str) -> Column:
    """``***`` followed by the last four characters (all of it if shorter)."""
    return F.concat(F.lit("***"), F.right(col_of(c).cast("string"), F.lit(4)))


def product_label(product_id: Column | str, category: Column | str) -> Column:
    """Masked product id, `` - ``, then the category or the text ``None``."""
    return F.concat(mask_id(product_id), F.lit(" - "), F.coalesce(col_of(category), F.lit("None")))


def grouped_integer_label(c: Column | str) -> Column:
    """Comma-grouped digits, e.g. ``12,345``."""
    return F.format_number(col_of(c), 0)


def money_label(c: Column | str, symbol: str = "R$") -> Column:
    """Currency label with grouping and two decimals, e.g. ``R$ 1,234.50``."""
    return F.concat(F.lit(f"{symbol} "), F.format_number(col_of(c), 2))


def plain_percent_label(c: Column | str) -> Column:
    """The number as written by default (at least one decimal) followed by ``%``."""
    return F.concat(col_of(c).cast("double").cast("string"), F.lit("%"))


def share_label(c: Column | str, above: float = 3.0) -> Column:
    """One-decimal percentage label, shown only above ``above`` percent."""
    return F.when(col_of(c) > F.lit(above), F.concat(F.format_number(col_of(c), 1), F.lit("%"))) \
        .otherwise(F.lit(""))
