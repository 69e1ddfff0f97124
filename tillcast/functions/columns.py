"""Column expressions shared by the operators.

Everything here builds native Spark expressions, so plans stay inside
whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Measures of a sales line: price, stock snapshot, units sold, units reserved, money taken.
MEASURES = ("price", "stock_level", "quantity_sold", "reservations", "revenue")
INTEGER_MEASURES = ("stock_level", "quantity_sold", "reservations")

# z value of a two-sided 95% normal interval, and of an 80% interval.
Z95 = 1.959963984540054
Z80 = 1.2815515655446004


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for finite numbers, false for NaN and infinities, NULL for NULL.

    Spark orders NaN above +Infinity, so one comparison covers all three.
    """
    return F.abs(col(c)) < F.lit(INF)


def finite_or_null(c: str | Column) -> Column:
    return F.when(is_finite(c), col(c))


def sum_finite(c: str | Column) -> Column:
    """Sum of the finite values; 0.0 when there are none."""
    return F.coalesce(F.sum(finite_or_null(c)), F.lit(0.0))


def sum_or_zero(c: str | Column) -> Column:
    """Sum of the non-NULL values as BIGINT; 0 when there are none."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast("bigint")


def clean_measure(c: str | Column, integer: bool = False) -> Column:
    """NULL, NaN, infinities and negative values become 0; other values are kept."""
    x = col(c)
    if integer:
        return F.when(x.isNull() | (x < 0), F.lit(0)).otherwise(x).cast("bigint")
    return F.when(is_finite(x) & (x >= 0), x).otherwise(F.lit(0.0)).cast("double")


def div_or_one(num: str | Column, den: str | Column) -> Column:
    """``num / den`` where a zero denominator counts as one (so the result is ``num``)."""
    d = col(den)
    return col(num).cast("double") / F.when(d == 0, F.lit(1.0)).otherwise(d.cast("double"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL for a zero or NULL denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col(c), F.lit(lo)), F.lit(hi))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round like NumPy: scale, round half to even, scale back (all in doubles)."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def first_name(name: str = "product_name", date: str = "date") -> Column:
    """Aggregate: the name on the earliest date, the smallest name on a tie.

    Rows with a NULL date or name are skipped; NULL when none remain.  The min
    of a struct is a plain partial aggregate, so it combines map-side.
    """
    n, d = F.col(name), F.col(date)
    return F.min(F.when(n.isNotNull() & d.isNotNull(), F.struct(d.alias("d"), n.alias("n"))))["n"]


def day_of_week(date: str | Column = "date") -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(col(date)).cast("int")


def calendar_columns(date: str = "date") -> dict[str, Column]:
    d = F.col(date)
    dow = day_of_week(d)
    return {
        "day_of_week": dow,
        "month": F.month(d).cast("int"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "is_month_start": F.when(F.dayofmonth(d) == 1, 1).otherwise(0).cast("int"),
        "is_month_end": F.when(d == F.last_day(d), 1).otherwise(0).cast("int"),
    }


def fourier_terms(days_since_epoch: Column, period: float, order: int, prefix: str) -> dict[str, Column]:
    """sin and cos of 2*pi*k*n/period for k = 1..order, named ``{prefix}_sin_k``."""
    out = {}
    for k in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * k / period) * days_since_epoch.cast("double")
        out[f"{prefix}_sin_{k}"] = F.sin(angle)
        out[f"{prefix}_cos_{k}"] = F.cos(angle)
    return out


def money_text(c: str | Column) -> Column:
    """'$1,234.50'; a minus sign follows the '$'; '-' for NULL."""
    x = col(c)
    return F.when(x.isNull(), F.lit("-")).otherwise(
        F.concat(F.lit("$"), F.format_number(x, 2)))


def percent_text(c: str | Column) -> Column:
    """'12.3%' without thousands separators; '-' for NULL."""
    x = col(c)
    return F.when(x.isNull(), F.lit("-")).otherwise(
        F.concat(F.format_string("%.1f", x), F.lit("%")))


def number_text(c: str | Column, digits: int = 0) -> Column:
    """'1,234' or '1,234.50' with comma separators; '-' for NULL."""
    x = col(c)
    return F.when(x.isNull(), F.lit("-")).otherwise(F.format_number(x, digits))
