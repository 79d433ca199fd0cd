"""Column expressions shared by the reports (all built-in, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import TOTAL


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c) -> Column:
    """Sum that skips nulls and is 0 when nothing is summed."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(TOTAL)


def total(c) -> Column:
    """Money total type of the reports (decimal(38,2))."""
    return col(c).cast(TOTAL)


def line_amount(raw="RAW_PRICE", vat="VAT_ADJ", mode: str = "subtract") -> Column:
    """Line amount net of the VAT adjustment; null if either operand is null.

    ``mode="add"`` gives the prototype variant that adds the adjustment.
    """
    if mode == "subtract":
        return (col(raw) - col(vat)).cast(TOTAL)
    if mode == "add":
        return (col(raw) + col(vat)).cast(TOTAL)
    raise ValueError(f"mode must be 'subtract' or 'add', not {mode!r}")


def net_amount(raw="RAW_PRICE", vat="VAT_ADJ") -> Column:
    """Line amount that counts 0 when either operand is null (analytics)."""
    return F.coalesce(col(raw) - col(vat), F.lit(0)).cast(TOTAL)


def ratio(num, den) -> Column:
    """num / den as a double, null when den is 0 or null."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def in_month(d, period) -> Column:
    """d falls in the calendar month that starts at period."""
    return (col(d) >= col(period)) & (col(d) <= F.last_day(col(period)))


def month_code_to_period(code: str) -> Column:
    """First day of the month named by an ``MMYY`` code (year 20YY)."""
    if len(code) != 4 or not code.isdigit() or not 1 <= int(code[:2]) <= 12:
        raise ValueError(f"month code must be MMYY, got {code!r}")
    return F.lit(f"20{code[2:]}-{code[:2]}-01").cast("date")


def or_zero(c) -> Column:
    """A money value, 0 where null (for already-summed values)."""
    return F.coalesce(col(c), F.lit(0)).cast(TOTAL)
