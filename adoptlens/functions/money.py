"""Exact money and percentage arithmetic.

Amounts arrive as doubles with up to four decimals and are rounded half up to
cents from their shortest decimal text, which is what Spark's double to
decimal cast does.  Ratios are computed on whole numbers (cents) so that a
rounded percentage never suffers double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adoptlens.functions.codes import col

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"
SHARE = "decimal(5,2)"
WHOLE = "decimal(38,0)"


def to_cents(c: str | Column) -> Column:
    """Double amount to DECIMAL(18,2), rounding half up (1.005 gives 1.01)."""
    return col(c).cast(MONEY)


def total(c: str | Column) -> Column:
    """Sum of money as DECIMAL(38,2), 0 when there are no rows."""
    return F.coalesce(F.sum(col(c)).cast(TOTAL), F.lit(0).cast(TOTAL))


def total_where(cond: Column, c: str | Column = "amount") -> Column:
    """Sum of money over the rows meeting `cond`, 0 when none."""
    return total(F.when(cond, col(c)))


def whole(c: str | Column, scale: int = 0) -> Column:
    """A number with at most `scale` decimals as an exact whole number of
    its smallest units (scale 2: cents)."""
    return (col(c) * F.lit(10 ** scale)).cast(WHOLE)


def _int_div(num: Column, den: Column) -> Column:
    # Exact integral division of two non-negative whole decimals.
    return ((num - F.pmod(num, den)) / den).cast(WHOLE)


def divide_half_up(a: Column, b: Column) -> Column:
    """Whole quotient a / b rounded half away from zero, as DECIMAL(38,0);
    null when b is 0 or either side is null.  Both sides hold whole numbers."""
    b_safe = F.nullif(b.cast(WHOLE), F.lit(0).cast(WHOLE))
    a = a.cast(WHOLE)
    magnitude = _int_div((F.abs(a) * F.lit(2) + F.abs(b_safe)).cast(WHOLE),
                         (F.abs(b_safe) * F.lit(2)).cast(WHOLE))
    negative = (a < 0) != (b_safe < 0)
    return F.when(negative, -magnitude).otherwise(magnitude).cast(WHOLE)


def ratio(num: str | Column, den: str | Column, *, factor: int = 1, num_scale: int = 2,
          den_scale: int = 0, out_scale: int = 2, out_type: str = TOTAL,
          zero: bool = False) -> Column:
    """factor x num / den rounded half up to `out_scale` decimals.

    `num_scale` and `den_scale` are the decimals the inputs carry (money 2,
    counts 0).  With `zero` the result is 0 when den is 0 (a share of
    nothing); otherwise it is null (a change against no base)."""
    num, den = col(num), col(den)
    # factor * (N / 10^ns) / (D / 10^ds) * 10^os, with N and D whole.
    a = whole(num, num_scale) * F.lit(factor) * F.lit(10 ** (out_scale + den_scale))
    b = whole(den, den_scale) * F.lit(10 ** num_scale)
    units = divide_half_up(a.cast(WHOLE), b.cast(WHOLE))
    value = (units / F.lit(10 ** out_scale)).cast(out_type)
    if zero:
        return F.when(den == 0, F.lit(0).cast(out_type)).otherwise(value)
    return value


def pct(num: str | Column, den: str | Column, *, num_scale: int = 2, den_scale: int = 2,
        out_type: str = SHARE, zero: bool = True) -> Column:
    """100 x num / den rounded half up to 2 decimals; 0 when den is 0 unless
    `zero` is False, in which case it is null."""
    return ratio(num, den, factor=100, num_scale=num_scale, den_scale=den_scale,
                 out_type=out_type, zero=zero)
