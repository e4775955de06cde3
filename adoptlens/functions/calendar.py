"""Fiscal-cycle expressions.

A cycle starts in `start_month` (July by default): 2024-07-01 and
2025-06-30 both belong to cycle 2024, labelled '2024/25', and July is month 1
of its cycle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adoptlens.functions.codes import col

# English month names, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def cycle_start_year(d: str | Column, start_month: int = 7) -> Column:
    """Year in which the date's cycle starts."""
    return F.year(F.add_months(col(d), 1 - start_month)).cast("int")


def cycle_month_no(d: str | Column, start_month: int = 7) -> Column:
    """Position of the date's month in its cycle, 1 to 12."""
    return (F.pmod(F.month(col(d)) - F.lit(start_month), F.lit(12)) + 1).cast("int")


def cycle_label_of_year(y: str | Column) -> Column:
    """'2024/25' for a cycle starting in 2024."""
    y = col(y)
    return F.format_string("%d/%02d", y, F.pmod(y + 1, F.lit(100)))


def cycle_label(d: str | Column, start_month: int = 7) -> Column:
    return cycle_label_of_year(cycle_start_year(d, start_month))


def month_name(d: str | Column) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(col(d)))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")
