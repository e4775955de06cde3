"""Column expressions for codes and labels.

Source codes are compared after trimming and upper-casing, because the
extracts carry the same code in several spellings ('v', 'PEDIDOWEB ').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adoptlens.rules import DEFAULT_RULES, Rules


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: str | Column) -> Column:
    """Trimmed, upper-cased code; null stays null."""
    return F.upper(F.trim(col(c)))


def is_valid_sale(rules: Rules = DEFAULT_RULES) -> Column:
    """A sale: dated, not cancelled and of the sale kind."""
    return (F.col("issued_at").isNotNull() & F.col("cancelled_at").isNull()
            & (norm_code("kind") == F.lit(rules.sale_kind)))


def is_channel(layout: str | Column = "layout", rules: Rules = DEFAULT_RULES) -> Column:
    """True for the digital channel's layout; false for anything else, null included."""
    return F.coalesce(norm_code(layout) == F.lit(rules.channel_layout), F.lit(False))


def channel_flag(layout: str | Column = "layout", rules: Rules = DEFAULT_RULES) -> Column:
    return is_channel(layout, rules).cast("int")


def channel_row() -> Column:
    """True for sales-fact rows of the digital channel (is_channel = 1)."""
    return F.col("is_channel") == 1


def decode(c: str | Column, mapping, default: str | None, null_label: str | None = None) -> Column:
    """Map codes to labels; unknown codes get `default`, null gets `null_label`
    (or `default` when no null label is given)."""
    c = col(c)
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for code, label in mapping:
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return expr.otherwise(F.lit(default))


def branch_label(c: str | Column = "branch_id", rules: Rules = DEFAULT_RULES) -> Column:
    """Head office / Branch, and 'No linked branch' for anything else or null."""
    return decode(c, rules.branch_labels, rules.no_branch)


def status_label(c: str | Column = "blocked", rules: Rules = DEFAULT_RULES) -> Column:
    """Blocked for 1, Active for 0, Not informed otherwise."""
    return decode(c, ((1, rules.blocked_label), (0, rules.active_label)), rules.not_informed)


def branch_of_state(c: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Serving branch of a state code (already normalized); null when none."""
    c = col(c)
    expr = None
    for state, branch in rules.state_branches:
        expr = (F.when(c == F.lit(state), F.lit(branch)) if expr is None
                else expr.when(c == F.lit(state), F.lit(branch)))
    return expr.otherwise(F.lit(None).cast("int"))
