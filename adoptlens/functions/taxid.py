"""Company tax-ID expressions: normalization, display mask and check digits.

A tax ID is a 14-digit string and never a number, since leading zeros matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adoptlens.functions.codes import col

# Weights of the first check digit (over digits 1-12) and of the second
# (over digits 1-12 and the first check digit).
FIRST_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

_FOURTEEN_DIGITS = r"^[0-9]{14}\z"


def normalize_tax_id(c: str | Column) -> Column:
    """Keep ASCII digits; null when none remain; left-pad with zeros to 14
    when shorter; longer values stay as they are (never cut)."""
    digits = F.regexp_replace(col(c), r"[^0-9]", "")
    n = F.length(digits)
    return (F.when(digits.isNull() | (n == 0), F.lit(None).cast("string"))
            .when(n < 14, F.lpad(digits, 14, "0"))
            .otherwise(digits))


def is_fourteen_digits(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(_FOURTEEN_DIGITS), F.lit(False))


def mask_tax_id(c: str | Column) -> Column:
    """NN.NNN.NNN/NNNN-NN for exactly 14 ASCII digits; other values unchanged."""
    c = col(c)
    masked = F.regexp_replace(c, r"^([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]{2})$",
                              "$1.$2.$3/$4-$5")
    return F.when(is_fourteen_digits(c), masked).otherwise(c)


def _check_digit(weighted_sum: Column) -> Column:
    r = F.pmod(weighted_sum, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def _digit(c: Column, pos: int) -> Column:
    return F.substring(c, pos, 1).cast("int")


def expected_check_digits(c: str | Column) -> Column:
    """The two check digits, as text, computed from the first 12 digits;
    null unless the value is exactly 14 ASCII digits."""
    c = col(c)
    s1 = None
    for i, w in enumerate(FIRST_DIGIT_WEIGHTS, start=1):
        term = _digit(c, i) * F.lit(w)
        s1 = term if s1 is None else s1 + term
    d1 = _check_digit(s1)
    s2 = d1 * F.lit(SECOND_DIGIT_WEIGHTS[-1])
    for i, w in enumerate(SECOND_DIGIT_WEIGHTS[:-1], start=1):
        s2 = s2 + _digit(c, i) * F.lit(w)
    d2 = _check_digit(s2)
    text = F.concat(d1.cast("string"), d2.cast("string"))
    return F.when(is_fourteen_digits(c), text).otherwise(F.lit(None).cast("string"))


def has_valid_check_digits(c: str | Column) -> Column:
    """1 when a 14-digit value carries its own check digits, else 0."""
    c = col(c)
    exp = expected_check_digits(c)
    return F.coalesce((exp == F.substring(c, 13, 2)).cast("int"), F.lit(0))
