"""Column expressions against plain-Python statements of the same rules, over
many generated values (all made up), including exact half-way ties."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from adoptlens.functions.money import pct, ratio
from adoptlens.functions.taxid import mask_tax_id, normalize_tax_id
from adoptlens.operators import measures


def _half_up(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _money_pairs(n: int = 400):
    rng = random.Random(7)
    pairs = []
    for _ in range(n):
        a = Decimal(rng.randint(-10**9, 10**11)) / 100
        b = Decimal(rng.randint(1, 10**11)) / 100
        pairs.append((a, b))
    # Exact ties: 1/8 = 12.5%, 1/16 = 6.25%, 1/32 = 3.125% -> 3.13.
    pairs += [(Decimal("1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("32.00")),
              (Decimal("-1.00"), Decimal("32.00")), (Decimal("0.01"), Decimal("0.00")),
              (Decimal("123456789012.34"), Decimal("0.03"))]
    return pairs


def test_percentages_round_half_up_exactly(spark):
    pairs = _money_pairs()
    df = spark.createDataFrame(pairs, "a decimal(38,2), b decimal(38,2)")
    got = df.select(pct("a", "b", out_type="decimal(38,2)").alias("p"),
                    pct("a", "b", out_type="decimal(38,2)", zero=False).alias("q")).collect()
    for (a, b), row in zip(pairs, got):
        if b == 0:
            assert row.p == 0 and row.q is None
            continue
        exact = a * 100 / b
        expected = (_half_up(abs(exact))) * (1 if exact >= 0 else -1)
        assert row.p == expected, (a, b, row.p, expected)


def test_money_per_count_rounds_half_up(spark):
    rng = random.Random(11)
    rows = [(Decimal(rng.randint(0, 10**10)) / 100, rng.randint(1, 5000)) for _ in range(300)]
    rows += [(Decimal("0.05"), 2), (Decimal("0.15"), 2), (Decimal("10.00"), 0)]
    df = spark.createDataFrame(rows, "a decimal(38,2), n long")
    got = df.select(ratio("a", "n").alias("r")).collect()
    for (a, n), row in zip(rows, got):
        assert row.r == (None if n == 0 else _half_up(a / n)), (a, n)


def _normalize(raw):
    if raw is None:
        return None
    digits = "".join(ch for ch in raw if ch in "0123456789")
    if not digits:
        return None
    return digits.zfill(14) if len(digits) < 14 else digits


def _mask(v):
    if v is not None and re.fullmatch(r"[0-9]{14}", v):
        return f"{v[:2]}.{v[2:5]}.{v[5:8]}/{v[8:12]}-{v[12:]}"
    return v


def test_tax_id_rules_match_plain_python(spark):
    rng = random.Random(3)
    alphabet = "0123456789 ./-abcÁ"
    raws = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 20))) for _ in range(500)]
    raws += [None, "", "00000000000000", "1" * 15, "٣٣"]  # Arabic-Indic digits are not ASCII digits
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = df.select(normalize_tax_id("raw").alias("n"), mask_tax_id("raw").alias("m")).collect()
    for raw, row in zip(raws, got):
        assert row.n == _normalize(raw), raw
        assert row.m == _mask(raw), raw


def test_buyer_estimate_within_two_percent_at_large_counts(spark):
    # Months with 20 thousand to 400 thousand distinct channel buyers.
    sizes = [20_000, 75_000, 150_000, 400_000]
    parts = []
    for i, n in enumerate(sizes):
        parts.append(spark.range(n * 2).select(
            F.make_date(F.lit(2024), F.lit(i + 1), F.lit(1 + (F.col("id") % 28).cast("int")))
            .alias("issued_on"),
            (F.col("id") % n + i * 10_000_000).alias("customer_id"),
            F.lit(1).alias("is_channel")))
    fact = parts[0]
    for p in parts[1:]:
        fact = fact.unionByName(p)
    got = {r.month.month: r.approx_channel_buyers
           for r in measures.approx_channel_buyers_by_month(fact).collect()}
    for i, n in enumerate(sizes):
        assert abs(got[i + 1] - n) <= 0.02 * n, (n, got[i + 1])


def test_cycle_columns_match_plain_python_for_every_start_month(spark):
    import datetime as dt

    from adoptlens.functions.calendar import (cycle_label, cycle_month_no, cycle_start_year,
                                              month_name)
    rng = random.Random(5)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 3000)) for _ in range(200)]
    days += [dt.date(2024, 2, 29), dt.date(1999, 12, 31), dt.date(2000, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    names = ["January", "February", "March", "April", "May", "June", "July", "August",
             "September", "October", "November", "December"]
    for start in range(1, 13):
        got = df.select(cycle_start_year("d", start).alias("y"), cycle_month_no("d", start).alias("n"),
                        cycle_label("d", start).alias("l"), month_name("d").alias("m")).collect()
        for d, row in zip(days, got):
            year = d.year if d.month >= start else d.year - 1
            assert row.y == year and row.n == (d.month - start) % 12 + 1, (start, d)
            assert row.l == f"{year}/{(year + 1) % 100:02d}" and row.m == names[d.month - 1]


def test_rules_reject_impossible_parameters():
    import pytest

    from adoptlens.rules import Rules
    for bad in (dict(cycle_start_month=0), dict(cycle_start_month=13), dict(window_years=0),
                dict(approx_rsd=0.0)):
        with pytest.raises(ValueError):
            Rules(**bad)
    assert Rules(cycle_start_month=1).cycle_start_month == 1
