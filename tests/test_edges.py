"""Inputs at the edge of what the rules allow."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adoptlens.functions.taxid import is_fourteen_digits
from adoptlens.operators import measures, periods
from adoptlens.sources.workbooks import decode_workbook
from tests.xlsx import write_xlsx


def test_line_break_is_no_part_of_a_tax_id(spark):
    df = spark.createDataFrame([("12345678000195",), ("12345678000195\n",)], "t string")
    assert [r[0] for r in df.select(is_fourteen_digits("t")).collect()] == [True, False]


def test_concentration_of_very_large_revenue(spark):
    fact = spark.createDataFrame([(1, 1, Decimal("3000000000000.00")), (1, 2, Decimal("1000000000000.00"))],
                                 "seller_id long, customer_id long, amount decimal(18,2)")
    sellers = spark.createDataFrame([(1, "s")], "seller_id long, seller_name string")
    row = measures.seller_portfolio_concentration(fact, sellers).first()
    assert row.concentration_index == Decimal("6250.00") and row.top_customer_share_pct == Decimal("75.00")


def test_cohort_is_the_first_purchase_of_all_history(spark):
    fact = spark.createDataFrame([(1, dt.date(2024, 3, 5), Decimal("2.00"), 1)],
                                 "customer_id long, issued_on date, amount decimal(18,2), is_channel int")
    sales = spark.createDataFrame([(1, dt.datetime(2022, 1, 9), "PEDIDOWEB"), (1, dt.datetime(2024, 3, 5), "PEDIDOWEB"),
                                   (1, dt.datetime(2021, 1, 9), "EDI"), (2, dt.datetime(2022, 1, 9), "PEDIDOWEB")],
                                  "customer_id long, issued_at timestamp_ntz, layout string")
    row = periods.first_channel_purchase_cohorts(fact, sales).first()
    assert (row.cohort_month, row.months_since, row.cohort_customers) == (dt.date(2022, 1, 1), 26, 1)


def test_missing_sheet_is_an_error(tmp_path):
    write_xlsx(str(tmp_path / "users.xlsx"), [["a"], ["b"]])
    content = (tmp_path / "users.xlsx").read_bytes()
    assert decode_workbook(content, "Relatorio") == [["a"], ["b"]]
    with pytest.raises(ValueError, match="Relatorio"):
        decode_workbook(content, "Sheet9")
