"""The forecast of customers' revenue, and the history of platform integration."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adoptlens.operators import model, outlook
from adoptlens.plans import integration, revenue
from adoptlens.sources import published
from tests import tables

FORECAST = ["backtest_revenue", "forecast_revenue"]


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_last_three_months(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    customers = spark.read.parquet(f"{folder}/customers.parquet")
    movements = spark.read.parquet(f"{folder}/movements.parquet")
    found = revenue.forecast_customer_revenue(spark, folder)
    # One span: the revenue of the three months before is the forecast.
    last = outlook.forecast_customer_revenue(model.valid_sales(movements), customers, model.anchor_date(movements), spans=1)

    def errors(df):
        return df.agg(F.sum(F.abs(F.col("backtest_revenue") - F.col("actual_revenue"))).alias("missed"), F.count("*").alias("rows"),
                      (F.sum("backtest_revenue") / F.sum("actual_revenue")).alias("of_actual"),
                      F.count_if(~F.expr("backtest_revenue >= 0 and forecast_revenue >= 0 and actual_revenue >= 0 is not false")).alias("bad")).first()
    ours = errors(found)
    assert ours.rows == customers.count() and ours.bad == 0
    assert ours.missed <= errors(last).missed and 0.8 <= ours.of_actual <= 1.2


def forecast(spark, movements, customers):
    moves = tables.movements(spark, movements)
    return {r.customer_id: r for r in outlook.forecast_customer_revenue(
        model.valid_sales(moves), tables.customers(spark, customers), model.anchor_date(moves)).collect()}


def test_forecast_by_hand(spark):
    # The latest movement is on 31 August, so the last three months begin after 31 May.
    customers = [{"customer_id": 1}, {"customer_id": 2, "registered_at": dt.datetime(2025, 4, 1)}, {"customer_id": 3, "registered_at": None}]
    before = [{"customer_id": 1, "issued_at": dt.datetime(2025, 5, 31, 23), "amount": 100.0},
              {"customer_id": 2, "issued_at": dt.datetime(2025, 5, 1), "amount": 100.0}]
    after = [{"customer_id": 2, "issued_at": dt.datetime(2025, 6, 1), "amount": 50.0},
             {"customer_id": 2, "issued_at": dt.datetime(2025, 8, 31), "kind": "T"}]
    found = forecast(spark, before + after, customers)
    weights = sum(0.8 ** k for k in range(8))
    assert found[1].backtest_revenue == pytest.approx(100 / weights) and found[1].actual_revenue == 0
    assert found[2].backtest_revenue == pytest.approx(100) and found[2].actual_revenue == 50
    assert found[2].forecast_revenue == pytest.approx((50 + 0.8 * 100) / 1.8)
    assert tuple(found[3])[1:] == (0, 0, 0)
    after[0]["amount"] = 9000.0
    assert forecast(spark, before + after, customers)[2].backtest_revenue == found[2].backtest_revenue


def test_a_month_as_reported_later(spark):
    sale = {"issued_at": dt.datetime(2025, 1, 5)}
    moves = tables.movements(spark, [
        {**sale, "invoice_no": 1, "amount": 60.0}, {**sale, "invoice_no": 1, "amount": 60.0},
        {**sale, "invoice_no": 2, "amount": 40.0, "layout": "PEDIDOWEB", "cancelled_at": dt.datetime(2025, 2, 28, 23, 59)},
        {**sale, "invoice_no": 3, "amount": 7.0, "cancelled_at": dt.datetime(2025, 1, 31)},
        {**sale, "invoice_no": 4, "customer_id": 9}, {"invoice_no": 5, "issued_at": dt.datetime(2025, 3, 1), "amount": 1.0}])
    rows = outlook.revenue_as_reported(moves, tables.customers(spark, [{}])).collect()
    found = {(r.month.month, r.reported_month.month): tuple(None if x is None else float(x) for x in r[2:]) for r in rows}
    assert found == {(1, 1): (100, 40, 0), (1, 2): (60, 0, 40), (1, 3): (60, 0, 40), (2, 2): (0, 0, None), (2, 3): (0, 0, None), (3, 3): (1, 0, 0)}
    assert outlook.revenue_as_reported(tables.movements(spark, []), tables.customers(spark, [{}])).count() == 0


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_integration_is_followed_over_exports(spark, scratch):
    def export(*users):
        return spark.createDataFrame(list(users), "tax_id string, integrated int")
    integration.follow_export(spark, export(("a", 0), ("a", 1), ("b", 0), ("c", 0), (None, 1)), 1, scratch)
    second = export(("a", 1), ("b", 1))
    integration.follow_export(spark, second, 2, scratch)
    third = export(("a", 1), ("b", 1), ("c", 0))
    found = integration.follow_export(spark, third, 5, scratch)
    expected = [("a", 1, 1, None), ("b", 0, 1, 1), ("b", 1, 2, None), ("c", 0, 1, 1), ("c", 0, 5, None)]
    assert rows(found) == expected
    assert rows(integration.follow_export(spark, third, 5, scratch)) == expected
    assert rows(integration.follow_export(spark, second, 2, scratch)) == expected
    # An update that fails half-way.
    with pytest.raises(Exception):
        integration.follow_export(spark, export(("a", 0)).selectExpr("tax_id", "cast(raise_error('lost') as int) AS integrated"), 6, scratch)
    assert rows(integration.integration_history(spark, scratch)) == expected
    emptied = integration.follow_export(spark, export(), 6, scratch)
    assert emptied.where("to_export is null").count() == 0 and emptied.count() == 5
    assert rows(published.read_set(spark, integration.TABLES, scratch)["integration_history_reach"]) == [(6,)]
