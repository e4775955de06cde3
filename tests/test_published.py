"""Stored tables that change over time: the incremental sales fact and the dashboard's set of tables."""

from __future__ import annotations

import datetime as dt

import pytest

from adoptlens.operators import model
from adoptlens.plans import adoption, dashboard, incremental, revenue, star
from adoptlens.sources import published
from tests import tables

OLD, NEW = dt.datetime(2024, 3, 1, 10), dt.datetime(2025, 9, 1, 10)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changes_replace_whole_invoices(spark, scratch):
    customers = tables.customers(spark, [{"customer_id": 1}])
    first = [{"invoice_no": 1, "issued_at": OLD}, {"invoice_no": 2, "issued_at": OLD, "amount": 5.0},
             {"invoice_no": 3, "issued_at": dt.datetime(2023, 2, 1)}, {"invoice_no": 4, "issued_at": dt.datetime(2024, 9, 1)}]
    cancelled = {"invoice_no": 1, "issued_at": OLD, "cancelled_at": NEW}
    second = [cancelled, {"invoice_no": 2, "issued_at": OLD, "amount": 7.0}, {"invoice_no": 2, "issued_at": OLD, "amount": 8.0},
              {"invoice_no": 5, "issued_at": NEW, "kind": "T"}, {"invoice_no": 6, "issued_at": NEW, "customer_id": 9}]
    loaded = incremental.load_sales(spark, tables.movements(spark, first), customers, scratch)
    assert sorted(r.invoice_no for r in loaded.collect()) == [1, 2, 3, 4]
    changes = tables.movements(spark, second)
    updated = incremental.update_sales(spark, changes, customers, scratch)
    # Invoice 3 left the window, which a transfer moved on.
    whole = tables.movements(spark, [*second, first[2], first[3]])
    assert rows(updated) == rows(model.fact_sales(whole, customers))
    assert sorted(r.invoice_no for r in updated.collect()) == [2, 2, 4]
    assert rows(incremental.update_sales(spark, changes, customers, scratch)) == rows(updated)


def test_sales_start_empty(spark, scratch):
    customers = tables.customers(spark, [{"customer_id": 1}])
    assert incremental.load_sales(spark, tables.movements(spark, []), customers, scratch).count() == 0
    assert incremental.update_sales(spark, tables.movements(spark, [{"issued_at": None}]), customers, scratch).count() == 0
    assert incremental.update_sales(spark, tables.movements(spark, [{}]), customers, scratch).count() == 1


def test_an_interrupted_run_leaves_the_former_set(spark, scratch):
    first = published.Run(spark, scratch)
    first.write({"shown_a": spark.range(1), "shown_b": spark.range(2)})
    first.publish()
    second = published.Run(spark, scratch)
    second.write({"shown_a": spark.range(10)})
    with pytest.raises(Exception):
        second.write({"shown_b": spark.range(3).selectExpr("raise_error('lost')")})
    count = lambda: ([df.count() for df in published.read_set(spark, ["shown_a", "shown_b"], scratch).values()],
                     [spark.table(n).count() for n in ("shown_a", "shown_b")])
    assert count() == ([1, 2], [1, 2])
    third = published.Run(spark, scratch)
    third.write({"shown_a": spark.range(5), "shown_b": spark.range(6)})
    third.publish()
    assert count() == ([5, 6], [5, 6])


def test_dashboard_tables_hold_what_their_reports_return(spark, scratch, odd_folder):
    counts = {r.table_name: r.rows for r in dashboard.publish_dashboard(spark, odd_folder, target=scratch).collect()}
    assert set(counts) == {n for names in dashboard.PAGES.values() for n in names}
    for report in (revenue.channel_by_cycle, revenue.channel_sales_by, revenue.period_variation, revenue.cycle_to_date,
                   adoption.opportunities_by, adoption.opportunities_by_city, adoption.portfolio_potential, adoption.base_situation):
        shown = spark.table(report.__name__)
        assert rows(shown) == rows(report(spark, odd_folder)), report.__name__
        assert shown.count() == counts[report.__name__]
    plan = spark.table("action_plan")
    part = dashboard.hand_out_plan(spark, scratch, platform_state="MG", priority="High")
    assert rows(part) == rows(plan.where("platform_state = 'MG' and priority = 'High'")) and part.count()
    ranks = [r.priority_rank for r in dashboard.hand_out_plan(spark, scratch).collect()]
    assert ranks == sorted(ranks) and len(ranks) == counts["action_plan"]


def test_load_time_is_that_of_the_run(spark, odd_folder):
    now = lambda: spark.sql("SELECT localtimestamp()").first()[0]
    start = now()
    stamp = star.refresh_stamp(spark, odd_folder)
    assert start <= stamp.first().loaded_at <= now()
    assert stamp.first() == stamp.first()
    given = dt.datetime(2025, 1, 2, 3, 4, 5)
    assert star.refresh_stamp(spark, odd_folder, given).first().loaded_at == given
