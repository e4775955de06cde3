"""Measures per other columns than their usual ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adoptlens.operators import funnel, measures, model
from tests import tables as tb


def test_sales_measures_follow_the_chosen_columns(spark):
    web = dict(layout="PEDIDOWEB", issued_at=dt.datetime(2025, 3, 1))
    other = dict(layout="EDI", issued_at=dt.datetime(2025, 3, 1))
    m = tb.movements(spark, [dict(invoice_no=1, branch_id=1, seller_id=5, amount=10.0, **web),
                             dict(invoice_no=2, branch_id=1, seller_id=6, amount=30.0, **other),
                             dict(invoice_no=3, branch_id=2, seller_id=6, amount=50.0, **web)])
    fact = model.fact_sales(m, tb.customers(spark, [dict(customer_id=1)]))
    tickets = lambda *by: {r[:len(by)]: (r.invoices, float(r.avg_ticket)) for r in measures.average_ticket(fact, by=by).collect()}
    assert tickets("branch_id") == {(1,): (2, 20.0), (2,): (1, 50.0)}
    assert tickets("branch_id", "seller_id") == {(1, 5): (1, 10.0), (1, 6): (1, 30.0), (2, 6): (1, 50.0)}
    buyers = measures.revenue_per_buyer(fact, model.anchor_date(m), by=("branch_id",)).collect()
    assert {r.branch_id: float(r.revenue_per_buyer) for r in buyers} == {1: 10.0, 2: 50.0}
    shares = {r.seller_id: (float(r.revenue), float(r.channel_share_pct)) for r in measures.channel_share(fact, by=("seller_id",)).collect()}
    assert shares == {5: (10.0, 100.0), 6: (80.0, 62.5)}
    listed = spark.createDataFrame([(1, 1), (1, 1)], "customer_id long, branch_id int")
    sales = funnel.platform_base_sales(fact, listed, by=("seller_id",)).collect()
    assert {r.seller_id: float(r.revenue) for r in sales} == {5: 10.0, 6: 30.0}


def test_funnel_follows_the_chosen_columns(spark):
    users = spark.createDataFrame([(1, 1, 1, 1, 0), (1, 0, 0, 0, None), (2, 1, 0, 0, 1)],
                                  "branch_id int, match_count int, integrated int, channel_bought int, blocked int")
    got = {(r.branch_id, r.stage_no): r.users for r in funnel.adoption_funnel(users, by=("branch_id",)).collect()}
    assert got == {(1, 1): 2, (1, 2): 1, (1, 3): 1, (1, 4): 1, (2, 1): 1, (2, 2): 1, (2, 3): 0, (2, 4): 0}
    rates = funnel.funnel_rates(users, by=("branch_id", "blocked")).orderBy(F.col("branch_id"), F.col("blocked")).collect()
    assert [(r.branch_id, r.blocked, r.registered) for r in rates] == [(1, None, 0), (1, 0, 1), (2, 1, 1)]
