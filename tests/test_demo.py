"""The invented base keeps the given one's shape and takes nothing over."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adoptlens.operators import measures, model
from adoptlens.plans import demo
from adoptlens.sources.schemas import ERP_BY_NAME
from adoptlens.sources.tables import Tables
from tests import tables


@pytest.mark.parametrize("folder_name,size", [("sf0.001", 1.0), ("odd", 2.5)])
def test_shape_is_kept(spark, scratch, folder_name, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    found = {r.measure: (r.given_value, r.invented_value) for r in demo.generate_demo_base(spark, folder, scratch, size=size).collect()}
    assert len(found) == 12
    assert not {m: v for m, v in found.items() if abs(v[0] - v[1]) > 3}
    given, made = Tables(spark, folder), Tables(spark, os.path.join(scratch, os.listdir(scratch)[0]))
    for name in ("customers", "movements", "platform_users"):
        assert abs(getattr(made, name).count() - size * getattr(given, name).count()) <= 1
    assert all(df.schema.fieldNames() == ERP_BY_NAME[name].schema.fieldNames() for name, df in made.erp().items())
    assert made.customers.select("tax_id").distinct().count() == made.customers.count()
    periods = measures.channel_by_period(model.fact_sales(made.movements, made.customers), model.anchor_date(made.movements))
    assert float(periods.where("period = 'Current'").first().revenue) == pytest.approx(106e6, rel=0.02)


def test_a_name_taken_over_is_found(spark):
    def base(name):
        frames = {"cities": tables.cities(spark, []), "customer_groups": tables.groups(spark, []), "supervisors": tables.supervisors(spark, []),
                  "sellers": tables.sellers(spark, [{"seller_id": 1, "seller_name": name}]), "customers": tables.customers(spark, []),
                  "platform_users": tables.platform(spark, [])}
        return Tables.of(spark, frames)
    demo.check_nothing_taken(base("Ana"), base("Example"))
    with pytest.raises(ValueError):
        demo.check_nothing_taken(base("ANA "), base("ana"))


def test_tenths_rank_customers_exactly(spark):
    # Made-up revenues, ties and near-equal ones among them.
    revenue = [1.0, 5.0, 5.0, 5.01, 900.0, 901.0, 0.0, 33.0, 34.0, 2.0, 7.0, 8.0]
    fact = spark.createDataFrame(list(enumerate(revenue)), "customer_id long, amount double").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    found = {r.tenth: float(r.revenue) for r in demo.revenue_tenths(fact).collect()}
    ranked = sorted(revenue, reverse=True)
    assert found == {k: pytest.approx(sum(ranked[2 * k:2 * k + 2])) for k in range(6)}
