"""Hand-built cases for the rules that give plausible wrong numbers silently."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adoptlens.functions.taxid import normalize_tax_id
from adoptlens.operators import funnel, measures, model, periods, prep, quality
from tests import tables as tb


def D(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi)


def test_window_anchor_is_latest_movement_of_any_kind(spark):
    # The latest row is a cancelled transfer; the window keeps its time of day.
    m = tb.movements(spark, [
        dict(invoice_no=1, issued_at=D(2026, 6, 30, 18), kind="T", cancelled_at=D(2026, 7, 1)),
        dict(invoice_no=2, issued_at=D(2024, 6, 30, 17, 59)),
        dict(invoice_no=3, issued_at=D(2024, 6, 30, 18)),
        dict(invoice_no=4, issued_at=D(2025, 1, 1), customer_id=99),
    ])
    c = tb.customers(spark, [dict(customer_id=1)])
    got = sorted(r.invoice_no for r in model.fact_sales(m, c).collect())
    assert got == [3]


def test_period_split_uses_anchor_date_and_strict_after(spark):
    m = tb.movements(spark, [
        dict(invoice_no=1, issued_at=D(2026, 6, 30, 18), kind="T"),
        dict(invoice_no=2, issued_at=D(2025, 6, 30, 10)),
        dict(invoice_no=3, issued_at=D(2025, 7, 1, 10)),
    ])
    c = tb.customers(spark, [dict(customer_id=1)])
    fact = model.fact_sales(m, c)
    got = {r.invoice_no: r.period for r in
           fact.withColumn("period", measures.period_of(model.anchor_date(m))).collect()}
    assert got == {2: "Prior", 3: "Current"}


def test_last_purchase_orders_by_time_then_invoice(spark):
    day = dict(customer_id=1)
    m1 = tb.movements(spark, [dict(invoice_no=9, issued_at=D(2024, 5, 1, 10), **day),
                              dict(invoice_no=5, issued_at=D(2024, 5, 1, 11), **day)])
    m2 = tb.movements(spark, [dict(invoice_no=9, issued_at=D(2024, 5, 1, 11), **day),
                              dict(invoice_no=5, issued_at=D(2024, 5, 1, 11), **day)])
    c = tb.customers(spark, [dict(customer_id=1)])
    assert model.last_purchase(c, m1).first().any_last_invoice == 5
    assert model.last_purchase(c, m2).first().any_last_invoice == 9


def test_half_cent_rounds_up_per_invoice(spark):
    m = tb.movements(spark, [dict(invoice_no=1, amount=1.005), dict(invoice_no=2, amount=1.005),
                             dict(invoice_no=3, issued_at=D(2020, 1, 2))])
    c = tb.customers(spark, [dict(customer_id=1)])
    fact = model.fact_sales(m, c).where(F.col("invoice_no") < 3)
    assert [r.amount for r in fact.collect()] == [Decimal("1.01")] * 2
    assert fact.agg(F.sum("amount")).first()[0] == Decimal("2.02")


def test_tax_id_normalization(spark):
    # Made-up tax IDs covering masks, lost zeros, junk, null and over-long input.
    raw = ["01.234.567/0001-95", "1234567000195", "n/a", None, "123456789012345", "  00.1 "]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(normalize_tax_id("raw")).collect()]
    assert got == ["01234567000195", "01234567000195", None, None, "123456789012345",
                   "00000000000001"]


def test_shared_tax_id_matches_lowest_customer_once(spark):
    c = tb.customers(spark, [dict(customer_id=7, tax_id="11222333000181"),
                             dict(customer_id=3, tax_id="11222333000181")])
    m = tb.movements(spark, [dict(customer_id=3)])
    staged = funnel.stage_platform_users(tb.platform(spark, [{}]))
    dim = model.dim_customer(c, tb.cities(spark, [dict(city_code=1, state="MG")]),
                             tb.groups(spark, [dict(group_id=10)]))
    opps = funnel.opportunities(staged, c, dim, tb.links(spark, [dict(customer_id=3, branch_id=1)]),
                                tb.sellers(spark, [dict(seller_id=1)]), model.last_purchase(c, m))
    rows = opps.collect()
    assert len(rows) == 1 and rows[0].customer_id == 3 and rows[0].match_count == 2


def test_platform_base_counts_each_sale_once_by_pair(spark):
    c = tb.customers(spark, [dict(customer_id=1)])
    m = tb.movements(spark, [dict(invoice_no=1, amount=100.0, branch_id=1),
                             dict(invoice_no=2, amount=50.0, branch_id=2)])
    fact = model.fact_sales(m, c)
    opps = spark.createDataFrame([(1, 1), (1, 1)], "customer_id long, branch_id int")
    got = funnel.platform_base_sales(fact, opps).collect()
    assert [(r.branch_id, r.revenue) for r in got] == [(1, Decimal("100.00"))]


def test_blocked_buyer_keeps_state_but_gets_validation(spark):
    c = tb.customers(spark, [dict(customer_id=1, blocked=1),
                             dict(customer_id=2, tax_id="11444777000161", blocked=None)])
    m = tb.movements(spark, [dict(customer_id=1, layout="PEDIDOWEB")])
    staged = funnel.stage_platform_users(tb.platform(spark, [
        {}, dict(raw_tax_id="11.444.777/0001-61", integrated="Não")]))
    dim = model.dim_customer(c, tb.cities(spark, [dict(city_code=1, state="MG")]),
                             tb.groups(spark, [dict(group_id=10)]))
    opps = funnel.opportunities(staged, c, dim, tb.links(spark, [dict(customer_id=1, branch_id=1)]),
                                tb.sellers(spark, [dict(seller_id=1)]), model.last_purchase(c, m))
    rows = {r.customer_id: r for r in opps.collect()}
    assert rows[1].funnel_state == "Integrated, buying"
    assert (rows[1].action, rows[1].priority) == ("Validate account and credit", "Validation")
    rates = funnel.funnel_rates(opps).first()
    assert rates.eligible == 1  # a null status is not blocked


def test_empty_share_is_zero_and_missing_base_is_null(spark):
    fact = spark.createDataFrame([], "issued_on date, is_channel int, amount decimal(18,2), "
                                     "customer_id long, branch_id int")
    summary = measures.channel_summary(fact.withColumn("period", F.lit("Current")), ["period"])
    assert summary.count() == 0
    one = spark.createDataFrame([("Current", 3, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), 0)],
                                "period string, invoices long, revenue decimal(38,2), "
                                "channel_revenue decimal(38,2), channel_share_pct decimal(5,2), "
                                "channel_buyers long")
    var = {r.measure: r for r in measures.period_variation(one).collect()}
    assert var["revenue"].prior is None and var["revenue"].change is None
    zero = spark.createDataFrame([(Decimal("0.00"), Decimal("0.00"))],
                                 "a decimal(38,2), b decimal(38,2)")
    from adoptlens.functions.money import pct
    assert zero.select(pct("a", "b")).first()[0] == Decimal("0.00")


def test_drift_mean_truncates_and_skips_customers_without_sale(spark):
    m = tb.movements(spark, [
        dict(customer_id=1, issued_at=D(2024, 1, 1)), dict(customer_id=1, issued_at=D(2024, 1, 2), kind="D"),
        dict(customer_id=2, issued_at=D(2024, 1, 1)), dict(customer_id=2, issued_at=D(2024, 1, 3), kind="B"),
        dict(customer_id=3, issued_at=D(2024, 1, 1), kind="D"),
    ])
    r = quality.last_purchase_drift(m).first()
    assert (r.customers_with_movement, r.date_differs, r.no_valid_sale) == (3, 3, 1)
    assert (r.mean_gap_days, r.max_gap_days) == (1, 2)


def test_codes_compare_trimmed_and_case_blind(spark):
    m = tb.movements(spark, [dict(kind="v", layout="pedidoweb ")])
    c = tb.customers(spark, [dict(customer_id=1)])
    r = model.fact_sales(m, c).first()
    assert (r.is_channel, r.channel) == (1, "Digital")


def test_unregistered_users_counted_as_rows_and_dropped_by_customer_slice(spark):
    c = tb.customers(spark, [dict(customer_id=1)])
    m = tb.movements(spark, [dict(customer_id=1)])
    staged = funnel.stage_platform_users(tb.platform(spark, [
        dict(raw_tax_id=f"99.999.999/000{i}-00") for i in range(3)]))
    dim = model.dim_customer(c, tb.cities(spark, [dict(city_code=1, state="MG")]),
                             tb.groups(spark, [dict(group_id=10)]))
    opps = funnel.opportunities(staged, c, dim, tb.links(spark, [dict(customer_id=1, branch_id=1)]),
                                tb.sellers(spark, [dict(seller_id=1)]), model.last_purchase(c, m))
    assert funnel.adoption_funnel(opps).where("stage_no = 1").first().users == 3
    _, sliced = funnel.slice_facts(model.fact_sales(m, c), opps, dim, "customer_id",
                                   F.lit(True))
    assert sliced.count() == 0


def test_old_channel_sale_is_lapsed_with_channel_flag(spark):
    m = tb.movements(spark, [dict(customer_id=1, issued_at=D(2021, 1, 1), layout="PEDIDOWEB"),
                             dict(customer_id=2, issued_at=D(2024, 6, 1))])
    c = tb.customers(spark, [dict(customer_id=1), dict(customer_id=2, tax_id="x")])
    fact = model.fact_sales(m, c)
    last = model.last_purchase(c, m)
    got = {r.customer_id: r for r in model.purchase_status(c, fact, last).collect()}
    assert (got[1].purchase_status, got[1].channel_bought) == ("Lapsed", 1)


def test_channel_buyer_not_integrated_is_not_integrated(spark):
    c = tb.customers(spark, [dict(customer_id=1)])
    m = tb.movements(spark, [dict(customer_id=1, layout="PEDIDOWEB")])
    staged = funnel.stage_platform_users(tb.platform(spark, [dict(integrated="Não")]))
    dim = model.dim_customer(c, tb.cities(spark, [dict(city_code=1, state="MG")]),
                             tb.groups(spark, [dict(group_id=10)]))
    opps = funnel.opportunities(staged, c, dim, tb.links(spark, [dict(customer_id=1, branch_id=1)]),
                                tb.sellers(spark, [dict(seller_id=1)]), model.last_purchase(c, m))
    assert opps.first().funnel_state == "Not integrated"


def test_city_lookup_on_code_and_state(spark):
    cities = tb.cities(spark, [dict(city_code=1, state="MG", city="A"),
                               dict(city_code=1, state="GO", city="B")])
    c = tb.customers(spark, [dict(customer_id=1, city_code=1, state="GO"),
                             dict(customer_id=2, city_code=999, state="MG"),
                             dict(customer_id=3, city_code=None, state="MG")])
    dim = {r.customer_id: r.city for r in
           model.dim_customer(c, cities, tb.groups(spark, [dict(group_id=10)])).collect()}
    assert dim == {1: "B", 2: "Not informed", 3: "Not informed"}
    orphans = quality.find_orphans(c, cities, tb.links(spark, [dict(customer_id=1, branch_id=1),
                                                               dict(customer_id=2, branch_id=1),
                                                               dict(customer_id=3, branch_id=1)]))
    assert sorted(r.customer_id for r in orphans.collect()) == [2, 3]


def test_two_branch_customer_does_not_fan_out(spark):
    c = tb.customers(spark, [dict(customer_id=1, state="MG")])
    m = tb.movements(spark, [dict(customer_id=1)])
    staged = funnel.stage_platform_users(tb.platform(spark, [dict(platform_state="GO")]))
    dim = model.dim_customer(c, tb.cities(spark, [dict(city_code=1, state="MG")]),
                             tb.groups(spark, [dict(group_id=10)]))
    opps = funnel.opportunities(staged, c, dim,
                                tb.links(spark, [dict(customer_id=1, branch_id=1, seller_id=5),
                                                 dict(customer_id=1, branch_id=2, seller_id=6)]),
                                tb.sellers(spark, [dict(seller_id=5), dict(seller_id=6)]),
                                model.last_purchase(c, m))
    rows = opps.collect()
    assert len(rows) == 1 and rows[0].seller_id == 6
    assert funnel.region_mismatches(opps).count() == 1


def test_check_digits(spark):
    # Made-up tax IDs: one with correct check digits, one off by one.
    c = tb.customers(spark, [dict(customer_id=1, tax_id="11222333000181"),
                             dict(customer_id=2, tax_id="11222333000180"),
                             dict(customer_id=3, tax_id="1122233300018")])
    got = {r.customer_id: (r.expected_check, r.is_valid) for r in prep.validate_tax_ids(c).collect()}
    assert got == {1: ("81", 1), 2: ("81", 0), 3: (None, 0)}


def test_cycle_edges_and_carry_over_months(spark):
    fact = spark.createDataFrame(
        [(dt.date(2025, 5, 10), 1, Decimal("5.00"), 1), (dt.date(2025, 6, 30), 1, Decimal("1.00"), 1),
         (dt.date(2025, 7, 1), 1, Decimal("2.00"), 1), (dt.date(2025, 9, 2), 1, Decimal("4.00"), 1)],
        "issued_on date, is_channel int, amount decimal(18,2), customer_id long")
    ctd = {r.month: r for r in periods.cycle_to_date(fact).collect()}
    june, july, aug, sep = (ctd[dt.date(2025, m, 1)] for m in (6, 7, 8, 9))
    assert (june.cycle_start_year, june.cycle_month_no) == (2024, 12)
    assert (july.cycle_start_year, july.cycle_month_no) == (2025, 1)
    assert aug.channel_revenue == 0 and aug.ctd_channel_revenue == Decimal("2.00")
    assert sep.ctd_channel_revenue == Decimal("6.00")
    assert june.ctd_channel_revenue == Decimal("6.00")


def test_deduplicate_quarantines_disagreeing_invoices(spark):
    m = tb.movements(spark, [dict(invoice_no=1), dict(invoice_no=1),
                             dict(invoice_no=2, amount=1.0), dict(invoice_no=2, amount=2.0),
                             dict(invoice_no=3, kind="D", issued_at=None)])
    clean, quarantine = prep.deduplicate_movements(m)
    assert sorted(r.invoice_no for r in clean.collect()) == [1, 3]
    assert sorted(r.amount for r in quarantine.collect()) == [1.0, 2.0]


def test_disambiguate_names_suffixes_every_holder(spark):
    s = tb.sellers(spark, [dict(seller_id=1, seller_name="BIA"), dict(seller_id=2, seller_name="BIA"),
                           dict(seller_id=3, seller_name="BIA "), dict(seller_id=4, seller_name="ZÉ")])
    got = {r.seller_id: r.display_name for r in prep.disambiguate_names(s).collect()}
    assert got == {1: "BIA (1)", 2: "BIA (2)", 3: "BIA ", 4: "ZÉ"}


def test_default_owner_prefers_home_branch_then_house_seller(spark):
    c = tb.customers(spark, [dict(customer_id=1, state="GO"), dict(customer_id=2, state=" mg")])
    li = tb.links(spark, [dict(customer_id=1, branch_id=1, seller_id=11),
                          dict(customer_id=1, branch_id=2, seller_id=12)])
    m = tb.movements(spark, [dict(invoice_no=1, customer_id=1), dict(invoice_no=2, customer_id=2),
                             dict(invoice_no=3, customer_id=5)])
    got = {r.invoice_no: (r.owner_branch_id, r.owner_seller_id)
           for r in prep.attribute_default_owner(m, c, li).collect()}
    assert got == {1: (2, 12), 2: (1, 3000), 3: (None, 3000)}


def test_bridge_and_customers_by_branch(spark):
    c = tb.customers(spark, [dict(customer_id=1), dict(customer_id=2)])
    li = tb.links(spark, [dict(customer_id=1, branch_id=1), dict(customer_id=1, branch_id=2),
                          dict(customer_id=9, branch_id=1)])
    bridge = model.bridge_customer_branch(c, li)
    assert bridge.count() == 3
    g = quality.bridge_grain(bridge).first()
    assert (g.rows, g.customers, g.excess, g.unlinked) == (3, 2, 1, 1)
    by = {(r.branch, r.is_total): r.customers for r in quality.customers_by_branch(bridge).collect()}
    assert by == {("Head office", 0): 1, ("Branch", 0): 1, ("No linked branch", 0): 1, (None, 1): 2}


def test_latest_per_key_and_label_missing(spark):
    df = spark.createDataFrame([(1, 5, 9, "a"), (1, 5, 12, "b"), (1, 4, 99, "c"), (2, None, 1, None)],
                               "k long, t long, n long, v string")
    got = {r.k: (r.t, r.n, r.v) for r in model.latest_per_key(df, ["k"], ["t", "n"], ["v"]).collect()}
    assert got[1] == (5, 12, "b")
    labelled = model.label_missing(df, {"v": "none"}).where("k = 2").first()
    assert labelled.v == "none" and labelled.t is None


def test_eligible_base_keeps_registered_unblocked_users(spark):
    opps = spark.createDataFrame([(1, 0), (1, 1), (1, None), (0, None)],
                                 "match_count long, blocked int")
    assert funnel.eligible_base(opps).count() == 2


def test_reconciliation_batch_equals_the_separate_checks(spark, odd_folder):
    from adoptlens.plans import quality as q
    from adoptlens.plans import revenue
    batch = {(r.check, r.item, r.metric): r.value
             for r in q.reconciliation_checks(spark, odd_folder).collect()}
    singles = [("row_counts", q.row_counts, ["table_name"]),
               ("discard_profile", q.discard_profile, []),
               ("movement_mix", q.movement_mix, ["kind"]),
               ("last_purchase_drift", q.last_purchase_drift, []),
               ("purchase_status_summary", q.purchase_status_summary, []),
               ("channel_by_period", revenue.channel_by_period, ["period"]),
               ("bridge_grain", q.bridge_grain, []),
               ("labelled_gaps", q.labelled_gaps, []),
               ("buyers_by_status", q.buyers_by_status, ["status"])]
    expected = {}
    for check, fn, keys in singles:
        for row in fn(spark, odd_folder).collect():
            d = row.asDict()
            item = "|".join("" if d[k] is None else str(d[k]) for k in keys) if keys else None
            for metric, value in d.items():
                if metric not in keys:
                    expected[(check, item, metric)] = None if value is None else Decimal(value)
    assert batch == expected


def test_calibration_meets_each_cell_target(spark, odd_folder):
    from adoptlens.plans import prep as prep_plans
    out = prep_plans.calibrate_to_totals(spark, odd_folder)
    r = dt.datetime(2025, 10, 1)
    valid = (F.col("issued_at").isNotNull() & F.col("cancelled_at").isNull()
             & (F.upper(F.trim("kind")) == "V"))
    ch = F.coalesce(F.upper(F.trim("layout")) == "PEDIDOWEB", F.lit(False))
    cur = valid & (F.col("issued_at") >= F.lit(r - dt.timedelta(days=365)))
    pri = valid & (F.col("issued_at") >= F.lit(r - dt.timedelta(days=730))) & \
        (F.col("issued_at") < F.lit(r - dt.timedelta(days=365)))
    sums = out.agg(*[F.sum(F.when(c, F.col("amount"))).alias(n) for n, c in
                     [("cc", cur & ch), ("co", cur & ~ch), ("pc", pri & ch), ("po", pri & ~ch)]]).first()
    total, prior = 106_000_000.0, 106_000_000.0 / 1.08
    for got, want in [(sums.cc, total * 0.095), (sums.co, total * 0.905),
                      (sums.pc, prior * 0.065), (sums.po, prior * 0.935)]:
        assert abs(got - want) <= 1e-6 * want
    assert out.count() == spark.read.parquet(f"{odd_folder}/movements.parquet").count()


def test_slice_keeps_both_facts_in_step(spark, odd_folder):
    from adoptlens.plans import adoption, star
    got = adoption.slice_facts(spark, odd_folder, branch_id=2).first()
    fact = star.fact_sales(spark, odd_folder).where("branch_id = 2")
    opps = adoption.opportunities(spark, odd_folder).where("branch_id = 2")
    assert got.invoices == fact.count()
    assert got.revenue == fact.agg(F.sum("amount")).first()[0]
    assert got.platform_users == opps.count()
    assert got.open_opportunities == opps.where("funnel_state <> 'Integrated, buying'").count()


def test_calibration_gives_remaining_rows_the_prior_mean(spark):
    m = tb.movements(spark, [
        dict(invoice_no=1, issued_at=D(2025, 9, 1), amount=10.0, layout="PEDIDOWEB"),
        dict(invoice_no=2, issued_at=D(2024, 9, 1), amount=40.0, layout="PEDIDOWEB"),
        dict(invoice_no=3, issued_at=D(2024, 9, 2), amount=20.0, layout="EDI"),
        dict(invoice_no=4, issued_at=D(2022, 1, 1), amount=5.0),
        dict(invoice_no=5, issued_at=D(2025, 9, 1), amount=15.0, kind="D"),
    ])
    out = prep.calibrate_to_totals(m, "2025-10-01 00:00:00", 100.0, 0.5, 80.0, 0.25)
    got = {r.invoice_no: r.amount for r in out.collect()}
    # Prior rows become 20 and 60, mean 40; the rest have mean 10 and are multiplied by 4.
    assert got == {1: 50.0, 2: 20.0, 3: 60.0, 4: 20.0, 5: 60.0}
    only_rest = prep.calibrate_to_totals(m.where("invoice_no > 3"), "2025-10-01 00:00:00", 100.0, 0.5, 80.0, 0.25)
    assert {r.invoice_no: r.amount for r in only_rest.collect()} == {4: 5.0, 5: 15.0}
