"""Channel revenue reports over the sales fact of a data folder.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adoptlens.functions.codes import is_valid_sale
from adoptlens.operators import history, measures, model, outlook, periods, sketches
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import job_dir
from adoptlens.sources import store
from adoptlens.sources.tables import Tables


def _fact(t: Tables, rules: Rules) -> DataFrame:
    return model.fact_sales(t.movements, t.customers, rules)


def channel_by_period(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """This year against last: invoices, revenue, channel revenue, share and buyers."""
    t = Tables(spark, folder)
    return measures.channel_by_period(_fact(t, rules), model.anchor_date(t.movements), rules)


def period_variation(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current period against prior for every measure of channel_by_period."""
    return measures.period_variation(channel_by_period(spark, folder, rules), rules)


def channel_share(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel share of revenue per cycle and branch, zero where there is no revenue."""
    return measures.channel_share(_fact(Tables(spark, folder), rules), rules)


def average_ticket(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue per invoice per cycle, overall and through the channel."""
    return measures.average_ticket(_fact(Tables(spark, folder), rules), rules)


def revenue_per_buyer(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue per distinct channel buyer, per period."""
    t = Tables(spark, folder)
    return measures.revenue_per_buyer(_fact(t, rules), model.anchor_date(t.movements), rules)


def channel_sales_by(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue, invoices and ticket per customer key."""
    t = Tables(spark, folder)
    return measures.channel_sales_by_customer(_fact(t, rules), t.customers, rules)


def channel_sales_by_seller(spark: SparkSession, folder: str,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue, invoices, buyers and ticket per credited seller key."""
    t = Tables(spark, folder)
    sellers = model.dim_seller(t.sellers, t.supervisors, rules)
    return measures.channel_sales_by_seller(_fact(t, rules), sellers, rules)


def monthly_channel_trend(spark: SparkSession, folder: str,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly revenue, channel revenue and distinct channel buyers."""
    return measures.monthly_channel_trend(_fact(Tables(spark, folder), rules))


def approx_channel_buyers_by_month(spark: SparkSession, folder: str,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimated distinct channel buyers per month, within 2% of the exact count."""
    return measures.approx_channel_buyers_by_month(_fact(Tables(spark, folder), rules), rules)


def channel_by_cycle(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Headline comparison per July-June cycle."""
    return measures.channel_by_cycle(_fact(Tables(spark, folder), rules), rules)


def customer_revenue_by_cycle(spark: SparkSession, folder: str,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue, channel revenue and invoices per customer and cycle."""
    return measures.customer_revenue_by_cycle(_fact(Tables(spark, folder), rules), rules)


def channel_share_by_state_cycle(spark: SparkSession, folder: str,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue, share and buyers per customer state and cycle."""
    t = Tables(spark, folder)
    return measures.channel_share_by_state_cycle(_fact(t, rules), t.customers, rules)


def channel_mix_by_layout(spark: SparkSession, folder: str,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue per order layout and cycle, with each layout's share of the cycle."""
    return measures.channel_mix_by_layout(_fact(Tables(spark, folder), rules), rules)


def top_customers_by_revenue(spark: SparkSession, folder: str, n: int = 100,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The n customers with the highest revenue, with their channel share."""
    t = Tables(spark, folder)
    return measures.top_customers_by_revenue(_fact(t, rules), t.customers, n, rules)


def channel_buyer_flow(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Retained, new and lost channel buyers between the two periods."""
    t = Tables(spark, folder)
    return measures.channel_buyer_flow(_fact(t, rules), model.anchor_date(t.movements), rules)


def cycle_to_date(spark: SparkSession, folder: str, start_month: int | None = None,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Running channel revenue within each cycle, over a dense month spine."""
    start = rules.cycle_start_month if start_month is None else start_month
    return periods.cycle_to_date(_fact(Tables(spark, folder), rules), start)


def same_period_prior_cycle(spark: SparkSession, folder: str,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each cycle month's channel revenue beside the same month a cycle earlier."""
    return periods.same_period_prior_cycle(_fact(Tables(spark, folder), rules),
                                           rules.cycle_start_month)


def supervisor_cycle_growth(spark: SparkSession, folder: str,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue per supervisor and cycle against the previous cycle."""
    t = Tables(spark, folder)
    return periods.supervisor_cycle_growth(_fact(t, rules), t.sellers, rules)


def channel_share_by_group_cycle(spark: SparkSession, folder: str,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel revenue, share and buyers per customer group and cycle."""
    t = Tables(spark, folder)
    dim = model.dim_customer(t.customers, t.cities, t.customer_groups, rules)
    return measures.channel_share_by_group_cycle(_fact(t, rules), dim, rules)


def first_channel_purchase_cohorts(spark: SparkSession, folder: str,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel buyers by month of first channel purchase, month by month."""
    t = Tables(spark, folder)
    return periods.first_channel_purchase_cohorts(_fact(t, rules), t.movements.where(is_valid_sale(rules)), rules)


def seller_portfolio_concentration(spark: SparkSession, folder: str,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How much each seller's fact revenue depends on few customers."""
    t = Tables(spark, folder)
    sellers = model.dim_seller(t.sellers, t.supervisors, rules)
    return measures.seller_portfolio_concentration(_fact(t, rules), sellers, rules)


def channel_uplift(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel buyers' sales before and after their first channel purchase, against other customers'."""
    t = Tables(spark, folder)
    return history.channel_uplift(model.valid_sales(t.movements, rules), t.customers, rules)


def revenue_as_reported(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each month's revenue as it stood at the end of every month since, cancellations by then left out."""
    t = Tables(spark, folder)
    return outlook.revenue_as_reported(t.movements, t.customers, rules)


def forecast_customer_revenue(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each customer's expected revenue in the next three months, and a test on the last three."""
    t = Tables(spark, folder)
    return outlook.forecast_customer_revenue(model.valid_sales(t.movements, rules), t.customers, model.anchor_date(t.movements))


def channel_buyer_sketches(spark: SparkSession, folder: str, target: str | None = None,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store one summary of channel buyers per month and branch, and answer from them how many
    bought within a year and how many of these came back."""
    t = Tables(spark, folder)
    path = store.write_version(sketches.buyer_sketches(t.movements.where(is_valid_sale(rules)), t.customers, rules),
                               target or job_dir(spark, "buyer_sketches"))
    return sketches.yearly_buyers(spark.read.parquet(path))
