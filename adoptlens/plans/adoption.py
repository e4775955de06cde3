"""Platform adoption reports: opportunities, funnel and action plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.functions.codes import is_valid_sale
from adoptlens.functions.money import total
from adoptlens.operators import funnel, history, matching, model, ownership, scorecard
from adoptlens.rules import DEFAULT_RULES, Rules
from adoptlens.session import job_dir, shared_dir
from adoptlens.sources import store
from adoptlens.sources.tables import Tables


def opportunities_of(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lazy opportunities table of a folder's raw tables."""
    staged = funnel.stage_platform_users(t.platform_users, rules)
    dim = model.dim_customer(t.customers, t.cities, t.customer_groups, rules)
    last = model.last_purchase(t.customers, t.movements, rules)
    return funnel.opportunities(staged, t.customers, dim, t.seller_links, t.sellers, last, rules)


def opportunities(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per platform user with match, owner, state and action."""
    return opportunities_of(Tables(spark, folder), rules)


def refresh_opportunities(spark: SparkSession, folder: str, target: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rebuild the opportunities table, publish it as a new complete version
    (readers switch only once it is whole) and return it as written."""
    target = target or job_dir(spark, "opportunities")
    path = store.write_version(opportunities(spark, folder, rules), target)
    return spark.read.parquet(path)


def adoption_funnel(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Nested funnel stages with their share of all platform users."""
    return funnel.adoption_funnel(opportunities(spark, folder, rules), rules)


def funnel_rates(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reach and conversion rates, each named by its denominator."""
    return funnel.funnel_rates(opportunities(spark, folder, rules), rules)


def base_situation(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Users per funnel state and whether the state is open."""
    return funnel.base_situation(opportunities(spark, folder, rules), rules)


def opportunities_by(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Users per owner and funnel state."""
    return funnel.opportunities_by(opportunities(spark, folder, rules))


def opportunities_by_city(spark: SparkSession, folder: str,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Users and open opportunities per platform state and city."""
    return funnel.opportunities_by_city(opportunities(spark, folder, rules), rules)


def region_mismatches(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Matched users whose platform state differs from the ERP's."""
    return funnel.region_mismatches(opportunities(spark, folder, rules))


def unmatched_platform_users(spark: SparkSession, folder: str,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Platform users without an ERP customer, with the reason."""
    t = Tables(spark, folder)
    return funnel.unmatched_platform_users(funnel.stage_platform_users(t.platform_users, rules),
                                           t.customers)


def action_plan(spark: SparkSession, folder: str, target: str | None = None,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sorted work list, also handed out as one CSV extract per
    supervisor (null owners in their own extract) under `target`."""
    t = Tables(spark, folder)
    shared_dir(spark)  # the checkpoint below is written under the shared folder
    # Checkpointed once: the extracts and the returned list come from the same
    # rows, and the long join lineage is cut.
    plan = funnel.action_plan(opportunities_of(t, rules), t.sellers, t.supervisors, rules).checkpoint()
    export_action_plan(spark, plan, target or job_dir(spark, "action_plan"))
    return plan


def export_action_plan(spark: SparkSession, plan: DataFrame, target: str) -> str:
    """One extract folder per supervisor_id, rows in plan order.

    Rows are range-partitioned on the sort key and sorted within partitions,
    so the write needs no single-task sort."""
    ordered = plan.repartitionByRange(F.col("supervisor_id"), F.col("priority_rank"),
                                      F.col("tax_id").asc_nulls_last()) \
        .sortWithinPartitions("supervisor_id", "priority_rank", F.col("tax_id").asc_nulls_last())
    return store.write_version(ordered, target, fmt="csv", partition_by=["supervisor_id"],
                               header="true", lineSep="\n", escape='"',
                               ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


def platform_base_sales(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales of the (customer, branch) pairs the platform lists, each once."""
    t = Tables(spark, folder)
    return funnel.platform_base_sales(model.fact_sales(t.movements, t.customers, rules),
                                      opportunities_of(t, rules))


def portfolio_potential(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per seller: channel revenue and buyers beside open opportunities."""
    t = Tables(spark, folder)
    return funnel.portfolio_potential(model.fact_sales(t.movements, t.customers, rules),
                                      model.dim_seller(t.sellers, t.supervisors, rules),
                                      opportunities_of(t, rules), rules)


def slice_facts(spark: SparkSession, folder: str, branch_id: int = 1,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales fact and opportunities sliced by one branch selection, as the
    per-branch summary both facts must agree on: the slice's invoices and
    revenue beside its platform users and open opportunities."""
    t = Tables(spark, folder)
    fact = model.fact_sales(t.movements, t.customers, rules)
    opps = opportunities_of(t, rules)
    branches = model.dim_branch(spark, t.seller_links, t.movements, rules)
    f, o = funnel.slice_facts(fact, opps, branches, "branch_id", F.col("branch_id") == branch_id)
    sales = f.agg(F.count(F.lit(1)).alias("invoices"), total("amount").alias("revenue"))
    users = o.agg(F.count(F.lit(1)).alias("platform_users"),
                  F.count_if(F.col("funnel_state") != rules.state_buying).alias("open_opportunities"))
    return sales.crossJoin(users).select(F.lit(branch_id).alias("branch_id"), "*")


def integration_backlog_by_supervisor(spark: SparkSession, folder: str,
                                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Registered users waiting for integration per supervisor, with revenue."""
    t = Tables(spark, folder)
    return funnel.integration_backlog_by_supervisor(
        opportunities_of(t, rules), model.fact_sales(t.movements, t.customers, rules),
        t.supervisors, rules)


def executive_scorecard(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Headline measures for every selection of branch, supervisor and customer group."""
    t = Tables(spark, folder)
    return scorecard.executive_scorecard(
        model.fact_sales(t.movements, t.customers, rules), opportunities_of(t, rules), t.sellers,
        model.dim_customer(t.customers, t.cities, t.customer_groups, rules), model.anchor_date(t.movements), rules)


def match_users_by_name(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A likely customer, by name and city, for each platform user whose tax ID finds none."""
    t = Tables(spark, folder)
    users = funnel.unmatched_with_city(funnel.stage_platform_users(t.platform_users, rules), t.customers)
    found = matching.match_by_name(users.withColumn("place", matching.place_of("platform_state", "platform_city")),
                                   matching.placed_customers(t.customers, t.cities))
    return found.select("raw_tax_id", "tax_id", "platform_name", "platform_city", "platform_state", "source_file",
                        "reason", "customer_id", "score", "tied_customers")


def adoption_history(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Platform users per funnel state at every month's end."""
    t = Tables(spark, folder)
    return history.adoption_history(funnel.stage_platform_users(t.platform_users, rules), t.customers,
                                    t.movements.where(is_valid_sale(rules)), rules)


def assign_unowned_users(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A nearby seller for every platform user without an owner, with even workloads."""
    t = Tables(spark, folder)
    shared_dir(spark)  # the checkpoint below is written under the shared folder
    # Counted, ranked and joined from the same rows.
    opps = opportunities_of(t, rules).where("seller_id is null").checkpoint()
    return ownership.assign_unowned_users(opps, t.seller_links, matching.placed_customers(t.customers, t.cities), t.sellers, rules)
