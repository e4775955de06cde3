"""Platform users: staging, ERP matching, ownership and the adoption funnel.

One opportunities row per platform user row.  The tax-ID match is reduced to
one row per tax ID before it meets the platform rows, so a tax ID shared by
several customers cannot fan a user out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptlens.functions.codes import branch_of_state, norm_code
from adoptlens.functions.money import TOTAL, pct, total, total_where
from adoptlens.functions.taxid import expected_check_digits, normalize_tax_id
from adoptlens.operators.joins import master_lookup
from adoptlens.operators.model import distinct_links
from adoptlens.rules import DEFAULT_RULES, Rules


def _yes(c: str, rules: Rules) -> Column:
    return F.coalesce((F.lower(F.trim(F.col(c))) == F.lit(rules.platform_yes)).cast("int"), F.lit(0))


def stage_platform_users(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalized platform rows: digit-only tax ID, clean state, 0/1 flags."""
    state = norm_code("platform_state")
    return raw.select(
        "raw_tax_id",
        normalize_tax_id("raw_tax_id").alias("tax_id"),
        "platform_name", "platform_city",
        F.when(state == "", F.lit(None).cast("string")).otherwise(state).alias("platform_state"),
        _yes("on_platform", rules).alias("on_platform"),
        _yes("integrated", rules).alias("integrated"),
        "source_file")


def tax_id_matches(customers: DataFrame) -> DataFrame:
    """Per tax ID: the lowest matching customer and the number of matches."""
    return (customers.where(F.col("tax_id").isNotNull())
            .groupBy("tax_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.count(F.lit(1)).alias("match_count")))


def funnel_state(rules: Rules = DEFAULT_RULES) -> Column:
    """First rule that applies: not registered, not integrated, no channel
    purchase, buying."""
    return (F.when(F.col("customer_id").isNull(), F.lit(rules.state_not_registered))
            .when(F.col("integrated") != 1, F.lit(rules.state_not_integrated))
            .when(F.col("channel_bought") != 1, F.lit(rules.state_no_purchase))
            .otherwise(F.lit(rules.state_buying)))


def recommended(rules: Rules = DEFAULT_RULES) -> tuple[Column, Column]:
    """Action and priority: blocked customers are validated first, whatever
    their funnel state; otherwise the state decides."""
    state = F.col("funnel_state")
    by_state = [(rules.state_not_registered, rules.action_not_registered),
                (rules.state_not_integrated, rules.action_not_integrated),
                (rules.state_no_purchase, rules.action_no_purchase),
                (rules.state_buying, rules.action_buying)]
    out = []
    for i in (0, 1):
        expr = F.when(F.col("blocked") == 1, F.lit(rules.action_blocked[i]))
        for s, pair in by_state:
            expr = expr.when(state == s, F.lit(pair[i]))
        out.append(expr)
    return out[0], out[1]


def priority_rank(rules: Rules = DEFAULT_RULES) -> Column:
    expr = None
    for p, r in rules.priority_ranks:
        expr = F.when(F.col("priority") == p, F.lit(r)) if expr is None \
            else expr.when(F.col("priority") == p, F.lit(r))
    return expr.cast("int")


def opportunities(staged: DataFrame, customers: DataFrame, dim_customer: DataFrame,
                  links: DataFrame, sellers: DataFrame, last: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per platform user: ERP match, owner, purchase flag, funnel
    state, recommended action and priority.

    Everything about a customer meets on the customer's side first.  Platform
    users join once, by tax ID; the many without a match then carry no null
    customer through further joins."""
    cust = dim_customer.select("customer_id", "legal_name", "group_name", "city",
                               F.col("state").alias("erp_state"), "blocked", "status") \
        .dropDuplicates(["customer_id"])
    owners = (distinct_links(links).where("branch_id is not null").groupBy("customer_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("branch_id", "seller_id"))).alias("_owners")))
    bought = last.select("customer_id", F.col("channel_bought").alias("_cb")) \
        .dropDuplicates(["customer_id"])
    known = (tax_id_matches(customers).join(cust, "customer_id", "left")
             .join(owners, "customer_id", "left").join(bought, "customer_id", "left"))
    df = (staged.join(known, "tax_id", "left")
          .withColumn("branch_id", branch_of_state("platform_state", rules))
          .withColumn("seller_id", F.col("_owners")[F.col("branch_id")])
          .withColumn("channel_bought", F.coalesce("_cb", F.lit(0)).cast("int")))
    sup = sellers.select("seller_id", "supervisor_id").dropDuplicates(["seller_id"])
    df = master_lookup(df, sup, "seller_id")
    df = df.withColumn("funnel_state", funnel_state(rules))
    action, priority = recommended(rules)
    return df.select(
        "raw_tax_id", "tax_id", "platform_name", "platform_city", "platform_state", "source_file",
        "integrated", F.coalesce("match_count", F.lit(0)).cast("long").alias("match_count"),
        "customer_id", "legal_name", "group_name", "city", "erp_state", "blocked", "status",
        "branch_id", "seller_id", "supervisor_id", "channel_bought", "funnel_state",
        action.alias("action"), priority.alias("priority"))


def is_eligible() -> Column:
    """Registered and not blocked: the denominator of conversion rates.
    A null status does not count as blocked."""
    return (F.col("match_count") > 0) & ~F.coalesce(F.col("blocked") == 1, F.lit(False))


def eligible_base(opps: DataFrame) -> DataFrame:
    """The eligible ones among the platform users."""
    return opps.where(is_eligible())


def _stage_counts(opps: DataFrame, by: tuple[str, ...]) -> DataFrame:
    registered = F.col("match_count") > 0
    integrated = registered & (F.col("integrated") == 1)
    buying = integrated & (F.col("channel_bought") == 1)
    eligible = is_eligible()
    return opps.groupBy(*by).agg(
        F.count(F.lit(1)).alias("platform_users"), F.count_if(registered).alias("registered"),
        F.count_if(integrated).alias("integrated"), F.count_if(buying).alias("buying"),
        F.count_if(eligible).alias("eligible"),
        F.count_if(eligible & integrated).alias("eligible_integrated"),
        F.count_if(eligible & buying).alias("eligible_buying"))


def adoption_funnel(opps: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Nested stages: on platform, registered, integrated, buying; of all
    platform users or per columns `by` of the opportunities."""
    c = _stage_counts(opps, by)
    stages = [(1, "On platform", "platform_users"), (2, "Registered", "registered"),
              (3, "Integrated", "integrated"), (4, "Buying", "buying")]
    rows = [F.struct(F.lit(n).alias("stage_no"), F.lit(s).alias("stage"),
                     F.col(col).alias("users")) for n, s, col in stages]
    return c.select(*by, F.col("platform_users").alias("_all"), F.explode(F.array(*rows)).alias("r")) \
        .select(*by, "r.stage_no", "r.stage", "r.users",
                pct("r.users", "_all", num_scale=0, den_scale=0).alias("pct_of_platform"))


def funnel_rates(opps: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Reach rates over all platform users, conversion rates over the
    eligible base (registered and not blocked); overall or per columns `by`
    of the opportunities."""
    c = _stage_counts(opps, by)

    def rate(n: str, d: str) -> Column:
        return pct(n, d, num_scale=0, den_scale=0)

    return c.select("*",
                    rate("registered", "platform_users").alias("registered_of_platform"),
                    rate("integrated", "platform_users").alias("integrated_of_platform"),
                    rate("buying", "platform_users").alias("buying_of_platform"),
                    rate("eligible_integrated", "eligible").alias("integrated_of_eligible"),
                    rate("eligible_buying", "eligible").alias("buying_of_eligible"))


def base_situation(opps: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Users per funnel state, every state listed, and whether it is open."""
    spark = opps.sparkSession
    states = spark.createDataFrame([(s, 0 if s == rules.state_buying else 1)
                                    for s in rules.funnel_states], "funnel_state string, is_open int")
    counts = opps.groupBy("funnel_state").agg(F.count(F.lit(1)).alias("users"))
    return states.join(counts, "funnel_state", "left").select(
        "funnel_state", F.coalesce("users", F.lit(0).cast("long")).alias("users"), "is_open")


def opportunities_by(opps: DataFrame) -> DataFrame:
    """Users per supervisor, seller and funnel state; null owners grouped."""
    return opps.groupBy("supervisor_id", "seller_id", "funnel_state") \
        .agg(F.count(F.lit(1)).alias("users"))


def opportunities_by_city(opps: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Users and open opportunities per platform state and city."""
    return (opps.groupBy(norm_code("platform_state").alias("platform_state"),
                         norm_code("platform_city").alias("platform_city"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("funnel_state") != rules.state_buying).alias("open_opportunities")))


def region_mismatches(opps: DataFrame) -> DataFrame:
    """Matched users whose platform state differs from the ERP state."""
    same = norm_code("platform_state").eqNullSafe(norm_code("erp_state"))
    return opps.where(F.col("customer_id").isNotNull() & ~same).select(
        "tax_id", "customer_id", "platform_state", "erp_state", "branch_id", "seller_id")


def unmatched_platform_users(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Platform rows whose tax ID matches no customer, with the reason."""
    return unmatched_with_city(staged, customers).drop("platform_city")


def unmatched_with_city(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """As `unmatched_platform_users`, with the city as the platform has it."""
    ids = customers.select("tax_id").where(F.col("tax_id").isNotNull()).distinct()
    unmatched = staged.join(ids, "tax_id", "left_anti")
    t = F.col("tax_id")
    reason = (F.when(t.isNull(), F.lit("no digits"))
              .when(F.length(t) > 14, F.lit("too long"))
              .when(F.coalesce(expected_check_digits(t) != F.substring(t, 13, 2), F.lit(True)),
                    F.lit("bad check digits"))
              .otherwise(F.lit("not in ERP")))
    return unmatched.select("raw_tax_id", "tax_id", "platform_name", "platform_city", "platform_state",
                            "source_file", reason.alias("reason"))


def plan_order() -> list[Column]:
    """Action plan order: priority rank, then tax ID with nulls last; the
    remaining keys only make the order of otherwise equal rows repeatable."""
    return [F.col("priority_rank").asc(), F.col("tax_id").asc_nulls_last(),
            F.col("platform_name").asc_nulls_last(), F.col("platform_state").asc_nulls_last(),
            F.col("customer_id").asc_nulls_last(), F.col("seller_id").asc_nulls_last()]


def action_plan(opps: DataFrame, sellers: DataFrame, supervisors: DataFrame,
                rules: Rules = DEFAULT_RULES, where: Column | None = None) -> DataFrame:
    """The work list: every user (or those of the opportunities that meet
    `where`) with state, action, priority and owner, sorted by `plan_order`."""
    if where is not None:
        opps = opps.where(where)
    names = sellers.select("seller_id", "seller_name").dropDuplicates(["seller_id"])
    sups = supervisors.select("supervisor_id", "supervisor_name").dropDuplicates(["supervisor_id"])
    df = master_lookup(master_lookup(opps, names, "seller_id"), sups, "supervisor_id")
    df = df.withColumn("priority_rank", priority_rank(rules))
    return df.select("tax_id", "platform_name", "platform_state", "customer_id", "legal_name",
                     "funnel_state", "action", "priority", "priority_rank", "seller_id",
                     "seller_name", "supervisor_id", "supervisor_name") \
        .orderBy(*plan_order())


def platform_base_sales(fact: DataFrame, opps: DataFrame,
                        by: tuple[str, ...] = ("customer_id", "branch_id")) -> DataFrame:
    """Sales whose (customer, branch) pair the platform lists, each sale once,
    per pair or per other columns of the fact.

    A semi join on the pair: listing a pair twice cannot double a sale, and a
    customer alone never qualifies a sale of its other branch."""
    pairs = opps.select("customer_id", "branch_id") \
        .where(F.col("customer_id").isNotNull() & F.col("branch_id").isNotNull()).distinct()
    sales = fact.join(pairs, ["customer_id", "branch_id"], "left_semi")
    return sales.groupBy(*by).agg(
        F.count(F.lit(1)).alias("invoices"), total("amount").alias("revenue"),
        total_where(F.col("is_channel") == 1).alias("channel_revenue"))


def portfolio_potential(fact: DataFrame, dim_seller: DataFrame, opps: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per seller: channel revenue and buyers beside open opportunities."""
    sales = (fact.where(F.col("is_channel") == 1).groupBy("seller_id")
             .agg(total("amount").alias("channel_revenue"),
                  F.count_distinct("customer_id").alias("channel_buyers")))
    open_ = (opps.where((F.col("funnel_state") != rules.state_buying) & F.col("seller_id").isNotNull())
             .groupBy("seller_id").agg(F.count(F.lit(1)).alias("open_opportunities")))
    df = dim_seller.select("seller_id", "seller_name", "supervisor_name") \
        .join(sales, "seller_id", "left").join(open_, "seller_id", "left")
    return df.select("seller_id", "seller_name", "supervisor_name",
                     F.coalesce("channel_revenue", F.lit(0).cast(TOTAL)).alias("channel_revenue"),
                     F.coalesce("channel_buyers", F.lit(0).cast("long")).alias("channel_buyers"),
                     F.coalesce("open_opportunities", F.lit(0).cast("long")).alias("open_opportunities"))


def slice_facts(fact: DataFrame, opps: DataFrame, dim: DataFrame, key: str,
                predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Apply one dimension selection to both facts that carry its key.

    A customer slice drops unregistered users: there is no unknown member."""
    chosen = dim.where(predicate).select(key).distinct()
    return (fact.join(chosen, key, "left_semi"), opps.join(chosen, key, "left_semi"))


def integration_backlog_by_supervisor(opps: DataFrame, fact: DataFrame,
                                      supervisors: DataFrame,
                                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Registered platform users still waiting for integration, per
    supervisor: rows, distinct customers, and those customers' revenue in
    the sales fact, which ranks where integration pays off first.

    A customer listed twice under one supervisor counts once in the revenue."""
    backlog = opps.where(F.col("funnel_state") == rules.state_not_integrated)
    users = backlog.groupBy("supervisor_id").agg(F.count(F.lit(1)).alias("users"),
                                                 F.count_distinct("customer_id").alias("customers"))
    pairs = backlog.select("supervisor_id", "customer_id").distinct()
    revenue = fact.groupBy("customer_id").agg(total("amount").alias("_rev"))
    rev = (pairs.join(revenue, "customer_id", "left").groupBy("supervisor_id")
           .agg(total("_rev").alias("backlog_revenue")))
    names = supervisors.select("supervisor_id", "supervisor_name").dropDuplicates(["supervisor_id"])
    df = users.join(rev, users["supervisor_id"].eqNullSafe(rev["supervisor_id"]), "left") \
        .select(users["supervisor_id"], "users", "customers", "backlog_revenue")
    return master_lookup(df, names, "supervisor_id").select(
        "supervisor_id", "supervisor_name", "users", "customers", "backlog_revenue")
