"""Sellers for platform users whom nobody owns, with even workloads.

Users who may get the same sellers form a group: one per city, one per branch, and the house account.
There are no more groups than the fixed-size masters allow, so their numbers of users are all that is
needed to share the work out; each user then finds a seller by its rank within the group.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.operators.matching import place_of
from adoptlens.rules import DEFAULT_RULES, Rules

USER = ("tax_id", "platform_name", "platform_city", "platform_state")
#: Parts in which the users of a group are ranked side by side.
PARTS = 4096


def even_shares(users: dict[str, int], candidates: dict[str, list[int]]) -> tuple[dict[str, Counter], Counter]:
    """How many users of each group every seller gets, and all that each one gets.

    As long as a group gives users to a seller with at least two more than another of its
    candidates, half of the difference moves over.  Each move evens the workloads out further, so
    this ends."""
    shares, loads = defaultdict(Counter), Counter()
    for group in sorted(users):
        first = min(candidates[group], key=lambda s: (loads[s], s))
        shares[group][first] = users[group]
        loads[first] += users[group]
    moved = True
    while moved:
        moved = False
        for group in sorted(users):
            while True:
                most = max((s for s in candidates[group] if shares[group][s]), key=lambda s: (loads[s], s))
                least = min(candidates[group], key=lambda s: (loads[s], s))
                n = min(shares[group][most], (loads[most] - loads[least]) // 2)
                if not n:
                    break
                for seller, change in ((most, -n), (least, n)):
                    shares[group][seller] += change
                    loads[seller] += change
                moved = True
    return shares, loads


def assign_unowned_users(opps: DataFrame, links: DataFrame, placed: DataFrame, sellers: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A seller for each distinct user among the opportunities without one.

    Candidates are the active sellers with a customer in the user's city, else those with one at
    the user's branch, else the house account.  No user's seller has more than one user above
    another candidate of that user.  `placed` has the `place` of each customer."""
    active = sellers.where("blocked is null or blocked != 1").select("seller_id").distinct()
    links = links.join(F.broadcast(active), "seller_id", "left_semi")
    key = lambda name, c: F.concat(F.lit(f"{name} "), F.col(c).cast("string"))
    found = (links.join(placed.select("customer_id", "place"), "customer_id").select(key("City", "place").alias("group"), "seller_id")
             .union(links.where("branch_id is not null").select(key("Branch", "branch_id"), "seller_id")).distinct())
    # At most the cities and branches times the sellers, all of which keep their size.
    candidates = {"House": [rules.house_seller_id]}
    for group, seller in sorted(found.collect()):
        candidates.setdefault(group, []).append(seller)

    known = F.broadcast(found.select("group").distinct())
    users = (opps.where("seller_id is null").select(*USER, "branch_id").dropDuplicates(list(USER))
             .withColumn("place", place_of("platform_state", "platform_city"))
             .join(known.withColumnRenamed("group", "city"), key("City", "place") == F.col("city"), "left")
             .join(known.withColumnRenamed("group", "branch"), key("Branch", "branch_id") == F.col("branch"), "left")
             .withColumn("group", F.coalesce("city", "branch", F.lit("House")))
             .withColumn("part", F.pmod(F.xxhash64(*USER), F.lit(PARTS))).select(*USER, "group", "part"))
    parts = users.groupBy("group", "part").count()
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("group", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))

    shares, loads = even_shares(dict(users.groupBy("group").count().collect()), candidates)
    bounds = []
    for group, share in shares.items():
        last = 0
        for seller in sorted(s for s in share if share[s]):
            bounds.append((group, last + share[seller], seller, loads[seller]))
            last += share[seller]
    bounds = opps.sparkSession.createDataFrame(bounds, "group string, upto long, seller_id long, workload long")
    turns = bounds.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("upto", "seller_id", "workload"))).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("group", "part").orderBy(*[F.col(c).asc_nulls_first() for c in USER]))
    return (users.withColumn("rank", rank).join(offsets, ["group", "part"]).join(F.broadcast(turns), "group")
            .withColumn("turn", F.expr("filter(turns, t -> t.upto >= rank + offset)[0]"))
            .select(*USER, F.split_part("group", F.lit(" "), F.lit(1)).alias("owner_group"), "turn.seller_id", "turn.workload"))
