"""Customers for platform users whose tax ID finds none, by name within one city.

The score of a name is the share of words that two names have in common.  An index of words leads
each user to the customers of the city who share one.  A word that very many of them have ('Drugstore')
would make that a join of everybody with everybody, so customers who share no rarer word are met as
groups: what counts then is only which common words a name has, and how many words in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoptlens.functions.codes import col
from adoptlens.operators.joins import master_lookup

ACCENTED, PLAIN = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ", "AAAAAEEEEIIIIOOOOOUUUUC"
#: Customers of a city that may share a word before it counts as common.
COMMON_FROM = 200


def words_of(c: str | Column) -> Column:
    """The words of a text in order: runs of A-Z and 0-9, once in upper case and without accents."""
    plain = F.regexp_replace(F.translate(F.upper(col(c)), ACCENTED, PLAIN), "[\\u0300-\\u036F]", "")
    return F.regexp_extract_all(plain, F.lit("([A-Z0-9]+)"), F.lit(1))


def place_of(state: str | Column, city: str | Column) -> Column:
    """State and city as one key; null where either says nothing."""
    words = words_of(city)
    return F.when((F.size(words) > 0) & col(state).isNotNull(), F.concat(col(state), F.lit(" "), F.array_join(words, " ")))


def placed_customers(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """`customers` with the `place` of their city; those without a known city are left out."""
    city = cities.select("city_code", "state", "city").dropDuplicates(["city_code", "state"])
    return master_lookup(customers, city, ["city_code", "state"]).withColumn("place", place_of("state", "city")).where("place is not null")


def _shared(names: tuple[str, str], held: tuple[str, str]) -> Column:
    """Best share of common words over both names, whose sizes are in `names` and words in `held`."""
    scores = []
    for size, words in zip(names, held):
        both = F.size(F.array_intersect("asked", words))
        scores.append(both / (F.size("asked") + F.col(size) - both))
    return F.greatest(*scores)


def match_by_name(users: DataFrame, customers: DataFrame, common_from: int = COMMON_FROM) -> DataFrame:
    """`users` (`place`, `platform_name`) with the customer whose name is most alike.

    `customers` has `customer_id`, `place`, `legal_name` and `trade_name`.  Adds `customer_id` (ties:
    the lowest), `score` and `tied_customers`, the number of customers with that score; null, null
    and 0 where nobody shares a word."""
    distinct = lambda c: F.array_sort(F.array_distinct(F.coalesce(words_of(c), F.array().cast("array<string>"))))
    rows = users.withColumn("asked", distinct("platform_name"))
    asked = rows.select("place", "asked").where("place is not null and size(asked) > 0").distinct()
    names = (customers.join(asked.select("place").distinct(), "place", "left_semi")
             .select("customer_id", "place", distinct("legal_name").alias("legal"), distinct("trade_name").alias("trade"))
             .dropDuplicates(["customer_id"]))
    index = names.select("customer_id", "place", F.explode(F.array_union("legal", "trade")).alias("word"))
    frequent = index.groupBy("place", "word").count().where(F.col("count") > common_from).select("place", "word", F.lit(True).alias("frequent"))
    index = index.join(frequent, ["place", "word"], "left")
    common = index.where("frequent").groupBy("customer_id").agg(F.collect_set("word").alias("common"))
    names = (names.join(common, "customer_id", "left").withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
             .select("customer_id", "place", "legal", "trade", F.size("legal").alias("n_legal"), F.size("trade").alias("n_trade"),
                     F.array_intersect("legal", "common").alias("common_legal"), F.array_intersect("trade", "common").alias("common_trade")))
    sizes, known = ("n_legal", "n_trade"), ("common_legal", "common_trade")
    wanted = asked.select("place", "asked", F.explode("asked").alias("word"))

    pairs = wanted.join(index.where("frequent is null").select("place", "word", "customer_id"), ["place", "word"]) \
        .select("asked", "customer_id").distinct()
    by_common = _shared(sizes, known)
    # Whoever scores as much by common words alone is counted with the groups.
    close = pairs.join(names, "customer_id").withColumn("score", _shared(sizes, ("legal", "trade"))).select(
        "place", "asked", "score", "customer_id", (F.col("score") > by_common).cast("long").alias("n"))
    groups = names.where("size(common_legal) + size(common_trade) > 0").groupBy("place", *sizes, *known).agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("n"))
    met = (wanted.join(groups.withColumn("word", F.explode(F.array_union(*known))), ["place", "word"]).drop("word").distinct()
           .withColumn("score", by_common).select("place", "asked", "score", "customer_id", "n"))
    best = (close.unionByName(met).groupBy("place", "asked", "score").agg(F.min("customer_id").alias("customer_id"), F.sum("n").alias("n"))
            .groupBy("place", "asked").agg(F.max(F.struct("score", "customer_id", "n")).alias("best")))
    return (rows.join(best, ["place", "asked"], "left")
            .select(*[c for c in users.columns if c != "place"], "best.customer_id", "best.score",
                    F.coalesce("best.n", F.lit(0)).cast("long").alias("tied_customers")))
