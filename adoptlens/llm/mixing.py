"""Sampling of documents so that sources, languages and topics get their target shares of tokens.

Iterative proportional fitting ("raking"): documents are summed to cells of source, language
and topic, and the cells' expected tokens are scaled to one set of target totals after the
other until all hold.  No cell can give more tokens than it has.  Every document of a cell is
then sampled with the cell's calibrated probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from adoptlens.llm.lineage import apart, cut, cut_in_loop
from adoptlens.llm.words import WORD_PATTERN
from adoptlens.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
#: Share of all tokens to keep, largest deviation of a total from its target, most rounds.
SHARE, TOLERANCE, ROUNDS = 0.5, 0.01, 24
#: Targets are each value's share of tokens to this power: rare values gain, large ones lose.
TEMPERATURE = 0.7


def topic_of(text: Column) -> Column:
    """A coarse topic by form: tables, marked-up text, licence notes or prose."""
    text = F.coalesce(text, F.lit(""))
    often = lambda marks: 4 * F.regexp_count(text, F.lit(marks)) > F.regexp_count(text, F.lit(WORD_PATTERN))
    return (F.when(often(r"\|"), "table").when(often(r"[#*$%&]{2}"), "markup")
            .when(text.rlike("(?i)licen[cs]e|all rights reserved"), "licence").otherwise("prose"))


def tempered_targets(cells: DataFrame, power: float = TEMPERATURE) -> dict[str, DataFrame]:
    """Target share of tokens per value of each margin: natural shares, raised to `power`."""
    out = {}
    for margin in MARGINS:
        sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("wanted"))
        out[margin] = sums.crossJoin(sums.agg(F.sum("wanted").alias("all"))).select(
            margin, (F.col("wanted") / F.col("all")).alias("target"))
    return out


def rake(cells: DataFrame, targets: dict[str, DataFrame], share: float = SHARE) -> DataFrame:
    """Probability per cell with which its documents are to be sampled.

    `cells` has the margins and `tokens`; `targets` gives shares per margin.  Values without a
    target get none.  Where a target asks for more tokens than there are, all of them are taken."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = cells.withColumn("x", F.col("tokens") * F.lit(float(share)))
    for margin, wanted in targets.items():
        fitted = fitted.join(wanted.withColumnRenamed("target", f"to_{margin}"), margin, "left").fillna(0.0, [f"to_{margin}"])
    fitted = cut_in_loop(fitted)
    for _ in range(ROUNDS):
        fitted = fitted.withColumn("before", F.col("x"))
        for margin in targets:
            now = F.sum("x").over(Window.partitionBy(margin))
            fitted = fitted.withColumn("x", F.when(now > 0, F.least(
                F.col("tokens"), F.col("x") * F.col(f"to_{margin}") * share * total / now)).otherwise(0.0))
        fitted = cut_in_loop(fitted)
        moved = fitted.agg(F.sum(F.abs(F.col("x") - F.col("before")))).first()[0] or 0
        if moved <= TOLERANCE * share * total:
            break
    return fitted.select(*MARGINS, F.when(F.col("tokens") > 0, F.col("x") / F.col("tokens")).otherwise(0.0).alias("probability"))


def mix_sources(docs: DataFrame, share: float = SHARE, power: float = TEMPERATURE, seed: int = 7,
                targets: dict[str, DataFrame] | None = None, topic: Column | None = None) -> DataFrame:
    """Documents with their sampling decision, for token shares near the targets.

    `targets` has, for any of the margins, a table of its values and their `target` share of
    tokens; without it, natural shares to the power of `power` are the targets.  `topic` is an
    expression over the columns of `docs`, by default `topic_of` the text.  `expected_shares`
    tells how near the targets the sample comes.

    Adds the column `mix`: `source`, `lang` and `topic` as counted, `n_tokens` (words),
    `probability` and `kept`.  Null sources and languages count as "unknown".  Documents without
    words are never kept.  Decisions depend only on `seed`, `doc_id` and text, so a rerun and
    repeated rows decide alike."""
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c)
    packed = docs.select(
        F.struct("*").alias("row"), known("source"), known("lang"), (topic_of(F.col("text")) if topic is None else F.coalesce(topic.cast("string"), F.lit("unknown"))).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("n_tokens"),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0**53)).alias("draw"))
    cells = cut(packed.groupBy(*MARGINS).agg(F.sum("n_tokens").cast("double").alias("tokens")))
    chances = cut(rake(cells, targets or tempered_targets(cells, power), share))
    key = F.xxhash64(*MARGINS)
    few = chances.count() <= 1_000_000
    chances = chances.select(apart(key).alias("key"), "probability")
    joined = packed.withColumn("key", apart(key)).join(F.broadcast(chances) if few else chances, "key")
    decision = F.struct(*MARGINS, "n_tokens", "probability", (F.col("draw") < F.col("probability")).alias("kept"))
    return joined.select(F.col("row").withField("mix", decision).alias("row")).select("row.*")


def expected_shares(mixed: DataFrame) -> DataFrame:
    """Share of the sample's tokens that each `value` of each `margin` is to have, from `mix`.

    A value with less text than its target asks for stays below it; the others then share the rest."""
    cells = mixed.select("mix.*").groupBy(*MARGINS).agg(F.sum(F.col("n_tokens") * F.col("probability")).alias("tokens"))
    sums = (cells.select("tokens", F.explode(F.array(*[F.struct(F.lit(m).alias("margin"), F.col(m).alias("value")) for m in MARGINS])).alias("of"))
            .groupBy("of.margin", "of.value").agg(F.sum("tokens").alias("tokens")))
    return sums.select("margin", "value", (F.col("tokens") / F.sum("tokens").over(Window.partitionBy("margin"))).alias("share"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cell, tokens, sampling probability and decision."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "mix.*")
