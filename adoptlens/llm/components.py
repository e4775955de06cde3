"""Connected components of an edge table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptlens.llm.lineage import apart, cut_in_loop


def _mapped(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """`df` with `column` replaced by its node's new name, where it has one."""
    to = mapping.select(apart("node").alias("_key"), "label")
    return (df.withColumn("_key", apart(column)).join(to, "_key", "left")
            .withColumn(column, F.coalesce("label", column)).drop("_key", "label"))


def components(edges: DataFrame) -> DataFrame:
    """Component of every node of `edges` (`a`, `b`: long), as (`node`, `label`).

    In each step every node takes the name of its smallest neighbour, and edges whose ends now
    have one name disappear.  Names should be in random order (hashes): each step then removes
    a fixed share of the nodes at least, whatever the shape of the graph.  Steps exchange only
    edges and names, so a node with very many neighbours is spread over tasks."""
    steps, left = [], cut_in_loop(edges.where("a != b").distinct())
    while not left.isEmpty():
        both = left.select("a", "b").union(left.select("b", "a"))
        steps.append(cut_in_loop(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least("a", F.min("b")).alias("label"))))
        left = cut_in_loop(_mapped(_mapped(left, "a", steps[-1]), "b", steps[-1]).where("a != b").distinct())
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("label"))
    names = steps[0]
    for step in steps[1:]:
        names = names.select("node", F.col("label").alias("name"))
        names = _mapped(names, "name", step).select("node", F.col("name").alias("label"))
    return cut_in_loop(names)
