"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ruleweave.llm.text import saved


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that a link ``(a, b)`` touches, where
    ``component`` is the smallest id it can reach.

    Each round points neighbours at the smallest id around them (first the
    larger neighbours of every id, then the smaller ones), until each
    component is one star. Rounds grow with the logarithm of a component's
    size. NULL ends and links of an id with itself add nothing.
    """
    edges = saved(_downwards(links.select(F.col("a").alias("high"), F.col("b").alias("low"))), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component"))).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        large = _downwards(both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low")))
        root = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(root, "high")
        edges = saved(_downwards(small.select(F.col("low").alias("high"), F.col("root").alias("low")).unionByName(
            root.select("high", F.col("root").alias("low")))), "links")


def _downwards(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller id."""
    return edges.where("high <> low").select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()
