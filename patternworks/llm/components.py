"""Connected components of a link table, by alternating star contractions in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternworks.plans.common import materialize, scratch


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) as (node, component): the smallest node that each one can reach.

    Every round hangs each node's larger neighbours under its smallest neighbour, then each node
    and its smaller neighbours under the smallest of them, until only stars are left. The number
    of rounds grows with the logarithm of the graph's size. Each round's links are written to the
    shared work folder, so a lost executor costs no more than one round.
    """
    spark, before = links.sparkSession, None
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    folder, round_ = scratch(spark, "components"), 0
    while True:
        links = materialize(links, f"{folder}/{round_}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before, round_ = state, round_ + 1
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(smallest, "a")
        links = small.select("a", F.col("root").alias("b")).union(small.select("b", "root")).where("a <> b").distinct()
