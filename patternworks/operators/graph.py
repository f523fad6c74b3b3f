"""Property-graph building: deduplication, typed vertices and edges with properties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by``; the caller makes the order total.

    ``row_number() == 1`` is planned as a per-partition group limit before the shuffle,
    so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def total_order(df: DataFrame, first: Sequence[Column], keys: Sequence[str]) -> list[Column]:
    """``first`` followed by every other column ascending (NULLs first) in table order."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return [*first, *rest]


def build_vertices(df: DataFrame, identifier: Column, vertex_type: str, properties: Column) -> DataFrame:
    """One (identifier, type, properties) row per input row."""
    return df.select(identifier.alias("identifier"), F.lit(vertex_type).alias("type"), properties.alias("properties"))


def string_map(names: Sequence[str], values: Sequence[Column]) -> Column:
    """A map<string,string> of named values cast to text; NULL values keep their key."""
    entries = []
    for name, value in zip(names, values):
        entries.extend([F.lit(name), value.cast("string")])
    return F.create_map(*entries)


def json_properties(names: Sequence[str], values: Sequence[Column]) -> Column:
    """JSON object text with keys in the given order; NULL values are written as JSON null."""
    return F.to_json(
        F.struct(*[v.alias(n) for n, v in zip(names, values)]), {"ignoreNullFields": "false"}
    )


def build_edges(
    df: DataFrame,
    subject: Column,
    subject_type: str,
    obj: Column,
    object_type: str,
    edge_type: Column | str,
    properties: Column,
) -> DataFrame:
    """One typed edge per input row."""
    etype = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(
        subject.alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        obj.alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        etype.alias("edge_type"),
        properties.alias("properties"),
    )


def cooccurrence_edges(
    df: DataFrame, entity: str, group: str, side: str, measure: str, names: DataFrame | None = None, name_col: str = "name"
) -> DataFrame:
    """Edges between entities that share a group: same ``side`` gives shares_team, else plays_against.

    Pairs are formed within each group by an equi-join on the group with the larger id on
    the left, so each pair appears once per group; the number of pairs is what the result
    holds, bounded by the square of the largest group (one game's roster here). The pair
    rows are then aggregated across groups.
    """
    left = df.select(F.col(group).alias("_g"), F.col(entity).alias("left_id"), F.col(side).alias("_ls"),
                     F.col(measure).alias("_lm"))
    right = df.select(F.col(group).alias("_g"), F.col(entity).alias("right_id"), F.col(side).alias("_rs"),
                      F.col(measure).alias("_rm"))
    pairs = left.join(right, "_g").where(F.col("left_id") > F.col("right_id"))
    edge_type = F.when(F.col("_ls") == F.col("_rs"), F.lit("shares_team")).otherwise(F.lit("plays_against"))
    out = pairs.groupBy("left_id", "right_id", edge_type.alias("edge_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("num_games"),
        F.sum("_lm").cast("double").alias("left_points"),
        F.sum("_rm").cast("double").alias("right_points"),
    )
    if names is not None:
        ln = names.select(F.col(entity).alias("left_id"), F.col(name_col).alias("left_name"))
        rn = names.select(F.col(entity).alias("right_id"), F.col(name_col).alias("right_name"))
        out = out.join(ln, "left_id", "left").join(rn, "right_id", "left")
    return out


def separations(links: DataFrame, start: int, folder: str) -> DataFrame:
    """(node, separation): the fewest links on any chain from ``start``, for every node that one reaches.

    ``links`` (a, b) holds each link both ways round. Each step follows the links of the nodes found
    last and is written to its own folder under ``folder``, until a step finds nothing new. A node's
    neighbours are at most one link nearer or farther, so only the last two steps are searched for them.
    """
    spark, step = links.sparkSession, 0
    found, before = spark.range(1).select(F.lit(start).cast("long").alias("node")), None
    while True:
        path = f"{folder}/separation={step}"
        found.write.mode("overwrite").parquet(path)
        last = spark.read.schema("node long").parquet(path)
        if last.isEmpty():
            return spark.read.schema("node long, separation int").parquet(folder)
        found = links.join(last.withColumnRenamed("node", "a"), "a", "left_semi").select(F.col("b").alias("node")).distinct()
        for known in (last, before):
            found = found.join(known, "node", "left_anti") if known is not None else found
        before, step = last, step + 1
