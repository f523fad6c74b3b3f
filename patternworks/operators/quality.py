"""Data-quality jobs: rule counts, quarantine rows and schema conformance.

Parquet enforces no key, NOT NULL or domain rule, so these run as ordinary aggregates:
every rule is one conditional count over one scan, plus one grouped count for a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_constraints(df: DataFrame, rules: dict[str, Column], key: Sequence[str] | None = None, key_rule: str = "duplicate_key") -> DataFrame:
    """One row per rule with its number of violating rows; ``key`` adds a duplicate-key rule.

    The key rule counts rows beyond the first for each key value held by several rows.
    """
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias(name) for name, cond in rules.items()]
    counts = df.agg(*aggs) if aggs else None
    parts = []
    if key:
        dup = (
            df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit(key_rule).alias("rule"), "violations")
        )
        parts.append(dup)
    if counts is not None:
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in rules])).alias(
                "r"
            )
        ).select("r.rule", "r.violations")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violating_rows(df: DataFrame, rules: dict[str, Column], key: Sequence[str] | None = None, key_rule: str = "duplicate_key") -> DataFrame:
    """Rows breaking any rule, with the names of the rules they break (the quarantine)."""
    base = df
    names = []
    if key:
        counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_key_rows"))
        cond = [df[k].eqNullSafe(counts[k]) for k in key]
        base = df.join(counts, cond).select(df["*"], "_key_rows")
        names.append(F.when(F.col("_key_rows") > 1, F.lit(key_rule)))
    for name, rule in rules.items():
        names.append(F.when(F.coalesce(rule, F.lit(False)), F.lit(name)))
    broken = F.array_compact(F.array(*names))
    out = base.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)
    return out.drop("_key_rows") if key else out


def conform_schema(df: DataFrame, schema: Sequence[tuple[str, str, bool]]) -> tuple[DataFrame, DataFrame]:
    """Cast to a declared schema of (name, type, required) and split accepted from rejected rows.

    Casts are strict (ANSI), so a value that cannot be represented in its declared type
    fails the job instead of turning into NULL. A row missing a required field goes to
    the rejected side with the name of the first missing field.
    """
    typed = df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype, _ in schema])
    failed = None
    for name, _, required in schema:
        if required:
            failed = F.when(F.col(name).isNull(), F.lit(name)) if failed is None else failed.when(
                F.col(name).isNull(), F.lit(name)
            )
    if failed is None:
        return typed, typed.where(F.lit(False)).withColumn("failed_field", F.lit(None).cast("string"))
    flagged = typed.withColumn("failed_field", failed)
    accepted = flagged.where(F.col("failed_field").isNull()).drop("failed_field")
    rejected = flagged.where(F.col("failed_field").isNotNull())
    return accepted, rejected
