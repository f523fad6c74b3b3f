"""Experiment analysis as table jobs: stable assignment, per-variant metrics, significance.

Assignment is a pure function of (experiment, unit), so metrics recompute the variant in
place instead of joining an assignment table, and every run on any machine agrees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patternworks.functions.columns import hash_bucket


def variant_of(bucket: Column, weights: Sequence[tuple[str, int]], buckets: int = 10000) -> Column:
    """Variant by cumulative weight over ``buckets`` (weights are shares summing to 100)."""
    expr = None
    upper = 0
    for name, share in weights:
        upper += share * buckets // 100
        cond = bucket < F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(weights[-1][0]))


def assign_variants(
    units: DataFrame,
    unit: str,
    experiment: str,
    weights: Sequence[tuple[str, int]] = (("control", 50), ("test", 50)),
    buckets: int = 10000,
    params: dict[str, dict[str, str]] | None = None,
    defaults: dict[str, str] | None = None,
) -> DataFrame:
    """One row per distinct unit with its stable bucket and variant.

    With ``params`` (variant -> parameter values) a ``params`` map column carries each
    unit's parameters, with ``defaults`` filling any parameter its variant does not set.
    """
    bucket = hash_bucket(F.lit(experiment), F.col(unit), buckets)
    out = (
        units.where(F.col(unit).isNotNull())
        .select(unit)
        .distinct()
        .select(unit, F.lit(experiment).alias("experiment"), bucket.alias("bucket"))
        .withColumn("variant", variant_of(F.col("bucket"), weights, buckets))
    )
    if params is None:
        return out
    names = sorted({k for p in params.values() for k in p} | set(defaults or {}))
    expr = None
    for variant, values in params.items():
        merged = {**(defaults or {}), **values}
        entries = [x for n in names for x in (F.lit(n), F.lit(merged.get(n)).cast("string"))]
        cond = F.col("variant") == F.lit(variant)
        expr = F.when(cond, F.create_map(*entries)) if expr is None else expr.when(cond, F.create_map(*entries))
    fallback = F.create_map(*[x for n in names for x in (F.lit(n), F.lit((defaults or {}).get(n)).cast("string"))])
    return out.withColumn("params", expr.otherwise(fallback))


def unit_metrics(events: DataFrame, unit: str, flags: dict[str, Column]) -> DataFrame:
    """Per unit: one 0/1 flag per named condition (met by any event) and the number of events."""
    return events.where(F.col(unit).isNotNull()).groupBy(unit).agg(
        *[F.max(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in flags.items()],
        F.count(F.lit(1)).alias("events"),
    )


def variant_summary(per_unit: DataFrame, flags: Sequence[str], value: str = "events") -> DataFrame:
    """Per variant: units, converters and rate for each flag, and the mean of ``value``."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("units")]
    for f in flags:
        aggs.append(F.sum(f).cast("bigint").alias(f"{f}_converters"))
        aggs.append(F.avg(f).cast("double").alias(f"{f}_rate"))
    aggs.append(F.avg(value).cast("double").alias(f"mean_{value}"))
    return per_unit.groupBy("variant").agg(*aggs)


def experiment_significance(
    per_unit: DataFrame, rates: Sequence[str], means: Sequence[str], control: str = "control", test: str = "test"
) -> DataFrame:
    """Lift and test statistic of ``test`` against ``control``.

    Rates use the pooled two-proportion z statistic; means use Welch's t with sample
    variances. A zero denominator gives NULL. Each metric's per-variant moments come from
    one aggregate, so only two rows per metric reach the final arithmetic.
    """
    metric_names = list(rates) + list(means)
    stacked = per_unit.select(
        "variant",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metric_names])
        ).alias("s"),
    ).select("variant", "s.metric", "s.v")
    moments = stacked.groupBy("metric").agg(
        *[
            expr
            for name, v in ((control, "c"), (test, "t"))
            for expr in (
                F.count(F.when(F.col("variant") == name, F.lit(1))).alias(f"n_{v}"),
                F.avg(F.when(F.col("variant") == name, F.col("v"))).alias(f"m_{v}"),
                F.var_samp(F.when(F.col("variant") == name, F.col("v"))).alias(f"s2_{v}"),
            )
        ]
    )
    n_c, n_t, m_c, m_t = F.col("n_c"), F.col("n_t"), F.col("m_c"), F.col("m_t")
    pooled = (m_c * n_c + m_t * n_t) / (n_c + n_t)
    z_den = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n_t + F.lit(1.0) / n_c))
    t_den = F.sqrt(F.col("s2_t") / n_t + F.col("s2_c") / n_c)
    is_rate = F.col("metric").isin(*rates) if rates else F.lit(False)
    den = F.when(is_rate, z_den).otherwise(t_den)
    return moments.select(
        "metric",
        m_c.alias("control_value"),
        m_t.alias("test_value"),
        F.when(m_c != 0, (m_t - m_c) / m_c).alias("lift"),
        F.when(den != 0, (m_t - m_c) / den).alias("statistic"),
    )
