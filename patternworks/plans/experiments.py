"""Button colour experiment over the web event log: assignment, metrics and significance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternworks.functions.columns import hash_bucket
from patternworks.operators import experiments as ex
from patternworks.plans.common import load, scratch
from patternworks.sources.sinks import write_partitions

EXPERIMENT = "button_color_v3"
WEIGHTS = (("control", 50), ("test", 50))
# Leading metric: the unit visited the signup page; lagging: it reached its user page.
SIGNUP_URL = "/signup"
USER_URL = "/api/v1/user"


def assign_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable 50/50 assignment of every identified user, written partitioned by experiment."""
    work = scratch(spark, "assignments")
    events = load(spark, data_dir, "web_events")
    assigned = ex.assign_variants(events, "user_id", EXPERIMENT, WEIGHTS)
    write_partitions(assigned, f"{work}/assignments", ["experiment"])
    return spark.read.schema(assigned.schema).parquet(f"{work}/assignments").select(
        "user_id", "experiment", "bucket", "variant"
    )


ASSIGN_VARIANTS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL),
b AS (SELECT user_id,
        CAST(CAST(('0x' || substr(md5('button_color_v3:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10000
             AS INTEGER) AS bucket FROM u)
SELECT user_id, 'button_color_v3' AS experiment, bucket,
       CASE WHEN bucket < 5000 THEN 'control' ELSE 'test' END AS variant FROM b
"""


def _unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load(spark, data_dir, "web_events")
    per_unit = ex.unit_metrics(
        events, "user_id", {"signup": F.col("url") == SIGNUP_URL, "user": F.col("url") == USER_URL}
    )
    bucket = hash_bucket(F.lit(EXPERIMENT), F.col("user_id"))
    return per_unit.withColumn("variant", ex.variant_of(bucket, WEIGHTS))


def experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variant: units, signup and user-page converters and rates, and mean events per unit."""
    summary = ex.variant_summary(_unit_metrics(spark, data_dir), ["signup", "user"])
    return summary.select(
        "variant",
        "units",
        "signup_converters",
        "signup_rate",
        "user_converters",
        "user_rate",
        "mean_events",
    )


_UNITS_SQL = """
WITH u AS (SELECT user_id, max(CASE WHEN url = '/signup' THEN 1 ELSE 0 END) AS signup,
                  max(CASE WHEN url = '/api/v1/user' THEN 1 ELSE 0 END) AS usr, count(*) AS events
           FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id),
a AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('button_color_v3:' || CAST(user_id AS VARCHAR)), 1, 8))
                               AS UBIGINT) % 10000 < 5000 THEN 'control' ELSE 'test' END AS variant FROM u)
"""

EXPERIMENT_METRICS_SQL = _UNITS_SQL + """
SELECT variant, CAST(count(*) AS BIGINT) AS units, CAST(sum(signup) AS BIGINT) AS signup_converters,
       avg(signup) AS signup_rate, CAST(sum(usr) AS BIGINT) AS user_converters, avg(usr) AS user_rate,
       avg(events) AS mean_events
FROM a GROUP BY variant
"""


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift and z or Welch t statistic of test against control for signup rate, user rate and events per unit."""
    per_unit = _unit_metrics(spark, data_dir).select(
        "variant",
        F.col("signup").alias("signup_rate"),
        F.col("user").alias("user_rate"),
        F.col("events").alias("mean_events"),
    )
    return ex.experiment_significance(per_unit, ["signup_rate", "user_rate"], ["mean_events"])


EXPERIMENT_SIGNIFICANCE_SQL = _UNITS_SQL + """,
s AS (SELECT m.metric, variant, count(*) AS n, avg(m.v) AS mean, var_samp(m.v) AS s2
      FROM a, LATERAL (VALUES ('signup_rate', CAST(signup AS DOUBLE)), ('user_rate', CAST(usr AS DOUBLE)),
                              ('mean_events', CAST(events AS DOUBLE))) AS m(metric, v)
      GROUP BY m.metric, variant),
p AS (SELECT c.metric, c.mean AS mc, t.mean AS mt, c.n AS nc, t.n AS nt, c.s2 AS s2c, t.s2 AS s2t,
             (c.mean * c.n + t.mean * t.n) / (c.n + t.n) AS pooled
      FROM s c JOIN s t ON c.metric = t.metric AND c.variant = 'control' AND t.variant = 'test'),
d AS (SELECT *, CASE WHEN metric = 'mean_events' THEN sqrt(s2t / nt + s2c / nc)
                     ELSE sqrt(pooled * (1 - pooled) * (1.0 / nt + 1.0 / nc)) END AS den FROM p)
SELECT metric, mc AS control_value, mt AS test_value,
       CASE WHEN mc <> 0 THEN (mt - mc) / mc END AS lift,
       CASE WHEN den <> 0 THEN (mt - mc) / den END AS statistic
FROM d
"""
