"""Traffic reports and enrichment jobs over the web event log and the device catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternworks.functions.columns import REFERRER_RULES, classify_referrer
from patternworks.operators import enrich, patterns
from patternworks.operators.quality import conform_schema
from patternworks.plans.common import load, materialize, scratch, unique_devices
from patternworks.sources.sinks import (
    create_table_as,
    insert_partitions,
    overwrite_table,
    replace_table,
    table_file_stats,
    with_time_grain,
    write_sorted,
)

# The page whose later visit the same day counts as a conversion.
FUNNEL_TARGET = "/api/v1/user"


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL, the share of hits followed later the same day by the same user reaching the target page."""
    events = load(spark, data_dir, "web_events")
    return patterns.funnel_conversion(events, "user_id", "event_time", "url", FUNNEL_TARGET, min_hits=100)


FUNNEL_CONVERSION_SQL = """
WITH h AS (SELECT DISTINCT user_id, event_time, url FROM web_events WHERE user_id IS NOT NULL),
pairs AS (SELECT a.user_id, a.event_time, a.url,
                 bool_or(b.url = '/api/v1/user') AS converted
          FROM h a JOIN h b ON a.user_id = b.user_id
                           AND CAST(a.event_time AS DATE) = CAST(b.event_time AS DATE)
                           AND b.event_time > a.event_time
          GROUP BY a.user_id, a.event_time, a.url)
SELECT url, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion_rate
FROM pairs GROUP BY url
HAVING count(*) FILTER (WHERE converted) > 0 AND count(*) > 100
"""


_DEVICE_TYPES = ["browser_type", "os_type", "device_type"]


def referrer_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel to the target page per traffic source and URL, to compare sources.

    A hit is a distinct (user, time, URL, source); every source and URL with a hit that
    has a later same-day row is returned, without thresholds.
    """
    events = load(spark, data_dir, "web_events").withColumn(
        "referrer_class", classify_referrer(F.col("referrer"))
    )
    return patterns.funnel_conversion(
        events, "user_id", "event_time", "url", FUNNEL_TARGET, min_hits=0, by=["referrer_class"], min_rate=None
    ).select("referrer_class", "url", "hits", "conversion_rate")


def _events_with_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose device is in the catalogue."""
    return load(spark, data_dir, "web_events").join(load(spark, data_dir, "devices"), "device_id", "left_semi")


def device_grouping_sets_dashboard(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hits by (OS, device type, browser) and by each alone in one scan, replacing the dashboard in ``target``.

    Hits are counted per device first, so only those counts meet the catalogue and the grouping sets.
    """
    dims = ["os_type", "device_type", "browser_type"]
    hits = load(spark, data_dir, "web_events").groupBy("device_id").agg(F.count(F.lit(1)).alias("hits"))
    board = patterns.grouping_sets_dashboard(
        hits.join(unique_devices(spark, data_dir, dims), "device_id"),
        dims,
        [dims, ["browser_type"], ["device_type"], ["os_type"]],
        ["os_type__device_type__browser", "browser_type", "device_type", "os_type"],
        measure=F.col("hits"),
    )
    cols = ["aggregation_level", *dims, "number_of_hits"]
    # one row per device combination and per value: small, so it is stored busiest first
    return replace_table(board.orderBy(F.col("number_of_hits").desc()).select(*cols), target or scratch(spark, "device_dashboard"))


DEVICE_GROUPING_SETS_DASHBOARD_SQL = """
WITH dev AS (SELECT DISTINCT * FROM devices),
e AS (SELECT coalesce(os_type, 'unknown') AS os_type, coalesce(device_type, 'unknown') AS device_type,
             coalesce(browser_type, 'unknown') AS browser_type
      FROM web_events JOIN dev USING (device_id))
SELECT 'os_type__device_type__browser' AS aggregation_level, os_type, device_type, browser_type,
       CAST(count(*) AS BIGINT) AS number_of_hits FROM e GROUP BY 2, 3, 4
UNION ALL SELECT 'browser_type', '(overall)', '(overall)', browser_type, count(*) FROM e GROUP BY browser_type
UNION ALL SELECT 'device_type', '(overall)', device_type, '(overall)', count(*) FROM e GROUP BY device_type
UNION ALL SELECT 'os_type', os_type, '(overall)', '(overall)', count(*) FROM e GROUP BY os_type
"""


def referrer_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic source of each distinct raw referrer by ordered substring rules, with its hit count."""
    events = load(spark, data_dir, "web_events")
    return (
        events.groupBy("referrer")
        .agg(F.count(F.lit(1)).cast("bigint").alias("hits"))
        .select("referrer", classify_referrer(F.col("referrer")).alias("referrer_class"), "hits")
    )


def _referrer_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN contains({col}, '{needle}') THEN '{label}'" for needle, label in REFERRER_RULES)
    return f"CASE {whens} ELSE {col} END"


REFERRER_FUNNEL_BY_SOURCE_SQL = f"""
WITH h AS (SELECT DISTINCT user_id, event_time, url, {_referrer_case_sql('referrer')} AS referrer_class
           FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
pairs AS (SELECT a.referrer_class, a.user_id, a.event_time, a.url, bool_or(b.url = '/api/v1/user') AS converted
          FROM h a JOIN h b ON a.user_id = b.user_id
                           AND CAST(a.event_time AS DATE) = CAST(b.event_time AS DATE)
                           AND b.event_time > a.event_time
          GROUP BY a.referrer_class, a.user_id, a.event_time, a.url)
SELECT referrer_class, url, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion_rate
FROM pairs GROUP BY referrer_class, url
"""

REFERRER_CLASSIFICATION_SQL = f"""
SELECT referrer, {_referrer_case_sql('referrer')} AS referrer_class, CAST(count(*) AS BIGINT) AS hits
FROM web_events GROUP BY referrer
"""


def referrer_rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits per traffic source and URL with running, monthly, overall and 7-row rolling sums."""
    events = _events_with_devices(spark, data_dir)
    daily = (
        events.select(
            classify_referrer(F.col("referrer")).alias("referrer"), "url", F.to_date("event_time").alias("event_date")
        )
        .where(F.col("referrer").isNotNull())
        .groupBy("referrer", "url", "event_date")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return patterns.rolling_trends(daily, ["referrer", "url"], "event_date", min_total=500)


REFERRER_ROLLING_TRENDS_SQL = f"""
WITH dev AS (SELECT DISTINCT device_id FROM devices),
c AS (SELECT {_referrer_case_sql('referrer')} AS referrer, url, CAST(event_time AS DATE) AS event_date
      FROM web_events JOIN dev USING (device_id)),
d AS (SELECT referrer, url, event_date, count(*) AS count FROM c WHERE referrer IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT referrer, url, event_date, CAST(count AS BIGINT) AS count,
        CAST(sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
             AS BIGINT) AS weekly_rolling_count,
        CAST(sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING)
             AS BIGINT) AS previous_weekly_rolling_count,
        CAST(sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS BIGINT) AS rolling_cumulative_sum,
        CAST(sum(count) OVER (PARTITION BY referrer, url, date_trunc('month', event_date)) AS BIGINT)
             AS monthly_cumulative_sum,
        CAST(sum(count) OVER (PARTITION BY referrer, url) AS BIGINT) AS total_cumulative_sum
      FROM d)
SELECT *, CAST(count AS DOUBLE) / monthly_cumulative_sum AS pct_of_month,
       CAST(count AS DOUBLE) / total_cumulative_sum AS pct_of_total
FROM w WHERE total_cumulative_sum > 500
"""

_EVENT_COLS = ["url", "referrer", "user_id", "device_id", "host", "event_time"]
# The device catalogue is broadcast explicitly up to this many rows (four columns, a few tens of MB).
DEVICE_BROADCAST_ROWS = 500_000


def enrich_events_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified events with device attributes; NULL referrer reads 'unknown', browser upper-cased."""
    events = load(spark, data_dir, "web_events")
    return enrich.enrich_events(
        events,
        unique_devices(spark, data_dir, _DEVICE_TYPES),
        "device_id",
        _EVENT_COLS,
        ["browser_type", "os_type", "device_type"],
        defaults={"referrer": "unknown"},
        upper=["browser_type"],
        require=["user_id", "device_id"],
        max_broadcast_rows=DEVICE_BROADCAST_ROWS,
    ).select(*_EVENT_COLS, "browser_type", "os_type", "device_type")


ENRICH_EVENTS_DEVICES_SQL = """
WITH dev AS (SELECT DISTINCT * FROM devices)
SELECT e.url, coalesce(e.referrer, 'unknown') AS referrer, e.user_id, e.device_id, e.host, e.event_time,
       upper(dev.browser_type) AS browser_type, dev.os_type, dev.device_type
FROM web_events e JOIN dev ON e.device_id = dev.device_id
WHERE e.user_id IS NOT NULL
"""


def enrich_events_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with renamed device attributes where known and the event date."""
    events = load(spark, data_dir, "web_events")
    return enrich.enrich_events_left(
        events,
        unique_devices(spark, data_dir, _DEVICE_TYPES),
        "device_id",
        {"browser_type": "browser", "os_type": "os", "device_type": "device"},
        "event_time",
    ).select(*_EVENT_COLS, "browser", "os", "device", "event_date")


ENRICH_EVENTS_LEFT_SQL = """
WITH dev AS (SELECT DISTINCT * FROM devices)
SELECT e.url, e.referrer, e.user_id, e.device_id, e.host, e.event_time,
       dev.browser_type AS browser, dev.os_type AS os, dev.device_type AS device,
       CAST(e.event_time AS DATE) AS event_date
FROM web_events e LEFT JOIN dev ON e.device_id = dev.device_id
"""


def user_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count and sorted distinct hosts per user and device."""
    events = load(spark, data_dir, "web_events")
    return enrich.user_device_activity(events, "user_id", "device_id", "host")


USER_DEVICE_ACTIVITY_SQL = """
SELECT user_id, device_id, CAST(count(*) AS BIGINT) AS event_count,
       coalesce(list(DISTINCT host ORDER BY host) FILTER (WHERE host IS NOT NULL), []) AS hosts
FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2
"""


def user_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: busiest device's events, total events and the sorted devices used."""
    activity = user_device_activity(spark, data_dir)
    return enrich.user_device_rollup(activity, "user_id", "device_id")


USER_DEVICE_ROLLUP_SQL = """
WITH a AS (SELECT user_id, device_id, count(*) AS n FROM web_events
           WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, CAST(max(n) AS BIGINT) AS max_device_hits, CAST(sum(n) AS BIGINT) AS total_hits,
       list(device_id ORDER BY device_id) AS devices, CAST(count(*) AS INTEGER) AS num_devices
FROM a GROUP BY user_id
"""


def device_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and device type: the sorted distinct users seen on it."""
    events = load(spark, data_dir, "web_events").where(
        F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
    )
    return enrich.device_user_rollup(
        events, unique_devices(spark, data_dir, ["device_type"]), "device_id", "user_id", ["device_type"]
    ).select("device_id", "device_type", "users", "num_users")


DEVICE_USER_ROLLUP_SQL = """
WITH dev AS (SELECT DISTINCT device_id, device_type FROM devices),
p AS (SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL)
SELECT p.device_id, dev.device_type, list(p.user_id ORDER BY p.user_id) AS users,
       CAST(count(*) AS INTEGER) AS num_users
FROM p JOIN dev ON p.device_id = dev.device_id GROUP BY p.device_id, dev.device_type
"""


def host_daily_url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits and distinct visitors per host and URL (NULL host kept as its own group)."""
    events = load(spark, data_dir, "web_events").where(F.col("event_time").isNotNull())
    return events.groupBy("host", "url", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hits"),
        F.count_distinct("user_id").cast("bigint").alias("visitors"),
    )


HOST_DAILY_URL_HITS_SQL = """
SELECT host, url, CAST(event_time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT user_id) AS BIGINT) AS visitors
FROM web_events WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

# Declared event schema: (column, type, required).
EVENT_SCHEMA = (
    ("url", "string", True),
    ("referrer", "string", False),
    ("user_id", "bigint", False),
    ("device_id", "bigint", False),
    ("host", "string", True),
    ("event_time", "timestamp_ntz", True),
)


def conform_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events cast to the declared schema; rows missing a required field go to a reject table."""
    work = scratch(spark, "conform_web_events")
    accepted, rejected = conform_schema(spark.read.parquet(f"{data_dir.rstrip('/')}/web_events.parquet"), EVENT_SCHEMA)
    overwrite_table(rejected, f"{work}/web_events_rejects")
    return accepted


CONFORM_WEB_EVENTS_SQL = """
SELECT url, referrer, user_id, device_id, host, event_time FROM web_events
WHERE url IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
"""


def web_events_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events to a catalog table partitioned by event date and count rows per partition read back."""
    work = scratch(spark, "web_events_by_date")
    events = with_time_grain(load(spark, data_dir, "web_events"), "event_time", "day", "event_date")
    table = f"patternworks.web_events_by_date_{work.rsplit('-', 1)[-1]}"
    if not spark.catalog.tableExists(table):
        create_table_as(
            spark, events.where(F.lit(False)), table.split(".")[1], f"{work}/web_events_by_date", ("event_date",),
            namespace="patternworks",
        )
    insert_partitions(spark, events, table, ["event_date"])
    back = spark.table(table)
    return back.groupBy("event_date").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


WEB_EVENTS_PARTITIONED_WRITE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows FROM web_events GROUP BY 1
"""


def events_sort_layout_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, files and bytes of the enriched events written unsorted, locally sorted and globally sorted."""
    work = scratch(spark, "events_layouts")
    events = load(spark, data_dir, "web_events")
    devices = unique_devices(spark, data_dir)
    enriched = enrich.enrich_events_left(
        events, devices, "device_id", {c: c for c in devices.columns if c != "device_id"}, "event_time"
    )
    paths = {
        "unsorted": f"{work}/unsorted",
        "local_sort": f"{work}/local_sort",
        "global_sort": f"{work}/global_sort",
    }
    stored = materialize(enriched, paths["unsorted"])
    order, ties = ["event_date", "host"], ["event_time", "user_id"]
    write_sorted(stored, paths["local_sort"], order, partitions=4, cluster_by=["event_date"], split_by=ties)
    write_sorted(stored, paths["global_sort"], order, global_sort=True, split_by=ties)
    return table_file_stats(spark, paths)
