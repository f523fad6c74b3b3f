"""User and host activity jobs over the web event log.

Cumulative tables (date lists, monthly arrays, lifecycle states) are loaded the way a
daily pipeline runs: one period per step, reading yesterday's partition and today's
events and writing today's partition. Raw events are first reduced once to one row per
key and day (written to the shared work folder), so each step reads a small, pruned
slice instead of rescanning the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternworks.operators import activity as act
from patternworks.plans.common import (
    advance_period,
    date_range,
    distinct_values,
    load,
    materialize,
    run_steps,
    scratch,
    span,
    unique_devices,
)
from patternworks.sources.sinks import read_partition, write_partitions


GROWTH_COLS = [
    "user_id",
    "date",
    "first_active_date",
    "last_active_date",
    "daily_active_state",
    "weekly_active_state",
    "dates_active",
]


def _identified_days(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Distinct (user_id, date) of events with a user and a time, written partitioned by date."""
    events = load(spark, data_dir, "web_events")
    return materialize(act.active_days(events, ["user_id"]), f"{work}/user_days", ["date"])


def users_cumulated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative list of each user's active dates, one partition per day, stepped day by day."""
    work = scratch(spark, "users_cumulated")
    days = _identified_days(spark, data_dir, work)
    first, last = span(days, "date")
    return run_steps(
        spark,
        f"{work}/users_cumulated",
        "date",
        date_range(first, last),
        lambda prev, d: act.cumulate_dates(prev, days.where(F.col("date") == F.lit(d)), ["user_id"], d),
        ["user_id", "date", "dates_active"],
    )


def _events_of_day(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """Events whose time falls on ``day``, as a half-open time range the scan can skip row groups by."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    t = F.col("event_time")
    # bounds as wall-clock text cast to timestamp_ntz, like the column: no time zone enters
    lo, hi = (F.lit(x.isoformat(sep=" ")).cast("timestamp_ntz") for x in (start, end))
    return load(spark, data_dir, "web_events").where((t >= lo) & (t < hi))


def users_cumulated_day(spark: SparkSession, data_dir: str, table: str, day: dt.date) -> None:
    """The daily job behind users_cumulated: advance the table at ``table`` by one day.

    Reads the partition of the day before and that day's events only, and replaces the
    partition of ``day``.
    """
    today = act.active_days(_events_of_day(spark, data_dir, day), ["user_id"])
    advance_period(
        spark, table, "date", day, day - dt.timedelta(days=1),
        lambda prev, d: act.cumulate_dates(prev, today, ["user_id"], d),
        ["user_id", "date", "dates_active"],
    )


def users_growth_accounting_day(spark: SparkSession, data_dir: str, table: str, day: dt.date) -> None:
    """The daily job behind users_growth_accounting: advance the lifecycle table by one day."""
    today = act.active_days(_events_of_day(spark, data_dir, day), ["user_id"])
    advance_period(
        spark, table, "date", day, day - dt.timedelta(days=1),
        lambda prev, d: act.growth_accounting_step(prev, today, "user_id", d),
        GROWTH_COLS,
    )


def hosts_cumulated_day(spark: SparkSession, data_dir: str, table: str, day: dt.date) -> None:
    """The daily job behind hosts_cumulated: advance the table of host traffic dates by one day."""
    today = act.active_days(_events_of_day(spark, data_dir, day), ["host"])
    advance_period(
        spark, table, "date", day, day - dt.timedelta(days=1),
        lambda prev, d: act.cumulate_dates(prev, today, ["host"], d, list_col="host_activity_datelist"),
        ["host", "date", "host_activity_datelist"],
    )


def user_devices_cumulated_day(spark: SparkSession, data_dir: str, table: str, day: dt.date) -> None:
    """The daily job behind user_devices_cumulated: advance the dates per user and browser by one day."""
    today = _browser_days(_events_of_day(spark, data_dir, day), unique_devices(spark, data_dir, ["browser_type"]))
    advance_period(
        spark, table, "date", day, day - dt.timedelta(days=1),
        lambda prev, d: act.cumulate_date_map(prev, today, "user_id", "browser_type", d, "device_activity_datelist"),
        ["user_id", "date", "device_activity_datelist"],
    )


def monthly_user_site_hits_day(spark: SparkSession, data_dir: str, table: str, day: dt.date) -> None:
    """The daily job behind monthly_user_site_hits: add one day to the month's hit arrays.

    The first day of a month starts new arrays.
    """
    today = act.daily_counts(_events_of_day(spark, data_dir, day), ["user_id"])
    advance_period(
        spark, table, "date_partition", day, None if day.day == 1 else day - dt.timedelta(days=1),
        lambda prev, d: act.cumulate_monthly_array(prev, today, "user_id", d),
        ["user_id", "date_partition", "month_start", "hit_array", "first_found_date"],
    )


USERS_CUMULATED_LOAD_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT d.user_id, days.date, list(d.dt ORDER BY d.dt) AS dates_active
FROM days JOIN d ON d.dt <= days.date
GROUP BY d.user_id, days.date
"""


def users_cumulated_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest users_cumulated snapshot in one pass, written as the partition of the last event date."""
    work = scratch(spark, "users_cumulated_backfill")
    events = load(spark, data_dir, "web_events")
    days = act.active_days(events, ["user_id"])
    last = span(days, "date")[1]
    snap = act.dates_backfill(days, ["user_id"], last)
    write_partitions(snap, f"{work}/users_cumulated", ["date"])
    return read_partition(spark, f"{work}/users_cumulated", snap.schema, "date", last).select(
        "user_id", "date", "dates_active"
    )


USERS_CUMULATED_BACKFILL_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, (SELECT max(dt) FROM d) AS date, list(dt ORDER BY dt) AS dates_active
FROM d GROUP BY user_id
"""


def _browser_days(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct (user_id, browser_type, date); an unknown device or browser is 'unknown'."""
    events = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    days = events.select("user_id", "device_id", F.to_date("event_time").alias("date")).distinct()
    browser = F.coalesce(F.col("browser_type"), F.lit("unknown")).alias("browser_type")
    return days.join(devices, "device_id", "left").select("user_id", browser, "date").distinct()


def user_devices_cumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a map from browser type to the dates active with it, stepped day by day; last day returned."""
    work = scratch(spark, "user_devices_cumulated")
    devices = unique_devices(spark, data_dir, ["browser_type"])
    days = materialize(_browser_days(load(spark, data_dir, "web_events"), devices), f"{work}/browser_days", ["date"])
    first, last = span(days, "date")
    table = run_steps(
        spark,
        f"{work}/user_devices_cumulated",
        "date",
        date_range(first, last),
        lambda prev, d: act.cumulate_date_map(
            prev, days.where(F.col("date") == F.lit(d)), "user_id", "browser_type", d, "device_activity_datelist"
        ),
        ["user_id", "date", "device_activity_datelist"],
    )
    return table.where(F.col("date") == F.lit(last))


USER_DEVICES_CUMULATED_SQL = """
WITH dev AS (SELECT DISTINCT device_id, browser_type FROM devices),
d AS (SELECT DISTINCT e.user_id, coalesce(dev.browser_type, 'unknown') AS browser_type,
             CAST(e.event_time AS DATE) AS dt
      FROM web_events e LEFT JOIN dev ON e.device_id = dev.device_id
      WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL),
per AS (SELECT user_id, browser_type, list(dt ORDER BY dt) AS dates FROM d GROUP BY user_id, browser_type)
SELECT user_id, (SELECT max(dt) FROM d) AS date, map(list(browser_type), list(dates)) AS device_activity_datelist
FROM per GROUP BY user_id
"""


def hosts_cumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative list of the dates each host had traffic, one partition per day."""
    work = scratch(spark, "hosts_cumulated")
    events = load(spark, data_dir, "web_events")
    days = materialize(act.active_days(events, ["host"]), f"{work}/host_days", ["date"])
    first, last = span(days, "date")
    return run_steps(
        spark,
        f"{work}/hosts_cumulated",
        "date",
        date_range(first, last),
        lambda prev, d: act.cumulate_dates(
            prev, days.where(F.col("date") == F.lit(d)), ["host"], d, list_col="host_activity_datelist"
        ),
        ["host", "date", "host_activity_datelist"],
    )


HOSTS_CUMULATED_SQL = """
WITH d AS (SELECT DISTINCT host, CAST(event_time AS DATE) AS dt FROM web_events
           WHERE host IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT d.host, days.date, list(d.dt ORDER BY d.dt) AS host_activity_datelist
FROM days JOIN d ON d.dt <= days.date
GROUP BY d.host, days.date
"""


def user_datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-day activity bitmap per user as of the last event date (top bit = that day)."""
    events = load(spark, data_dir, "web_events")
    days = act.active_days(events, ["user_id"])
    last = span(days, "date")[1]
    return act.activity_bitmap(days, ["user_id"], last).select(
        "user_id", F.lit(last).cast("date").alias("date"), "datelist_int"
    )


USER_DATELIST_INT_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
a AS (SELECT max(dt) AS a FROM d)
SELECT user_id, a.a AS date,
       CAST(sum(CASE WHEN a.a - dt BETWEEN 0 AND 31 THEN CAST(pow(2, 31 - (a.a - dt)) AS BIGINT) ELSE 0 END) AS BIGINT)
         AS datelist_int
FROM d, a GROUP BY user_id, a.a
"""


def datelist_activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and weekly activity flags and day counts per user from the 32-day bitmap."""
    bitmaps = user_datelist_int(spark, data_dir)
    return act.bitmap_activity_metrics(bitmaps).select(
        "user_id", "l32", "l7", "is_monthly_active", "is_weekly_active", "active_previous_week"
    )


DATELIST_ACTIVITY_METRICS_SQL = """
WITH b AS (""" + USER_DATELIST_INT_SQL + """)
SELECT user_id, CAST(bit_count(datelist_int) AS INTEGER) AS l32,
       CAST(bit_count(datelist_int & 4261412864) AS INTEGER) AS l7,
       bit_count(datelist_int) > 0 AS is_monthly_active,
       bit_count(datelist_int & 4261412864) > 0 AS is_weekly_active,
       bit_count(datelist_int & 33292288) > 0 AS active_previous_week
FROM b
"""


def device_datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-day activity bitmap per user and browser type as of the last event date."""
    days = _browser_days(load(spark, data_dir, "web_events"), unique_devices(spark, data_dir, ["browser_type"]))
    last = span(days, "date")[1]
    return act.activity_bitmap(days, ["user_id", "browser_type"], last).select(
        "user_id", "browser_type", "datelist_int"
    )


DEVICE_DATELIST_INT_SQL = """
WITH dev AS (SELECT DISTINCT device_id, browser_type FROM devices),
d AS (SELECT DISTINCT e.user_id, coalesce(dev.browser_type, 'unknown') AS browser_type,
             CAST(e.event_time AS DATE) AS dt
      FROM web_events e LEFT JOIN dev ON e.device_id = dev.device_id
      WHERE e.user_id IS NOT NULL AND e.event_time IS NOT NULL),
a AS (SELECT max(dt) AS a FROM d)
SELECT user_id, browser_type,
       CAST(sum(CASE WHEN a.a - dt BETWEEN 0 AND 31 THEN CAST(pow(2, 31 - (a.a - dt)) AS BIGINT) ELSE 0 END) AS BIGINT)
         AS datelist_int
FROM d, a GROUP BY user_id, browser_type
"""


def active_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly (7-day) and monthly (30-day) distinct active users for every date of the span."""
    events = load(spark, data_dir, "web_events")
    days = act.active_days(events, ["user_id"])
    first, last = span(days, "date")
    return act.active_user_counts(days, "user_id", first, last).select("date", "dau", "wau", "mau")


ACTIVE_USER_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT days.date,
       CAST(count(DISTINCT CASE WHEN d.dt = days.date THEN d.user_id END) AS BIGINT) AS dau,
       CAST(count(DISTINCT CASE WHEN d.dt > days.date - 7 THEN d.user_id END) AS BIGINT) AS wau,
       CAST(count(DISTINCT d.user_id) AS BIGINT) AS mau
FROM days LEFT JOIN d ON d.dt <= days.date AND d.dt > days.date - 30
GROUP BY days.date
"""


def _month_of(d: dt.date) -> dt.date:
    return d.replace(day=1)


def host_activity_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrays of daily hits and daily unique visitors per host, upserted day by day."""
    work = scratch(spark, "host_activity_reduced")
    events = load(spark, data_dir, "web_events")
    daily = materialize(
        act.daily_counts(events, ["host"], distinct_of="user_id"), f"{work}/host_daily", ["date"]
    )
    table = f"{work}/host_activity_reduced"
    cols = ["month_start", "host", "hit_array", "unique_visitors"]
    schema = None
    for d in distinct_values(daily, "date"):
        current = read_partition(spark, table, schema, "month_start", _month_of(d)) if schema else None
        out = act.upsert_metric_slot(
            current,
            daily.where(F.col("date") == F.lit(d)),
            ["host"],
            d,
            {"hit_array": "hits", "unique_visitors": "uniques"},
            element_type="bigint",
        ).select(*cols)
        schema = schema or out.schema
        write_partitions(out, table, ["month_start"])
    return spark.read.schema(schema).parquet(table).select(*cols)


HOST_ACTIVITY_REDUCED_SQL = """
WITH e AS (SELECT host, CAST(event_time AS DATE) AS dt, user_id FROM web_events
           WHERE host IS NOT NULL AND event_time IS NOT NULL),
months AS (SELECT date_trunc('month', dt) AS m, max(dt) AS last_dt FROM e GROUP BY 1),
daily AS (SELECT host, dt, count(*) AS hits, count(DISTINCT user_id) AS uniques FROM e GROUP BY host, dt),
hm AS (SELECT DISTINCT host, date_trunc('month', dt) AS m FROM e),
slots AS (SELECT hm.host, hm.m, CAST(unnest(generate_series(hm.m, months.last_dt, INTERVAL 1 DAY)) AS DATE) AS dt
          FROM hm JOIN months ON hm.m = months.m)
SELECT CAST(s.m AS DATE) AS month_start, s.host,
       list(CAST(coalesce(daily.hits, 0) AS BIGINT) ORDER BY s.dt) AS hit_array,
       list(CAST(coalesce(daily.uniques, 0) AS BIGINT) ORDER BY s.dt) AS unique_visitors
FROM slots s LEFT JOIN daily ON daily.host = s.host AND daily.dt = s.dt
GROUP BY s.m, s.host
"""


def _user_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load(spark, data_dir, "web_events")
    return act.daily_counts(events, ["user_id"])


def monthly_user_site_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily snapshots of each user's month-to-date hit array (idle days NULL), stepped day by day."""
    work = scratch(spark, "monthly_user_site_hits")
    daily = materialize(_user_daily_hits(spark, data_dir), f"{work}/user_daily", ["date"])
    dates = distinct_values(daily, "date")
    prior = {d: p for p, d in zip(dates, dates[1:]) if _month_of(p) == _month_of(d)}
    return run_steps(
        spark,
        f"{work}/monthly_user_site_hits",
        "date_partition",
        dates,
        lambda prev, d: act.cumulate_monthly_array(prev, daily.where(F.col("date") == F.lit(d)), "user_id", d),
        ["user_id", "date_partition", "month_start", "hit_array", "first_found_date"],
        previous=lambda d: prior.get(d),
    )


MONTHLY_USER_SITE_HITS_SQL = """
WITH daily AS (SELECT user_id, CAST(event_time AS DATE) AS dt, count(*) AS hits FROM web_events
               WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
parts AS (SELECT DISTINCT dt AS p FROM daily),
users AS (SELECT parts.p, daily.user_id, min(daily.dt) AS first_found_date
          FROM parts JOIN daily ON date_trunc('month', daily.dt) = date_trunc('month', parts.p) AND daily.dt <= parts.p
          GROUP BY 1, 2),
slots AS (SELECT users.*, CAST(unnest(generate_series(date_trunc('month', p), p, INTERVAL 1 DAY)) AS DATE) AS dt
          FROM users)
SELECT s.user_id, s.p AS date_partition, CAST(date_trunc('month', s.p) AS DATE) AS month_start,
       list(CAST(daily.hits AS BIGINT) ORDER BY s.dt) AS hit_array, s.first_found_date
FROM slots s LEFT JOIN daily ON daily.user_id = s.user_id AND daily.dt = s.dt
GROUP BY s.user_id, s.p, s.first_found_date
"""


def array_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 'site_hits' arrays per user (idle days 0), upserted by day index one day at a time."""
    work = scratch(spark, "array_metrics")
    daily = materialize(_user_daily_hits(spark, data_dir), f"{work}/user_daily", ["date"])
    table = f"{work}/array_metrics"
    cols = ["user_id", "month_start", "metric_name", "metric_array"]
    schema = None
    for d in distinct_values(daily, "date"):
        current = read_partition(spark, table, schema, "month_start", _month_of(d)) if schema else None
        today = daily.where(F.col("date") == F.lit(d)).withColumn("metric_name", F.lit("site_hits"))
        out = act.upsert_metric_slot(
            current, today, ["user_id", "metric_name"], d, {"metric_array": "hits"}, element_type="float"
        ).select(*cols)
        schema = schema or out.schema
        write_partitions(out, table, ["month_start"])
    return spark.read.schema(schema).parquet(table).select(*cols)


ARRAY_METRICS_UPSERT_SQL = """
WITH daily AS (SELECT user_id, CAST(event_time AS DATE) AS dt, count(*) AS hits FROM web_events
               WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
months AS (SELECT date_trunc('month', dt) AS m, max(dt) AS last_dt FROM daily GROUP BY 1),
um AS (SELECT DISTINCT user_id, date_trunc('month', dt) AS m FROM daily),
slots AS (SELECT um.user_id, um.m, CAST(unnest(generate_series(um.m, months.last_dt, INTERVAL 1 DAY)) AS DATE) AS dt
          FROM um JOIN months ON um.m = months.m)
SELECT s.user_id, CAST(s.m AS DATE) AS month_start, 'site_hits' AS metric_name,
       list(CAST(coalesce(daily.hits, 0) AS FLOAT) ORDER BY s.dt) AS metric_array
FROM slots s LEFT JOIN daily ON daily.user_id = s.user_id AND daily.dt = s.dt
GROUP BY s.user_id, s.m
"""


def monthly_site_hits_slot_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits on each month's first three days, summed from the month-end hit-array partition."""
    work = scratch(spark, "monthly_slot_sums")
    snapshots = act.month_end_arrays(_user_daily_hits(spark, data_dir), "user_id")
    sums = act.sum_array_slots(
        snapshots,
        ["month_start", "date_partition"],
        "hit_array",
        3,
        ["num_hits_first_day", "num_hits_second_day", "num_hits_third_day"],
    )
    write_partitions(sums, f"{work}/monthly_slot_sums", ["date_partition"], rebalance=True)
    return spark.read.parquet(f"{work}/monthly_slot_sums").select(
        "month_start", "num_hits_first_day", "num_hits_second_day", "num_hits_third_day"
    )


MONTHLY_SITE_HITS_SLOT_SUMS_SQL = """
WITH daily AS (SELECT user_id, CAST(event_time AS DATE) AS dt, count(*) AS hits FROM web_events
               WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2)
SELECT CAST(date_trunc('month', dt) AS DATE) AS month_start,
       CAST(coalesce(sum(hits) FILTER (WHERE day(dt) = 1), 0) AS BIGINT) AS num_hits_first_day,
       CAST(coalesce(sum(hits) FILTER (WHERE day(dt) = 2), 0) AS BIGINT) AS num_hits_second_day,
       CAST(coalesce(sum(hits) FILTER (WHERE day(dt) = 3), 0) AS BIGINT) AS num_hits_third_day
FROM daily GROUP BY 1
"""


def array_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 'site_hits' arrays summed back to one row per metric and date."""
    daily = _user_daily_hits(spark, data_dir)
    arrays = act.month_end_arrays(daily, "user_id", fill=0).withColumn("metric_name", F.lit("site_hits"))
    return act.arrays_to_daily(arrays, ["metric_name"], "month_start", "hit_array").select(
        "metric_name", "date", "value"
    )


ARRAY_METRICS_DAILY_SQL = """
WITH daily AS (SELECT CAST(event_time AS DATE) AS dt, count(*) AS hits FROM web_events
               WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1),
months AS (SELECT date_trunc('month', dt) AS m, max(dt) AS last_dt FROM daily GROUP BY 1),
slots AS (SELECT CAST(unnest(generate_series(m, last_dt, INTERVAL 1 DAY)) AS DATE) AS dt FROM months)
SELECT 'site_hits' AS metric_name, slots.dt AS date, CAST(coalesce(daily.hits, 0) AS DOUBLE) AS value
FROM slots LEFT JOIN daily ON daily.dt = slots.dt
"""


def growth_accounting_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly lifecycle state per user, one partition per day, stepped day by day."""
    work = scratch(spark, "users_growth_accounting")
    days = _identified_days(spark, data_dir, work)
    first, last = span(days, "date")
    return run_steps(
        spark,
        f"{work}/users_growth_accounting",
        "date",
        date_range(first, last),
        lambda prev, d: act.growth_accounting_step(prev, days.where(F.col("date") == F.lit(d)), "user_id", d),
        GROWTH_COLS,
    )


_GROWTH_BASE_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
g AS (SELECT d.user_id, days.date, min(d.dt) AS first_active_date, max(d.dt) AS last_active_date,
             max(CASE WHEN d.dt < days.date THEN d.dt END) AS last_before,
             bool_or(d.dt = days.date) AS active, list(d.dt ORDER BY d.dt) AS dates_active
      FROM days JOIN d ON d.dt <= days.date GROUP BY d.user_id, days.date),
s AS (SELECT *, date - last_before AS gap FROM g)
SELECT user_id, date, first_active_date, last_active_date,
  CASE WHEN date = first_active_date THEN 'New'
       WHEN active AND gap = 1 THEN 'Retained' WHEN active THEN 'Resurrected'
       WHEN gap = 1 THEN 'Churned' ELSE 'Stale' END AS daily_active_state,
  CASE WHEN date = first_active_date THEN 'New'
       WHEN active AND gap <= 7 THEN 'Retained' WHEN active THEN 'Resurrected'
       WHEN gap <= 7 THEN 'Retained' WHEN gap = 8 THEN 'Churned' ELSE 'Stale' END AS weekly_active_state,
  dates_active
FROM s
"""

GROWTH_ACCOUNTING_DAILY_SQL = _GROWTH_BASE_SQL

GROWTH_ACCOUNTING_BACKFILL_SQL = (
    "SELECT user_id, date, first_active_date, last_active_date, daily_active_state, weekly_active_state FROM ("
    + _GROWTH_BASE_SQL
    + ")"
)


def growth_accounting_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle states for every user and day in one pass (no date series join)."""
    events = load(spark, data_dir, "web_events")
    days = act.active_days(events, ["user_id"])
    last = span(days, "date")[1]
    return act.growth_accounting_backfill(days, "user_id", last)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users active n days after their first activity, up to the last day of the events."""
    days = act.active_days(load(spark, data_dir, "web_events"), ["user_id"])
    return act.retention_from_days(days, "user_id", span(days, "date")[1])


RETENTION_CURVE_SQL = """
SELECT CAST(date - first_active_date AS INTEGER) AS days_since_first_active,
       CAST(count(*) AS BIGINT) AS number_of_users,
       CAST(count(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) AS DOUBLE)
         / count(*) AS pct_active
FROM (""" + GROWTH_ACCOUNTING_BACKFILL_SQL + """) GROUP BY 1
"""


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly cohort of first activity: cohort size and users active k weeks later."""
    events = load(spark, data_dir, "web_events")
    return act.weekly_cohorts(act.active_days(events, ["user_id"]), "user_id").select(
        "cohort_week", "weeks_since_first", "cohort_users", "active_users", "pct_active"
    )


WEEKLY_RETENTION_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS dt FROM web_events
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, CAST(date_trunc('week', min(dt)) AS DATE) AS cohort_week FROM d GROUP BY 1),
w AS (SELECT DISTINCT d.user_id, f.cohort_week, CAST(date_trunc('week', d.dt) AS DATE) AS wk
      FROM d JOIN f USING (user_id)),
c AS (SELECT cohort_week, CAST((wk - cohort_week) / 7 AS INTEGER) AS weeks_since_first,
             CAST(count(*) AS BIGINT) AS active_users FROM w GROUP BY 1, 2)
SELECT c.cohort_week, c.weeks_since_first, z.active_users AS cohort_users, c.active_users,
       CAST(c.active_users AS DOUBLE) / z.active_users AS pct_active
FROM c JOIN c z ON z.cohort_week = c.cohort_week AND z.weeks_since_first = 0
"""
