"""Cumulative activity facts: date lists, 32-day bitmaps, monthly reduced arrays.

Every operator takes lazy DataFrames and returns one; none collects rows or touches
session settings. Step operators advance a snapshot by one day (``prev`` may be
``None`` for the first day); the matching one-pass forms compute the same rows at once.
Raw events are always reduced to one row per key and day first, which is a partial
(map-side) aggregation, so a key holding a large share of all rows costs no more than
one row per day after the first stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patternworks.functions.columns import (
    LAST_7_DAYS_MASK,
    PREVIOUS_WEEK_MASK,
    bitmap_of_dates,
    day_bit,
    empty_array,
)


def _date(value) -> Column:
    return F.lit(value).cast("date") if not isinstance(value, Column) else value


def active_days(events: DataFrame, keys: Sequence[str], ts: str = "event_time", date_col: str = "date") -> DataFrame:
    """Distinct (keys, calendar date) of events; rows with a NULL key part or time are dropped."""
    cond = F.col(ts).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return events.where(cond).select(*keys, F.to_date(F.col(ts)).alias(date_col)).distinct()


def daily_counts(
    events: DataFrame, keys: Sequence[str], ts: str = "event_time", date_col: str = "date", distinct_of: str | None = None
) -> DataFrame:
    """Rows per (keys, date), plus distinct non-null ``distinct_of`` per (keys, date) when given."""
    cond = F.col(ts).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    aggs = [F.count(F.lit(1)).alias("hits")]
    if distinct_of:
        aggs.append(F.count_distinct(F.col(distinct_of)).alias("uniques"))
    return events.where(cond).groupBy(*keys, F.to_date(F.col(ts)).alias(date_col)).agg(*aggs)


# --- date lists -------------------------------------------------------------------------


def cumulate_dates(
    prev: DataFrame | None,
    active_today: DataFrame,
    keys: Sequence[str],
    day: dt.date,
    list_col: str = "dates_active",
    date_col: str = "date",
) -> DataFrame:
    """One step of a cumulative date list: append ``day`` for keys active today, carry idle keys.

    ``prev`` holds (keys, date_col, list_col) as of the day before; ``active_today`` the
    distinct keys active on ``day``. A full outer join keeps keys seen on either side.
    """
    keys = list(keys)
    today = active_today.select(*keys).distinct().withColumn("_active", F.lit(True))
    d = _date(day)
    if prev is None:
        return today.select(*keys, d.alias(date_col), F.array(d).alias(list_col))
    joined = prev.select(*keys, list_col).join(today, keys, "full_outer")
    history = F.coalesce(F.col(list_col), empty_array("date"))
    return joined.select(
        *keys,
        d.alias(date_col),
        F.when(F.col("_active"), F.concat(history, F.array(d))).otherwise(history).alias(list_col),
    )


def dates_backfill(
    days: DataFrame, keys: Sequence[str], as_of: Column | dt.date, list_col: str = "dates_active", date_col: str = "date"
) -> DataFrame:
    """The cumulative date list as of ``as_of`` in one pass: distinct dates per key, oldest first."""
    keys = list(keys)
    a = _date(as_of)
    return (
        days.where(F.col(date_col) <= a)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(date_col)).alias(list_col))
        .select(*keys, a.alias(date_col), list_col)
    )


def cumulate_date_map(
    prev: DataFrame | None,
    active_today: DataFrame,
    key: str,
    dim: str,
    day: dt.date,
    map_col: str,
    date_col: str = "date",
) -> DataFrame:
    """One step of a per-key map from a dimension value to its active dates (oldest first)."""
    d = _date(day)
    today = active_today.select(key, dim).distinct().groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(dim), F.array(d)))).alias("_today")
    )
    map_type = "map<string,array<date>>"
    if prev is None:
        return today.select(key, d.alias(date_col), F.col("_today").alias(map_col))
    joined = prev.select(key, map_col).join(today, key, "full_outer")
    merged = F.map_zip_with(
        F.coalesce(F.col(map_col), F.create_map().cast(map_type)),
        F.coalesce(F.col("_today"), F.create_map().cast(map_type)),
        lambda k, v1, v2: F.concat(F.coalesce(v1, empty_array("date")), F.coalesce(v2, empty_array("date"))),
    )
    return joined.select(key, d.alias(date_col), merged.alias(map_col))


# --- bitmaps ------------------------------------------------------------------------------


def activity_bitmap(
    days: DataFrame, keys: Sequence[str], as_of: Column | dt.date, date_col: str = "date", include_as_of: bool = True
) -> DataFrame:
    """32-day activity bitmap per key as of ``as_of``: bit 31 - d is set when active d days before.

    Works on distinct (keys, date) rows, so the bits of different days never collide and
    the sum is an OR. Keys active only outside the 32 days get 0. Without ``include_as_of`` the
    top bit is the day before ``as_of``, and the 31 days before it are covered.
    """
    keys = list(keys)
    a = _date(as_of)
    back = F.datediff(a, F.col(date_col))
    first = 0 if include_as_of else 1
    bit = F.when((back >= first) & (back <= 31), day_bit(back - first)).otherwise(F.lit(0).cast("bigint"))
    return days.groupBy(*keys).agg(F.sum(bit).cast("bigint").alias("datelist_int"))


def bitmap_from_list(snapshot: DataFrame, list_col: str, as_of_col: str = "date") -> DataFrame:
    """Bitmap of a date-list column, row by row (no join to a date series)."""
    return snapshot.withColumn("datelist_int", bitmap_of_dates(F.col(list_col), F.col(as_of_col)))


def bitmap_activity_metrics(df: DataFrame, bitmap: str = "datelist_int") -> DataFrame:
    """Monthly, weekly and previous-week flags and day counts from a 32-day bitmap."""
    b = F.col(bitmap)
    l32 = F.bit_count(b.bitwiseAND(F.lit(0xFFFFFFFF))).cast("int")
    l7 = F.bit_count(b.bitwiseAND(F.lit(LAST_7_DAYS_MASK))).cast("int")
    prev_week = F.bit_count(b.bitwiseAND(F.lit(PREVIOUS_WEEK_MASK))) > 0
    return df.select(
        "*",
        l32.alias("l32"),
        l7.alias("l7"),
        (l32 > 0).alias("is_monthly_active"),
        (l7 > 0).alias("is_weekly_active"),
        prev_week.alias("active_previous_week"),
    )


# --- rolling active-user counts -----------------------------------------------------------


def active_user_counts(days: DataFrame, key: str, first: dt.date, last: dt.date, date_col: str = "date") -> DataFrame:
    """Distinct active keys per date over 1, 7 and 30 trailing days, for every date in [first, last].

    Each key's activity becomes disjoint date intervals during which it counts (an active
    day covers [day, day + width), minus what the previous active day already covers), so
    a running sum of +1/-1 markers per date gives the distinct count without exploding a
    row per window day. One shuffle by key; the per-date markers are a small aggregate
    whose size is bounded by the number of dates, so the final running sum is cheap.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    base = days.select(key, date_col).withColumn("_prev", F.lag(date_col).over(w))
    markers = []
    for name, width in (("dau", 1), ("wau", 7), ("mau", 30)):
        start = F.when(F.col("_prev").isNull(), F.col(date_col)).otherwise(
            F.greatest(F.col(date_col), F.date_add(F.col("_prev"), width))
        )
        end = F.date_add(F.col(date_col), width)
        markers.append(F.struct(F.lit(name).alias("metric"), start.alias("d"), F.lit(1).alias("delta")))
        markers.append(F.struct(F.lit(name).alias("metric"), end.alias("d"), F.lit(-1).alias("delta")))
    per_day = (
        base.select(F.inline(F.array(*markers)))
        .groupBy("d")
        .pivot("metric", ["dau", "wau", "mau"])
        .agg(F.sum("delta"))
    )
    dates = days.sparkSession.range(1).select(F.explode(F.sequence(_date(first), _date(last))).alias("d"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    filled = dates.join(per_day, "d", "full_outer")
    out = filled.select(
        F.col("d").alias(date_col),
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).over(running).cast("bigint").alias(m) for m in ("dau", "wau", "mau")],
    )
    return out.where((F.col(date_col) >= _date(first)) & (F.col(date_col) <= _date(last)))


# --- monthly arrays --------------------------------------------------------------------------


def set_slot(arr: Column, slot: int, value: Column, element_type: str, fill) -> Column:
    """``arr`` padded with ``fill`` to at least ``slot`` elements, with 1-based ``slot`` set to ``value``."""
    base = F.coalesce(arr, empty_array(element_type))
    padded = F.concat(
        base,
        F.array_repeat(F.lit(fill).cast(element_type), F.greatest(F.lit(slot) - F.size(base), F.lit(0))),
    )
    return F.transform(padded, lambda x, i: F.when(i == F.lit(slot - 1), value.cast(element_type)).otherwise(x))


def cumulate_monthly_array(
    prev: DataFrame | None, counts_today: DataFrame, key: str, day: dt.date
) -> DataFrame:
    """One day of month-to-date hit arrays; idle days (and days before first sight) are NULL.

    ``prev`` is the snapshot of the day before (ignored on day 1 of a month, which starts
    new arrays); ``counts_today`` holds (key, hits) for ``day``.
    """
    d = _date(day)
    month = day.replace(day=1)
    slot = day.day
    today = counts_today.select(key, F.col("hits").cast("bigint").alias("_hits"))
    if prev is None or day.day == 1:
        joined = today.withColumn("hit_array", F.lit(None).cast("array<bigint>")).withColumn(
            "first_found_date", F.lit(None).cast("date")
        )
    else:
        joined = prev.select(key, "hit_array", "first_found_date").join(today, key, "full_outer")
    hits = F.when(F.col("_hits") > 0, F.col("_hits"))
    arr = set_slot(F.col("hit_array"), slot, hits, "bigint", None)
    found = F.least(F.col("first_found_date"), F.when(F.col("_hits") > 0, d))
    return joined.select(
        key,
        d.alias("date_partition"),
        F.lit(month).cast("date").alias("month_start"),
        arr.alias("hit_array"),
        found.alias("first_found_date"),
    )


def month_end_arrays(daily: DataFrame, key: str, value: str = "hits", fill=None) -> DataFrame:
    """Month-to-date arrays per key as of each month's last date in ``daily``, in one pass.

    Slot i holds day i's ``value`` (``fill`` when idle). The month-end dates are one row per
    month, a bounded table that is broadcast to tag each daily row with its month's end.
    """
    last_per_month = daily.groupBy(F.trunc("date", "month").alias("month_start")).agg(F.max("date").alias("as_of"))
    rows = daily.join(F.broadcast(last_per_month), F.trunc(daily["date"], "month") == last_per_month["month_start"])
    per_key = rows.groupBy(key, "month_start", "as_of").agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("date"), F.col(value).cast("bigint")))).alias("_m"),
        F.min("date").alias("first_found_date"),
    )
    arr = F.transform(
        F.sequence(F.lit(1), F.dayofmonth("as_of")),
        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(fill).cast("bigint")),
    )
    return per_key.select(
        key, F.col("as_of").alias("date_partition"), "month_start", arr.alias("hit_array"), "first_found_date"
    )


def padded(array: Column, size: int, element_type: str) -> Column:
    """The array with zeros added up to ``size`` elements."""
    missing = F.greatest(F.lit(size) - F.size(array), F.lit(0))
    return F.concat(array, F.array_repeat(F.lit(0).cast(element_type), missing))


def upsert_metric_slot(
    current: DataFrame | None,
    counts_today: DataFrame,
    keys: Sequence[str],
    day: dt.date,
    metrics: dict[str, str],
    element_type: str = "float",
) -> DataFrame:
    """Insert-or-update one day's slot of monthly metric arrays; idle slots are 0.

    ``current`` holds the month's rows (keys, month_start, one array column per metric);
    ``counts_today`` holds (keys, one value column per metric). Keys new this month are
    inserted, existing ones get the slot written by day index, so rerunning a day changes
    nothing. Every row of the month is padded to its latest slot, also when an earlier day is
    loaded again.
    """
    keys = list(keys)
    month = day.replace(day=1)
    slot = day.day
    today = counts_today.select(*keys, *[F.col(src).alias(f"_t_{arr}") for arr, src in metrics.items()])
    latest = slot
    if current is not None:
        # All rows of a month are equally long, so any one tells its latest slot.
        sizes = current.select(*[F.size(arr) for arr in metrics]).first() or ()
        latest = max([slot, *sizes])
    if current is None:
        joined = today
        for arr in metrics:
            joined = joined.withColumn(arr, F.lit(None).cast(f"array<{element_type}>"))
    else:
        joined = current.select(*keys, *metrics.keys()).join(today, keys, "full_outer")
    cols = [
        padded(set_slot(F.col(arr), slot, F.coalesce(F.col(f"_t_{arr}"), F.lit(0)), element_type, 0), latest, element_type).alias(arr)
        for arr in metrics
    ]
    return joined.select(*keys, F.lit(month).cast("date").alias("month_start"), *cols)


def sum_array_slots(df: DataFrame, by: Sequence[str], array: str, n: int, names: Sequence[str], fill=0) -> DataFrame:
    """Sum the first ``n`` slots of an array column per group; a NULL or missing slot counts ``fill``."""
    return df.groupBy(*by).agg(
        *[
            F.sum(F.coalesce(F.get(F.col(array), i), F.lit(fill))).cast("bigint").alias(names[i])
            for i in range(n)
        ]
    )


def arrays_to_daily(df: DataFrame, by: Sequence[str], month: str, array: str, value: str = "value") -> DataFrame:
    """Element-wise sum of monthly arrays across keys, as one row per group and date."""
    return (
        df.select(*by, month, F.posexplode(array).alias("pos", "_v"))
        .groupBy(*by, F.date_add(F.col(month), F.col("pos")).alias("date"))
        .agg(F.sum("_v").cast("double").alias(value))
    )


# --- growth accounting -------------------------------------------------------------------------


def _daily_state(active: Column, gap: Column, is_first: Column) -> Column:
    return (
        F.when(is_first, F.lit("New"))
        .when(active & (gap == 1), F.lit("Retained"))
        .when(active, F.lit("Resurrected"))
        .when(gap == 1, F.lit("Churned"))
        .otherwise(F.lit("Stale"))
    )


def _weekly_state(active: Column, gap: Column, is_first: Column) -> Column:
    return (
        F.when(is_first, F.lit("New"))
        .when(active & (gap <= 7), F.lit("Retained"))
        .when(active, F.lit("Resurrected"))
        .when(gap <= 7, F.lit("Retained"))
        .when(gap == 8, F.lit("Churned"))
        .otherwise(F.lit("Stale"))
    )


def growth_accounting_step(prev: DataFrame | None, active_today: DataFrame, key: str, day: dt.date) -> DataFrame:
    """Advance the lifecycle table one day: first and last active dates, date list and states.

    ``gap`` is ``day`` minus the last active date before it. Daily: New, Retained (gap 1),
    Resurrected, Churned (idle, gap 1) or Stale. Weekly uses a 7-day tolerance and turns
    Churned on the eighth idle day.
    """
    d = _date(day)
    today = active_today.select(key).distinct().withColumn("_active", F.lit(True))
    if prev is None:
        joined = today.select(
            key,
            "_active",
            F.lit(None).cast("date").alias("first_active_date"),
            F.lit(None).cast("date").alias("last_active_date"),
            F.lit(None).cast("array<date>").alias("dates_active"),
        )
    else:
        joined = prev.select(key, "first_active_date", "last_active_date", "dates_active").join(
            today, key, "full_outer"
        )
    active = F.coalesce(F.col("_active"), F.lit(False))
    is_first = F.col("first_active_date").isNull()
    gap = F.datediff(d, F.col("last_active_date"))
    history = F.coalesce(F.col("dates_active"), empty_array("date"))
    return joined.select(
        key,
        d.alias("date"),
        F.coalesce(F.col("first_active_date"), d).alias("first_active_date"),
        F.when(active, d).otherwise(F.col("last_active_date")).alias("last_active_date"),
        _daily_state(active, gap, is_first).alias("daily_active_state"),
        _weekly_state(active, gap, is_first).alias("weekly_active_state"),
        F.when(active, F.concat(history, F.array(d))).otherwise(history).alias("dates_active"),
    )


def growth_accounting_backfill(days: DataFrame, key: str, end: dt.date | Column, date_col: str = "date") -> DataFrame:
    """Lifecycle states for every key and every day from its first activity to ``end``, in one pass.

    One window per key over its active days only: each active day yields its own row and
    the idle days up to the next active day (or ``end``), so no date series is joined and
    the work is linear in the output.
    """
    e = _date(end)
    w = Window.partitionBy(key).orderBy(date_col)
    base = (
        days.where(F.col(date_col) <= e)
        .select(key, date_col)
        .withColumn("_prev", F.lag(date_col).over(w))
        .withColumn("_next", F.lead(date_col).over(w))
        .withColumn("first_active_date", F.min(date_col).over(Window.partitionBy(key)))
    )
    until = F.coalesce(F.date_sub(F.col("_next"), 1), e)
    rows = base.select(
        key,
        "first_active_date",
        F.col(date_col).alias("last_active_date"),
        "_prev",
        F.explode(F.sequence(F.col(date_col), until)).alias("date"),
    )
    active = F.col("date") == F.col("last_active_date")
    gap = F.when(active, F.datediff(F.col("date"), F.col("_prev"))).otherwise(
        F.datediff(F.col("date"), F.col("last_active_date"))
    )
    is_first = F.col("date") == F.col("first_active_date")
    return rows.select(
        key,
        "date",
        "first_active_date",
        "last_active_date",
        _daily_state(active, gap, is_first).alias("daily_active_state"),
        _weekly_state(active, gap, is_first).alias("weekly_active_state"),
    )


def retention_curve(states: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows and share active per days since first activity (a J-curve), optionally per group."""
    since = F.datediff(F.col("date"), F.col("first_active_date")).alias("days_since_first_active")
    active = F.col("daily_active_state").isin("New", "Retained", "Resurrected")
    return (
        states.groupBy(*by, since)
        .agg(
            F.count(F.lit(1)).alias("number_of_users"),
            (F.count_if(active) / F.count(F.lit(1))).cast("double").alias("pct_active"),
        )
    )


def retention_from_days(days: DataFrame, key: str, end: dt.date | Column, date_col: str = "date") -> DataFrame:
    """The retention curve straight from distinct (key, date) rows, up to ``end``.

    Active users are counted by first date and days since. Each first date then adds its users to
    all days it has reached by ``end``, so idle days never become rows of a user.
    """
    e = _date(end)
    first = F.min(date_col).over(Window.partitionBy(key))
    counts = days.where(F.col(date_col) <= e).select(first.alias("_first"), F.datediff(date_col, first).alias("_since"))
    counts = counts.groupBy("_first", "_since").agg(F.count(F.lit(1)).alias("_n"))

    def point(since: Column, users: Column, active: Column) -> Column:
        return F.struct(since.alias("since"), users.alias("users"), active.alias("active"))

    n, none = F.col("_n"), F.lit(0).cast("bigint")
    reached = F.transform(F.sequence(F.lit(0), F.datediff(e, "_first")), lambda k: point(k, n, F.when(k == 0, n).otherwise(none)))
    points = F.when(F.col("_since") == 0, reached).otherwise(F.array(point(F.col("_since"), none, n)))
    return (
        counts.select(F.explode(points).alias("p"))
        .groupBy(F.col("p.since").alias("days_since_first_active"))
        .agg(F.sum("p.users").alias("number_of_users"), (F.sum("p.active") / F.sum("p.users")).alias("pct_active"))
    )


def weekly_cohorts(days: DataFrame, key: str, date_col: str = "date") -> DataFrame:
    """Retention by weekly cohort: users first active in a week, and how many are active k weeks later.

    Weeks start on Monday. One window per key finds its first day; after that the rows are
    one per key and week, and the per-cohort totals are a small aggregate.
    """
    first = F.min(date_col).over(Window.partitionBy(key))
    weekly = days.select(
        key,
        F.date_trunc("week", first).cast("date").alias("cohort_week"),
        F.date_trunc("week", F.col(date_col)).cast("date").alias("_week"),
    ).distinct()
    counts = weekly.groupBy(
        "cohort_week", (F.datediff("_week", "cohort_week") / 7).cast("int").alias("weeks_since_first")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("active_users"))
    size = Window.partitionBy("cohort_week")
    cohort_users = F.max(F.when(F.col("weeks_since_first") == 0, F.col("active_users"))).over(size)
    return counts.select(
        "cohort_week",
        "weeks_since_first",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).cast("double").alias("pct_active"),
    )
