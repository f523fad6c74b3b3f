"""Analytical patterns: funnels, grouping-set dashboards, rolling trends, streaks and stretches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patternworks.session import checkpoint_root


def funnel_conversion(
    events: DataFrame,
    user: str,
    ts: str,
    step: str,
    target: str,
    min_hits: int = 100,
    by: Sequence[str] = (),
    min_rate: float | None = 0.0,
    include_last: bool = False,
) -> DataFrame:
    """Per step value, the share of hits followed later the same day by the same user reaching ``target``.

    A hit is a distinct (user, ts, step). It counts only when the user has a strictly later
    row that day, and converts when one of those later rows is the target. Instead of a
    self-join on (user, day), the latest time and the latest target time of each user-day
    come from one aggregate that is combined map-side, so a hot user-day never has to fit
    in one task; the join back to the hits is an equi-join AQE can split when skewed.
    ``by`` adds grouping columns (part of a hit's identity); only groups with more than
    ``min_hits`` hits and a rate above ``min_rate`` (when given) are returned.
    ``include_last`` also counts each user's last hits of a day, which can't convert.
    """
    by = list(by)
    hits = (
        events.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .select(user, ts, step, *by, F.to_date(F.col(ts)).alias("_day"))
        .distinct()
    )
    bounds = hits.groupBy(user, "_day").agg(
        F.max(ts).alias("_last"),
        F.max(F.when(F.col(step) == F.lit(target), F.col(ts))).alias("_last_target"),
    )
    joined = hits.join(bounds, [user, "_day"])
    counted = joined.groupBy(*by, step).agg(
        F.count_if(F.lit(True) if include_last else F.col(ts) < F.col("_last")).cast("bigint").alias("hits"),
        F.count_if(F.col(ts) < F.col("_last_target")).cast("bigint").alias("_converted"),
    )
    out = counted.where(F.col("hits") > F.lit(max(min_hits, 0))).select(
        *by, step, "hits", (F.col("_converted") / F.col("hits")).cast("double").alias("conversion_rate")
    )
    return out.where(F.col("conversion_rate") > F.lit(min_rate)) if min_rate is not None else out


def grouping_sets_dashboard(
    df: DataFrame,
    dims: Sequence[str],
    sets: Sequence[Sequence[str]],
    labels: Sequence[str],
    measure: Column | None = None,
    measure_name: str = "number_of_hits",
    unknown: str = "unknown",
    overall: str = "(overall)",
) -> DataFrame:
    """Counts at several grains in one scan (Spark's Expand), with a level label per set.

    NULL inputs read ``unknown``; a column rolled up in a set reads ``overall``.
    """
    dims = list(dims)
    filled = df.select(*[F.coalesce(F.col(d), F.lit(unknown)).alias(d) for d in dims], *([] if measure is None else [measure.alias("_m")]))
    agg = F.count(F.lit(1)) if measure is None else F.sum("_m")
    grouped = filled.groupingSets([[F.col(c) for c in s] for s in sets], *dims).agg(
        agg.cast("bigint").alias(measure_name), F.grouping_id(*dims).alias("_gid")
    )
    level = None
    n = len(dims)
    for s, label in zip(sets, labels):
        gid = sum(1 << (n - 1 - i) for i, d in enumerate(dims) if d not in s)
        cond = F.col("_gid") == F.lit(gid)
        level = F.when(cond, F.lit(label)) if level is None else level.when(cond, F.lit(label))
    out_dims = [
        F.when(F.col("_gid").bitwiseAND(F.lit(1 << (n - 1 - i))) != 0, F.lit(overall)).otherwise(F.col(d)).alias(d)
        for i, d in enumerate(dims)
    ]
    return grouped.select(level.alias("aggregation_level"), *out_dims, measure_name)


def rolling_trends(
    daily: DataFrame,
    keys: Sequence[str],
    date: str,
    count: str = "count",
    min_total: int = 500,
    window_rows: int = 7,
    previous: tuple[int, int] = (-13, -6),
    calendar: bool = False,
) -> DataFrame:
    """Per group of ``keys``, rows ordered by date with running, monthly, overall and rolling sums.

    The frames count rows, not days: the rolling sum covers this and the previous
    ``window_rows - 1`` rows, the previous-week sum rows ``previous`` (NULL if none).
    With ``calendar`` both cover that many days instead, whether or not each has a row, and the
    previous week ends where the current one begins.
    Runs after reduction to one row per group and date, so a window partition holds at
    most one row per day.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date)))
    if calendar:
        week, before = w.rangeBetween(1 - window_rows, 0), w.rangeBetween(1 - 2 * window_rows, -window_rows)
    else:
        week, before = w.rowsBetween(1 - window_rows, 0), w.rowsBetween(*previous)
    c = F.col(count)
    month_w = Window.partitionBy(*keys, F.trunc(F.col(date), "month"))
    total_w = Window.partitionBy(*keys)
    prev_sum = F.sum(c).over(before)
    prev_n = F.count(c).over(before)
    out = daily.select(
        *keys,
        date,
        c.cast("bigint").alias(count),
        F.sum(c).over(week).cast("bigint").alias("weekly_rolling_count"),
        F.when(prev_n > 0, prev_sum).cast("bigint").alias("previous_weekly_rolling_count"),
        F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("rolling_cumulative_sum"),
        F.sum(c).over(month_w).cast("bigint").alias("monthly_cumulative_sum"),
        F.sum(c).over(total_w).cast("bigint").alias("total_cumulative_sum"),
    )
    return out.select(
        "*",
        (F.col(count) / F.col("monthly_cumulative_sum")).cast("double").alias("pct_of_month"),
        (F.col(count) / F.col("total_cumulative_sum")).cast("double").alias("pct_of_total"),
    ).where(F.col("total_cumulative_sum") > min_total)


def numbered_rows(df: DataFrame, key: str, order: Sequence[str], slices: int | None = None) -> DataFrame:
    """``df`` with ``_n``, the row's position (from 0) within its key, for keys of any size.

    Rows are range-partitioned by key and order. Each slice numbers its own rows, and the sizes of
    the slices before it give the offset.
    """
    checkpoint_root(df.sparkSession)
    count = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that every later use sees the same slices.
    rows = df.repartitionByRange(count, key, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(F.col(key).alias("_key"), F.col("_slice").alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_key", "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order)) - 1
    placed = rows.withColumn("_place", place)
    same = (F.col("_slice") == F.col("_part")) & F.col(key).eqNullSafe(F.col("_key"))
    return placed.join(offsets, same).select(*df.columns, (F.col("_place") + F.col("_before")).alias("_n"))


def best_stretch(
    df: DataFrame, key: str, order: Sequence[str], measure: str, n: int = 90, block: int = 100_000, slices: int | None = None
) -> DataFrame:
    """Per key, the largest sum of ``measure`` over any ``n`` consecutive rows (fewer at the start).

    A key's rows are cut into blocks of ``block`` rows (``n`` at least). The last ``n - 1`` rows of a
    block are also given to the next one, so no task holds more than a block and no stretch is missed.
    """
    if block < n:
        raise ValueError(f"a block of {block} rows can't hold a stretch of {n}")
    own = F.floor(F.col("_n") / block)
    lent = F.when(F.col("_n") % block > block - n, own + 1)
    rows = numbered_rows(df.select(key, *order, measure), key, order, slices)
    dealt = rows.select(key, measure, "_n", own.alias("_own"), F.explode(F.array_compact(F.array(own, lent))).alias("_block"))
    w = Window.partitionBy(key, "_block").orderBy("_n").rowsBetween(1 - n, 0)
    return (
        dealt.select(key, "_own", "_block", F.sum(measure).over(w).alias("_s"))
        .where("_own = _block")
        .groupBy(key)
        .agg(F.max("_s").cast("bigint").alias(f"max_{measure}_{n}"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def longest_streak(df: DataFrame, key: str, order: Sequence[str], condition: Column) -> DataFrame:
    """Per key, the longest run of consecutive rows meeting ``condition`` (NULL breaks a run).

    A running count of failures numbers the runs; each run's length is its count of
    successes, so one window and two aggregates replace any self-join.
    """
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ok = F.coalesce(condition, F.lit(False))
    runs = df.select(key, ok.alias("_ok"), F.sum(F.when(ok, 0).otherwise(1)).over(w).alias("_run"))
    per_run = runs.groupBy(key, "_run").agg(F.count_if("_ok").alias("_len"), F.count(F.lit(1)).alias("_rows"))
    return per_run.groupBy(key).agg(
        F.max("_len").cast("bigint").alias("longest_streak"), F.sum("_rows").cast("bigint").alias("rows")
    )


def keep_max(df: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``measure`` equals the largest value (per ``by`` group); ties all kept.

    The maxima are one small aggregate (one row per group) joined back on equality, so
    no global window pulls every row into one partition.
    """
    by = list(by)
    best = df.where(F.col(measure).isNotNull()).groupBy(*by).agg(F.max(measure).alias("_best"))
    if not by:
        best_value = best.select("_best")
        return df.join(F.broadcast(best_value), F.col(measure) == F.col("_best")).drop("_best")
    cond = [df[c].eqNullSafe(best[c]) for c in by] + [df[measure] == best["_best"]]
    return df.join(best, cond).select(df["*"])
