"""Cumulative dimensions and type-2 slowly changing dimensions.

A cumulative dimension keeps one row per entity and period with the entity's whole
history in an array. It can be advanced one period at a time (``cumulate_*``) or built
for every period in one pass (``*_backfill``): the one-pass form groups each entity's
rows once (bounded by the number of periods it has) and derives every snapshot by
filtering that array, so it needs one shuffle and no join to a period series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patternworks.functions.columns import classify_tiers, empty_array


def period_spine(first: Column, last: Column, name: str) -> Column:
    """Every period from ``first`` to ``last`` inclusive (nothing when ``first`` > ``last``)."""
    return F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))).alias(name)


# --- cumulative dimension -----------------------------------------------------------------------


def cumulate_dimension(
    prev: DataFrame | None,
    current: DataFrame,
    key: str,
    period_col: str,
    period: int,
    static: Sequence[str],
    stats: Sequence[str],
    measure: str,
    tiers: Sequence[tuple[float, str]],
    history: str = "seasons",
    tier_col: str = "scoring_class",
) -> DataFrame:
    """Advance a cumulative snapshot by one period.

    Static columns keep their first non-NULL value; active keys append a stats struct and
    are re-tiered from this period's ``measure``; inactive keys keep history and tier.
    ``years_since_last_active`` is 0 when active, else the previous value plus one.
    """
    stats_struct = F.struct(*[F.col(f"_c.{s}").alias(s) for s in stats])
    cur = current.select(key, *static, *stats).alias("_c")
    if prev is None:
        p = None
        joined = cur
    else:
        p = prev.alias("_p")
        joined = p.join(cur, F.col(f"_p.{key}") == F.col(f"_c.{key}"), "full_outer")
    active = F.col(f"_c.{key}").isNotNull()

    def prev_col(name):
        return F.col(f"_p.{name}") if p is not None else F.lit(None)

    hist_type = current.select(F.struct(*stats).alias("s")).schema["s"].dataType.simpleString()
    history_prev = F.coalesce(prev_col(history), empty_array(hist_type)) if p is not None else empty_array(hist_type)
    return joined.select(
        F.coalesce(F.col(f"_c.{key}"), prev_col(key)).alias(key),
        F.lit(period).cast("int").alias(period_col),
        *[F.coalesce(prev_col(s), F.col(f"_c.{s}")).alias(s) for s in static],
        F.when(active, F.concat(history_prev, F.array(stats_struct))).otherwise(history_prev).alias(history),
        F.when(active, classify_tiers(F.col(f"_c.{measure}"), tiers)).otherwise(prev_col(tier_col)).alias(tier_col),
        F.when(active, F.lit(0)).otherwise(prev_col("years_since_last_active") + 1).cast("int").alias(
            "years_since_last_active"
        ),
        active.alias("is_active"),
    )


def backfill_dimension(
    facts: DataFrame,
    key: str,
    period: str,
    end: int,
    static: Sequence[str],
    stats: Sequence[str],
    measure: str,
    tiers: Sequence[tuple[float, str]],
    history: str = "seasons",
    tier_col: str = "scoring_class",
    periods: Sequence[int] | None = None,
    current_col: str = "current_season",
) -> DataFrame:
    """Every snapshot from each key's first period to ``end`` in one pass (equal to stepping).

    ``periods`` restricts the output to some snapshots (e.g. only the latest).
    """
    rows = facts.select(key, F.struct(F.col(period).alias("_period"), *static, *stats).alias("_r"))
    per_key = rows.groupBy(key).agg(F.sort_array(F.collect_list("_r")).alias("_all"))
    first = F.col("_all")[0]["_period"]
    spined = per_key.select(key, "_all", period_spine(first, F.lit(end), "_s"))
    if periods is not None:
        spined = spined.where(F.col("_s").isin(list(periods)))
    hist = F.filter(F.col("_all"), lambda x: x["_period"] <= F.col("_s"))
    last = F.try_element_at(hist, F.lit(-1))

    def first_non_null(c):
        return F.try_element_at(F.filter(hist, lambda x: x[c].isNotNull()), F.lit(1))[c]

    return spined.select(
        key,
        F.col("_s").cast("int").alias(current_col),
        *[first_non_null(s).alias(s) for s in static],
        F.transform(hist, lambda x: F.struct(*[x[s].alias(s) for s in stats])).alias(history),
        classify_tiers(last[measure], tiers).alias(tier_col),
        (F.col("_s") - last["_period"]).cast("int").alias("years_since_last_active"),
        (last["_period"] == F.col("_s")).alias("is_active"),
    )


def unnest_history(snapshot: DataFrame, key: str, history: str) -> DataFrame:
    """History array back to one row per element; an empty array gives no row."""
    return snapshot.select(key, F.inline(history))


def history_ratio(snapshot: DataFrame, key: str, history: str, field: str) -> DataFrame:
    """Latest over first value of a history field; a first value of 0 divides by 1."""
    first = F.try_element_at(F.col(history), F.lit(1))[field]
    latest = F.try_element_at(F.col(history), F.lit(-1))[field]
    return snapshot.select(
        key,
        first.alias(f"first_{field}"),
        latest.alias(f"latest_{field}"),
        (latest.cast("double") / F.when(first == 0, F.lit(1.0)).otherwise(first.cast("double"))).alias("improvement"),
    )


# --- cumulative collections (many items per period) -------------------------------------------


def cumulate_collections(
    prev: DataFrame | None,
    items: DataFrame,
    key: str,
    period_col: str,
    period: int,
    item_fields: Sequence[str],
    order_fields: Sequence[str],
    name_col: str,
    measure: str,
    tiers: Sequence[tuple[float, str]],
    history: str = "films",
    tier_col: str = "quality_class",
) -> DataFrame:
    """Advance a snapshot whose entities have many items per period.

    This period's items are appended in ``order_fields`` order; the tier comes from the
    mean ``measure`` of this period's items (kept from before when inactive); the name is
    the one on the item that sorts last in ``order_fields`` this period.
    """
    order = list(order_fields)
    sort_struct = F.struct(*[F.col(c).alias(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in item_fields])
    today = items.groupBy(key).agg(
        F.sort_array(F.collect_list(sort_struct)).alias("_sorted"),
        F.avg(measure).alias("_mean"),
        F.max_by(F.col(name_col), F.struct(*[F.col(c) for c in order])).alias("_name"),
    )
    new_items = F.transform(F.col("_sorted"), lambda x: F.struct(*[x[f"_v_{c}"].alias(c) for c in item_fields]))
    item_type = items.select(F.struct(*item_fields).alias("s")).schema["s"].dataType.simpleString()
    if prev is None:
        joined = today.withColumn(history, F.lit(None).cast(f"array<{item_type}>")).withColumn(
            name_col, F.lit(None).cast("string")
        ).withColumn(tier_col, F.lit(None).cast("string"))
    else:
        joined = prev.select(key, name_col, history, tier_col).join(today, key, "full_outer")
    active = F.col("_sorted").isNotNull()
    hist = F.coalesce(F.col(history), empty_array(item_type))
    return joined.select(
        key,
        F.when(active, F.col("_name")).otherwise(F.col(name_col)).alias(name_col),
        F.lit(period).cast("int").alias(period_col),
        F.when(active, F.concat(hist, new_items)).otherwise(hist).alias(history),
        F.when(active, classify_tiers(F.col("_mean"), tiers)).otherwise(F.col(tier_col)).alias(tier_col),
        active.alias("is_active"),
    )


# --- slowly changing dimensions ------------------------------------------------------------------


def scd2_backfill(
    snapshots: DataFrame,
    key: str,
    period: str,
    tracked: Sequence[str],
    current: Column,
    start_col: str,
    end_col: str,
    current_col: str,
) -> DataFrame:
    """Collapse consecutive periods with equal tracked values (NULLs equal) into inclusive runs.

    A missing period does not break a run. One window per key numbers the runs with a
    running sum of change flags; one aggregate then takes each run's first and last period.
    """
    w = Window.partitionBy(key).orderBy(period)
    same = None
    for c in tracked:
        term = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = term if same is None else same & term
    changed = F.when(F.lag(period).over(w).isNull(), F.lit(1)).when(same, F.lit(0)).otherwise(F.lit(1))
    runs = snapshots.select(key, period, *tracked, changed.alias("_chg")).withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy(key, "_run", *tracked).agg(
        F.min(period).cast("int").alias(start_col), F.max(period).cast("int").alias(end_col)
    ).select(key, *tracked, start_col, end_col, current.cast("int").alias(current_col))


def scd2_step(
    prev_scd: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    period: int,
    start_col: str,
    end_col: str,
    current_col: str,
) -> DataFrame:
    """Advance a type-2 history by one period from the previous history and this period's snapshot.

    Closed rows pass through; an open row (ending the period before) extends when its key
    has equal tracked values (NULLs equal), stays and gains a new (period, period) row when
    they changed, and stays unchanged when the key is absent. New keys open a row. All rows
    are stamped with ``period``. Only open rows meet the snapshot in one full outer join.
    """
    tracked = list(tracked)
    snap = snapshot.select(key, *tracked)
    cols = [key, *tracked, start_col, end_col]

    def stamp(df):
        return df.select(*cols, F.lit(period).cast("int").alias(current_col))

    new_row = F.struct(
        F.col(f"_s.{key}").alias(key),
        *[F.col(f"_s.{c}").alias(c) for c in tracked],
        F.lit(period).cast("int").alias(start_col),
        F.lit(period).cast("int").alias(end_col),
    )
    if prev_scd is None:
        return stamp(snap.alias("_s").select(F.inline(F.array(new_row))))
    closed = prev_scd.where(F.col(end_col) < F.lit(period - 1)).select(*cols)
    open_rows = prev_scd.where(F.col(end_col) >= F.lit(period - 1)).select(*cols).alias("_o")
    joined = open_rows.join(snap.alias("_s"), F.col(f"_o.{key}") == F.col(f"_s.{key}"), "full_outer")
    same = None
    for c in tracked:
        term = F.col(f"_o.{c}").eqNullSafe(F.col(f"_s.{c}"))
        same = term if same is None else same & term
    has_open = F.col(f"_o.{key}").isNotNull()
    in_snap = F.col(f"_s.{key}").isNotNull()
    old_row = F.struct(
        F.col(f"_o.{key}").alias(key),
        *[F.col(f"_o.{c}").alias(c) for c in tracked],
        F.col(f"_o.{start_col}").alias(start_col),
        F.when(in_snap & same, F.lit(period)).otherwise(F.col(f"_o.{end_col}")).cast("int").alias(end_col),
    )
    rows = (
        F.when(has_open & in_snap & ~same, F.array(old_row, new_row))
        .when(has_open, F.array(old_row))
        .otherwise(F.array(new_row))
    )
    advanced = joined.select(F.inline(rows))
    return stamp(closed.unionByName(advanced))


def state_transitions(snapshots: DataFrame, key: str, period: str, active: str = "is_active") -> DataFrame:
    """Career state per key and period from this and the previous period's activity."""
    w = Window.partitionBy(key).orderBy(period)
    before = F.lag(active).over(w)
    now = F.col(active)
    state = (
        F.when(before.isNull(), F.lit("New"))
        .when(before & ~now, F.lit("Retired"))
        .when(before & now, F.lit("Continued Playing"))
        .when(~before & now, F.lit("Returned from Retirement"))
        .otherwise(F.lit("Stayed Retired"))
    )
    return snapshots.select(key, period, active, state.alias("state"))


def as_of(facts: DataFrame, history: DataFrame, key: str, period: str, start_col: str = "start_season", end_col: str = "end_season") -> DataFrame:
    """Each fact with the columns of its key's history run that was valid in the fact's ``period``.

    Runs of one key must not overlap. A fact without a run, or without a key, keeps its row with nulls.
    """
    runs = history.withColumnRenamed(key, "_key")
    valid = (F.col(key) == F.col("_key")) & F.col(period).between(F.col(start_col), F.col(end_col))
    return facts.join(runs, valid, "left").drop("_key", start_col, end_col)
