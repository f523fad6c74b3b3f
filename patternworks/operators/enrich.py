"""Event enrichment with the device dimension and per-user / per-device rollups.

Dimension joins are plain equi-joins: Spark's adaptive execution turns them into
broadcast joins at run time only when the dimension measures under the broadcast
threshold, and keeps a shuffled join otherwise, so a growing dimension never has to fit
in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternworks.sources.sinks import broadcast_if_small


def enrich_events(
    events: DataFrame,
    dim: DataFrame,
    on: str,
    event_cols: Sequence[str],
    dim_cols: Sequence[str],
    defaults: dict[str, str] | None = None,
    upper: Sequence[str] = (),
    require: Sequence[str] = (),
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Inner-join events to a dimension, dropping rows with a NULL in ``require``.

    ``defaults`` replaces NULL in the named event columns; ``upper`` upper-cases the named
    dimension columns (NULL stays NULL). With ``max_broadcast_rows`` the dimension is
    broadcast explicitly when its row count is within that bound.
    """
    defaults = defaults or {}
    cond = None
    for c in require:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    ev = events.where(cond) if cond is not None else events
    right = dim.select(on, *dim_cols)
    if max_broadcast_rows is not None:
        joined = broadcast_enrich(ev, [(right, on, "inner")], max_broadcast_rows)
    else:
        joined = ev.join(right, on, "inner")
    cols = []
    for c in event_cols:
        col = F.col(c)
        if c in defaults:
            col = F.coalesce(col, F.lit(defaults[c]))
        cols.append(col.alias(c))
    for c in dim_cols:
        col = F.upper(F.col(c)) if c in upper else F.col(c)
        cols.append(col.alias(c))
    return joined.select(*cols)


def broadcast_enrich(
    fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]], max_rows: int = 1_000_000
) -> DataFrame:
    """Join a fact to dimensions, broadcasting each dimension whose row count is within ``max_rows``.

    This works even where automatic broadcasting is switched off. A larger dimension falls
    back to a shuffled join. ``dims`` holds (dimension, key, join type) triples.
    """
    out = fact
    for dim, on, how in dims:
        side, _ = broadcast_if_small(dim, max_rows)
        out = out.join(side, on, how)
    return out


def enrich_events_left(
    events: DataFrame,
    dim: DataFrame,
    on: str,
    renames: dict[str, str],
    ts: str,
    date_col: str = "event_date",
) -> DataFrame:
    """Keep every event, add renamed dimension columns where the key is known, add the event date."""
    right = dim.select(on, *[F.col(src).alias(dst) for src, dst in renames.items()])
    return events.join(right, on, "left").select(
        *events.columns, *renames.values(), F.to_date(F.col(ts)).alias(date_col)
    )


def user_device_activity(events: DataFrame, user: str, device: str, collect: str) -> DataFrame:
    """Event count and sorted distinct non-null ``collect`` values per (user, device)."""
    return (
        events.where(F.col(user).isNotNull() & F.col(device).isNotNull())
        .groupBy(user, device)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("event_count"),
            F.sort_array(F.collect_set(collect)).alias("hosts"),
        )
    )


def user_device_rollup(activity: DataFrame, user: str, device: str, count: str = "event_count") -> DataFrame:
    """Per user: the busiest device's count, the true total and the sorted distinct devices."""
    return activity.groupBy(user).agg(
        F.max(count).cast("bigint").alias("max_device_hits"),
        F.sum(count).cast("bigint").alias("total_hits"),
        F.sort_array(F.collect_set(device)).alias("devices"),
        F.count_distinct(device).cast("int").alias("num_devices"),
    )


def device_user_rollup(pairs: DataFrame, dim: DataFrame, device: str, user: str, dim_cols: Sequence[str]) -> DataFrame:
    """Per device (and its dimension attributes): sorted distinct users and their number."""
    joined = pairs.select(user, device).distinct().join(dim.select(device, *dim_cols), device, "inner")
    return joined.groupBy(device, *dim_cols).agg(
        F.sort_array(F.collect_set(user)).alias("users"),
        F.count_distinct(user).cast("int").alias("num_users"),
    )
