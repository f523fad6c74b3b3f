"""Shared plumbing of the jobs: loading, materialising, period spans and step loops."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patternworks.session import work_dir
from patternworks.sources.sinks import read_parts, rebalanced, replace_part
from patternworks.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def unique_devices(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The device catalogue (device_id plus ``columns``, default all) with repeated copies removed.

    Rows equal in device_id are whole copies, so a distinct over just the needed columns
    (a hash aggregate combined map-side, reading only those columns) is exact.
    """
    devices = load(spark, data_dir, "devices")
    if columns is not None:
        devices = devices.select("device_id", *columns)
    return devices.distinct()


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: cuts lineage and survives executor loss."""
    out = rebalanced(df, list(partition_by)) if partition_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.select(*[c for c in df.columns if c not in partition_by],
                                                  *partition_by).schema).parquet(path).select(*df.columns)


def span(df: DataFrame, column: str) -> tuple:
    """Smallest and largest value of a column (one aggregate row to the driver)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct values of a low-cardinality period column (dates or seasons of the data)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def advance_period(
    spark: SparkSession,
    table: str,
    part_col: str,
    period,
    previous_period,
    step: Callable[[DataFrame | None, object], DataFrame],
    columns: Sequence[str],
    schema: StructType | None = None,
) -> StructType:
    """One step of a partitioned snapshot table: read the previous period's partition, write this one.

    The previous partition is read from its own folder with the step's output schema, so
    nothing else in the table is listed. When the table holds no earlier period yet, the step
    starts from nothing; when it does but the previous one is missing, the step fails rather
    than restart every history. Only ``period``'s partition is replaced, by a new version of
    it, so rerunning a period is idempotent; ``read_parts`` reads the table. Returns the
    table's schema, which callers may pass back in.
    """
    schema = schema or step(None, period).select(*columns).schema
    prev_df = None
    if previous_period is not None:
        prev_df = read_parts(spark, table, part_col, schema, previous_period)
        if prev_df is None:
            stored = read_parts(spark, table, part_col, schema)
            if stored is not None and not stored.where(F.col(part_col) < F.lit(period)).isEmpty():
                raise ValueError(f"{table} has earlier periods but not {previous_period}: load that one before {period}")
    replace_part(step(prev_df, period).select(*columns), table, part_col, period)
    return schema


def run_steps(
    spark: SparkSession,
    table: str,
    part_col: str,
    periods: Sequence,
    step: Callable[[DataFrame | None, object], DataFrame],
    columns: Sequence[str],
    previous: Callable[[object], object] | None = None,
) -> DataFrame:
    """Advance a partitioned snapshot table one period at a time and return the whole table.

    For each period the step reads the previous period's partition (``previous(p)``, by
    default the prior entry of ``periods``) and writes period ``p`` as its own partition
    (see ``advance_period``). Every step's input is a written partition, so plans stay one
    step long.
    """
    if not periods:
        raise ValueError("no periods to load")
    prior = None
    schema = None
    for p in periods:
        schema = advance_period(spark, table, part_col, p, previous(p) if previous else prior, step, columns, schema)
        prior = p
    return read_parts(spark, table, part_col, schema).select(*columns)


def scratch(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)
