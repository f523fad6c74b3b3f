"""Table writers and readers on small rows built here: partition replacement, layouts, stats, CSV."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from patternworks.operators.quality import conform_schema
from patternworks.session import work_dir
from patternworks.sources.sinks import (
    read_partition,
    table_file_stats,
    with_time_grain,
    write_partitions,
    write_sorted,
)


def _rows(spark):
    base = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, f"h{i % 3}", base + dt.timedelta(hours=17 * i)) for i in range(60)],
        "id bigint, host string, event_time timestamp_ntz",
    )


def test_partition_rewrite_replaces_only_its_partition(spark):
    path = work_dir(spark, "test_partitions") + "/t"
    df = with_time_grain(_rows(spark), "event_time", "day", "event_date")
    write_partitions(df, path, ["event_date"])
    day = dt.date(2025, 1, 3)
    before = spark.read.parquet(path).count()
    write_partitions(df.where(F.col("event_date") == day).where(F.col("id") % 2 == 0), path, ["event_date"])
    after = spark.read.parquet(path)
    kept = df.where(F.col("event_date") != day).count()
    assert after.where(F.col("event_date") != day).count() == kept
    assert after.count() < before
    one = read_partition(spark, path, df.schema, "event_date", day)
    assert one.count() == df.where((F.col("event_date") == day) & (F.col("id") % 2 == 0)).count()
    missing = read_partition(spark, path, df.schema, "event_date", dt.date(1999, 1, 1))
    assert missing.count() == 0


def test_month_grain_partitions(spark):
    out = with_time_grain(_rows(spark), "event_time", "month").select("event_month").distinct().collect()
    assert sorted(r.event_month for r in out) == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]


def test_sorted_layouts_read_back_the_same_rows(spark):
    base = work_dir(spark, "test_layouts")
    df = _rows(spark)
    paths = {"unsorted": f"{base}/u", "local": f"{base}/l", "global": f"{base}/g"}
    df.write.parquet(paths["unsorted"])
    write_sorted(df, paths["local"], ["host", "event_time"], partitions=4, cluster_by=["host"])
    write_sorted(df, paths["global"], ["host", "event_time"], global_sort=True)
    for path in paths.values():
        assertDataFrameEqual(spark.read.parquet(path), df)
    stats = {r.layout: r for r in table_file_stats(spark, paths).collect()}
    assert {r.rows for r in stats.values()} == {60}
    assert all(r.files >= 1 and r.bytes > 0 for r in stats.values())


def test_large_partitions_are_sorted_by_several_tasks(spark):
    """Most rows share one host, and all of them one of two dates."""
    base = work_dir(spark, "test_large_partitions")
    df = spark.range(4000).selectExpr("id", "date_add(date'2025-01-01', int(id % 2)) as day", "if(id % 10 < 2, 'b', 'a') as host")
    write_sorted(df, f"{base}/local", ["day", "host"], partitions=4, cluster_by=["day"], split_by=["id"], rows_per_task=500)
    write_sorted(df, f"{base}/global", ["day", "host"], global_sort=True, split_by=["id"], rows_per_task=500)
    for layout in ("local", "global"):
        stored = spark.read.parquet(f"{base}/{layout}")
        assertDataFrameEqual(stored, df)
        files = {}
        for r in stored.select("_metadata.file_path", "day", "host").collect():
            files.setdefault(r.file_path, []).append((r.day, r.host))
        assert max(map(len, files.values())) < 1000
        assert all(rows == sorted(rows) for rows in files.values())
        spans = sorted((rows[0], rows[-1]) for rows in files.values())
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert layout == "global" or all(first[0] == last[0] for first, last in spans)


def test_conform_fails_on_uncastable_value(spark):
    df = spark.createDataFrame([("x", "not a number")], "url string, user_id string")
    accepted, _ = conform_schema(df, [("url", "string", True), ("user_id", "bigint", False)])
    with pytest.raises(PySparkException):
        accepted.collect()


def test_recommended_settings_scale_with_input():
    from patternworks.session import recommended_settings

    small = recommended_settings(10**9, 8)
    large = recommended_settings(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert large["spark.sql.shuffle.partitions"] == "100000"
    assert large["spark.sql.adaptive.enabled"] == "true"
