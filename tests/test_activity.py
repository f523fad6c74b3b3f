"""Activity facts on small rows built here: date lists, bitmaps, monthly arrays, growth states."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from patternworks.operators import activity as act

D = dt.date


def test_bitmap_without_the_day_itself(spark):
    days = _days(spark, [(1, D(2025, 3, 31)), (1, D(2025, 3, 30)), (2, D(2025, 2, 28)), (3, D(2025, 2, 27))])
    found = {r.user_id: r.datelist_int for r in act.activity_bitmap(days, ["user_id"], D(2025, 3, 31), include_as_of=False).collect()}
    assert found == {1: 2**31, 2: 2, 3: 0}  # one, 31 and 32 days before


def _days(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, date date")


def test_bitmap_as_of_day_and_week_before(spark):
    as_of = D(2025, 3, 31)
    days = _days(spark, [(1, as_of), (2, as_of - dt.timedelta(days=7)), (3, as_of - dt.timedelta(days=40))])
    bitmaps = act.activity_bitmap(days, ["user_id"], as_of)
    metrics = {r.user_id: r for r in act.bitmap_activity_metrics(bitmaps).collect()}
    assert metrics[1].datelist_int == 2147483648 and metrics[1].l7 == 1 and metrics[1].l32 == 1
    assert metrics[2].datelist_int == 16777216 and metrics[2].l7 == 0 and metrics[2].active_previous_week
    assert metrics[3].datelist_int == 0 and not metrics[3].is_monthly_active


def test_bitmap_from_list_equals_grouped_bitmap(spark):
    as_of = D(2025, 3, 31)
    rows = [(1, as_of - dt.timedelta(days=d)) for d in (0, 3, 31, 32)] + [(2, as_of - dt.timedelta(days=5))]
    days = _days(spark, rows)
    grouped = act.activity_bitmap(days, ["user_id"], as_of)
    listed = act.bitmap_from_list(act.dates_backfill(days, ["user_id"], as_of), "dates_active").select(
        "user_id", "datelist_int"
    )
    assertDataFrameEqual(grouped, listed)


def test_cumulate_dates_rerun_and_backfill(spark):
    days = _days(spark, [(1, D(2025, 1, 1)), (2, D(2025, 1, 2)), (1, D(2025, 1, 3))])
    prev = None
    for d in (D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 3)):
        prev = act.cumulate_dates(prev, days.where(F.col("date") == d), ["user_id"], d)
        prev = spark.createDataFrame(prev.collect(), prev.schema)
    again = act.cumulate_dates(
        spark.createDataFrame([], prev.schema).unionByName(prev).where(F.lit(True)), days.where(F.lit(False)),
        ["user_id"], D(2025, 1, 3),
    )
    backfill = act.dates_backfill(days, ["user_id"], D(2025, 1, 3))
    assertDataFrameEqual(prev, backfill.select(*prev.columns))
    assert {r.user_id: r.dates_active for r in again.collect()} == {r.user_id: r.dates_active for r in prev.collect()}


def test_monthly_array_idle_days_null_and_new_month(spark):
    counts = spark.createDataFrame(
        [(7, D(2025, 1, 3), 2), (7, D(2025, 2, 1), 5)], "user_id bigint, date date, hits bigint"
    )
    prev = None
    for d in (D(2025, 1, 3), D(2025, 1, 4)):
        prev = act.cumulate_monthly_array(prev, counts.where(F.col("date") == d), "user_id", d)
        prev = spark.createDataFrame(prev.collect(), prev.schema)
    row = prev.first()
    assert row.hit_array == [None, None, 2, None]
    assert row.first_found_date == D(2025, 1, 3)
    rerun = act.cumulate_monthly_array(
        act.cumulate_monthly_array(None, counts.where(F.col("date") == D(2025, 1, 3)), "user_id", D(2025, 1, 3)),
        counts.where(F.lit(False)), "user_id", D(2025, 1, 4),
    ).first()
    assert rerun.hit_array == [None, None, 2, None]
    feb = act.cumulate_monthly_array(prev, counts.where(F.col("date") == D(2025, 2, 1)), "user_id", D(2025, 2, 1))
    assert feb.first().hit_array == [5]


def test_metric_slot_upsert_zero_fill_and_idempotent(spark):
    counts = spark.createDataFrame([(7, D(2025, 1, 3), 2)], "user_id bigint, date date, hits bigint")
    first = act.upsert_metric_slot(None, counts.where(F.col("date") == D(2025, 1, 3)), ["user_id"], D(2025, 1, 3),
                                   {"metric_array": "hits"})
    first = spark.createDataFrame(first.collect(), first.schema)
    nxt = act.upsert_metric_slot(first, counts.where(F.lit(False)), ["user_id"], D(2025, 1, 4), {"metric_array": "hits"})
    nxt = spark.createDataFrame(nxt.collect(), nxt.schema)
    assert nxt.first().metric_array == [0.0, 0.0, 2.0, 0.0]
    rerun = act.upsert_metric_slot(nxt, counts.where(F.col("date") == D(2025, 1, 3)), ["user_id"], D(2025, 1, 3),
                                   {"metric_array": "hits"})
    assert rerun.first().metric_array == [0.0, 0.0, 2.0, 0.0]


def test_slot_sums_count_missing_days_as_zero(spark):
    """A month that is two days old has no third slot, and an idle day may be null."""
    rows = [("new", [5, None]), ("new", [7, 2]), ("full", [1, 1, 1, 100])]
    df = spark.createDataFrame(rows, "month string, hits array<bigint>")
    out = act.sum_array_slots(df, ["month"], "hits", 3, ["d1", "d2", "d3"]).collect()
    assert {r["month"]: (r["d1"], r["d2"], r["d3"]) for r in out} == {"new": (12, 2, 0), "full": (1, 1, 1)}


def test_reloading_an_earlier_day_keeps_arrays_equally_long(spark):
    """A user first seen while day 2 is loaded again gets as many slots as the rest of the month."""
    def step(current, day, users):
        counts = spark.createDataFrame([(u, 1) for u in users], "user_id bigint, hits bigint")
        return act.upsert_metric_slot(current, counts, ["user_id"], D(2025, 1, day), {"site_hits": "hits"})

    month = step(step(step(None, 2, [1]), 4, [1]), 2, [1, 9])
    assert {r.user_id: r.site_hits for r in month.collect()} == {1: [0, 1, 0, 1], 9: [0, 1, 0, 0]}


def test_growth_states_and_steps_equal_backfill(spark):
    start = D(2025, 1, 1)
    days = _days(spark, [(1, start), (1, start + dt.timedelta(days=10))])
    end = start + dt.timedelta(days=10)
    backfill = act.growth_accounting_backfill(days, "user_id", end).orderBy("date").collect()
    daily = [r.daily_active_state for r in backfill]
    weekly = [r.weekly_active_state for r in backfill]
    assert daily == ["New", "Churned"] + ["Stale"] * 8 + ["Resurrected"]
    assert weekly == ["New"] + ["Retained"] * 7 + ["Churned", "Stale", "Resurrected"]
    prev = None
    stepped = []
    for i in range(11):
        d = start + dt.timedelta(days=i)
        prev = act.growth_accounting_step(prev, days.where(F.col("date") == d), "user_id", d)
        prev = spark.createDataFrame(prev.collect(), prev.schema)
        stepped.append(prev.drop("dates_active"))
    union = stepped[0]
    for s in stepped[1:]:
        union = union.unionByName(s)
    assertDataFrameEqual(union, spark.createDataFrame(backfill, union.schema))


def test_active_user_counts_brute_force(spark):
    base = D(2025, 1, 1)
    rows = [(u, base + dt.timedelta(days=d)) for u, d in [(1, 0), (1, 1), (1, 20), (2, 5), (2, 40), (3, 39), (3, 40)]]
    days = _days(spark, rows)
    last = base + dt.timedelta(days=45)
    out = {r.date: (r.dau, r.wau, r.mau) for r in act.active_user_counts(days, "user_id", base, last).collect()}
    for i in range(46):
        d = base + dt.timedelta(days=i)

        def users(width, d=d):
            return {u for u, x in rows if 0 <= (d - x).days < width}

        assert out[d] == (len(users(1)), len(users(7)), len(users(30))), d
    assert len(out) == 46


def test_retention_curve_day_zero_is_all_active(spark):
    days = _days(spark, [(1, D(2025, 1, 1)), (2, D(2025, 1, 2)), (1, D(2025, 1, 3))])
    states = act.growth_accounting_backfill(days, "user_id", D(2025, 1, 3))
    curve = {r.days_since_first_active: r for r in act.retention_curve(states).collect()}
    assert curve[0].pct_active == 1.0 and curve[0].number_of_users == 2
    assert curve[2].number_of_users == 1 and curve[2].pct_active == 1.0
    assert curve[1].pct_active == 0.0


def test_daily_jobs_advance_an_existing_table(spark, data_root):
    from oracle import assert_same_rows, duck, duck_rows, spark_rows
    from patternworks.plans import web_activity as wa
    from patternworks.session import work_dir
    from patternworks.sources.sinks import read_parts

    data_dir = f"{data_root}/sf0.001"
    con = duck(data_dir)
    first = duck_rows(con, "SELECT min(CAST(event_time AS DATE)) FROM web_events WHERE user_id IS NOT NULL")[0][0]
    work = work_dir(spark, "test_daily_jobs")
    days = [first + dt.timedelta(days=i) for i in range(3)]
    for d in days + [days[1]]:  # the second day is run again at the end: nothing may change
        wa.users_cumulated_day(spark, data_dir, f"{work}/users_cumulated", d)
        wa.users_growth_accounting_day(spark, data_dir, f"{work}/growth", d)
    got = spark_rows(read_parts(spark, f"{work}/users_cumulated", "date").select("user_id", "date", "dates_active"))
    want = duck_rows(con, f"SELECT * FROM ({wa.USERS_CUMULATED_LOAD_SQL}) WHERE date <= DATE '{days[-1]}'")
    assert_same_rows(got, want, "users_cumulated")
    got = spark_rows(read_parts(spark, f"{work}/growth", "date").select(*wa.GROWTH_COLS))
    want = duck_rows(con, f"SELECT * FROM ({wa.GROWTH_ACCOUNTING_DAILY_SQL}) WHERE date <= DATE '{days[-1]}'")
    assert_same_rows(got, want, "growth")


def test_retention_from_days_equals_the_curve_of_the_states(spark):
    """Both forms agree, also where nobody is active on some day and where days lie past the end."""
    day = lambda n: dt.date(2024, 3, 1) + dt.timedelta(days=n)
    rows = [(1, day(0)), (1, day(3)), (2, day(1)), (2, day(2)), (3, day(9)), (4, day(12))]
    days, end = spark.createDataFrame(rows, "user_id long, date date"), day(9)
    states = act.growth_accounting_backfill(days.where(F.col("date") <= end), "user_id", end)
    curve = lambda df: sorted(tuple(r) for r in df.collect())
    assert curve(act.retention_from_days(days, "user_id", end)) == curve(act.retention_curve(states))
