"""Funnels, rolling frames, streaks, dashboards, experiments and checks on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from patternworks.operators import experiments as ex
from patternworks.operators import patterns
from patternworks.operators.quality import check_constraints, conform_schema

T = dt.datetime


def test_funnel_last_moment_not_counted(spark):
    events = spark.createDataFrame(
        [(1, T(2025, 1, 1, 9), "/a"), (1, T(2025, 1, 1, 10), "/target"), (1, T(2025, 1, 1, 11), "/b"),
         (1, T(2025, 1, 1, 11), "/b"), (2, T(2025, 1, 1, 9), "/a"), (2, T(2025, 1, 2, 9), "/target")],
        "user_id bigint, event_time timestamp_ntz, url string",
    )
    out = {r.url: r for r in patterns.funnel_conversion(events, "user_id", "event_time", "url", "/target", -1)
           .collect()}
    assert out["/a"].hits == 1 and out["/a"].conversion_rate == 1.0
    assert "/target" not in out and "/b" not in out


def test_funnel_equal_times_do_not_convert(spark):
    events = spark.createDataFrame(
        [(1, T(2025, 1, 1, 9), "/a"), (1, T(2025, 1, 1, 9), "/target"), (1, T(2025, 1, 1, 12), "/c")],
        "user_id bigint, event_time timestamp_ntz, url string",
    )
    counted = patterns.funnel_conversion(events, "user_id", "event_time", "url", "/target", -1)
    assert counted.where(F.col("url") == "/a").count() == 0


def test_rolling_frames_count_rows(spark):
    daily = spark.createDataFrame(
        [("r", "/u", dt.date(2025, 1, 1) + dt.timedelta(days=i), 1) for i in range(14)],
        "referrer string, url string, event_date date, count bigint",
    )
    rows = patterns.rolling_trends(daily, ["referrer", "url"], "event_date", min_total=0).orderBy("event_date").collect()
    assert [r.previous_weekly_rolling_count for r in rows[:6]] == [None] * 6
    assert rows[-1].weekly_rolling_count == 7 and rows[-1].previous_weekly_rolling_count == 8
    assert rows[-1].rolling_cumulative_sum == 14 and rows[-1].total_cumulative_sum == 14


def test_longest_streak_and_best_stretch(spark):
    games = spark.createDataFrame(
        [(1, i, pts) for i, pts in enumerate([12.0, 15.0, None, 20.0, 11.0, 13.0, 9.0, 30.0])],
        "player_id bigint, game int, pts float",
    )
    streak = patterns.longest_streak(games, "player_id", ["game"], F.col("pts") > 10).first()
    assert streak.longest_streak == 3 and streak.rows == 8
    wins = spark.createDataFrame([(1, i, w) for i, w in enumerate([1, 1, 0, 1, 1, 1, 0])], "team_id bigint, g int, won int")
    best = patterns.best_stretch(wins, "team_id", ["g"], "won", 3).first()
    assert best.max_won_3 == 3


def test_best_stretch_crosses_slices_and_blocks(spark):
    """The same result however the rows of a key, null included, are cut up."""
    rows = [(key, i, (i * i * 7 + (key or 0)) % 5 % 2) for key in (1, 2, None) for i in range(50 if key == 1 else 9)]
    wins = spark.createDataFrame(rows, "team_id bigint, g int, won int")
    wanted = {}
    for key in (1, 2, None):
        won = [w for k, _, w in rows if k == key]
        wanted[key] = (max(sum(won[max(0, i - 3):i + 1]) for i in range(len(won))), len(won))
    for block, slices in ((4, 1), (5, 7), (100, 20)):
        found = patterns.best_stretch(wins, "team_id", ["g"], "won", 4, block, slices).collect()
        assert {r.team_id: (r.max_won_4, r.rows) for r in found} == wanted


def test_keep_max_keeps_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1), ("d", None)], "k string, v int")
    assert sorted(r.k for r in patterns.keep_max(df, "v").collect()) == ["a", "b"]


def test_grouping_sets_labels_and_unknown(spark):
    df = spark.createDataFrame([("mac", None), ("mac", "phone"), (None, "phone")], "os string, device string")
    out = patterns.grouping_sets_dashboard(df, ["os", "device"], [["os", "device"], ["os"], ["device"]],
                                           ["both", "os", "device"]).collect()
    got = {(r.aggregation_level, r.os, r.device): r.number_of_hits for r in out}
    assert got[("both", "mac", "unknown")] == 1
    assert got[("os", "mac", "(overall)")] == 2
    assert got[("device", "(overall)", "phone")] == 2
    assert all(level != "total" for level, _, _ in got)


def test_assignment_is_stable_and_matches_md5(spark):
    import hashlib

    units = spark.createDataFrame([(i,) for i in range(50)], "user_id bigint")
    rows = ex.assign_variants(units, "user_id", "button_color_v3").collect()
    for r in rows:
        digest = hashlib.md5(f"button_color_v3:{r.user_id}".encode()).hexdigest()
        bucket = int(digest[:8], 16) % 10000
        assert r.bucket == bucket
        assert r.variant == ("control" if bucket < 5000 else "test")


def test_significance_statistics(spark):
    per_unit = spark.createDataFrame(
        [("control", 1, 3.0), ("control", 0, 5.0), ("control", 0, 4.0), ("test", 1, 6.0), ("test", 1, 8.0)],
        "variant string, rate int, mean double",
    )
    out = {r.metric: r for r in ex.experiment_significance(per_unit, ["rate"], ["mean"]).collect()}
    pc, pt = 1 / 3, 1.0
    pooled = 3 / 5
    z = (pt - pc) / ((pooled * (1 - pooled) * (1 / 2 + 1 / 3)) ** 0.5)
    assert abs(out["rate"].statistic - z) < 1e-9
    assert abs(out["rate"].lift - (pt - pc) / pc) < 1e-9
    t = (7.0 - 4.0) / ((2.0 / 2 + 1.0 / 3) ** 0.5)
    assert abs(out["mean"].statistic - t) < 1e-9


def test_constraints_and_conformance(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "k string, v int")
    rules = {"null_v": F.col("v").isNull()}
    counts = {r.rule: r.violations for r in check_constraints(df, rules, key=["k"]).collect()}
    assert counts == {"duplicate_key": 1, "null_v": 1}
    accepted, rejected = conform_schema(df, [("k", "string", True), ("v", "bigint", True)])
    assert accepted.count() == 2
    assert [r.failed_field for r in rejected.collect()] == ["v"]


def test_assignment_parameters_with_defaults(spark):
    units = spark.createDataFrame([(i,) for i in range(40)], "user_id bigint")
    rows = ex.assign_variants(
        units, "user_id", "button_color_v3", params={"test": {"color": "blue"}, "control": {}},
        defaults={"color": "gray", "size": "m"},
    ).collect()
    for r in rows:
        assert r.params == ({"color": "blue", "size": "m"} if r.variant == "test" else {"color": "gray", "size": "m"})
    assert {r.variant for r in rows} == {"control", "test"}


def test_funnel_with_the_last_hits_of_a_day(spark):
    rows = [(1, T(2025, 1, 1, 9), "/a"), (1, T(2025, 1, 1, 10), "/target"), (1, T(2025, 1, 1, 11), "/a")]
    events = spark.createDataFrame(rows, "user_id bigint, event_time timestamp_ntz, url string")
    counted = patterns.funnel_conversion(events, "user_id", "event_time", "url", "/target", 0, include_last=True)
    assert [(r.url, r.hits, r.conversion_rate) for r in counted.collect()] == [("/a", 2, 0.5)]


def test_rolling_frames_count_days_across_gaps(spark):
    """A row on days 0, 6, 7 and 20: the weeks end on the row's own day."""
    rows = [("r", dt.date(2025, 1, 1) + dt.timedelta(days=d), n) for d, n in ((0, 1), (6, 10), (7, 100), (20, 1000))]
    daily = spark.createDataFrame(rows, "referrer string, event_date date, count bigint")
    found = patterns.rolling_trends(daily, ["referrer"], "event_date", min_total=0, calendar=True).orderBy("event_date").collect()
    assert [r.weekly_rolling_count for r in found] == [1, 11, 110, 1000]
    assert [r.previous_weekly_rolling_count for r in found] == [None, None, 1, 100]


def test_broken_graph_rules_are_counted(spark):
    from patternworks.plans.games import EDGE_KEY, graph_violations

    vertices = spark.createDataFrame([(1, "team"), (1, "team"), (1, "player"), (2, "arena")], "identifier bigint, type string")
    edge = (1, "player", 5, "game", "plays_in")
    edges = spark.createDataFrame([edge, edge, edge, (1, "player", 5, "game", "watches")], EDGE_KEY)
    counts = {r.rule: r.violations for r in graph_violations(vertices, edges).collect()}
    assert counts == {"vertex_key": 1, "vertex_type": 1, "edge_key": 2, "edge_type": 1}


def test_broken_player_seasons_can_stop_the_job(spark, data_root, tmp_path):
    import pytest

    from patternworks.plans.players import player_seasons_quality_check

    good = spark.read.parquet(f"{data_root}/sf0.001/player_seasons.parquet").dropDuplicates(["player_name", "season"])
    good.write.parquet(f"{tmp_path}/good/player_seasons.parquet")
    good.union(good.limit(1)).write.parquet(f"{tmp_path}/bad/player_seasons.parquet")
    player_seasons_quality_check(spark, f"{tmp_path}/good", fail_on_errors=True)
    with pytest.raises(ValueError, match="key or not-null"):
        player_seasons_quality_check(spark, f"{tmp_path}/bad", fail_on_errors=True)
