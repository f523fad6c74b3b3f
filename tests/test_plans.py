"""Physical-plan checks: shuffle-free bucket joins, join-free bitmaps, no Python in the hot path."""

import pytest

from patternworks.plans import games, matches, web_activity, web_reports
from patternworks.plans.common import load


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_bucketed_join_has_no_exchange(spark, data_root, capsys):
    df = matches.match_bucketed_join(spark, f"{data_root}/sf0.001")
    plan = _plan(df, capsys)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_bitmap_needs_no_join(spark, data_root, capsys):
    plan = _plan(web_activity.user_datelist_int(spark, f"{data_root}/sf0.001"), capsys)
    assert "Join" not in plan


def test_growth_backfill_needs_no_join(spark, data_root, capsys):
    plan = _plan(web_activity.growth_accounting_backfill(spark, f"{data_root}/sf0.001"), capsys)
    assert "Join" not in plan


def test_retention_makes_no_row_per_idle_day(spark, data_root, capsys):
    plan = _plan(web_activity.retention_curve(spark, f"{data_root}/sf0.001"), capsys)
    tree = plan[: plan.index("(1) ")]
    assert tree.index("Generate") < tree.rindex("HashAggregate", 0, tree.index("Window"))


def test_browser_days_are_reduced_before_the_join(spark, data_root, capsys):
    events, devices = (load(spark, f"{data_root}/sf0.001", name) for name in ("web_events", "devices"))
    plan = _plan(web_activity._browser_days(events, devices), capsys)
    tree = plan[: plan.index("(1) ")]
    assert "HashAggregate" in tree[tree.index("Join"):].split("Scan")[0]


@pytest.mark.parametrize(
    "query",
    [
        web_reports.funnel_conversion,
        web_reports.referrer_rolling_trends,
        games.player_player_edges,
        web_activity.active_user_counts,
    ],
)
def test_no_python_evaluation(spark, data_root, capsys, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root, capsys):
    plan = _plan(web_reports.host_daily_url_hits(spark, f"{data_root}/sf0.001"), capsys)
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "ReadSchema: struct<url:string,user_id:bigint,host:string,event_time:timestamp_ntz>" in plan
