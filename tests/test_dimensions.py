"""Cumulative dimensions, SCD2 histories and graph vertices on small rows built here.

Player and team names below are made up for the tests.
"""

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from patternworks.functions.columns import PLAYER_TIERS, classify_tiers
from patternworks.operators import dimensions as dim
from patternworks.plans.games import team_vertex_rows

STATIC = ["height"]
STATS = ["season", "pts"]


def test_scd2_backfill_opens_a_row_when_either_tracked_value_changes(spark):
    """One row per unbroken run of equal values: a change in one of two columns ends the run."""
    tiers, active = "xxyyyx", [True, True, True, False, False, False]
    rows = spark.createDataFrame([("p", n, t, a) for n, (t, a) in enumerate(zip(tiers, active))], "id string, n int, tier string, active boolean")
    out = dim.scd2_backfill(rows, "id", "n", ["tier", "active"], F.lit(5), "first", "last", "as_of").orderBy("first").collect()
    assert [(r["tier"], r["active"], r["first"], r["last"]) for r in out] == [("x", True, 0, 1), ("y", True, 2, 2), ("y", False, 3, 4), ("x", False, 5, 5)]


def test_scd2_backfill_returns_and_nulls(spark):
    rows = spark.createDataFrame(
        [("k", 1, "A"), ("k", 2, "A"), ("k", 3, "B"), ("k", 4, "A"), ("n", 1, None), ("n", 2, None)],
        "key string, p int, v string",
    )
    out = dim.scd2_backfill(rows, "key", "p", ["v"], F.lit(4), "s", "e", "c").select("key", "v", "s", "e")
    expected = spark.createDataFrame(
        [("k", "A", 1, 2), ("k", "B", 3, 3), ("k", "A", 4, 4), ("n", None, 1, 2)], "key string, v string, s int, e int"
    )
    assertDataFrameEqual(out, expected)


def test_scd2_step_keeps_open_row_of_absent_key(spark):
    prev = spark.createDataFrame(
        [("gone", "A", 1, 2), ("same", "A", 1, 2), ("moved", "A", 1, 2), ("old", "A", 1, 1)],
        "key string, v string, s int, e int",
    )
    snapshot = spark.createDataFrame([("same", "A"), ("moved", "B"), ("new", "C")], "key string, v string")
    out = dim.scd2_step(prev, snapshot, "key", ["v"], 3, "s", "e", "c")
    expected = spark.createDataFrame(
        [
            ("gone", "A", 1, 2, 3),
            ("same", "A", 1, 3, 3),
            ("moved", "A", 1, 2, 3),
            ("moved", "B", 3, 3, 3),
            ("new", "C", 3, 3, 3),
            ("old", "A", 1, 1, 3),
        ],
        "key string, v string, s int, e int, c int",
    )
    assertDataFrameEqual(out, expected)


def test_scd2_steps_equal_backfill_on_dense_snapshots(spark):
    snaps = spark.createDataFrame(
        [("a", p, v) for p, v in [(1, "x"), (2, "x"), (3, "y"), (4, "y"), (5, "x")]]
        + [("b", p, v) for p, v in [(2, None), (3, None), (4, "z"), (5, "z")]],
        "key string, p int, v string",
    )
    history = None
    for p in range(1, 6):
        history = dim.scd2_step(history, snaps.where(F.col("p") == p), "key", ["v"], p, "s", "e", "c")
        history = spark.createDataFrame(history.collect(), history.schema)
    backfill = dim.scd2_backfill(snaps, "key", "p", ["v"], F.lit(5), "s", "e", "c")
    assertDataFrameEqual(history, backfill)


def test_tiers_are_strict_and_null_is_bad(spark):
    df = spark.createDataFrame([(20.0,), (15.0,), (10.0,), (None,), (20.5,)], "pts float")
    out = [r[0] for r in df.select(classify_tiers(F.col("pts"), PLAYER_TIERS)).collect()]
    assert out == ["good", "average", "bad", "bad", "star"]


def _seasons(spark):
    return spark.createDataFrame(
        [("p1", 2001, "6-1", 25.0), ("p1", 2003, "6-2", 12.0), ("p2", 2002, None, 16.0), ("p2", 2003, "7-0", None)],
        "player_name string, season int, height string, pts float",
    )


def test_cumulative_steps_equal_backfill(spark):
    seasons = _seasons(spark)
    prev = None
    snaps = []
    for s in range(2001, 2004):
        step = dim.cumulate_dimension(
            prev, seasons.where(F.col("season") == s), "player_name", "current_season", s, STATIC, STATS, "pts",
            PLAYER_TIERS,
        )
        step = spark.createDataFrame(step.collect(), step.schema)
        snaps.append(step)
        prev = step
    stepped = snaps[0].unionByName(snaps[1]).unionByName(snaps[2])
    backfill = dim.backfill_dimension(seasons, "player_name", "season", 2003, STATIC, STATS, "pts", PLAYER_TIERS)
    assertDataFrameEqual(stepped, backfill.select(*stepped.columns))
    gap_row = backfill.where((F.col("player_name") == "p1") & (F.col("current_season") == 2002)).first()
    assert gap_row.is_active is False
    assert gap_row.years_since_last_active == 1
    assert gap_row.scoring_class == "star"
    assert [s.season for s in gap_row.seasons] == [2001]
    p2_first = backfill.where((F.col("player_name") == "p2") & (F.col("current_season") == 2003)).first()
    assert p2_first.height == "7-0"
    assert p2_first.scoring_class == "bad"


def test_history_ratio_divides_zero_by_one(spark):
    snap = spark.createDataFrame(
        [("p", [(2001, 0.0), (2002, 12.0)])], "player_name string, seasons array<struct<season:int,pts:float>>"
    )
    out = dim.history_ratio(snap, "player_name", "seasons", "pts").first()
    assert out.improvement == 12.0


def test_unnest_inverts_history(spark):
    seasons = _seasons(spark)
    latest = dim.backfill_dimension(
        seasons, "player_name", "season", 2003, STATIC, STATS, "pts", PLAYER_TIERS, periods=[2003]
    )
    back = dim.unnest_history(latest, "player_name", "seasons")
    assertDataFrameEqual(back, seasons.select("player_name", "season", "pts"))


def test_state_transitions(spark):
    snaps = spark.createDataFrame(
        [("p", 1, True), ("p", 2, True), ("p", 3, False), ("p", 4, False), ("p", 5, True)],
        "player_name string, season int, is_active boolean",
    )
    out = [r.state for r in dim.state_transitions(snaps, "player_name", "season").orderBy("season").collect()]
    assert out == ["New", "Continued Playing", "Retired", "Stayed Retired", "Returned from Retirement"]


def test_team_vertices_are_unique_and_hold_text_properties(spark):
    """One vertex per team id, however often the catalogue lists it; numbers become text."""
    rows = [(n % 3, f"T{n % 3}", f"Nick {n % 3}", "Harbour", None if n % 3 == 2 else "Old Hall", 1950 + n % 3) for n in range(7)]
    teams = spark.createDataFrame(rows, "team_id bigint, abbreviation string, nickname string, city string, arena string, yearfounded bigint")
    found = {r.identifier: r for r in team_vertex_rows(teams).collect()}
    assert sorted(found) == [0, 1, 2] and {r.type for r in found.values()} == {"team"}
    assert [found[n].properties["year_founded"] for n in range(3)] == ["1950", "1951", "1952"]
    assert found[1].properties["nickname"] == "Nick 1"


def test_actor_collections_take_name_of_latest_film(spark):
    films = spark.createDataFrame(
        [
            ("a1", "Old Name", "f1", 2000, 10, 8.5, "tt1"),
            ("a1", "New Name", "f2", 2000, 10, 7.5, "tt2"),
            ("a1", "Newer", "f3", 2002, 10, None, "tt3"),
        ],
        "actorid string, actor string, film string, year int, votes int, rating float, filmid string",
    )
    fields = ["film", "votes", "rating", "filmid", "year"]
    prev = None
    for y in (2000, 2001, 2002):
        prev = dim.cumulate_collections(
            prev, films.where(F.col("year") == y), "actorid", "current_year", y, fields, ["year", "filmid"], "actor",
            "rating", ((8, "star"), (7, "good"), (6, "average")),
        )
        prev = spark.createDataFrame(prev.collect(), prev.schema)
        if y == 2000:
            r = prev.first()
            assert r.actor == "New Name" and r.quality_class == "good"
            assert [f.filmid for f in r.films] == ["tt1", "tt2"]
        if y == 2001:
            r = prev.first()
            assert r.is_active is False and r.quality_class == "good"
    r = prev.first()
    assert r.actor == "Newer" and r.quality_class == "bad" and len(r.films) == 3
