"""Loads that arrive in pieces, out of order or with a gap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck, duck_rows, spark_rows
from patternworks.plans import actors, games, players, web_activity
from patternworks.plans.common import advance_period
from patternworks.sources.sinks import newest_versions, read_parts, replace_table, write_version


def _keys(df):
    return sorted(map(tuple, df.select("kafka_partition", "kafka_offset").collect()))


def test_a_missed_period_stops_the_load(spark, tmp_path):
    """Each period adds one to the count of the one before; a gap must not restart it."""
    table = f"{tmp_path}/counts"

    def step(previous, period):
        now = spark.range(1).select(F.lit(1).alias("n"), F.lit(period).alias("period"))
        return now if previous is None else previous.select((F.col("n") + 1).alias("n"), F.lit(period).alias("period")).union(now.limit(0))

    load = lambda period: advance_period(spark, table, "period", period, period - 1, step, ["n", "period"])
    load(1), load(2)
    with pytest.raises(ValueError, match="load that one before"):
        load(4)
    load(3), load(4)
    assert spark.read.parquet(table).where("period = 4").first().n == 4


def test_a_rewrite_replaces_its_table_or_type_only(spark, data_root, tmp_path):
    data_dir, graph = f"{data_root}/sf0.001", f"{tmp_path}/graph"
    teams = games.team_vertices(spark, data_dir, graph).count()
    matches = games.game_vertices(spark, data_dir, graph).count()
    assert games.team_vertices(spark, data_dir, graph).count() == teams
    assert read_parts(spark, graph, "type").count() == teams + matches
    table = f"{tmp_path}/table"
    replace_table(spark.range(5), table)
    assert replace_table(spark.range(3), table).count() == 3


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    """A writer that stopped half-way leaves files without the marker of a finished job."""
    good = write_version(spark.range(2), f"{tmp_path}/t")
    (tmp_path / "t" / "version=2").mkdir()
    assert [p.removeprefix("file:") for p in newest_versions(spark, f"{tmp_path}/t")] == [good]
    assert write_version(spark.range(2), f"{tmp_path}/t").endswith("version=3")


@pytest.mark.parametrize("name,column", [("hosts_cumulated", "date"), ("user_devices_cumulated", "date"), ("monthly_user_site_hits", "date_partition")])
def test_daily_jobs_give_the_days_of_the_whole_load(spark, data_root, tmp_path, name, column):
    data_dir, table = f"{data_root}/sf0.001", f"{tmp_path}/{name}"
    con = duck(data_dir)
    first = duck_rows(con, "SELECT min(CAST(event_time AS DATE)) FROM web_events")[0][0]
    days = [first + dt.timedelta(days=n) for n in range(3)]
    for day in [*days, days[-1]]:
        getattr(web_activity, f"{name}_day")(spark, data_dir, table, day)
    loaded = f"WITH loaded AS (SELECT * FROM web_events WHERE event_time < DATE '{days[-1]}' + 1), "
    sql = loaded + getattr(web_activity, f"{name.upper()}_SQL").replace("FROM web_events", "FROM loaded").strip().removeprefix("WITH ")
    stored = read_parts(spark, table, column)
    if name == "user_devices_cumulated":
        stored = stored.where(F.col(column) == F.lit(days[-1]))  # its reference states the last day only
    columns = [c[0] for c in con.execute(sql).description]
    assert_same_rows(spark_rows(stored.select(*columns)), duck_rows(con, sql), name)


def test_yearly_jobs_give_the_years_of_the_whole_load(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    con = duck(data_dir)
    first = duck_rows(con, "SELECT min(season) FROM player_seasons")[0][0]
    year = duck_rows(con, "SELECT min(year) FROM actor_films")[0][0]
    for n in range(3):
        players.players_season(spark, data_dir, f"{tmp_path}/players", first + n)
        players.players_scd_season(spark, f"{tmp_path}/players", f"{tmp_path}/history", first + n)
        actors.actors_year(spark, data_dir, f"{tmp_path}/actors", year + n)
    got = read_parts(spark, f"{tmp_path}/players", "current_season").select(*players.PLAYER_COLS)
    want = duck_rows(con, f"SELECT * FROM ({players.PLAYERS_CUMULATIVE_LOAD_SQL}) WHERE current_season < {first + 3}")
    assert_same_rows(spark_rows(got), want, "players")
    got = read_parts(spark, f"{tmp_path}/actors", "current_year").select(*actors.ACTOR_COLS)
    want = duck_rows(con, f"SELECT * FROM ({actors.ACTORS_CUMULATIVE_LOAD_SQL}) WHERE current_year < {year + 3}")
    assert_same_rows(spark_rows(got), want, "actors")
    history = read_parts(spark, f"{tmp_path}/history", "current_season", value=first + 2).select(*players.SCD_COLS)
    cut = players.PLAYERS_SCD_BACKFILL_SQL.replace("FROM player_seasons", f"FROM (SELECT * FROM player_seasons WHERE season < {first + 3})")
    assert_same_rows(spark_rows(history), duck_rows(con, cut), "history")
