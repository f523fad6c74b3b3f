"""Declared schemas of the source tables and readers that apply them.

Readers never infer a schema: each table is read with the columns and types it is
declared with, so a changed export fails loudly instead of silently re-typing a column.
Tables are Parquet files named ``<table>.parquet`` under a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_STATS_FLOAT = ", ".join(
    f"{c} float"
    for c in (
        "fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct oreb dreb reb ast stl blk tov pf pts plus_minus".split()
    )
)

SCHEMAS: dict[str, str] = {
    "web_events": "url string, referrer string, user_id bigint, device_id bigint, host string, "
    "event_time timestamp_ntz",
    "devices": "device_id bigint, "
    + ", ".join(
        f"{x}_type string, {x}_version_major bigint, {x}_version_minor bigint, {x}_version_patch bigint"
        for x in ("browser", "device", "os")
    ),
    "raw_hits": "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, value string",
    "ip_ranges": "range_start bigint, range_end bigint, country string, state string, city string",
    "player_seasons": "player_name string, age int, height string, weight int, college string, country string, "
    "draft_year string, draft_round string, draft_number string, gp float, pts float, reb float, ast float, "
    "netrtg float, oreb_pct float, dreb_pct float, usg_pct float, ts_pct float, ast_pct float, season int",
    "games": "game_date_est date, game_id bigint, game_status_text string, home_team_id bigint, "
    "visitor_team_id bigint, season int, team_id_home bigint, pts_home float, fg_pct_home float, "
    "ft_pct_home float, fg3_pct_home float, ast_home float, reb_home float, team_id_away bigint, "
    "pts_away float, fg_pct_away float, ft_pct_away float, fg3_pct_away float, ast_away float, "
    "reb_away float, home_team_wins int",
    "game_details": "game_id bigint, team_id bigint, team_abbreviation string, team_city string, "
    "player_id bigint, player_name string, nickname string, start_position string, comment string, "
    "min string, " + _STATS_FLOAT,
    "teams": "team_id bigint, abbreviation string, nickname string, city string, arena string, yearfounded bigint",
    "actor_films": "actor string, actorid string, film string, year int, votes int, rating float, filmid string",
    "matches": "match_id string, mapid string, is_team_game boolean, playlist_id string, "
    "completion_date timestamp_ntz",
    "match_details": "match_id string, player_gamertag string, player_total_kills int, player_total_deaths int",
    "medal_awards": "match_id string, player_gamertag string, medal_id bigint, medal_name string, medal_count int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: str | None = None, infer: bool = False) -> DataFrame:
    """Read header CSV files; an empty unquoted field reads as NULL.

    With a schema the types are declared; without one every column is a string unless
    ``infer`` asks Spark to sample the files for types (an extra pass, avoid in production).
    """
    reader = spark.read.option("header", "true").option("nullValue", "").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer else "false")
    return reader.csv(path)


def sql_over_views(spark: SparkSession, query: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run a SQL query over DataFrames bound as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
