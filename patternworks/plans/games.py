"""Basketball jobs: box-score deduplication, the league property graph and game statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternworks.operators import graph, patterns
from patternworks.operators.quality import check_constraints
from patternworks.plans.common import load, materialize, scratch
from patternworks.sources.sinks import read_parts, replace_part, replace_table
from patternworks.sources.tables import SCHEMAS

EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]
DETAIL_COLS = [c.strip().split(" ")[0] for c in SCHEMAS["game_details"].split(",")]


def _details_order(df: DataFrame, keys: list[str]) -> list:
    return graph.total_order(df, [F.col("pts").desc_nulls_last()], keys + ["pts"])


def deduplicated_details(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    """One box-score row per ``keys``: the highest points first, then every other column ascending."""
    details = load(spark, data_dir, "game_details")
    return graph.deduplicate(details, keys, _details_order(details, keys))


def unique_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game_id: the latest game date, then the largest home points."""
    games = load(spark, data_dir, "games").where(F.col("game_id").isNotNull())
    return graph.deduplicate(
        games,
        ["game_id"],
        graph.total_order(
            games, [F.col("game_date_est").desc_nulls_last(), F.col("pts_home").desc_nulls_last()],
            ["game_id", "game_date_est", "pts_home"],
        ),
    )


def game_details_dedup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Game details with one row per (game_id, team_id, player_id), replacing the fact table in ``target``."""
    deduped = deduplicated_details(spark, data_dir, ["game_id", "team_id", "player_id"]).select(*DETAIL_COLS)
    return replace_table(deduped, target or scratch(spark, "game_details_dedup"))


def _stored(spark: SparkSession, rows: DataFrame, target: str, column: str, value: str) -> DataFrame:
    """Make ``rows`` the graph table's rows of one type and return them as stored."""
    replace_part(rows, target, column, value)
    return read_parts(spark, target, column, rows.schema, value)


def _dedup_sql(keys: list[str], source: str = "game_details") -> str:
    rest = ", ".join(f"{c} ASC NULLS FIRST" for c in DETAIL_COLS if c not in keys and c != "pts")
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY pts DESC NULLS LAST, {rest}) AS rn FROM {source}) WHERE rn = 1"
    )


GAME_DETAILS_DEDUP_SQL = _dedup_sql(["game_id", "team_id", "player_id"])


def team_vertex_rows(teams: DataFrame) -> DataFrame:
    """One team vertex per non-null team_id; repeated ids keep the row first by nickname descending,
    then abbreviation, city and arena ascending."""
    first = graph.deduplicate(
        teams.where(F.col("team_id").isNotNull()),
        ["team_id"],
        [F.col("nickname").desc_nulls_last(), F.col("abbreviation"), F.col("city"), F.col("arena"),
         F.col("yearfounded")],
    )
    props = graph.string_map(
        ["abbreviation", "nickname", "city", "arena", "year_founded"],
        [F.col("abbreviation"), F.col("nickname"), F.col("city"), F.col("arena"), F.col("yearfounded")],
    )
    return graph.build_vertices(first, F.col("team_id"), "team", props)


def team_vertices(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One team vertex per team_id with its descriptive properties as a string map."""
    return _stored(spark, team_vertex_rows(load(spark, data_dir, "teams")), target or scratch(spark, "team_vertices"), "type", "team")


TEAM_VERTICES_SQL = """
SELECT team_id AS identifier, 'team' AS type,
       MAP {'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
            'year_founded': CAST(yearfounded AS VARCHAR)} AS properties
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY nickname DESC, abbreviation, city, arena) AS rn
      FROM teams WHERE team_id IS NOT NULL) WHERE rn = 1
"""


def _player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    details = load(spark, data_dir, "game_details").where(F.col("player_id").isNotNull())
    per_game = details.groupBy("game_id", "team_id", "player_id").agg(
        F.max("pts").alias("pts"), F.min("player_name").alias("player_name")
    )
    per_player = per_game.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"),
        F.count_distinct("game_id").alias("number_of_games"),
        F.coalesce(F.sum("pts"), F.lit(0.0)).alias("total_points"),
    )
    props = graph.json_properties(
        ["player_name", "number_of_games", "total_points"],
        [F.col("player_name"), F.col("number_of_games"), F.col("total_points")],
    )
    return graph.build_vertices(per_player, F.col("player_id"), "player", props)


def player_vertices(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One player vertex per player in the box scores, with name, games and points as JSON."""
    return _stored(spark, _player_vertices(spark, data_dir), target or scratch(spark, "player_vertices"), "type", "player")


def _game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    games = unique_games(spark, data_dir)
    winner = (
        F.when(F.col("home_team_wins") == 1, F.col("home_team_id"))
        .when(F.col("home_team_wins") == 0, F.col("visitor_team_id"))
    )
    props = graph.string_map(["pts_home", "pts_away", "winning_team"], [F.col("pts_home"), F.col("pts_away"), winner])
    return graph.build_vertices(games, F.col("game_id"), "game", props)


def game_vertices(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One game vertex per game with home and away points and the winning team id."""
    return _stored(spark, _game_vertices(spark, data_dir), target or scratch(spark, "game_vertices"), "type", "game")


GAME_VERTICES_SQL = """
SELECT game_id AS identifier, 'game' AS type,
       MAP {'pts_home': CAST(pts_home AS VARCHAR), 'pts_away': CAST(pts_away AS VARCHAR),
            'winning_team': CAST(CASE WHEN home_team_wins = 1 THEN home_team_id
                                      WHEN home_team_wins = 0 THEN visitor_team_id END AS VARCHAR)} AS properties
FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY game_date_est DESC NULLS LAST,
                                   pts_home DESC NULLS LAST) AS rn
      FROM games WHERE game_id IS NOT NULL) WHERE rn = 1
"""


def _plays_in_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    details = load(spark, data_dir, "game_details").where(
        F.col("player_id").isNotNull() & F.col("game_id").isNotNull()
    )
    keys = ["player_id", "game_id"]
    return graph.deduplicate(details, keys, _details_order(details, keys))


def _player_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _plays_in_rows(spark, data_dir)
    props = graph.json_properties(
        ["start_position", "pts", "team_id", "team_abbreviation"],
        [F.col("start_position"), F.col("pts"), F.col("team_id"), F.col("team_abbreviation")],
    )
    return graph.build_edges(kept, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in", props)


def player_game_edges(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One plays_in edge per player and game with start position, points and team as JSON."""
    edges = _player_game_edges(spark, data_dir).select(*EDGE_KEY, "properties")
    return _stored(spark, edges, target or scratch(spark, "player_game_edges"), "edge_type", "plays_in")


def _player_player_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _plays_in_rows(spark, data_dir).where(F.col("team_id").isNotNull())
    names = load(spark, data_dir, "game_details").groupBy("player_id").agg(F.min("player_name").alias("name"))
    return graph.cooccurrence_edges(kept, "player_id", "game_id", "team_id", "pts", names=names)


def player_player_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges between players who met in a game (shares_team or plays_against) with games and points."""
    return _player_player_edges(spark, data_dir).select(
        F.col("left_id").alias("left_player_id"),
        F.col("left_name").alias("left_player_name"),
        F.col("right_id").alias("right_player_id"),
        F.col("right_name").alias("right_player_name"),
        "edge_type",
        "num_games",
        "left_points",
        "right_points",
    )


PLAYER_PLAYER_EDGES_SQL = f"""
WITH k AS ({_dedup_sql(["player_id", "game_id"], "(SELECT * FROM game_details WHERE player_id IS NOT NULL AND game_id IS NOT NULL)")}),
d AS (SELECT * FROM k WHERE team_id IS NOT NULL),
n AS (SELECT player_id, min(player_name) AS name FROM game_details GROUP BY 1)
SELECT a.player_id AS left_player_id, na.name AS left_player_name, b.player_id AS right_player_id,
       nb.name AS right_player_name,
       CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       CAST(count(*) AS BIGINT) AS num_games, CAST(sum(a.pts) AS DOUBLE) AS left_points,
       CAST(sum(b.pts) AS DOUBLE) AS right_points
FROM d a JOIN d b ON a.game_id = b.game_id AND a.player_id > b.player_id
LEFT JOIN n na ON na.player_id = a.player_id LEFT JOIN n nb ON nb.player_id = b.player_id
GROUP BY a.player_id, na.name, b.player_id, nb.name, 5
"""


def _grain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    details = deduplicated_details(spark, data_dir, ["game_id", "team_id", "player_id"])
    games = unique_games(spark, data_dir).select("game_id", "season", "home_team_id", "visitor_team_id",
                                                 "home_team_wins")
    joined = details.select("game_id", "team_id", "player_id", "pts").join(games, "game_id")
    won = ((F.col("team_id") == F.col("home_team_id")) & (F.col("home_team_wins") == 1)) | (
        (F.col("team_id") == F.col("visitor_team_id")) & (F.col("home_team_wins") == 0)
    )
    # Each set is grouped by game first, so games are counted as rows and need no distinct counts.
    dims = ["player_id", "team_id", "season"]
    per_game = joined.withColumn("_won", F.coalesce(won, F.lit(False)).cast("int")).groupingSets(
        [[F.col(c) for c in (*keys, "game_id")] for keys in (["player_id", "team_id"], ["player_id", "season"], ["team_id"])],
        *dims, "game_id",
    ).agg(F.sum("pts").alias("_pts"), F.max("_won").alias("_won"), F.grouping_id(*dims, "game_id").alias("_gid"))
    grouped = per_game.groupBy("_gid", *dims).agg(
        F.coalesce(F.sum("_pts"), F.lit(0.0)).cast("double").alias("total_points"),
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.sum("_won").cast("bigint").alias("games_won"),
    )
    level = (
        F.when(F.col("_gid") == 0b0010, F.lit("player_team"))
        .when(F.col("_gid") == 0b0100, F.lit("player_season"))
        .otherwise(F.lit("team"))
    )
    return grouped.select(level.alias("aggregation_level"), "player_id", "team_id", "season", "total_points",
                          "games", "games_won")


def game_stats_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, games and wins at three grains in one pass: player-team, player-season and team."""
    return _grain_stats(spark, data_dir)


_GRAIN_SQL = f"""
WITH d AS ({_dedup_sql(["game_id", "team_id", "player_id"])}),
g AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY game_date_est DESC NULLS LAST,
                                  pts_home DESC NULLS LAST) AS rn FROM games WHERE game_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT d.game_id, d.team_id, d.player_id, d.pts, g.season,
             CASE WHEN (d.team_id = g.home_team_id AND g.home_team_wins = 1)
                    OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0) THEN d.game_id END AS won_game
      FROM d JOIN g ON d.game_id = g.game_id),
s AS (SELECT CASE WHEN GROUPING(player_id, team_id, season) = 1 THEN 'player_team'
                  WHEN GROUPING(player_id, team_id, season) = 2 THEN 'player_season' ELSE 'team' END
               AS aggregation_level,
             player_id, team_id, season, CAST(coalesce(sum(pts), 0) AS DOUBLE) AS total_points,
             CAST(count(DISTINCT game_id) AS BIGINT) AS games, CAST(count(DISTINCT won_game) AS BIGINT) AS games_won
      FROM j GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id)))
"""

GAME_STATS_GROUPING_SETS_SQL = _GRAIN_SQL + "SELECT * FROM s"


def game_stats_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading group per grain: points for one team, points in one season, team wins (ties kept)."""
    stats = _grain_stats(spark, data_dir)
    keyed = stats.select(
        F.when(F.col("aggregation_level") == "player_team", F.lit("player_team_points"))
        .when(F.col("aggregation_level") == "player_season", F.lit("player_season_points"))
        .otherwise(F.lit("team_wins"))
        .alias("question"),
        "player_id",
        "team_id",
        "season",
        F.when(F.col("aggregation_level") == "team", F.col("games_won").cast("double"))
        .otherwise(F.col("total_points"))
        .alias("value"),
    ).where(
        F.when(F.col("question") == "player_team_points", F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
        .when(F.col("question") == "player_season_points", F.col("player_id").isNotNull() & F.col("season").isNotNull())
        .otherwise(F.col("team_id").isNotNull())
    )
    return patterns.keep_max(keyed, "value", by=["question"]).select(
        "question", "player_id", "team_id", "season", "value"
    )


GAME_STATS_LEADERS_SQL = _GRAIN_SQL + """,
q AS (SELECT CASE aggregation_level WHEN 'player_team' THEN 'player_team_points'
                  WHEN 'player_season' THEN 'player_season_points' ELSE 'team_wins' END AS question,
             player_id, team_id, season,
             CASE WHEN aggregation_level = 'team' THEN CAST(games_won AS DOUBLE) ELSE total_points END AS value
      FROM s
      WHERE (aggregation_level = 'player_team' AND player_id IS NOT NULL AND team_id IS NOT NULL)
         OR (aggregation_level = 'player_season' AND player_id IS NOT NULL AND season IS NOT NULL)
         OR (aggregation_level = 'team' AND team_id IS NOT NULL))
SELECT question, player_id, team_id, season, value FROM q
WHERE value = (SELECT max(value) FROM q q2 WHERE q2.question = q.question)
"""


def _team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    games = (
        load(spark, data_dir, "games")
        .where(F.col("home_team_wins").isNotNull() & F.col("game_date_est").isNotNull())
        .distinct()  # rows equal in game_id are whole copies
    )
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), (F.col("home_team_wins") == 1).cast("int").alias("won")),
        F.struct(F.col("visitor_team_id").alias("team_id"), (F.col("home_team_wins") == 0).cast("int").alias("won")),
    )
    return games.select("game_id", "game_date_est", F.inline(sides))


def best_90_game_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, the most wins in any 90 consecutive games played."""
    stretch = patterns.best_stretch(_team_games(spark, data_dir), "team_id", ["game_date_est", "game_id"], "won", 90)
    return stretch.select("team_id", F.col("max_won_90").alias("max_wins_90"), F.col("rows").alias("games_played"))


BEST_90_GAME_STRETCH_SQL = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games WHERE home_team_wins IS NOT NULL AND game_date_est IS NOT NULL),
t AS (SELECT home_team_id AS team_id, game_date_est, game_id, CASE WHEN home_team_wins = 1 THEN 1 ELSE 0 END AS won FROM g
      UNION ALL
      SELECT visitor_team_id, game_date_est, game_id, CASE WHEN home_team_wins = 0 THEN 1 ELSE 0 END FROM g),
w AS (SELECT team_id, sum(won) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id
                                     ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s FROM t)
SELECT team_id, CAST(max(s) AS BIGINT) AS max_wins_90, CAST(count(*) AS BIGINT) AS games_played FROM w GROUP BY 1
"""


def longest_scoring_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the longest run of consecutive games with more than 10 points."""
    kept = _plays_in_rows(spark, data_dir).select("player_id", "game_id", "pts")
    games = unique_games(spark, data_dir).select("game_id", "game_date_est")
    rows = kept.join(games, "game_id")
    streaks = patterns.longest_streak(rows, "player_id", ["game_date_est", "game_id"], F.col("pts") > 10)
    return streaks.select("player_id", "longest_streak", F.col("rows").alias("games"))


LONGEST_SCORING_STREAK_SQL = f"""
WITH k AS ({_dedup_sql(["player_id", "game_id"], "(SELECT * FROM game_details WHERE player_id IS NOT NULL AND game_id IS NOT NULL)")}),
g AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY game_date_est DESC NULLS LAST,
                                  pts_home DESC NULLS LAST) AS rn FROM games WHERE game_id IS NOT NULL) WHERE rn = 1),
r AS (SELECT k.player_id, coalesce(k.pts > 10, false) AS ok,
             sum(CASE WHEN coalesce(k.pts > 10, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY k.player_id ORDER BY g.game_date_est, k.game_id) AS run
      FROM k JOIN g ON k.game_id = g.game_id),
runs AS (SELECT player_id, run, count(*) FILTER (WHERE ok) AS len, count(*) AS n FROM r GROUP BY 1, 2)
SELECT player_id, CAST(max(len) AS BIGINT) AS longest_streak, CAST(sum(n) AS BIGINT) AS games FROM runs GROUP BY 1
"""


def graph_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the graph's key and type rules over the built vertices and edges (all four rules)."""
    team_v = team_vertex_rows(load(spark, data_dir, "teams")).select("identifier", "type")
    vertices = (
        team_v.unionByName(_player_vertices(spark, data_dir).select("identifier", "type"))
        .unionByName(_game_vertices(spark, data_dir).select("identifier", "type"))
    )
    pp = _player_player_edges(spark, data_dir).select(
        F.col("left_id").alias("subject_identifier"), F.lit("player").alias("subject_type"),
        F.col("right_id").alias("object_identifier"), F.lit("player").alias("object_type"), "edge_type",
    )
    return graph_violations(vertices, _player_game_edges(spark, data_dir).select(*EDGE_KEY).unionByName(pp))


def graph_violations(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows that break each rule of the graph: known types, and one row per vertex and per edge."""
    vertex_rules = check_constraints(
        vertices, {"vertex_type": ~F.col("type").isin("player", "team", "game")},
        key=["identifier", "type"], key_rule="vertex_key",
    )
    edge_rules = check_constraints(
        edges, {"edge_type": ~F.col("edge_type").isin("plays_against", "shares_team", "plays_in", "plays_on")},
        key=EDGE_KEY, key_rule="edge_key",
    )
    return vertex_rules.unionByName(edge_rules)


GRAPH_CONSTRAINT_CHECK_SQL = """
SELECT * FROM (VALUES ('vertex_key', CAST(0 AS BIGINT)), ('vertex_type', CAST(0 AS BIGINT)),
                      ('edge_key', CAST(0 AS BIGINT)), ('edge_type', CAST(0 AS BIGINT))) AS t(rule, violations)
"""


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many teammate links separate each player from the one with the most games; null if no chain does."""
    work = scratch(spark, "teammate_separation")
    details = load(spark, data_dir, "game_details").where("player_id is not null")
    players = details.groupBy("player_id").agg(F.countDistinct("game_id").alias("games"))
    start = players.orderBy(F.desc("games"), "player_id").first()
    start = start and start["player_id"]
    # Most line-ups return in many games; each is paired up once.
    line_ups = details.where("game_id is not null and team_id is not null").groupBy("game_id", "team_id").agg(
        F.array_sort(F.collect_set("player_id")).alias("players")
    )
    pairs = line_ups.select("players").distinct().select("players", F.explode("players").alias("a")).select("a", F.explode("players").alias("b"))
    links = materialize(pairs.where("a <> b").distinct(), f"{work}/links")
    reached = graph.separations(links, start or 0, f"{work}/steps").withColumnRenamed("node", "player_id")
    teammates = links.groupBy(F.col("a").alias("player_id")).agg(F.count("*").alias("teammates"))
    return players.join(teammates, "player_id", "left").join(reached, "player_id", "left").select(
        "player_id", F.lit(start).cast("long").alias("start_player_id"), F.coalesce("teammates", F.lit(0)).cast("long").alias("teammates"), "separation"
    )
