"""Player dimension jobs over player seasons: cumulative table, SCD2 history, states, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternworks.functions.columns import PLAYER_TIERS
from patternworks.operators import dimensions as dim
from patternworks.operators.quality import check_constraints, violating_rows
from patternworks.plans.common import advance_period, load, materialize, run_steps, scratch, span
from patternworks.sources.sinks import overwrite_table, read_partition, read_parts, replace_table, write_partitions
from patternworks.sources.tables import SCHEMAS, sql_over_views

STATIC = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
STATS = ["season", "pts", "ast", "reb", "weight"]
PLAYER_COLS = [
    "player_name",
    "current_season",
    *STATIC,
    "seasons",
    "scoring_class",
    "years_since_last_active",
    "is_active",
]
SCD_COLS = ["player_name", "scoring_class", "is_active", "start_season", "end_season", "current_season"]


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player seasons with a name and a season, one row per (player_name, season).

    Rows equal in (player_name, season) are whole copies of one another, so a distinct is exact.
    """
    rows = load(spark, data_dir, "player_seasons").where(
        F.col("player_name").isNotNull() & F.col("season").isNotNull()
    )
    return rows.distinct()


def _season_step(prev: DataFrame | None, rows: DataFrame, season: int) -> DataFrame:
    return dim.cumulate_dimension(prev, rows, "player_name", "current_season", season, STATIC, STATS, "pts", PLAYER_TIERS)


def players_season(spark: SparkSession, data_dir: str, table: str, season: int) -> None:
    """The yearly job behind players_cumulative_load: advance the players table by one season."""
    rows = player_seasons(spark, data_dir).where(F.col("season") == F.lit(season))
    advance_period(spark, table, "current_season", season, season - 1, lambda prev, s: _season_step(prev, rows, s), PLAYER_COLS)


def players_scd_season(spark: SparkSession, players: str, table: str, season: int) -> None:
    """The yearly job behind players_scd_incremental: bring the history up to one more season of ``players``."""
    snapshot = read_parts(spark, players, "current_season", value=season)
    if snapshot is None:
        raise ValueError(f"{players} has no season {season}: load that one first")
    advance_period(spark, table, "current_season", season, season - 1, lambda prev, s: _history_step(prev, snapshot, s), SCD_COLS)


def _history_step(prev: DataFrame | None, snapshot: DataFrame, season: int) -> DataFrame:
    return dim.scd2_step(
        prev, snapshot, "player_name", ["scoring_class", "is_active"], season, "start_season", "end_season", "current_season"
    )


def players_cumulative_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cumulative players table, advanced one season per step, one partition per season."""
    work = scratch(spark, "players")
    # the source rows are de-duplicated once and written by season, so each step reads one partition
    seasons = materialize(player_seasons(spark, data_dir), f"{work}/player_seasons", ["season"])
    first, last = span(seasons, "season")
    return run_steps(
        spark,
        f"{work}/players",
        "current_season",
        list(range(first, last + 1)),
        lambda prev, s: _season_step(prev, seasons.where(F.col("season") == F.lit(s)), s),
        PLAYER_COLS,
    )


def _players_backfill(seasons: DataFrame, end: int, periods=None) -> DataFrame:
    return dim.backfill_dimension(
        seasons, "player_name", "season", end, STATIC, STATS, "pts", PLAYER_TIERS, periods=periods
    ).select(*PLAYER_COLS)


def players_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every yearly players snapshot in one pass, replacing the table in ``target``, partitioned by season."""
    seasons = player_seasons(spark, data_dir)
    last = span(seasons, "season")[1]
    return replace_table(_players_backfill(seasons, last), target or scratch(spark, "players_backfill"), ["current_season"])


_PLAYERS_SQL = """
WITH ps AS (SELECT DISTINCT ON (player_name, season) * FROM player_seasons
            WHERE player_name IS NOT NULL AND season IS NOT NULL),
firsts AS (SELECT player_name, min(season) AS first_season FROM ps GROUP BY 1),
spine AS (SELECT f.player_name, CAST(s.s AS INTEGER) AS current_season
          FROM firsts f, (SELECT max(season) AS l FROM ps) m,
               LATERAL (SELECT unnest(generate_series(f.first_season, m.l)) AS s) s),
h AS (SELECT sp.player_name, sp.current_season,
             list({'season': ps.season, 'pts': ps.pts, 'ast': ps.ast, 'reb': ps.reb, 'weight': ps.weight}
                  ORDER BY ps.season) AS seasons,
             first(ps.height ORDER BY ps.season) FILTER (WHERE ps.height IS NOT NULL) AS height,
             first(ps.college ORDER BY ps.season) FILTER (WHERE ps.college IS NOT NULL) AS college,
             first(ps.country ORDER BY ps.season) FILTER (WHERE ps.country IS NOT NULL) AS country,
             first(ps.draft_year ORDER BY ps.season) FILTER (WHERE ps.draft_year IS NOT NULL) AS draft_year,
             first(ps.draft_round ORDER BY ps.season) FILTER (WHERE ps.draft_round IS NOT NULL) AS draft_round,
             first(ps.draft_number ORDER BY ps.season) FILTER (WHERE ps.draft_number IS NOT NULL) AS draft_number,
             max(ps.season) AS last_season,
             last(ps.pts ORDER BY ps.season) AS last_pts
      FROM spine sp JOIN ps ON ps.player_name = sp.player_name AND ps.season <= sp.current_season
      GROUP BY sp.player_name, sp.current_season)
SELECT player_name, current_season, height, college, country, draft_year, draft_round, draft_number, seasons,
       CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good' WHEN last_pts > 10 THEN 'average'
            ELSE 'bad' END AS scoring_class,
       CAST(current_season - last_season AS INTEGER) AS years_since_last_active,
       last_season = current_season AS is_active
FROM h
"""

PLAYERS_CUMULATIVE_LOAD_SQL = _PLAYERS_SQL
PLAYERS_BACKFILL_SQL = _PLAYERS_SQL


def _latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    seasons = player_seasons(spark, data_dir)
    last = span(seasons, "season")[1]
    return _players_backfill(seasons, last, periods=[last])


def players_unnest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot's season history back as one row per player and season played."""
    return dim.unnest_history(_latest_snapshot(spark, data_dir), "player_name", "seasons").select(
        "player_name", "season", "pts", "ast", "reb", "weight"
    )


PLAYERS_UNNEST_HISTORY_SQL = """
SELECT DISTINCT ON (player_name, season) player_name, season, pts, ast, reb, weight FROM player_seasons
WHERE player_name IS NOT NULL AND season IS NOT NULL
"""


def player_improvement_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio of points in the latest season played to points in the first (a first of 0 divides by 1)."""
    rows = load(spark, data_dir, "player_seasons").where(
        F.col("player_name").isNotNull() & F.col("season").isNotNull()
    )
    # one value per (player, season): the largest points when several rows disagree
    per_season = rows.groupBy("player_name", "season").agg(
        F.max("pts").alias("pts"), F.first("ast").alias("ast"), F.first("reb").alias("reb"),
        F.first("weight").alias("weight"), *[F.first(c, ignorenulls=True).alias(c) for c in STATIC]
    )
    last = span(per_season, "season")[1]
    snapshot = _players_backfill(per_season, last, periods=[last])
    return dim.history_ratio(snapshot, "player_name", "seasons", "pts").select(
        "player_name", "first_pts", "latest_pts", "improvement"
    )


PLAYER_IMPROVEMENT_RATIO_SQL = """
WITH p AS (SELECT player_name, season, max(pts) AS pts FROM player_seasons
           WHERE player_name IS NOT NULL AND season IS NOT NULL GROUP BY 1, 2),
f AS (SELECT player_name, first(pts ORDER BY season) AS first_pts, last(pts ORDER BY season) AS latest_pts
      FROM p GROUP BY 1)
SELECT player_name, first_pts, latest_pts,
       CAST(latest_pts AS DOUBLE) / CASE WHEN first_pts = 0 THEN 1.0 ELSE CAST(first_pts AS DOUBLE) END AS improvement
FROM f
"""


def _compact_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """(player_name, current_season, scoring_class, is_active) for every player and season up to the last."""
    seasons = player_seasons(spark, data_dir)
    last = span(seasons, "season")[1]
    snaps = dim.backfill_dimension(seasons, "player_name", "season", last, [], ["pts"], "pts", PLAYER_TIERS)
    return snaps.select("player_name", "current_season", "scoring_class", "is_active"), last


def players_scd_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type-2 history of scoring class and activity over all seasons in one pass, replacing the table in ``target``."""
    snaps, last = _compact_snapshots(spark, data_dir)
    snapshots = sql_over_views(spark, "SELECT * FROM player_snapshots", {"player_snapshots": snaps})
    history = dim.scd2_backfill(
        snapshots,
        "player_name",
        "current_season",
        ["scoring_class", "is_active"],
        F.lit(last),
        "start_season",
        "end_season",
        "current_season",
    ).select(*SCD_COLS)
    return replace_table(history, target or scratch(spark, "players_scd"))


_PLAYER_SNAPSHOTS_SQL = """
WITH ps AS (SELECT DISTINCT ON (player_name, season) * FROM player_seasons
            WHERE player_name IS NOT NULL AND season IS NOT NULL),
firsts AS (SELECT player_name, min(season) AS first_season FROM ps GROUP BY 1),
l AS (SELECT max(season) AS l FROM ps),
spine AS (SELECT f.player_name, CAST(s.s AS INTEGER) AS season
          FROM firsts f, l, LATERAL (SELECT unnest(generate_series(f.first_season, l.l)) AS s) s),
snap AS (SELECT sp.player_name, sp.season,
                CASE WHEN last(ps.pts ORDER BY ps.season) > 20 THEN 'star'
                     WHEN last(ps.pts ORDER BY ps.season) > 15 THEN 'good'
                     WHEN last(ps.pts ORDER BY ps.season) > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
                max(ps.season) = sp.season AS is_active
         FROM spine sp JOIN ps ON ps.player_name = sp.player_name AND ps.season <= sp.season
         GROUP BY sp.player_name, sp.season)
"""

PLAYERS_SCD_BACKFILL_SQL = _PLAYER_SNAPSHOTS_SQL + """,
c AS (SELECT *, CASE WHEN lag(scoring_class) OVER w IS NOT DISTINCT FROM scoring_class
                      AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active
                      AND lag(season) OVER w IS NOT NULL THEN 0 ELSE 1 END AS chg
      FROM snap WINDOW w AS (PARTITION BY player_name ORDER BY season)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY player_name ORDER BY season) AS run FROM c)
SELECT player_name, scoring_class, is_active, CAST(min(season) AS INTEGER) AS start_season,
       CAST(max(season) AS INTEGER) AS end_season, CAST((SELECT l FROM l) AS INTEGER) AS current_season
FROM r GROUP BY player_name, run, scoring_class, is_active
"""

PLAYERS_SCD_INCREMENTAL_SQL = PLAYERS_SCD_BACKFILL_SQL


def players_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history advanced one season at a time; each season's history is its own partition."""
    work = scratch(spark, "players_scd_incremental")
    snaps, last = _compact_snapshots(spark, data_dir)
    snap_path = f"{work}/player_snapshots"
    write_partitions(snaps, snap_path, ["current_season"], rebalance=True)
    snap_schema = snaps.schema
    first = span(spark.read.schema(snap_schema).parquet(snap_path), "current_season")[0]

    def step(prev, s):
        snapshot = read_partition(spark, snap_path, snap_schema, "current_season", s)
        return _history_step(prev, snapshot, s)

    table = run_steps(
        spark, f"{work}/players_scd", "current_season", list(range(first, last + 1)), step, SCD_COLS
    )
    return table.where(F.col("current_season") == F.lit(last))


def player_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career state per player and season: New, Retired, Continued Playing, Returned or Stayed Retired."""
    snaps, _ = _compact_snapshots(spark, data_dir)
    return dim.state_transitions(snaps, "player_name", "current_season").select(
        "player_name", F.col("current_season").alias("season"), "is_active", "state"
    )


PLAYER_STATE_TRANSITIONS_SQL = _PLAYER_SNAPSHOTS_SQL + """
SELECT player_name, season, is_active,
       CASE WHEN lag(is_active) OVER w IS NULL THEN 'New'
            WHEN lag(is_active) OVER w AND NOT is_active THEN 'Retired'
            WHEN lag(is_active) OVER w AND is_active THEN 'Continued Playing'
            WHEN is_active THEN 'Returned from Retirement'
            ELSE 'Stayed Retired' END AS state
FROM snap WINDOW w AS (PARTITION BY player_name ORDER BY season)
"""

def player_season_rules() -> dict:
    """Source rules of player seasons besides the key: required columns and value domains."""
    return {
        "null_player_name": F.col("player_name").isNull(),
        "null_season": F.col("season").isNull(),
        "bad_draft_year": F.col("draft_year").isNotNull()
        & (F.col("draft_year") != F.lit("Undrafted"))
        & ~F.col("draft_year").rlike(r"^[0-9]{4}$"),
        "negative_stat": (F.col("gp") < 0) | (F.col("pts") < 0) | (F.col("reb") < 0) | (F.col("ast") < 0),
    }


def player_seasons_quality_check(spark: SparkSession, data_dir: str, fail_on_errors: bool = False) -> DataFrame:
    """Violations per rule (key, not-null, domain) with breaking rows written to a quarantine table."""
    work = scratch(spark, "player_seasons_quality")
    rows = load(spark, data_dir, "player_seasons")
    rules = player_season_rules()
    counts = check_constraints(rows, rules, key=["player_name", "season"])
    overwrite_table(violating_rows(rows, rules, key=["player_name", "season"]), f"{work}/quarantine")
    if fail_on_errors:
        bad = counts.where(
            F.col("rule").isin("duplicate_key", "null_player_name", "null_season") & (F.col("violations") > 0)
        ).count()
        if bad:
            raise ValueError("player_seasons breaks its key or not-null rules")
    return counts


PLAYER_SEASONS_QUALITY_CHECK_SQL = """
SELECT 'duplicate_key' AS rule, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS n FROM player_seasons GROUP BY player_name, season)
UNION ALL SELECT 'null_player_name', count(*) FILTER (WHERE player_name IS NULL) FROM player_seasons
UNION ALL SELECT 'null_season', count(*) FILTER (WHERE season IS NULL) FROM player_seasons
UNION ALL SELECT 'bad_draft_year', count(*) FILTER (WHERE draft_year IS NOT NULL AND draft_year <> 'Undrafted'
                                                 AND NOT regexp_full_match(draft_year, '[0-9]{4}')) FROM player_seasons
UNION ALL SELECT 'negative_stat', count(*) FILTER (WHERE gp < 0 OR pts < 0 OR reb < 0 OR ast < 0) FROM player_seasons
"""


def player_seasons_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed player_seasons with rows missing a key part quarantined and one row per (player_name, season)."""
    work = scratch(spark, "player_seasons_ingest")
    rows = spark.read.schema(SCHEMAS["player_seasons"]).parquet(f"{data_dir.rstrip('/')}/player_seasons.parquet")
    missing = F.col("player_name").isNull() | F.col("season").isNull()
    overwrite_table(rows.where(missing), f"{work}/player_seasons_quarantine")
    return rows.where(~missing).dropDuplicates(["player_name", "season"])


PLAYER_SEASONS_INGEST_SQL = """
SELECT DISTINCT ON (player_name, season) * FROM player_seasons WHERE player_name IS NOT NULL AND season IS NOT NULL
"""


def points_by_scoring_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per season and scoring class, each player classed as the history stood in the game's season.

    Games of players whose history doesn't cover the season count as 'unknown'. Appearances are summed
    up per player and season before they meet the history.
    """
    snaps, last = _compact_snapshots(spark, data_dir)
    history = dim.scd2_backfill(
        snaps, "player_name", "current_season", ["scoring_class"], F.lit(last), "start_season", "end_season", "current_season"
    ).drop("current_season")
    box_scores = load(spark, data_dir, "game_details").groupBy("game_id", "player_id", "player_name").agg(F.max("pts").cast("double").alias("pts"))
    seasons = load(spark, data_dir, "games").select("game_id", "season").distinct()
    per_player = box_scores.join(seasons, "game_id").groupBy("season", "player_id", "player_name").agg(
        F.count("pts").alias("appearances"), F.sum("pts").alias("points")
    )
    classed = dim.as_of(per_player, history, "player_name", "season")
    total, appearances = F.coalesce(F.sum("points"), F.lit(0.0)), F.sum("appearances")
    return classed.groupBy("season", F.coalesce("scoring_class", F.lit("unknown")).alias("scoring_class")).agg(
        F.countDistinct("player_id").alias("players"), appearances.alias("appearances"), total.alias("total_points"),
        F.when(appearances > 0, total / appearances).alias("mean_points"),
    )


POINTS_BY_SCORING_CLASS_SQL = _PLAYER_SNAPSHOTS_SQL + """,
box AS (SELECT game_id, player_id, player_name, CAST(max(pts) AS DOUBLE) AS pts FROM game_details GROUP BY ALL),
classed AS (SELECT g.season, coalesce(snap.scoring_class, 'unknown') AS scoring_class, player_id, pts
            FROM box JOIN (SELECT DISTINCT game_id, season FROM games) g USING (game_id)
            LEFT JOIN snap ON snap.player_name = box.player_name AND snap.season = g.season)
SELECT season, scoring_class, count(DISTINCT player_id) AS players, count(pts) AS appearances,
       coalesce(sum(pts), 0.0) AS total_points, sum(pts) / nullif(count(pts), 0) AS mean_points
FROM classed GROUP BY season, scoring_class
"""
