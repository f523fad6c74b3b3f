"""Shooter-game telemetry jobs: bucketed match tables, leaderboards and sort-layout comparison.

Each fact is aggregated at its own grain before it meets another: match details and
medal awards are both many-per-match, so joining them on the match alone would
multiply each other's counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternworks.operators import patterns
from patternworks.plans.common import load, scratch
from patternworks.sources.sinks import table_file_stats, write_bucketed

BUCKETS = 16
NAMESPACE = "patternworks"
# Rows that one task writes into a bucket, about; larger tables get more tasks for each bucket.
ROWS_PER_WRITER = 2_000_000


def match_bucketed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write matches, details and medals bucketed on match_id; join details to matches with no shuffle.

    All three tables are hash-bucketed into the same number of buckets on match_id and
    partitioned by completion date, so the sort-merge join reads matching buckets side by
    side. Details and medals take their match's completion date at write time.
    """
    work = scratch(spark, "match_buckets")
    suffix = work.rsplit("-", 1)[-1]
    matches = load(spark, data_dir, "matches").withColumn("completion_day", F.to_date("completion_date"))
    days = matches.select("match_id", "completion_day")
    details = load(spark, data_dir, "match_details").join(days, "match_id", "left")
    medals = load(spark, data_dir, "medal_awards").join(days, "match_id", "left")
    names = {}
    for label, df in (("matches", matches), ("match_details", details), ("medal_awards", medals)):
        writers = max(1, -(-load(spark, data_dir, label).count() // (BUCKETS * ROWS_PER_WRITER)))
        names[label] = write_bucketed(
            spark, df, f"{label}_{suffix}", f"{work}/{label}", "match_id", BUCKETS, ("completion_day",), NAMESPACE, writers
        )
    m = spark.table(names["matches"]).select("match_id", "mapid", "playlist_id", "is_team_game", "completion_date")
    d = spark.table(names["match_details"]).select(
        "match_id", "player_gamertag", "player_total_kills", "player_total_deaths"
    )
    return d.join(m.hint("merge"), "match_id").select(
        "match_id",
        "player_gamertag",
        "player_total_kills",
        "player_total_deaths",
        "mapid",
        "playlist_id",
        "is_team_game",
        "completion_date",
    )


MATCH_BUCKETED_JOIN_SQL = """
SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths,
       m.mapid, m.playlist_id, m.is_team_game, m.completion_date
FROM match_details d JOIN matches m ON d.match_id = m.match_id
"""


def top_kills_per_game_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player or players with the highest mean kills per match."""
    details = load(spark, data_dir, "match_details").where(F.col("player_gamertag").isNotNull()).distinct()
    per_player = details.groupBy("player_gamertag").agg(
        F.avg("player_total_kills").cast("double").alias("avg_kills"),
        F.count_distinct("match_id").cast("bigint").alias("matches"),
    )
    return patterns.keep_max(per_player, "avg_kills")


TOP_KILLS_PER_GAME_PLAYER_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_details WHERE player_gamertag IS NOT NULL),
p AS (SELECT player_gamertag, CAST(avg(player_total_kills) AS DOUBLE) AS avg_kills,
             CAST(count(DISTINCT match_id) AS BIGINT) AS matches FROM d GROUP BY 1)
SELECT * FROM p WHERE avg_kills = (SELECT max(avg_kills) FROM p)
"""


def _most_played(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    matches = load(spark, data_dir, "matches").where(F.col(column).isNotNull())
    counts = matches.groupBy(column).agg(F.count_distinct("match_id").cast("bigint").alias("matches"))
    return patterns.keep_max(counts, "matches")


def most_played_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The playlist or playlists with the most distinct matches."""
    return _most_played(spark, data_dir, "playlist_id")


MOST_PLAYED_PLAYLIST_SQL = """
WITH c AS (SELECT playlist_id, CAST(count(DISTINCT match_id) AS BIGINT) AS matches FROM matches
           WHERE playlist_id IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE matches = (SELECT max(matches) FROM c)
"""


def most_played_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map or maps with the most distinct matches."""
    return _most_played(spark, data_dir, "mapid")


MOST_PLAYED_MAP_SQL = """
WITH c AS (SELECT mapid, CAST(count(DISTINCT match_id) AS BIGINT) AS matches FROM matches
           WHERE mapid IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE matches = (SELECT max(matches) FROM c)
"""

# The medal whose awards are counted per map.
KILLING_SPREE = "Killing Spree"


def map_most_killing_spree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map or maps whose matches earned the most Killing Spree medals."""
    medals = load(spark, data_dir, "medal_awards").where(F.col("medal_name") == KILLING_SPREE).distinct()
    per_match = medals.groupBy("match_id").agg(F.sum("medal_count").alias("medals"))
    maps = load(spark, data_dir, "matches").where(F.col("mapid").isNotNull()).select("match_id", "mapid")
    per_map = per_match.join(maps, "match_id").groupBy("mapid").agg(F.sum("medals").cast("bigint").alias("medals"))
    return patterns.keep_max(per_map, "medals")


MAP_MOST_KILLING_SPREE_SQL = """
WITH a AS (SELECT DISTINCT * FROM medal_awards WHERE medal_name = 'Killing Spree'),
pm AS (SELECT match_id, sum(medal_count) AS medals FROM a GROUP BY 1),
c AS (SELECT m.mapid, CAST(sum(pm.medals) AS BIGINT) AS medals FROM pm JOIN matches m ON pm.match_id = m.match_id
      WHERE m.mapid IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE medals = (SELECT max(medals) FROM c)
"""

# Candidate sort orders of the per-match aggregate, compared by written size.
SORT_CANDIDATES = ("unsorted", "playlist_id", "mapid", "playlist_id,mapid", "mapid,playlist_id")


def match_sort_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes of the per-match aggregate written under each candidate sort order."""
    work = scratch(spark, "match_layouts")
    matches = load(spark, data_dir, "matches").select("match_id", "mapid", "playlist_id")
    details = load(spark, data_dir, "match_details")
    per_match = details.groupBy("match_id").agg(
        F.count_distinct("player_gamertag").cast("bigint").alias("players"),
        F.sum("player_total_kills").cast("bigint").alias("kills"),
    )
    agg = matches.join(per_match, "match_id").checkpoint()
    paths = {}
    for cand in SORT_CANDIDATES:
        path = f"{work}/{cand.replace(',', '__')}"
        out = agg if cand == "unsorted" else agg.sortWithinPartitions(*cand.split(","))
        out.write.mode("overwrite").parquet(path)
        paths[cand] = path
    return table_file_stats(spark, paths)
