"""Actor dimension jobs over actor films: cumulative film history and its SCD2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternworks.functions.columns import ACTOR_TIERS
from patternworks.operators import dimensions as dim
from patternworks.plans.common import advance_period, load, materialize, run_steps, scratch, span
from patternworks.sources.sinks import read_partition, replace_table, write_partitions

ACTOR_COLS = ["actorid", "actor", "current_year", "films", "quality_class", "is_active"]
FILM_FIELDS = ["film", "votes", "rating", "filmid", "year"]
SCD_COLS = ["actorid", "quality_class", "is_active", "start_year", "end_year", "current_year"]


def actor_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with an actor id and a year, one row per (actorid, filmid).

    Rows equal in (actorid, filmid) are whole copies, so a distinct is exact.
    """
    rows = load(spark, data_dir, "actor_films").where(F.col("actorid").isNotNull() & F.col("year").isNotNull())
    return rows.distinct()


def _year_step(prev: DataFrame | None, films: DataFrame, year: int) -> DataFrame:
    return dim.cumulate_collections(
        prev, films, "actorid", "current_year", year, FILM_FIELDS, ["year", "filmid"], "actor", "rating", ACTOR_TIERS
    )


def actors_year(spark: SparkSession, data_dir: str, table: str, year: int) -> None:
    """The yearly job behind actors_cumulative_load: advance the actors table by one year."""
    films = actor_films(spark, data_dir).where(F.col("year") == F.lit(year))
    advance_period(spark, table, "current_year", year, year - 1, lambda prev, y: _year_step(prev, films, y), ACTOR_COLS)


def actors_cumulative_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cumulative actors table, advanced one year per step, one partition per year."""
    work = scratch(spark, "actors")
    # the source rows are de-duplicated once and written by year, so each step reads one partition
    films = materialize(actor_films(spark, data_dir), f"{work}/actor_films", ["year"])
    first, last = span(films, "year")
    return run_steps(
        spark,
        f"{work}/actors",
        "current_year",
        list(range(first, last + 1)),
        lambda prev, y: _year_step(prev, films.where(F.col("year") == F.lit(y)), y),
        ACTOR_COLS,
    )


ACTORS_CUMULATIVE_LOAD_SQL = """
WITH af AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL),
firsts AS (SELECT actorid, min(year) AS first_year FROM af GROUP BY 1),
l AS (SELECT max(year) AS l FROM af),
spine AS (SELECT f.actorid, CAST(s.y AS INTEGER) AS current_year
          FROM firsts f, l, LATERAL (SELECT unnest(generate_series(f.first_year, l.l)) AS y) s),
h AS (SELECT sp.actorid, sp.current_year,
             last(af.actor ORDER BY af.year, af.filmid) AS actor,
             list({'film': af.film, 'votes': af.votes, 'rating': af.rating, 'filmid': af.filmid, 'year': af.year}
                  ORDER BY af.year, af.filmid) AS films,
             max(af.year) AS last_year
      FROM spine sp JOIN af ON af.actorid = sp.actorid AND af.year <= sp.current_year
      GROUP BY sp.actorid, sp.current_year),
m AS (SELECT actorid, year, avg(rating) AS r FROM af GROUP BY 1, 2)
SELECT h.actorid, h.actor, h.current_year, h.films,
       CASE WHEN m.r > 8 THEN 'star' WHEN m.r > 7 THEN 'good' WHEN m.r > 6 THEN 'average' ELSE 'bad' END
         AS quality_class,
       h.last_year = h.current_year AS is_active
FROM h JOIN m ON m.actorid = h.actorid AND m.year = h.last_year
"""


def _compact_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """(actorid, current_year, quality_class, is_active) for every actor and year up to the last year."""
    films = actor_films(spark, data_dir)
    last = span(films, "year")[1]
    yearly = films.groupBy("actorid", "year").agg(F.avg("rating").alias("mean_rating"))
    snaps = dim.backfill_dimension(
        yearly, "actorid", "year", last, [], ["mean_rating"], "mean_rating", ACTOR_TIERS,
        history="_h", tier_col="quality_class", current_col="current_year",
    )
    return snaps.select("actorid", "current_year", "quality_class", "is_active"), last


def actors_scd_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type-2 history of quality class and activity over all years in one pass, replacing the table in ``target``."""
    snaps, last = _compact_snapshots(spark, data_dir)
    history = dim.scd2_backfill(
        snaps, "actorid", "current_year", ["quality_class", "is_active"], F.lit(last),
        "start_year", "end_year", "current_year",
    ).select(*SCD_COLS)
    return replace_table(history, target or scratch(spark, "actors_history_scd"))


_ACTOR_SNAPSHOTS_SQL = """
WITH af AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL),
m AS (SELECT actorid, year, avg(rating) AS r FROM af GROUP BY 1, 2),
firsts AS (SELECT actorid, min(year) AS first_year FROM m GROUP BY 1),
l AS (SELECT max(year) AS l FROM m),
spine AS (SELECT f.actorid, CAST(s.y AS INTEGER) AS year
          FROM firsts f, l, LATERAL (SELECT unnest(generate_series(f.first_year, l.l)) AS y) s),
snap AS (SELECT sp.actorid, sp.year,
                CASE WHEN last(m.r ORDER BY m.year) > 8 THEN 'star' WHEN last(m.r ORDER BY m.year) > 7 THEN 'good'
                     WHEN last(m.r ORDER BY m.year) > 6 THEN 'average' ELSE 'bad' END AS quality_class,
                max(m.year) = sp.year AS is_active
         FROM spine sp JOIN m ON m.actorid = sp.actorid AND m.year <= sp.year
         GROUP BY sp.actorid, sp.year),
c AS (SELECT *, CASE WHEN lag(quality_class) OVER w IS NOT DISTINCT FROM quality_class
                      AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active
                      AND lag(year) OVER w IS NOT NULL THEN 0 ELSE 1 END AS chg
      FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY year)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY actorid ORDER BY year) AS run FROM c)
SELECT actorid, quality_class, is_active, CAST(min(year) AS INTEGER) AS start_year,
       CAST(max(year) AS INTEGER) AS end_year, CAST((SELECT l FROM l) AS INTEGER) AS current_year
FROM r GROUP BY actorid, run, quality_class, is_active
"""

ACTORS_SCD_BACKFILL_SQL = _ACTOR_SNAPSHOTS_SQL
ACTORS_SCD_INCREMENTAL_SQL = _ACTOR_SNAPSHOTS_SQL


def actors_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 actor history advanced one year at a time; each year's history is its own partition."""
    work = scratch(spark, "actors_scd_incremental")
    snaps, last = _compact_snapshots(spark, data_dir)
    snap_path = f"{work}/actor_snapshots"
    write_partitions(snaps, snap_path, ["current_year"], rebalance=True)
    snap_schema = snaps.schema
    first = span(spark.read.schema(snap_schema).parquet(snap_path), "current_year")[0]

    def step(prev, y):
        snapshot = read_partition(spark, snap_path, snap_schema, "current_year", y)
        return dim.scd2_step(
            prev, snapshot, "actorid", ["quality_class", "is_active"], y, "start_year", "end_year", "current_year"
        )

    table = run_steps(spark, f"{work}/actors_history_scd", "current_year", list(range(first, last + 1)), step, SCD_COLS)
    return table.where(F.col("current_year") == F.lit(last))

