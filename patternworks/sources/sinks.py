"""Table writers: partition-replacing writes, catalog tables, bucketed and sorted layouts.

All writers are idempotent for a rerun of the same input: a partitioned write replaces
only the partitions present in the DataFrame (dynamic partition overwrite), so loading a
day twice leaves every other day untouched.

Tables that outlive a run are kept in versions: a rewrite adds a folder ``version=N`` and readers
take the newest finished one. Nothing that an earlier run wrote is removed, and a run that fails
half-way leaves readers with what they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Files that mark a version as finished: its own, or Spark's, which a cluster may switch off.
FINISHED = "{_FINISHED,_SUCCESS}"
#: Rows that one task sorts and writes at most, or nearly so: some 100 MB of web events.
ROWS_PER_TASK = 1_000_000


def rebalanced(df: DataFrame, partition_by: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows grouped by partition value before a partitioned write, in evenly sized tasks.

    Without this, every input task would write one file into every partition it touches
    (tasks × partition values files). The rebalance hint shuffles on the partition
    columns, and adaptive execution splits a large partition value over several tasks and
    merges small ones, so each value gets a few well-sized files.
    """
    return df.hint("rebalance", *partition_by)


def write_partitions(
    df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...], rebalance: bool = False
) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing only its partitions.

    Pass ``rebalance`` when ``df`` spans many partition values (see ``rebalanced``).
    """
    if rebalance:
        df = rebalanced(df, partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def with_time_grain(df: DataFrame, time_col: str, grain: str = "day", column: str | None = None) -> DataFrame:
    """``df`` with a partition column derived from a time grain of ``time_col`` (year, month or day).

    The column is explicit (a date, or the first day of the month or year), so readers
    prune on it.
    """
    name = column or f"event_{grain}"
    if grain == "day":
        derived = F.to_date(F.col(time_col))
    elif grain in ("month", "year"):
        derived = F.trunc(F.to_date(F.col(time_col)), grain)
    else:
        raise ValueError(f"unknown time grain: {grain}")
    return df.withColumn(name, derived)


def insert_partitions(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str]) -> None:
    """Insert into a partitioned catalog table, replacing only the partitions present in ``df``.

    Columns are matched by position, so they are selected in the table's order first.
    """
    columns = spark.table(table).columns
    (
        rebalanced(df, partition_by)
        .select(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .insertInto(table, overwrite=True)
    )


def overwrite_table(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Replace the whole table at ``path``; ``columns`` fixes the stored column order."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders whose path matches a glob pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().toString() for f in fs.globStatus(hpath) or []]


def newest_versions(spark: SparkSession, pattern: str) -> list[str]:
    """The newest finished version of every folder that matches ``pattern``, as paths."""
    newest: dict[str, int] = {}
    for marker in matching_paths(spark, f"{pattern.rstrip('/')}/version=*/{FINISHED}"):
        folder, _, number = marker.rpartition("/")[0].rpartition("/version=")
        newest[folder] = max(newest.get(folder, 0), int(number))
    return sorted(f"{folder}/version={number}" for folder, number in newest.items())


def write_version(df: DataFrame, folder: str, partition_by: list[str] | tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version in ``folder`` and return the version's path."""
    folder = folder.rstrip("/")
    taken = [int(path.rpartition("=")[2]) for path in matching_paths(df.sparkSession, f"{folder}/version=*")]
    path = f"{folder}/version={max(taken, default=0) + 1}"
    writer = (rebalanced(df, partition_by) if partition_by else df).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    marker = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_FINISHED")
    marker.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
    return path


def read_newest(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """A table in versions that each hold some values of the partition ``column``: the newest rows of every value."""
    newest: dict[str, tuple[int, str]] = {}
    for marker in matching_paths(spark, f"{folder.rstrip('/')}/version=*/{FINISHED}"):
        version = marker.rpartition("/")[0]
        for path in matching_paths(spark, f"{version}/{column}=*"):
            value = path.rpartition("/")[2]
            newest[value] = max(newest.get(value, (0, "")), (int(version.rpartition("=")[2]), path))
    return spark.read.option("basePath", folder).parquet(*(path for _, path in newest.values())).drop("version")


def replace_table(df: DataFrame, folder: str, partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Make ``df`` the content of the versioned table in ``folder`` and return it as stored."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, folder, partition_by)).select(*df.columns)


def replace_part(df: DataFrame, table: str, column: str, value) -> None:
    """Make ``df`` the rows of a versioned table whose ``column`` is ``value``; other rows stay."""
    write_version(df.drop(column), f"{table.rstrip('/')}/{column}={value}")


def read_parts(spark: SparkSession, table: str, column: str, schema: StructType | None = None, value="*") -> DataFrame | None:
    """The rows that ``replace_part`` stored for ``value``, by default for all; ``None`` if nothing is stored."""
    paths = newest_versions(spark, f"{table.rstrip('/')}/{column}={value}")
    if not paths:
        return None
    reader = spark.read.option("basePath", table)
    return reader.schema(schema).parquet(*paths).select(*schema.names) if schema else reader.parquet(*paths).drop("version")


def read_partition(
    spark: SparkSession, path: str, schema: StructType | str, column: str, value
) -> DataFrame | None:
    """Rows of one partition, read from its own folder so no other partition is listed.

    Returns ``None`` when the table does not exist yet and an empty DataFrame when it
    exists without that partition.
    """
    if not path_exists(spark, path):
        return None
    part = f"{path.rstrip('/')}/{column}={value}"
    reader = spark.read.schema(schema).option("basePath", path)
    if not path_exists(spark, part):
        return reader.parquet(path).where(F.lit(False))
    return reader.parquet(part)


def create_table_as(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    partition_by: tuple[str, ...] = (),
    namespace: str | None = None,
) -> str:
    """Create (or replace) a catalog table stored at ``path``; creates the namespace if absent."""
    full = name
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        full = f"`{namespace}`.`{name}`"
    writer = df.write.mode("overwrite").option("path", path).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(full)
    return full


def write_bucketed(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    key: str,
    buckets: int = 16,
    partition_by: tuple[str, ...] = (),
    namespace: str | None = None,
    writers_per_bucket: int = 1,
) -> str:
    """Write a catalog table hash-bucketed and sorted on ``key`` so joins on it need no shuffle.

    Rows are first shuffled on the key into ``buckets * writers_per_bucket`` partitions.
    Because that count is a multiple of ``buckets``, every writer task holds rows of exactly
    one bucket and writes one file per table partition, instead of one per bucket per input
    split. Raise ``writers_per_bucket`` with the data volume to keep writer tasks small.
    """
    full = name
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        full = f"`{namespace}`.`{name}`"
    out = df.repartition(buckets * writers_per_bucket, key)
    writer = out.write.mode("overwrite").option("path", path).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(full)
    return full


def write_sorted(
    df: DataFrame,
    path: str,
    sort_cols: list[str] | tuple[str, ...],
    partitions: int | None = None,
    cluster_by: list[str] | tuple[str, ...] = (),
    global_sort: bool = False,
    split_by: list[str] | tuple[str, ...] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> None:
    """Write rows clustered and sorted so that similar values sit together and compress well.

    ``global_sort`` orders all rows by range partitioning (a sampling pass plus a shuffle);
    otherwise rows are hash-clustered by ``cluster_by`` (when given) into ``partitions``
    partitions and sorted within each, which needs no global ordering.

    No task sorts many more than ``rows_per_task`` rows: a larger partition becomes several files,
    each a range of it, and rows equal in ``sort_cols`` are parted along ``split_by``. For that
    ``df`` is counted, and if it is large read anew for each partition, so pass a stored table.
    """

    def in_ranges(rows: DataFrame) -> DataFrame:
        tasks = max(1, -(-rows.count() // rows_per_task))
        return rows.repartitionByRange(tasks, *sort_cols, *split_by).sortWithinPartitions(*sort_cols)

    large = (global_sort or partitions and cluster_by and sort_cols) and df.count() > rows_per_task
    if global_sort:
        (in_ranges(df) if large else df.orderBy(*sort_cols)).write.mode("overwrite").parquet(path)
        return
    if large:
        for i in range(partitions):
            one = df.where(F.pmod(F.hash(*cluster_by), F.lit(partitions)) == i)
            in_ranges(one).write.mode("append" if i else "overwrite").parquet(path)
        return
    out = df
    if cluster_by:
        out = out.repartition(partitions, *cluster_by) if partitions else out.repartition(*cluster_by)
    elif partitions:
        out = out.repartition(partitions)
    if sort_cols:
        out = out.sortWithinPartitions(*sort_cols)
    out.write.mode("overwrite").parquet(path)


def table_file_stats(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows, data files and bytes per labelled Parquet table, read from the written files."""
    parts = []
    for label, path in tables.items():
        df = spark.read.parquet(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_size"),
        )
        per_file = df.groupBy("file_path").agg(F.max("file_size").alias("file_size"), F.count(F.lit(1)).alias("n"))
        parts.append(
            per_file.agg(
                F.sum("n").cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("files"),
                F.sum("file_size").cast("bigint").alias("bytes"),
            ).select(F.lit(label).alias("layout"), "rows", "files", "bytes")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    The count is one cheap aggregate job; above the bound the DataFrame is returned as is,
    so the join falls back to a shuffled join instead of shipping an unbounded table.
    """
    rows = df.count()
    if rows <= max_rows:
        return F.broadcast(df), True
    return df, False
