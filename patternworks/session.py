"""Session helpers: a local session for tests and scripts, and the shared work folder.

Jobs that write intermediate or result tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so every executor can read them and a
lost executor never takes a table with it. A folder is only created here when the
session has none and runs in local mode, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "patternworks") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def recommended_settings(
    input_bytes: int, total_cores: int, bytes_per_shuffle_partition: int = 1 << 30, max_shuffle_partitions: int = 100_000
) -> dict[str, str]:
    """Session settings sized for a job that reads about ``input_bytes`` on ``total_cores`` cores.

    Shuffles start with about one partition per ``bytes_per_shuffle_partition`` of input
    (after filters, projection and map-side partial aggregation, the shuffled data is far
    smaller than the input). That count is at least two waves of tasks and at most
    ``max_shuffle_partitions``, beyond which tracking shuffle blocks costs more than it
    saves. Adaptive execution then coalesces partitions to about 128 MB, splits skewed
    join and rebalance partitions, and re-plans joins from measured sizes. Scans read
    128 MB splits. The jobs never set these themselves; apply them when building the
    session.
    """
    wanted = -(-input_bytes // bytes_per_shuffle_partition)
    shuffle = min(max(2 * total_cores, wanted), max(max_shuffle_partitions, 2 * total_cores))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    On a cluster the setting must be present. In local mode, when it is unset, a fresh
    folder is made and registered, so later calls in the same session reuse it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="patternworks-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/patternworks/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
