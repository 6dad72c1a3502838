"""Spark session settings and the shared work folder.

``build_session`` gives a session tuned for the workloads in this package:
adaptive query execution on (runtime coalescing of shuffle partitions,
skew-join splitting and broadcast conversion based on measured sizes), UTC
session time, and no web UI.

``work_dir`` hands out folders under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Jobs write intermediate and output tables there,
never to a machine-local temporary folder. Only when the setting is missing
and Spark runs in local mode does it fall back to a fresh local folder (the
case of unit tests and notebooks on one machine).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`. Shuffle partitions are sized for
#: local runs; on a cluster pass ``shuffle_partitions`` so that each partition
#: holds roughly 128-256 MB of shuffle data (AQE coalesces small ones).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "crease",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Falls back to a folder set with ``SparkContext.setCheckpointDir``. When
    neither exists and the session runs in local mode, a fresh local folder
    is created and registered; on a cluster a missing setting is an error,
    since executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example a distributed file system path)"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crease-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/crease/{name}-{uuid.uuid4().hex[:12]}"
