"""Session helpers: a configured SparkSession and the shared folder for written state.

Jobs that write (the snapshot warehouse, marts, exports, checkpoints) place
their files under the folder the cluster names in ``spark.checkpoint.dir``.
Only on a local master without that setting does the package choose a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the package relies on: UTC, AQE, no web UI.

    On a local master it also has a checkpoint folder."""
    builder = (
        SparkSession.builder.master(master)
        .appName("marquee")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Small inputs split by row group instead of landing in one task; the
        # setting only matters when the input is smaller than the cluster's cores
        # times this cost, so large scans keep their normal split size.
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written state, from the session's checkpoint setting.

    The reliable checkpoint folder of the SparkContext is used when set, then
    the ``spark.checkpoint.dir`` setting.  When neither is set and the master is
    local, a new folder is made under the system temporary folder and set as the
    checkpoint folder; on a cluster that is an error, since a machine-local
    folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a shared folder before running jobs that write"
            )
        configured = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a writing job."""
    root = shared_dir(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
