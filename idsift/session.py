"""Session settings the jobs rely on, and the shared checkpoint location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "idsift",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution (including skew-join splitting), UTC
    time, Arrow transfer, a RocksDB streaming state store and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Image rows are large: 512 encoded images per Arrow batch bounds Python worker memory.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Keyed streaming state (one entry per scoring) lives on disk, not the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming progress write below it, so state
    survives the loss of any executor.  A local-mode session (one machine)
    without the setting gets a fresh folder of its own; on a cluster the
    setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="idsift-checkpoint-"))
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
_ZIP: list[str] = []


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``idsift`` importable in the Python workers of this application.

    Python UDFs defined in the package are shipped by reference, so workers
    must import the package.  The package is zipped once per process and added
    with ``addPyFile`` once per application, which copies it to every executor
    (also those that join later)."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if not _ZIP:
        import os
        import zipfile

        pkg = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="idsift-pkg-"), "idsift.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, names in os.walk(pkg):
                for name in names:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
        _ZIP.append(target)
    sc.addPyFile(_ZIP[0])
    _SHIPPED.add(app)
