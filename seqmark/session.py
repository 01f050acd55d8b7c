"""Spark session settings used by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "seqmark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; skew-join splitting handles
    contracts far larger than the rest. Streaming state (the de-duplication
    of re-delivered events) lives in RocksDB, off the JVM heap, so it can
    grow with the log. Timestamps are read and written in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None))


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs, as configured on the session.

    Jobs that cut lineage or keep state write below this folder, so they
    survive the loss of an executor. On a cluster it must be set by the
    deployment (``spark.checkpoint.dir``). A local session (one JVM, whose
    folders every task sees) without it gets a new scratch folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get(CHECKPOINT_CONF, None)
        if not path and spark.sparkContext.master.startswith("local"):
            import tempfile

            path = tempfile.mkdtemp(prefix="seqmark-checkpoints-")
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            f"no checkpoint folder configured: set {CHECKPOINT_CONF} to a shared path")
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Grouped pandas functions are pickled by reference, so the workers must
    import ``seqmark``. Where it is not installed on the executors, the
    package is zipped once on the driver and handed to Spark, which copies
    it to every executor (the same as ``--py-files``).
    """
    import os
    import tempfile
    import zipfile

    conf_key = "spark.seqmark.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, zip_path = tempfile.mkstemp(prefix="seqmark-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(zip_path)
    spark.conf.set(conf_key, "true")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job that writes tables, below the
    session's shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/jobs/{name}-{uuid.uuid4().hex[:12]}"
