"""Session helpers: a configured local session for tests and benchmarks, and
the shared checkpoint folder that long lineages are cut against."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "assayflow") -> SparkSession:
    """A local session tuned like a small cluster: AQE on, UTC, Arrow on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # Stream de-duplication keeps one key per measurement: keep that state
        # in RocksDB (on local disk, checkpointed) rather than on the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the setting is missing, a local session gets a fresh private folder; on a
    cluster that is an error, since executors could not read each other's files.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or getattr(sc, "_assayflow_checkpoints", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = sc._assayflow_checkpoints = tempfile.mkdtemp(prefix="assayflow-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Where workers already import it (installed on the cluster), nothing is done;
    otherwise the driver zips the package and Spark sends it to them.
    """
    sc = spark.sparkContext
    if getattr(sc, "_assayflow_shipped", False):
        return
    import importlib.util
    import zipfile

    import assayflow

    pkg_dir = os.path.dirname(os.path.abspath(assayflow.__file__))
    root = os.path.dirname(pkg_dir)
    try:
        ok = sc.parallelize([0], 1).map(lambda _: importlib.util.find_spec("assayflow") is not None).collect()[0]
    except Exception:
        ok = False
    if not ok:
        zpath = os.path.join(tempfile.mkdtemp(prefix="assayflow-code-"), "assayflow.zip")
        with zipfile.ZipFile(zpath, "w") as zf:
            for folder, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(zpath)
    sc._assayflow_shipped = True
