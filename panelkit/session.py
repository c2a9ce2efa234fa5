"""Session construction and shared-storage helpers.

Jobs that cut lineage or write intermediate tables use a folder under the
cluster's ``spark.checkpoint.dir``. A session without that setting gets a fresh
local folder, which is only acceptable in local mode.
"""

from __future__ import annotations

import os
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable
from typing import Any

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Largest row count of a table we accept to broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
# Bytes of rows that may go whole to every task.
SHARED_BYTES = 64 << 20


def build_session(app_name: str = "panelkit", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    made and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="panelkit-ckpt-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/panelkit/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_bounded(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the row count is proven small; otherwise leave
    the join strategy to the optimizer (sort-merge or AQE's own switch)."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if bounded(df, limit) else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


_SHARING = threading.Lock()


def share_rows(df: DataFrame, column: str, form: Callable[[pd.DataFrame, np.ndarray], Any]) -> Broadcast:
    """Send ``form(rows, matrix)`` to all tasks, where ``matrix`` holds the arrays of doubles, or the bytes, in ``column``.

    Numbers pass through the driver as bytes, which take an eighth of the room of lists, and it
    holds those of one call at a time, however many jobs run at once.
    """
    kind = df.schema[column].dataType.simpleString()
    if kind != "binary":

        def pack(frames):
            for frame in frames:
                yield frame.assign(**{column: [np.asarray(v, np.float64).tobytes() for v in frame[column]]})

        df = df.mapInPandas(pack, ", ".join(f"{f.name} {'binary' if f.name == column else f.dataType.simpleString()}" for f in df.schema))
    with _SHARING:
        rows = df.toPandas()
        matrix = np.frombuffer(b"".join(rows.pop(column)), np.uint8 if kind == "binary" else np.float64)
        return df.sparkSession.sparkContext.broadcast(form(rows, matrix.reshape(len(rows), -1) if len(rows) else np.zeros((0, 0))))


def in_tasks(spark: SparkSession, content: Broadcast, items: list, work: Callable[[Any, Any], Any]) -> list:
    """``work(shared, item)`` for every item, each in a task of its own; ``shared`` is what ``content`` holds."""
    ship_package(spark)

    def run(frames):
        for frame in frames:
            for place, item in frame.itertuples(index=False):
                yield pd.DataFrame({"place": [place], "result": [pickle.dumps(work(content.value, pickle.loads(item)))]})

    rows = spark.createDataFrame([(i, pickle.dumps(item)) for i, item in enumerate(items)], "place int, item binary")
    found = rows.repartitionByRange(len(items), "place").mapInPandas(run, "place int, result binary").collect()
    content.unpersist()
    return [pickle.loads(r["result"]) for r in sorted(found)]


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Pandas functions run in executor-side Python workers; the package is zipped
    and distributed with ``addPyFile``, so executors need no separate install.
    Fits that start at the same time ship it once: Spark takes a file name only once.
    """
    import zipfile

    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="panelkit-pkg-")
        archive = os.path.join(out_dir, "panelkit.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)
