"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "molarflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs rely on.

    AQE stays on so that joins whose sides turn out small at run time become
    broadcast joins (the size check is Spark's own, against
    ``spark.sql.autoBroadcastJoinThreshold``) and skewed join partitions are
    split.  Timestamps are handled as instants; the UTC session zone only
    affects how they print.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Streaming state (de-duplicated keys, running maxima) grows with the
        # data; RocksDB keeps it on local disk instead of executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state."
            "RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh folder of its own (kept for the application);
    a cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="molarflow-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so that a local path can be compared."""
    if uri.startswith("file://"):
        uri = uri[len("file://"):]
    elif uri.startswith("file:"):
        uri = uri[len("file:"):]
    return uri


def is_same_or_inside(path: str, folder: str) -> bool:
    """True when ``path`` equals ``folder`` or lies inside it."""
    p = local_path(path).rstrip("/")
    f = local_path(folder).rstrip("/")
    if "://" not in p:
        p = os.path.normpath(os.path.abspath(p))
    if "://" not in f:
        f = os.path.normpath(os.path.abspath(f))
    return p == f or p.startswith(f + "/")


def refuse_overlap(**paths: str) -> None:
    """Raise when any two of the named folders are equal or nested.

    Overwriting a folder that the same job reads from deletes the input before
    it has been read, so jobs check their folders before writing anything.
    """
    items = list(paths.items())
    for a in range(len(items)):
        for b in range(len(items)):
            if a == b:
                continue
            (na, pa), (nb, pb) = items[a], items[b]
            if is_same_or_inside(pa, pb):
                raise ValueError(
                    f"{na} path {pa!r} is equal to or inside {nb} path {pb!r}")
