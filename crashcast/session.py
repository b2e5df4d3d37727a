"""Session helpers: UTC wall clock and the shared work folder.

Every time in the accident data is a zone-less wall clock read as UTC, so
jobs pin ``spark.sql.session.timeZone`` to UTC before they parse or extract
hours.  Models, vocabularies, stream checkpoints and sink tables live in a
shared folder taken from ``spark.checkpoint.dir``; on a cluster that setting
must name storage every executor can reach.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """Read and print every timestamp as UTC wall clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_in_rocksdb(spark: SparkSession) -> None:
    """Let streams of this session keep their state in RocksDB rather than on the JVM heap.

    A stream takes the setting over when it first starts; all streams of this library use it.
    """
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for models, checkpoints and sink tables.

    The folder is ``spark.checkpoint.dir`` when the session names one.  A
    local session without it gets a fresh folder of its own, registered as the
    checkpoint folder so that later calls agree; a cluster session without it
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    if key in _LOCAL_WORK_DIRS:
        return _LOCAL_WORK_DIRS[key]
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at storage shared by all executors"
        )
    if key not in _LOCAL_WORK_DIRS:
        folder = tempfile.mkdtemp(prefix="crashcast-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_WORK_DIRS[key] = folder
    return _LOCAL_WORK_DIRS[key]


def path_key(path: str) -> str:
    """Short stable digest of a path, used to name folders derived from it."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the models and vocabularies trained on ``data_dir``."""
    return f"{work_dir(spark)}/models/{path_key(data_dir)}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
