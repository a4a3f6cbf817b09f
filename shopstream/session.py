"""Session construction and the shared work folder for job outputs.

Jobs that write tables, checkpoints or staged files put them under the
cluster's checkpoint folder (``spark.checkpoint.dir``), which on a cluster
must be shared storage that survives the loss of an executor.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the library should run with.  Shuffle width is
# left to the caller; AQE coalesces small partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "shopstream",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder under which jobs keep their outputs.

    The cluster names it in ``spark.checkpoint.dir`` (or through
    ``SparkContext.setCheckpointDir``).  A local session without one gets a
    fresh temporary folder, registered as its checkpoint folder; a cluster
    session without one is an error, since executor-local folders do not
    survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so job outputs and stream checkpoints survive "
            "executor loss")
    app = sc.applicationId
    if app not in _LOCAL_WORK_DIRS:
        folder = tempfile.mkdtemp(prefix="shopstream-")
        sc.setCheckpointDir(folder)
        _LOCAL_WORK_DIRS[app] = folder
    return _LOCAL_WORK_DIRS[app]


def source_tag(*parts: str) -> str:
    """Short stable tag for a set of input paths, used to name outputs."""
    text = "|".join(os.path.abspath(p) if "://" not in p else p for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder owned by one job over one set of inputs."""
    tag = source_tag(*inputs) if inputs else "default"
    return f"{work_dir(spark)}/{job}/{tag}"


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a job: its checkpoints, sinks and tables.

    Separate runs never share state, so a run cannot resume a checkpoint or
    read a table left behind by an earlier run (or an earlier version of the
    job).  Jobs that must resume take a stable folder from their caller.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_dir(spark, job, *inputs)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_version(base: str) -> str:
    """A new, not yet existing folder under ``base`` for one version of an output.

    Outputs are replaced by writing a new version and reading that one;
    earlier versions are left in place, never deleted.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def run_name(folder: str) -> str:
    """Catalog-safe suffix naming the run that owns ``folder``."""
    return folder.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def in_store(spark: SparkSession, path: str):
    """A path as Hadoop's file API takes it, and the store it lies in."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'file', 'folder' or None for a path in any store that Spark reads."""
    place, store = in_store(spark, path)
    if not store.exists(place):
        return None
    return "file" if store.getFileStatus(place).isFile() else "folder"


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of any store that Spark reads, in order; none if there is no such folder."""
    place, store = in_store(spark, folder)
    return sorted(x.getPath().getName() for x in store.listStatus(place)) if store.exists(place) else []


def leave_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, which is there at once or not at all: a record that something is finished."""
    place, store = in_store(spark, path)
    store.create(place, False).close()
