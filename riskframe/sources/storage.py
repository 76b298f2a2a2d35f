"""Where jobs write, and how a table is replaced whole.

A table written by these helpers is a folder of immutable versions::

    <table>/v=<version>/part-*.parquet   (plus _SUCCESS once the write committed)

Readers take the newest version that carries Spark's ``_SUCCESS`` marker, so a job
stopped half-way leaves only an uncommitted folder that nobody reads, and a rerun
writes a fresh version. Old versions are kept; they are never deleted by this library.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is ``spark.checkpoint.dir`` of the session (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder, because a
    machine-local folder is invisible to executors on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[app] = tempfile.mkdtemp(prefix="riskframe-")
        spark.sparkContext.setCheckpointDir(_LOCAL_WORK_DIRS[app])
    return _LOCAL_WORK_DIRS[app]


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back with its lineage cut.

    The context's checkpoint folder is set from the work folder when the session was
    started without one, so the call works wherever the work folder does.
    """
    spark = df.sparkSession
    folder = work_dir(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder, for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/runs/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


COMMIT_MARKER = "_commit/_SUCCESS"


def latest_version(spark: SparkSession, table: str, marker: str = "_SUCCESS") -> str | None:
    """Path of the newest committed version of a versioned table, or None.

    ``marker`` is the file whose presence commits a version: Spark's ``_SUCCESS`` for a
    single-table write, ``COMMIT_MARKER`` for a version holding several tables.
    """
    for name in reversed(list_dirs(spark, table)):
        if name.startswith("v=") and path_exists(spark, f"{table}/{name}/{marker}"):
            return f"{table}/{name}"
    return None


def commit(spark: SparkSession, version_path: str) -> None:
    """Mark a multi-table version complete by writing its commit marker last."""
    (spark.createDataFrame([(version_path,)], "version string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{version_path}/_commit"))


def write_version(df: DataFrame, table: str, fmt: str = "parquet", version: str | None = None,
                  partition_by: list[str] | None = None, **options: str) -> str:
    """Write ``df`` as a new version of ``table`` and return the version's path.

    The write goes to a folder no reader looks at until Spark commits it, so the
    previous version stays the current one until the new one is complete.
    """
    path = f"{table}/v={version or new_version()}"
    writer = df.write.format(fmt).mode("errorifexists")
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_latest(spark: SparkSession, table: str, fmt: str = "parquet", schema=None, **options: str) -> DataFrame:
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)
