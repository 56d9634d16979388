"""Session-level helpers: the shared working folder and file-system access.

Jobs that store tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and never replaced.  Only a local session without the
setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


_local_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or \
        spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _local_dirs:
        _local_dirs[app] = tempfile.mkdtemp(prefix="returnflow-")
        spark.sparkContext.setCheckpointDir(_local_dirs[app])
    return _local_dirs[app]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder (not created)."""
    return "/".join([shared_dir(spark), "returnflow", *parts])


def new_run_id(now: datetime | None = None) -> str:
    """Sortable unique id: UTC time to the microsecond plus a random suffix."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%d%H%M%S%f") + "_" + uuid.uuid4().hex[:8]


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


# File-system access through the session's Hadoop configuration, so the same
# code works for local, HDFS and object-store paths.

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the direct children of a folder; empty if absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(p)]


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that does not exist yet."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"cannot move {source} to {target}")


def remove_dirs(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders of one file system with all they hold; only for folders that the caller made itself."""
    if not paths:
        return
    fs, _ = _fs_and_path(spark, paths[0])
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda path: fs.delete(path_of(path), True), paths))


def make_read_only(spark: SparkSession, path: str) -> None:
    """Remove write permission from every file under ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return
    jvm = spark.sparkContext._jvm
    perm = jvm.org.apache.hadoop.fs.permission.FsPermission.createImmutable(0o444)
    it = fs.listFiles(p, True)
    while it.hasNext():
        fs.setPermission(it.next().getPath(), perm)


_materialized = {"n": 0, "run": None}
_materialized_lock = threading.Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, and in addition the result's
    statistics are those of the written files, so iterative jobs that join a
    table with facts derived from itself keep sane size estimates.
    """
    spark = df.sparkSession
    with _materialized_lock:
        if _materialized["run"] is None:
            _materialized["run"] = new_run_id()
        _materialized["n"] += 1
        path = work_dir(spark, "intermediate", _materialized["run"], f"t{_materialized['n']:05d}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def materialize_all(frames: dict) -> dict:
    """:func:`materialize` several DataFrames as concurrent Spark jobs."""
    keys = list(frames)
    with ThreadPoolExecutor(max_workers=max(1, len(keys))) as pool:
        done = list(pool.map(lambda k: materialize(frames[k]), keys))
    return dict(zip(keys, done))
