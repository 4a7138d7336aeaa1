"""Session settings and the shared working folder.

Jobs never build their own SparkSession; callers pass one in.  ``build_session`` is a
convenience for scripts and tests with the settings the jobs assume: UTC session time
zone, adaptive query execution with skew-join splitting, and no web UI.

Iterative jobs (graph loops, ALS) cut lineage with reliable checkpoints.  They write to the
folder named by ``spark.checkpoint.dir``; on a cluster that setting must name a shared
folder.  Only a local-mode session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "revkit",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the SparkContext's checkpoint folder, else ``spark.checkpoint.dir``.  A local-mode
    session with neither gets a fresh temporary folder; any other master must configure one,
    because executors on a cluster cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = _local_fallback()
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_FALLBACK: list[str] = []


def _local_fallback() -> str:
    """One private temporary folder per process, for local sessions without a shared folder."""
    if not _FALLBACK:
        _FALLBACK.append(tempfile.mkdtemp(prefix="revkit-ckpt-"))
    return _FALLBACK[0]


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder (``spark.checkpoint.dir``), stable across sessions."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return _local_fallback()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder (next to the checkpoints) for job outputs."""
    base = spark.conf.get("spark.revkit.work.dir", None)
    if not base:
        base = shared_root(spark).rstrip("/") + "/revkit-work"
    return "/".join([base.rstrip("/"), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the working folder (one per run)."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder through Hadoop's file system (atomic on HDFS and local disks)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.hadoop.fs.Path(src)
    target = jvm.org.apache.hadoop.fs.Path(dst)
    fs = source.getFileSystem(conf)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"could not rename {src} to {dst}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, asked through Hadoop's file system so any scheme works."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def files_version(spark: SparkSession, path: str) -> str:
    """A short name for the present content of a table: its files' paths, sizes and times.

    What was derived from a table can be stored under this name; once the files change, the
    name does too.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    files = []
    while found.hasNext():
        f = found.next()
        files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:16]
