"""File-system steps the jobs need around Spark writes.

The jobs add two things to Spark's writers, through the Hadoop FileSystem of
the session (so HDFS, object stores and local paths all work):

* a folder is written under a staging name and renamed into place;
* a run marker ``_run-<id>``, written last, makes the folder a finished result
  and tells a restart of the same run from a result of another run.

Work folders for intermediate tables live under the cluster's shared
``spark.checkpoint.dir``; a machine-local temporary folder is never used.

PySpark has no file-system API of its own, so these steps call the Hadoop
FileSystem of the session's JVM, the same one Spark's writers use; nothing
here deletes a path.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

RUN_PREFIX = "_run-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def run_marker(run_id: str) -> str:
    """Name of the file that marks a folder as a finished result of a run."""
    return f"{RUN_PREFIX}{run_id}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly inside a folder; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder; fails rather than merging into an existing target."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"rename failed: {src} -> {dst}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def try_rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a file that another process may rename at the same time; False if that one was first."""
    fs, s = _fs(spark, src)
    try:
        return bool(fs.rename(s, _fs(spark, dst)[1]))
    except Py4JJavaError:
        if fs.exists(s):
            raise
        return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def modified(spark: SparkSession, path: str) -> int | None:
    """When a file was last written, or None if it is gone."""
    fs, p = _fs(spark, path)
    try:
        return int(fs.getFileStatus(p).getModificationTime())
    except Py4JJavaError:
        return None


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It is read from the session and registered with the context when the
    context has none yet; it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name for one run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tradegrid/{name}-{uuid.uuid4().hex[:12]}"


def staging_name(folder: str) -> str:
    """A sibling name for writing a folder before it is renamed into place."""
    return f"{folder.rstrip('/')}.attempt-{uuid.uuid4().hex[:12]}"
