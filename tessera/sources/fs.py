"""Small file-system queries through Hadoop's FileSystem API, so they work on any Spark storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its ``_SUCCESS`` marker is present)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def file_stamp(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files under ``path``, to recognise changed inputs."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return "absent"
    parts = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        s = it.next()
        parts.append(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}")
    return ";".join(sorted(parts))


def publish(spark: SparkSession, write, path: str, marker: str = "_SUCCESS") -> str:
    """Write a folder under a private temporary name, then rename it to ``path`` in one step.

    ``write(tmp)`` produces the folder, and ``marker`` is the file in it that shows that it is complete.
    If another run published a complete ``path`` first, that one is kept and this run's temporary
    folder (made just now by this call) is removed. An incomplete ``path`` is set aside under another
    name. If the rename fails, the new data stays where it is and an error says where.
    """
    tag = uuid.uuid4().hex
    tmp = f"{path.rstrip('/')}.tmp-{tag}"
    write(tmp)
    fsys, src = _path(spark, tmp)
    _, dst = _path(spark, path)
    parent = dst.getParent()
    if parent is not None and not fsys.exists(parent):
        fsys.mkdirs(parent)
    finished = f"{path.rstrip('/')}/{marker}"
    if fsys.exists(dst) and not exists(spark, finished):
        fsys.rename(dst, _path(spark, f"{path.rstrip('/')}.unfinished-{tag}")[1])
    if not fsys.exists(dst) and fsys.rename(src, dst):
        return path
    if exists(spark, finished):
        fsys.delete(src, True)
        return path
    raise OSError(f"could not publish {path}; the finished data is in {tmp}")
