"""Versioned tables below the session's shared work folder.

A table is a folder of versions. A new version is written to a fresh sub-folder; Spark
writes ``_SUCCESS`` only when the write job commits, so a reader that takes the newest
version holding ``_SUCCESS`` never sees a partial write, and no path is ever
overwritten while it may be read. The work folder is ``spark.checkpoint.dir``, which a
cluster points at shared storage; only a session on one machine may leave it unset.
"""

from __future__ import annotations

import functools
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="ferrule-")


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local["):
        return _own_folder()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for versioned tables and checkpoints")


def table_root(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/tables/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def versions(spark: SparkSession, root: str) -> list[str]:
    """Committed versions of a table folder, oldest first."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        child = status.getPath()
        if status.isDirectory() and fs.exists(child.suffix("/_SUCCESS")):
            out.append(child.toString())
    return sorted(out)


def write_version(df: DataFrame, spark: SparkSession, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next version of table ``name``; returns its folder."""
    stamp = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_root(spark, name)}/{stamp}"
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` below the work folder and read it back: an intermediate that several
    steps read is computed once, held on shared storage rather than in executor memory,
    and its lineage is cut, so a lost executor does not recompute it. The files go when
    the session's JVM ends, or earlier through ``discard``."""
    path = f"{work_root(spark)}/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    fs, jpath = _fs(spark, path)
    fs.deleteOnExit(jpath)
    table = spark.read.schema(df.schema).parquet(path)
    _written[id(table)] = (table, path)
    return table


_written: dict[int, tuple[DataFrame, str]] = {}


def discard(*tables: DataFrame) -> None:
    """Delete intermediates made by ``materialize`` in this process, once nothing reads them any more."""
    for table in tables:
        _, path = _written.pop(id(table))
        fs, jpath = _fs(table.sparkSession, path)
        fs.delete(jpath, True)


def latest_version(spark: SparkSession, name: str) -> str | None:
    found = versions(spark, table_root(spark, name))
    return found[-1] if found else None


def read_latest(spark: SparkSession, name: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    path = latest_version(spark, name)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
