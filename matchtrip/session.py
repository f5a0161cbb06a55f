"""Session-level helpers: the shared work folder and the package on the executors."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Folder chosen by this library when the session names none (local runs).
_OWN_WORK_KEY = "matchtrip.work.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor can
    reach, so tables written there survive the loss of any executor.  Only
    when the session leaves it unset (a local run) do we create a folder of
    our own and register it, so later calls in the same session reuse it.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.conf.get(_OWN_WORK_KEY, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="matchtrip-")
        spark.conf.set(_OWN_WORK_KEY, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def _is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder, e.g. ``output_path(s, 'tables', 'matches')``."""
    base = work_dir(spark)
    path = "/".join([base, *parts])
    if _is_local_path(path):
        os.makedirs(os.path.dirname(path.replace("file:", "")), exist_ok=True)
    return path


def source_name(name: str, source: str) -> str:
    """``name`` with a tag of the input folder, so that each input has an output of its own."""
    return f"{name}-{hashlib.md5(source.encode()).hexdigest()[:10]}"


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work folder that no earlier run has used."""
    return output_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of its own below the work folder, for results that several parts of a
    job read: they are computed once and survive the loss of an executor."""
    path = fresh_path(df.sparkSession, "work", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED_KEY = "matchtrip.python.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Operators that run Python on the executors (``mapInPandas`` page parsers)
    pickle functions of this package by reference, so the workers must be
    able to import it.  The package is zipped once per session and handed to
    ``SparkContext.addPyFile``, which distributes it to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="matchtrip-py-")
    zip_path = os.path.join(zip_dir, "matchtrip.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    spark.conf.set(_SHIPPED_KEY, "true")
