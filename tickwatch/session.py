"""Session settings the jobs rely on and the shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All feed times are UTC; dates and rendered times must not depend on the host zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster the setting must name storage every executor can reach.  Only
    a local session without the setting gets a folder of its own, registered as
    the context's checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="tickwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint root for one run's intermediate data.

    Nothing is created; the first write to the path creates it.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its _SUCCESS marker exists)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """The ids N of the folders batch_id=N in `folder` that Spark finished writing."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(path(f"{folder}/batch_id=*/_SUCCESS")) or []
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)


def publish(spark: SparkSession, staged: str, target: str) -> bool:
    """Moves a finished folder to its final place in one step, so readers see all of it or nothing.

    False, and nothing is moved, if the target is there already: an earlier try had got so far.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path(target)):
        return False
    fs.mkdirs(path(target).getParent())
    if not fs.rename(path(staged), path(target)):
        raise OSError(f"could not move {staged} to {target}")
    return True


def portioned_files(spark: SparkSession, folder: str) -> dict[tuple[int, int], str]:
    """The data files below `folder` by the numbers in their path .../portion=N/file=M/."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(path(f"{folder}/portion=*/file=*/part-*")) or []
    paths = [status.getPath().toString() for status in found]
    return {tuple(int(part.split("=")[1]) for part in p.split("/")[-3:-1]): p for p in paths}


def set_modified(spark: SparkSession, times: dict[str, int]) -> None:
    """Sets the modification times (epoch milliseconds) of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    for name, at in times.items():
        fs = path(name).getFileSystem(spark._jsc.hadoopConfiguration())
        fs.setTimes(path(name), at, -1)
    if times and fs.getFileStatus(path(name)).getModificationTime() != at:
        raise OSError(f"the storage of {name} does not keep modification times; use another for spark.checkpoint.dir")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (needed by mapInPandas steps).

    The package is zipped once per application into the shared scratch folder
    and registered with addPyFile, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    import pathlib
    pkg = pathlib.Path(__file__).resolve().parent
    target = scratch_path(spark, "pyfiles")
    local = target.replace("file:", "", 1) if "://" not in target or target.startswith("file:") else None
    if local is not None:
        os.makedirs(local, exist_ok=True)
    if local is None:
        build = tempfile.mkdtemp(prefix="tickwatch-zip-")
        archive = shutil.make_archive(os.path.join(build, "tickwatch"), "zip", pkg.parent, pkg.name)
        jvm = spark._jvm
        fs_path = jvm.org.apache.hadoop.fs.Path(target)
        fs_path.getFileSystem(spark._jsc.hadoopConfiguration()).copyFromLocalFile(
            jvm.org.apache.hadoop.fs.Path(archive), fs_path)
        sc.addPyFile(f"{target}/tickwatch.zip")
    else:
        archive = shutil.make_archive(os.path.join(local, "tickwatch"), "zip", pkg.parent, pkg.name)
        sc.addPyFile(archive)
    _SHIPPED.add(app)
