"""Session helpers: the shared work folder used for checkpoints and job output."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs may write checkpoints and scratch tables to.

    This is the session's checkpoint folder, which ``spark.checkpoint.dir``
    names. A session on one machine that names none gets a fresh temporary
    folder; on a cluster, where executors could not read such a folder, the
    call stops instead. The folder is set once and kept for the session.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="bizlens-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`; nothing is created until a job writes it."""
    return "/".join([work_root(spark).rstrip("/"), *parts])


_SHIPPED: set[str] = set()


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers.

    Pandas-backed stages pickle functions of this package by reference; when
    the package is not installed on the executors, a zipped copy is added to
    the context once.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="bizlens-pkg-")
    archive = os.path.join(out, "bizlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("bizlens", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


# Independent report actions run side by side; each is a small job, so the
# scheduler interleaves their tasks instead of idling between jobs.
REPORT_PARALLELISM = 8


def run_parallel(tasks: dict, parallelism: int = REPORT_PARALLELISM) -> dict:
    """Run independent driver-side actions (``name -> callable``) from a small thread pool.

    Spark schedules the resulting jobs side by side, so many small reports
    over one cached input keep the cluster busy instead of queueing.
    Results keep the order of ``tasks``.
    """
    from concurrent.futures import ThreadPoolExecutor

    if parallelism <= 1 or len(tasks) <= 1:
        return {k: fn() for k, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}
