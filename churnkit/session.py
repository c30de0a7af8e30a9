"""Spark session helpers and the shared work folder.

Jobs that persist anything (table versions, quarantines, model artifacts,
stream progress) write below one work folder.  On a cluster that folder is the
shared location named by ``spark.checkpoint.dir``; it is read from the session
and only set here when a local session has none.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "churnkit") -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession, sub: str | None = None) -> str:
    """The shared work folder (the context's checkpoint folder), optionally a child of it.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  A local session without one gets a fresh folder of
    its own; a cluster session without one is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnkit-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = sc.getCheckpointDir()
    root = root.rstrip("/")
    return f"{root}/{sub}" if sub else root


def side_by_side(spark: SparkSession, tasks: list[Callable[[], Result]]) -> list[Result]:
    """The results of ``tasks``, which run at the same time.

    A model fit is a long row of short Spark jobs that leave cores idle; another fit can use these.
    """
    if not tasks:
        return []
    work_dir(spark)  # chosen once, before the threads start
    with ThreadPool(len(tasks)) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(task) for task in tasks])
