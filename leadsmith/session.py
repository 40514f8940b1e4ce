"""Session helpers: a tuned local session for command-line use and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from runtime sizes and
# splits skewed join partitions; the session time zone keeps timestamps in UTC. The
# number-selection projection generates large methods; above 8000 bytes of bytecode the
# JVM never compiles a method to native code, so such stages run faster when Spark
# evaluates them without generated code. Jobs build thousands of expressions; recording the
# Python line that made each one takes longer than building them.
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "leadsmith", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a local master without that setting a fresh local folder is created and
    registered, so tests and single-machine runs work; on a cluster the setting is
    required, because a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
    folder = tempfile.mkdtemp(prefix="leadsmith-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder below :func:`shared_dir` for one run's outputs."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
