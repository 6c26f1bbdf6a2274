"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_session(master: str = "local[8]", partitions: int = 8, app: str = "hearth") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All calendar fields of the jobs are UTC, whatever the caller's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; if none is set, one in the warehouse, which the cluster shares too."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex[:12]}"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job `name`."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def make_importable(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver loaded it.

    Jobs with pandas functions reference library helpers by module; on a
    cluster the package is shipped with ``--py-files`` or installed, and here
    the driver's copy is added to the workers' PYTHONPATH.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the cluster's checkpoint folder (reliable checkpoint), cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
