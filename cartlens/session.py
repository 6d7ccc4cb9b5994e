"""Session helpers for running the jobs from the command line or a notebook."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    where jobs cut lineage and keep progress.

    On a cluster it must be a folder every executor can reach (HDFS, object storage) and the
    jobs refuse to run without it. A local-mode session, whose only machine is the cluster,
    gets a private scratch folder when none is set.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlens-ck-"))
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared checkpoint folder and read it back.

    Cuts the lineage as a checkpoint does, in a fraction of its space, and readers fetch only the columns
    they use."""
    path = f"{checkpoint_root(df.sparkSession)}/cartlens/stored/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(master: str | None = None, app_name: str = "cartlens") -> SparkSession:
    """A session with adaptive execution on (runtime re-planning, partition coalescing and
    skew-join splitting), stream state in RocksDB rather than in memory, and checkpoints removed once
    nothing refers to them. Cluster settings such as the checkpoint folder come from the
    deployment's configuration."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
