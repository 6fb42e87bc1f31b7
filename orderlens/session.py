"""Spark session helpers and the shared work folder.

Jobs that need scratch space (staging writes, stream checkpoints, CSV round
trips) take it from the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only when that setting is absent, as on a
developer laptop or in unit tests, is a local folder created and registered
as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library is written for: adaptive execution
# (runtime partition coalescing, skew-join splitting and broadcast
# conversion), zone-less timestamps read as TIMESTAMP_NTZ, a fixed session
# time zone so month labels never shift, and the RocksDB state store, which
# keeps per-order streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def create_session(master: str | None = None, app_name: str = "orderlens", conf: dict[str, str] | None = None,
                   checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings.

    ``master`` is left to the launcher (spark-submit) when None. Extra
    ``conf`` entries override the defaults. ``checkpoint_dir`` is the scratch
    folder that all executors share; a cluster needs one, here or in the
    launcher's ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():  # a session that ran already
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared scratch root: ``spark.checkpoint.dir`` when set.

    When neither the session nor its context names a checkpoint folder, a local
    session gets a new local folder, once. A cluster stops with an error: its
    executors could not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share, "
                             "or pass checkpoint_dir to create_session")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return context.getCheckpointDir().rstrip("/")


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared scratch folder, cut from its lineage."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


def fresh_dir(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """A path under ``parent``, by default the shared root, that no earlier run has used."""
    return f"{parent or work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
