"""Session helpers: building a session and locating shared storage for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every martkit job expects: adaptive execution for runtime re-planning
# and skew splitting, UTC wall clock, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "martkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings martkit jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write staging tables, snapshots and stream checkpoints below it, so
    every executor sees them and a lost executor loses nothing.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage")
    return directory.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/martkit/{job}/run-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialize ``df`` into the checkpoint folder and return the reloaded frame.

    Used between iterations of loops (connected components) so plans and
    lineage stay short and a lost executor does not trigger recomputation
    from the start.
    """
    return df.checkpoint(eager=True)
