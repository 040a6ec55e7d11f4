"""Spark session settings the jobs are written for, and lineage cutting.

The jobs rely on adaptive query execution: it turns a join into a broadcast only
after measuring the real size of the smaller side, splits skewed shuffle partitions
of a sort-merge join, and coalesces small shuffle partitions.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. Timestamps are zone-less wall-clock values, so the
# session zone is pinned to UTC to keep casts from shifting them.
#
# Sizing: input splits of 256 MB and shuffle partitions coalesced towards 128 MB keep
# each task's data well inside an executor core's memory share. On a cluster, set
# spark.sql.shuffle.partitions to two or three times the total core count; adaptive
# execution coalesces small stages and splits skewed join partitions. A join side is broadcast only when its measured size at run
# time is under the adaptive broadcast threshold, so no broadcast grows with the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python call sites are not captured for every column function (several JVM round
    # trips each); plans build faster and error messages still name the failing operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, as the cluster names it.

    Read from ``spark.checkpoint.dir`` (or an already set context folder). Only a
    local-mode session without one gets a fresh temporary folder; on a cluster a
    missing setting is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint so later stages reuse one result."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's written tables under the shared checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ledgerloom-work/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str = "step") -> DataFrame:
    """Write ``df`` as Parquet to the work folder and read it back.

    Loops use this rather than ``cut_lineage``: a checkpoint keeps the constraints the
    optimizer derived, and these multiply from turn to turn.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
