"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings for large runs: AQE re-plans joins, coalesces and splits skewed partitions."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Running aggregates pin their blocks with checkpoints; let Spark delete a checkpoint's
        # files once nothing refers to it.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def build_session(master: str | None = None, app: str = "sluice",
                  shuffle_partitions: int = 200, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Falls back to a folder set with ``SparkContext.setCheckpointDir``. Only a
    local-mode session (one machine) without either gets a fresh temporary
    folder; on a cluster a missing setting is an error, never a local path.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if value:
        # DataFrame.checkpoint() writes under the SparkContext's folder; point it at the
        # configured shared one when the context has none.
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(value)
        return value
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
