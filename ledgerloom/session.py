"""Spark session settings and the shared storage locations the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins against
# runtime-small sides into broadcasts. Timestamps in this warehouse carry no
# zone, so the session zone only matters for display; UTC keeps it stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ledgerloom",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the defaults, e.g. ``spark.sql.shuffle.partitions``
    sized so that one shuffle partition holds roughly 128-256 MB at the
    target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Location of the layered warehouse: the session's SQL warehouse folder.

    On a cluster this is shared storage configured by the platform; the
    warehouse never falls back to a machine-local folder of its own.
    """
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming progress.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise a
    ``_checkpoints`` folder inside the warehouse, which is shared storage too.
    The choice is also registered as the context's checkpoint folder so
    ``DataFrame.checkpoint()`` writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder (one job, rows computed once).

    The result reads from the checkpoint files, so its plan and lineage are
    short and a lost executor does not recompute anything before this point.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
