"""Session settings and the shared folder that jobs write to.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; it must be storage every executor can reach. The
library reads that setting and never invents a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.orderlens.output.dir"

# Settings that suit the analyses at any size: adaptive execution re-plans
# joins and partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "orderlens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None when it names none."""
    value = spark.conf.get(CHECKPOINT_SETTING, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext (Spark Connect)
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the session's shared folder.

    Raises when the session names no folder: a folder picked here could be
    local to one machine and lost with it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder on storage shared by all executors"
        )
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path for tables a job writes, in the folder that ``spark.orderlens.output.dir`` names.

    Where that is not set, tables go to the checkpoint folder; set it where checkpoints are
    cleared now and then.
    """
    root = spark.conf.get(OUTPUT_SETTING, None) or checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            f"set {OUTPUT_SETTING} or {CHECKPOINT_SETTING} to a folder on storage shared by all executors"
        )
    return "/".join([root.rstrip("/"), "orderlens", *parts])
