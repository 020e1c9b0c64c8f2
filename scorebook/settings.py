"""Where jobs write: read from the session, never a machine-local default on a cluster.

* Output tables go under ``spark.scorebook.outputDir`` when set, else under the session's
  warehouse directory (``spark.sql.warehouse.dir``/scorebook), the shared location a
  cluster names for tables.
* Lineage cuts and streaming progress use the session's checkpoint directory
  (``spark.checkpoint.dir``); callers such as tests set one only where it is unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.scorebook.outputDir"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/scorebook"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when the cluster names none."""
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint directory, setting ``fallback`` only where none is set."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        current = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint directory (optional lineage cuts are skipped,
    and recomputed instead, when it does not)."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def checkpoint(df):
    """Reliable checkpoint in the session's checkpoint directory (set from
    ``spark.checkpoint.dir`` if the context has not picked it up yet)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
