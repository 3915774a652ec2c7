"""Session settings the jobs rely on, and where they keep restartable state.

The queries run on any session they are given.  ``local_session`` builds
the session used by the tests and local runs: UTC, adaptive execution with
skew-join splitting on, and no web UI.  Adaptive coalescing of shuffle
partitions is off there: on small local data it merges the output of a
shuffle into a few partitions, and the window stages after it (rates, alert
runs) are CPU-bound rather than I/O-bound, so they would run on a few cores
only.  On a cluster the shuffle partition count is sized to the data instead.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings the package is tuned for."""
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName("derrick")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
               .config("spark.driver.memory", "16g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, which all executors must share.

    It is ``spark.checkpoint.dir``.  Only a local session may leave it unset, and
    then gets a new temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="derrick-")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that later steps and lost executors read it from there."""
    spark = df.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
