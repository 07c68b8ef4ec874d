"""Where jobs keep intermediate and versioned tables.

Lineage is cut with ``DataFrame.checkpoint``, which writes to the shared
folder named by the session's ``spark.checkpoint.dir``; a lost executor then
never forces a long recomputation.  Nothing here picks a machine-local path.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context.

    ``spark.checkpoint.dir`` is used when set.  Otherwise the folder goes
    under the session's warehouse directory, the shared location where the
    cluster keeps its tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/apmeter-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for one run's tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the checkpoint folder and read back.

    Unlike a checkpoint, the table has no partitioning that later joins would
    build on, so that adaptive execution can split their busy keys.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
