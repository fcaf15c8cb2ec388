"""Checkpoints and scratch paths for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_UNKNOWN_SIZE = 1 << 63


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardmark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate their lineage."""
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = rows.checkpoint()
    if estimate_size_bytes(checkpointed_df) < _UNKNOWN_SIZE:
        return checkpointed_df
    # A checkpoint retains Spark's size estimate, which for a join is the product of both sides' estimates. In a loop
    # its digit count would double on every iteration until planning stalls, so discard a meaningless estimate.
    internal_rdd = checkpointed_df._jdf.queryExecution().toRdd()
    schema = checkpointed_df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(internal_rdd, schema, False), spark
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the given aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, count=count("*"))
    return checkpointed_df, metrics["count"]
