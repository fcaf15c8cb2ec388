"""Size thresholds for choosing between physical plans. None of them affects results.

Each can be overridden in the session config, for example ``--conf spark.wardmark.hotKeyRows=1000000``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigThreshold(NamedTuple):
    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of the broadcast side of a join. Anything larger is shuffled.
BROADCAST_BYTES = ConfigThreshold("spark.wardmark.broadcastBytes", 96 << 20)

# Maximum broadcast size per streaming micro-batch, since broadcasts accumulate across batches.
BATCH_BROADCAST_BYTES = ConfigThreshold("spark.wardmark.batchBroadcastBytes", 4 << 20)

# Inputs below this size are joined directly, skipping hot key detection.
SMALL_INPUT_BYTES = ConfigThreshold("spark.wardmark.smallInputBytes", 32 << 20)

# Row count at which a join key is treated as skewed and spread across multiple tasks.
HOT_KEY_ROWS = ConfigThreshold("spark.wardmark.hotKeyRows", 250_000)

# Target row count per merge task, and the maximum row count per file that it reads or writes.
MERGE_TASK_ROWS = ConfigThreshold("spark.wardmark.mergeTaskRows", 500_000)

# Distributed graph contraction continues until at most this many edges remain.
SINGLE_TASK_EDGES = ConfigThreshold("spark.wardmark.singleTaskLinks", 1_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_compute_bound_partitions(spark: SparkSession) -> int:
    """Return the partition count for small, compute-heavy data that Spark would otherwise process in a single task."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
