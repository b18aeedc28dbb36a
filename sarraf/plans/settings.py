"""Session settings for running these jobs on a large cluster.

The jobs leave physical choices to adaptive query execution: shuffle
partitions are coalesced to an advisory size, skewed join partitions are
split, and sort-merge joins become broadcast joins only when the runtime
size of one side is under the threshold.  Input splits and Arrow batches are
sized so a task's working set fits executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 ** 2) -> int:
    """A starting shuffle partition count for ``input_bytes`` of input; adaptive execution coalesces from it."""
    return max(200, -(-input_bytes // target_bytes))


def apply(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Set the recommended runtime settings on a session (static settings belong in the submit command)."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    if input_bytes:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
