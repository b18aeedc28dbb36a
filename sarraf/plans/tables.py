"""Tables on shared storage: where they live and how results are published.

Results are Parquet tables under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor and a restarted job see the
same files.  Tables that are kept current batch by batch are in
:mod:`sarraf.plans.merged`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; without one, a folder in the warehouse, which executors share too."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's table ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/sarraf/{name}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the table as read back.

    With ``partition_by`` the rows are rebalanced by those columns first:
    adaptive execution coalesces small partition values into few files and
    splits a heavy value over several tasks, so a hot day never lands on one
    task and a quiet day never becomes many tiny files.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result under the shared folder and go on from the written table.

    Cuts the lineage: lost executors re-read files instead of repeating the
    work, and several consumers share one computation.
    """
    return publish(df, new_location(df.sparkSession, name))


def _touched(current: DataFrame, batch: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of ``current`` in the partitions that ``batch`` touches (or a few more).

    Each partition column gets a literal ``isin`` of the values the batch
    holds (a batch covers a bounded set of days and buckets), which prunes
    partitions at planning time.  With several columns this selects the
    product of the touched values; every selected partition is rewritten
    whole, so the extra ones come back unchanged.
    """
    touched = F.lit(True)
    for name in partition_by:
        values = [r[0] for r in batch.select(name).distinct().collect()]
        plain = [v for v in values if v is not None]
        cond = F.col(name).isin(plain) if plain else F.lit(False)
        if len(plain) < len(values):
            cond = cond | F.col(name).isNull()
        touched = touched & cond
    return current.filter(touched)


def append_new(rows: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Append rows whose key is not yet in the table; copies of stored rows are dropped.

    With ``partition_by`` (a function of the key) only the touched partitions
    of the table are read for the check.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(list(keys))
    if exists(spark, path):
        stored = spark.read.schema(fresh.schema).parquet(path).select(
            *keys, *[p for p in partition_by if p not in keys])
        if partition_by:
            stored = _touched(stored, fresh, partition_by)
        fresh = fresh.join(stored.select(*keys), list(keys), "left_anti")
    writer = (fresh.hint("rebalance", *partition_by) if partition_by else fresh).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
