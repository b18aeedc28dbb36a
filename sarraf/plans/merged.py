"""Tables kept current batch by batch: of each key, the greatest row by an order counts.

A table is a folder of parts.  Every merge adds a part of its own and changes
nothing that is stored, so batches may come in any order, come twice or stop
half-way.  Folding joins many small parts into one larger part; a row is
rewritten once for each level of parts, not for each fold.

``<path>/columns``
    an empty table that holds the columns and their types
``<path>/parts/merged_part=<level>-<id>``
    rows, at most one for each key; a part counts once Spark has marked it complete
``<path>/folds/<level>-<id>``
    names the parts that this part replaces; readers leave them out once the list is complete

Between the two writes of a fold, readers see rows both in the old parts and
in the new one, and still take one of each key.  Nothing is deleted here: see
``unused_folders``.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sarraf.functions.rows import latest_per_key

PART = "merged_part"


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """Names of the subfolders of ``folder`` that a finished Spark write left there."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def _stored_parts(spark: SparkSession, path: str) -> set[str]:
    return {name.partition("=")[2] for name in _complete(spark, f"{path}/parts")}


def _replaced_parts(spark: SparkSession, path: str) -> set[str]:
    folds = [f"{path}/folds/{name}" for name in _complete(spark, f"{path}/folds")]
    return {r.part for r in spark.read.schema("part string").parquet(*folds).collect()} if folds else set()


def live_parts(spark: SparkSession, path: str) -> list[str]:
    """The parts that readers of the table at ``path`` take."""
    return sorted(_stored_parts(spark, path) - _replaced_parts(spark, path))


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of replaced parts, which may be deleted once no query that began before the last fold still runs."""
    return [f"{path}/parts/{PART}={part}" for part in sorted(_stored_parts(spark, path) & _replaced_parts(spark, path))]


@dataclass(frozen=True)
class MergedTable:
    """What a table's rows are told apart by, which of them wins, and how they are stored.

    ``order`` must tell apart the rows of a key unless they are copies.
    ``width`` parts of one level are folded into one.
    """

    keys: Sequence[str]
    order: Sequence[str]
    partition_by: Sequence[str] = ()
    width: int = 32

    def merge(self, updates: DataFrame, path: str) -> DataFrame:
        """Merge ``updates`` into the table at ``path``, fold its parts if there are many, and return the table."""
        spark = updates.sparkSession
        columns = self._columns(spark, path)
        if columns is None:
            spark.createDataFrame([], updates.schema).write.parquet(f"{path}/columns/{uuid.uuid4().hex}")
        elif columns.simpleString() != updates.schema.simpleString():
            raise ValueError(f"the table has {columns.simpleString()}, not {updates.schema.simpleString()}")
        self._write_part(latest_per_key(updates, self.keys, self.order), path, 0)
        self.fold(spark, path)
        return self.read(spark, path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """The table at ``path``: one row for each key."""
        return self._read_parts(spark, path, live_parts(spark, path))

    def fold(self, spark: SparkSession, path: str) -> int:
        """Fold parts until no level has ``width`` of them; return the number of folds.

        After N merges, readers meet fewer than ``width`` parts on each of
        about log(N) levels.  One job at a time may fold a table; merges may
        go on meanwhile.
        """
        folds = 0
        while True:
            levels = defaultdict(list)
            for part in live_parts(spark, path):
                levels[int(part.partition("-")[0])].append(part)
            full = [level for level, parts in levels.items() if len(parts) >= self.width]
            if not full:
                return folds
            old = levels[min(full)]
            new = self._write_part(self._read_parts(spark, path, old), path, min(full) + 1)
            spark.createDataFrame([(part,) for part in old], "part string").coalesce(1).write.parquet(f"{path}/folds/{new}")
            folds += 1

    def _columns(self, spark: SparkSession, path: str) -> StructType | None:
        known = _complete(spark, f"{path}/columns")
        return spark.read.parquet(f"{path}/columns/{known[0]}").schema if known else None

    def _write_part(self, rows: DataFrame, path: str, level: int) -> str:
        part = f"{level}-{uuid.uuid4().hex}"
        writer = (rows.hint("rebalance", *self.partition_by) if self.partition_by else rows).write
        writer = writer.partitionBy(*self.partition_by) if self.partition_by else writer
        writer.parquet(f"{path}/parts/{PART}={part}")
        return part

    def _read_parts(self, spark: SparkSession, path: str, parts: Sequence[str]) -> DataFrame:
        columns = self._columns(spark, path)
        if columns is None:
            raise FileNotFoundError(f"nothing was merged into {path}")
        if not parts:
            return spark.createDataFrame([], columns)
        folders = [f"{path}/parts/{PART}={part}" for part in parts]
        rows = spark.read.option("basePath", f"{path}/parts").schema(columns).parquet(*folders).select(*columns.names)
        # One part has one row for each key already.
        return rows if len(parts) == 1 else latest_per_key(rows, self.keys, self.order)
