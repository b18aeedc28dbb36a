"""Row selection helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, for every key, the row that is greatest by ``order`` (compared left to right, nulls lowest).

    One shuffle by the full key, then a sort within partitions and
    ``row_number``; the key is as fine as the data allows (for trades, the
    trade number), so a hot instrument is spread over many tasks.  Columns a
    consumer never reads are pruned down to the scan.  The order must single
    out one row per key up to exact copies.  Column order is preserved.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranking = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in order_cols])
    return (df.withColumn("__row_rank", F.row_number().over(ranking))
            .filter(F.col("__row_rank") == 1).drop("__row_rank"))


def time_of_day(hhmmss: Column) -> Column:
    """``HHMMSS`` integer without leading zeros to ``HH:mm:ss`` text (90105 -> 09:01:05)."""
    s = F.lpad(hhmmss.cast("string"), 6, "0")
    return F.when(hhmmss.isNotNull(),
                  F.concat_ws(":", F.substring(s, 1, 2), F.substring(s, 3, 2), F.substring(s, 5, 2)))
