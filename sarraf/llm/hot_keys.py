"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sarraf.plans import tables

#: A key is hot if it holds more than one row in this many; so there are fewer hot keys than this.
HOT_ONE_IN = 1000


def join_by_key(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row for each key, without gathering a hot key in one task.

    ``count`` names the column of ``values`` that tells how many of ``rows``
    hold the key; it is left out of the result.  Rows of hot keys stay where
    they are and meet a broadcast copy of the fewer than HOT_ONE_IN values
    concerned; all others are shuffled by key.  Null keys match nothing.
    ``rows`` is read three times and should be a stored table.
    """
    values = tables.stage(values, "values_by_key")
    hot = F.col(count) * HOT_ONE_IN > rows.count()
    hot_values = F.broadcast(values.filter(hot).drop(count))
    others = rows.join(hot_values.select(key), key, "left_anti").join(values.filter(~hot).drop(count), key)
    return rows.join(hot_values, key).unionByName(others)
