"""Landed responses: one row per response in the ``payloads`` table.

``payloads(payload_id, feed, batch_id, params map<string,string>, page,
fetched_at, status, body)``.  JSON bodies are decoded with declared schemas
by ``from_json`` (JVM-side); HTML bodies go through :mod:`sarraf.sources.html`.
Filters on ``feed`` and ``status`` are applied before decoding, so they reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sarraf.functions.rows import latest_per_key

# Feeds whose bodies are JSON; every other feed is an HTML page.
JSON_FEEDS = ("otc_index", "price_adjustments", "share_changes", "supervision", "institutions",
              "physical_window", "crowdfunding_description")
# Key of the record array in each JSON feed's body.
RECORD_KEYS = {"otc_index": "d", "physical_window": "d", "price_adjustments": "priceAdjust",
               "share_changes": "instrumentShareChange", "supervision": "supervision", "institutions": "data"}


def is_json(body: Column) -> Column:
    """Whether a text is exactly one JSON value by the standard, without other text around it.

    The strict parser refuses single quotes and bare words, but may ignore
    what follows the value.  As an array's only element, and as the first of
    two, the text must count as one element, which text after the value breaks.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False)) & F.try_parse_json(body).isNotNull()


def of_feed(payloads: DataFrame, feed: str | tuple[str, ...], ok_only: bool = False) -> DataFrame:
    feeds = (feed,) if isinstance(feed, str) else tuple(feed)
    rows = payloads.filter(F.col("feed").isin(*feeds))
    if ok_only:
        rows = rows.filter((F.col("status") == 200) & F.col("body").isNotNull())
    return rows


def record_list(body: Column, key: str) -> Column:
    """The record array under ``key`` as JSON text; null if there is none.

    Only under ``d`` may the array also come as a string that holds its text.
    """
    value = F.try_variant_get(F.try_parse_json(body), f"$.{key}", "string")
    is_array = F.try_variant_get(F.try_parse_json(body), f"$.{key}", "array<variant>").isNotNull()
    as_text = is_json(value) & value.rlike(r"^\s*\[") if key == "d" else F.lit(False)
    return F.when(is_array | as_text, value)


def latest_by_param(payloads: DataFrame, param: str, alias: str) -> DataFrame:
    """The latest fetched payload per value of ``params[param]`` (ties: greatest payload_id)."""
    keyed = payloads.withColumn(alias, F.col("params").getItem(param))
    return latest_per_key(keyed, [alias], ["fetched_at", "payload_id"])


def json_records(payloads: DataFrame, key: str, record_schema: str, keep: list[str | Column]) -> DataFrame:
    """One row per element of the array under ``key``, decoded with ``record_schema``.

    ``keep`` lists payload columns carried onto every record; the record is column ``r``.
    """
    decoded = payloads.select(*keep, F.from_json(F.col("body"), f"`{key}` array<{record_schema}>")
                              .getField(key).alias("_records"))
    return decoded.select(*[k if isinstance(k, str) else k for k in decoded.columns[:-1]],
                          F.explode("_records").alias("r"))
