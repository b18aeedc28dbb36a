"""Exchange-wide JSON feeds: share changes, price adjustments, watch lists, OTC index levels.

Each feed's body is decoded once with a declared schema and exploded into
records; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sarraf.functions import duck, jalali
from sarraf.functions.rows import latest_per_key
from sarraf.functions.text import ticker_key
from sarraf.sources import payloads as P

# Market code of the request and the market it names.
MARKET_CODES = {"1": "TSE", "2": "IFB"}
# Index whose series arrives one level deeper (a list of series; the first is used).
NESTED_INDEX = "total_sukuk"


def _market(code: F.Column) -> F.Column:
    return F.create_map(*[x for k, v in MARKET_CODES.items() for x in (F.lit(k), F.lit(v))])[code]


def share_changes(payloads: DataFrame) -> DataFrame:
    """Old and new share counts of listed companies in both markets."""
    rows = P.json_records(
        P.of_feed(payloads, "share_changes", ok_only=True), "instrumentShareChange",
        "struct<dEven:int, lVal18AFC:string, lVal30:string, numberOfShareOld:long, numberOfShareNew:long>",
        [F.col("params").getItem("market").alias("_m")])
    shaped = rows.select(
        _market(F.col("_m")).alias("market"),
        jalali.yyyymmdd_to_date(F.col("r.dEven")).alias("date"),
        ticker_key(F.col("r.lVal18AFC")).alias("ticker"),
        ticker_key(F.col("r.lVal30")).alias("name"),
        F.col("r.numberOfShareOld").alias("old_shares"),
        F.col("r.numberOfShareNew").alias("new_shares"))
    return jalali.with_twins(shaped, {"date": "date_jalali"},
                             ["market", "date", "date_jalali", "ticker", "name", "old_shares", "new_shares"])


def price_adjustments(payloads: DataFrame) -> DataFrame:
    """Adjusted and unadjusted close per adjustment event; events are listed, not applied."""
    rows = P.json_records(
        P.of_feed(payloads, "price_adjustments", ok_only=True), "priceAdjust",
        "struct<dEven:int, pClosing:double, pClosingNotAdjusted:double, "
        "instrument:struct<insCode:string, lVal18AFC:string, lVal30:string>>",
        [F.col("params").getItem("market").alias("_m")])
    shaped = rows.select(
        _market(F.col("_m")).alias("market"),
        F.col("r.instrument.insCode").alias("ins_code"),
        ticker_key(F.col("r.instrument.lVal18AFC")).alias("ticker"),
        ticker_key(F.col("r.instrument.lVal30")).alias("name"),
        jalali.yyyymmdd_to_date(F.col("r.dEven")).alias("date"),
        F.col("r.pClosing").alias("close_price"),
        F.col("r.pClosingNotAdjusted").alias("not_adjusted_close_price"))
    return jalali.with_twins(shaped, {"date": "date_jalali"}, [
        "market", "ins_code", "ticker", "name", "date", "date_jalali", "close_price", "not_adjusted_close_price"])


def supervision_reasons(payloads: DataFrame) -> DataFrame:
    """One row per stated reason of each watch-list record, reasons split on ``<br>``.

    Empty pieces are dropped, a null reasons field gives one row with a null
    reason, and pieces are not trimmed.
    """
    rows = P.json_records(
        P.of_feed(payloads, "supervision", ok_only=True), "supervision",
        "struct<insCode:string, reasons:string, instrument:struct<lVal18AFC:string, lVal30:string>>",
        [F.col("params").getItem("list").alias("list_id")])
    pieces = F.when(F.col("r.reasons").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.filter(F.split(F.col("r.reasons"), "<br>"), lambda x: x != ""))
    return rows.select(
        "list_id", F.col("r.insCode").alias("ins_code"),
        ticker_key(F.col("r.instrument.lVal18AFC")).alias("ticker"),
        F.col("r.instrument.lVal30").alias("name"),
        F.explode(pieces).alias("reason"))


def otc_index_history(payloads: DataFrame) -> DataFrame:
    """Daily levels of the OTC indexes from landed ``[epoch ms, level]`` series, one long table.

    Per index (``params['index']``) the latest good payload wins.  ``g_date``
    is the UTC date of the instant; levels are read, never computed.
    """
    rows = P.of_feed(payloads, "otc_index", ok_only=True).withColumn("index_name", F.col("params").getItem("index"))
    flat = F.from_json(F.col("body"), "d array<array<double>>").getField("d")
    nested = F.try_element_at(F.from_json(F.col("body"), "d array<array<array<double>>>").getField("d"), F.lit(1))
    rows = rows.withColumn("_series", F.when(F.col("index_name") == NESTED_INDEX, nested).otherwise(flat))
    good = latest_per_key(rows.filter(F.col("_series").isNotNull())
                          .select("index_name", "fetched_at", "payload_id", "_series"),
                          ["index_name"], ["fetched_at", "payload_id"])
    points = good.select("index_name", F.explode("_series").alias("_p"))
    shaped = points.select(
        "index_name",
        F.try_element_at("_p", F.lit(1)).cast("long").alias("epoch_ms"),
        F.try_element_at("_p", F.lit(2)).alias("level"))
    shaped = shaped.withColumn("g_date", F.date_from_unix_date(F.floor(F.col("epoch_ms") / 86400000).cast("int")))
    return jalali.with_twins(shaped, {"g_date": "j_date"}, ["index_name", "epoch_ms", "g_date", "j_date", "level"])


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests


def _records_sql(feed: str, key: str, record: str, keep: str) -> str:
    return f"""
        SELECT {keep}, unnest(json_transform(body, '{{"{key}": [{record}]}}').{key}) AS r
        FROM payloads WHERE feed = '{feed}' AND status = 200 AND body IS NOT NULL"""


_MARKET_SQL = "CASE params['market'] WHEN '1' THEN 'TSE' WHEN '2' THEN 'IFB' END"

_SHARE_CHANGE_RECORDS_SQL = _records_sql(
    "share_changes", "instrumentShareChange",
    '{"dEven": "INTEGER", "lVal18AFC": "VARCHAR", "lVal30": "VARCHAR", '
    '"numberOfShareOld": "BIGINT", "numberOfShareNew": "BIGINT"}', f"{_MARKET_SQL} AS market")

_ADJUSTMENT_RECORDS_SQL = _records_sql(
    "price_adjustments", "priceAdjust",
    '{"dEven": "INTEGER", "pClosing": "DOUBLE", "pClosingNotAdjusted": "DOUBLE", '
    '"instrument": {"insCode": "VARCHAR", "lVal18AFC": "VARCHAR", "lVal30": "VARCHAR"}}',
    f"{_MARKET_SQL} AS market")

_SUPERVISION_RECORDS_SQL = _records_sql(
    "supervision", "supervision",
    '{"insCode": "VARCHAR", "reasons": "VARCHAR", '
    '"instrument": {"lVal18AFC": "VARCHAR", "lVal30": "VARCHAR"}}', "params['list'] AS list_id")

_FLAT_SERIES_SQL = "json_transform(body, '{\"d\": [[\"DOUBLE\"]]}').d"
_NESTED_SERIES_SQL = "json_transform(body, '{\"d\": [[[\"DOUBLE\"]]]}').d[1]"

_INDEX_SERIES_SQL = f"""
    SELECT params['index'] AS index_name, fetched_at, payload_id,
           CASE WHEN params['index'] = '{NESTED_INDEX}' THEN {_NESTED_SERIES_SQL} ELSE {_FLAT_SERIES_SQL} END AS series
    FROM payloads WHERE feed = 'otc_index' AND status = 200 AND body IS NOT NULL"""

OTC_INDEX_HISTORY_SQL = f"""
    WITH good AS ({_INDEX_SERIES_SQL}), latest AS (
        SELECT * FROM good WHERE series IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY fetched_at DESC, payload_id DESC) = 1),
    points AS (SELECT index_name, unnest(series) AS p FROM latest)
    SELECT index_name, CAST(p[1] AS BIGINT) AS epoch_ms,
           DATE '1970-01-01' + CAST(floor(CAST(p[1] AS BIGINT) / 86400000) AS INTEGER) AS g_date,
           {duck.jalali_text("DATE '1970-01-01' + CAST(floor(CAST(p[1] AS BIGINT) / 86400000) AS INTEGER)")} AS j_date,
           p[2] AS level
    FROM points"""

SHARE_CHANGES_SQL = f"""
    SELECT market, {duck.yyyymmdd('r.dEven')} AS date, {duck.jalali_text(duck.yyyymmdd('r.dEven'))} AS date_jalali,
           {duck.ticker_key('r.lVal18AFC')} AS ticker, {duck.ticker_key('r.lVal30')} AS name,
           r.numberOfShareOld AS old_shares, r.numberOfShareNew AS new_shares
    FROM ({_SHARE_CHANGE_RECORDS_SQL})"""

PRICE_ADJUSTMENTS_SQL = f"""
    SELECT market, r.instrument.insCode AS ins_code, {duck.ticker_key('r.instrument.lVal18AFC')} AS ticker,
           {duck.ticker_key('r.instrument.lVal30')} AS name, {duck.yyyymmdd('r.dEven')} AS date,
           {duck.jalali_text(duck.yyyymmdd('r.dEven'))} AS date_jalali, r.pClosing AS close_price,
           r.pClosingNotAdjusted AS not_adjusted_close_price
    FROM ({_ADJUSTMENT_RECORDS_SQL})"""

SUPERVISION_REASONS_SQL = f"""
    SELECT list_id, r.insCode AS ins_code, {duck.ticker_key('r.instrument.lVal18AFC')} AS ticker,
           r.instrument.lVal30 AS name,
           unnest(CASE WHEN r.reasons IS NULL THEN [NULL::VARCHAR]
                       ELSE list_filter(string_split(r.reasons, '<br>'), lambda x: x <> '') END) AS reason
    FROM ({_SUPERVISION_RECORDS_SQL})"""
