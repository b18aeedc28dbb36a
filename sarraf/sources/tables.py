"""Declared schemas of the raw market tables and a reader for them.

Every table is read with its schema declared up front, so no file is
sampled for inference and column pruning and filter pushdown reach the
Parquet scan.  Dates arrive as ``yyyyMMdd`` integers or Jalali text, times
of day as ``HHMMSS`` integers, instrument codes as 17-digit strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "instruments": (
        "ins_code string, ticker string, name string, market string, trade_type string, "
        "paper_type string, industry_code string, listed_shares long, listed_on int, "
        "updated_at timestamp_ntz"),
    "daily_prices": (
        "ins_code string, d_even int, price_first double, price_min double, price_max double, "
        "price_yesterday double, p_closing double, p_dr_cot_val double, price_change double, "
        "z_tot_tran long, q_tot_tran5j long, q_tot_cap double, batch_id string, "
        "fetched_at timestamp_ntz"),
    "intraday_trades": (
        "ins_code string, d_even int, n_tran long, h_even int, q_tit_tran long, p_tran double, "
        "canceled tinyint, fetched_at timestamp_ntz"),
    "option_quotes": (
        "batch_id string, fetched_at timestamp_ntz, market string, instrument_code_p string, "
        "instrument_code_c string, contract_size long, instrument_code_ua string, ticker_p string, "
        "name_p string, volume_p long, quantity_p long, value_p double, notional_value_p double, "
        "close_price_p double, yesterday_price_p double, open_positions_p long, last_price_p double, "
        "ticker_ua string, close_price_ua double, last_price_ua double, yesterday_price_ua double, "
        "begin_date int, end_date int, strike_price long, days_to_maturity long, last_price_c double, "
        "open_positions_c long, close_price_c double, yesterday_price_c double, "
        "notional_value_c double, value_c double, quantity_c long, volume_c long, name_c string, "
        "ticker_c string, bid_price_p double, bid_volume_p long, ask_price_p double, "
        "ask_volume_p long, bid_price_c double, bid_volume_c long, ask_price_c double, "
        "ask_volume_c long, yesterday_open_positions_c long, yesterday_open_positions_p long"),
    "bond_quotes": (
        "batch_id string, fetched_at timestamp_ntz, grid string, page int, row_no string, "
        "ticker string, price string, trade_date string, maturity_date string, ytm string, "
        "simple_return string"),
    "commodity_trades": (
        "report_id long, feed string, goods_name string, symbol string, producer_name string, "
        "contract_type string, min_price double, close_price double, max_price double, "
        "supply_volume double, supply_base_price double, supply_min_price double, demand double, "
        "demand_max_price double, contract_size double, transaction_value double, "
        "trade_date string, delivery_date string, warehouse string, supplier string, "
        "settlement_date string, broker string, supply_type string, buy_type string, "
        "currency string, unit string, exchange_hall string, packet_type string, settlement string"),
    "contract_stats": (
        "feed string, contract_id long, contract_code string, contract_description string, "
        "option_type string, is_active tinyint, dt string, dt_en string, delivery_date string, "
        "create_date_time string, trades_volume long, trades_value double, first_price double, "
        "last_price double, min_price double, max_price double, open_interest long, "
        "change_open_interest long, active_customers long, active_brokers long, c_buy long, "
        "c_sell long, vol_haghighi_buy long, vol_haghighi_sell long, vol_hoghooghi_buy long, "
        "vol_hoghooghi_sell long, val_haghighi_buy double, val_haghighi_sell double, "
        "val_hoghooghi_buy double, val_hoghooghi_sell double, last_settlement_price double, "
        "today_settlement_price double"),
    "shareholders": (
        "ins_code string, req_date int, d_even int, share_holder_name string, "
        "number_of_shares long, per_of_shares double"),
    "client_flows": (
        "ins_code string, rec_date int, buy_i_volume long, buy_i_value double, buy_i_count long, "
        "buy_n_volume long, buy_n_value double, buy_n_count long, sell_i_volume long, "
        "sell_i_value double, sell_i_count long, sell_n_volume long, sell_n_value double, "
        "sell_n_count long"),
    "share_counts": "ins_code string, d_even int, z_titad long",
    "index_ticks": (
        "ins_code string, l_val30 string, d_even int, h_even int, x_dr_niv_j_idx004 double, "
        "x_ph_niv_j_idx004 double, x_pb_niv_j_idx004 double, x_var_idx_j_rf_v double, "
        "index_change double"),
    "index_weights": (
        "index_code string, ins_code string, weight double, from_date int, to_date int, fetched_at timestamp_ntz"),
    "payloads": (
        "payload_id long, feed string, batch_id string, params map<string,string>, page int, "
        "fetched_at timestamp_ntz, status int, body string"),
}
SCHEMAS["code_lists"] = SCHEMAS["payloads"]


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(base, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a file stream: new files landing in it are picked up as they arrive.

    A table stored as a single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
