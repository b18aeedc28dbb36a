"""Structured Streaming jobs that keep tables current from landed data.

Every job reads a landed table as a file stream with a declared schema and
writes through ``foreachBatch`` with an idempotent merge keyed by the
table's key: a micro-batch replayed after a failure, a row landed twice or a
late row never changes the result, and the stream's checkpoint lets a stopped
job resume without losing or repeating input.  No unbounded streaming state
is kept: de-duplication is checked against the touched partitions of the
output table, and the only state store holds one row per index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sarraf.functions.rows import latest_per_key
from sarraf.operators import equities, indexes, options
from sarraf.plans import tables as T
from sarraf.plans.merged import MergedTable
from sarraf.sources import payloads as P
from sarraf.sources import tables as S


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- option board

def option_board_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append typed board rows for every landed snapshot row, once per (batch_id, instrument_code_c).

    The board table is partitioned by snapshot date; a copy of a stored row
    has the same fetch time, so only that date's partition is checked.
    """
    quotes = S.read_stream(spark, source, "option_quotes", max_files_per_trigger)
    board = options.shape_board(quotes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        T.append_new(batch, table, ["batch_id", "instrument_code_c"], ["snapshot_date"])

    return _start(board, handle, checkpoint, available_now, "option_board_stream")


# ---------------------------------------------------------------- intraday trades

TRADES = MergedTable(["ins_code", "date", "trade_no"], ["fetched_at"], ["date"])


def intraday_trades_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the latest fetched copy of each trade (ins_code, date, trade_no).

    Each micro-batch adds its own files to the days it touches, so a late
    trade rewrites nothing; ``TRADES.read`` picks the latest copies.
    """
    trades = S.read_stream(spark, source, "intraday_trades", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, ["ins_code", "d_even", "n_tran"], ["fetched_at"])
        TRADES.merge(equities.shape_trade_ticks(latest, keep=["fetched_at"]), table)

    return _start(trades, handle, checkpoint, available_now, "intraday_trades_stream")


# ---------------------------------------------------------------- index status

STATUS = MergedTable(["index_code"], ["d_even", "h_even"])


def index_status_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the latest tick of every index, by (d_even, h_even), in a status table.

    The latest tick per index is streaming state (one row per index); each
    trigger's changed indexes are merged into the table, so a late, older
    tick never replaces a newer one.
    """
    ticks = S.read_stream(spark, source, "index_ticks", max_files_per_trigger)
    latest = ticks.groupBy("ins_code").agg(
        F.max_by(F.struct(*[c for c in ticks.columns if c != "ins_code"]),
                 F.struct("d_even", "h_even")).alias("t"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select("ins_code", "t.*")
        shaped = indexes.shape_status(flat).join(
            flat.select(F.col("ins_code").alias("index_code"), "d_even", "h_even"), "index_code")
        STATUS.merge(shaped.select(*indexes.STATUS_COLUMNS, *STATUS.order), table)

    return _start(latest, handle, checkpoint, available_now, "index_status_stream", output_mode="update")


# ---------------------------------------------------------------- landing triage

# Table-id suffix of each HTML feed's grid; instrument_detail pages have panels, not a grid.
HTML_GRID_SUFFIX = {"sukuk_by_side": "grdDSTs", "sukuk_by_type": "grdDSTTypes",
                    "standard_instruments": "grdFinancialData", "special_instruments": "grdFinancialData",
                    "payment_schedule": "grdPBs", "crowdfunding_platforms": "grdCrowdFundingData",
                    "crowdfunding_plans": "grdCrowdFundingData"}
TRIAGE_COLUMNS = ["payload_id", "feed", "batch_id", "outcome", "reason", "n_records"]
# ``batch`` counts the stream's micro-batches; a repeated one gives the same rows again.
TRIAGE = MergedTable(["payload_id"], ["batch"])
PARSED = MergedTable(["payload_id", "record_no"], ["batch"], ["feed"])


def triage(payloads: DataFrame) -> DataFrame:
    """Outcome of every response: parsed, or quarantined with the first reason that applies.

    Reasons: http_error (status not 200), empty (null or blank body),
    bad_json (a JSON feed's body is not JSON; a description may be plain text).
    ``n_records`` counts grid rows of HTML pages and record-array elements of
    JSON bodies; it is null for quarantined responses.
    """
    from sarraf.sources import html as H

    is_json_feed = F.col("feed").isin(*P.JSON_FEEDS)
    reason = (F.when(F.col("status") != 200, "http_error")
              .when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), "empty")
              .when(is_json_feed & (F.col("feed") != "crowdfunding_description") & ~P.is_json(F.col("body")), "bad_json"))
    classified = payloads.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "parsed").otherwise("quarantined"))

    json_count = F.lit(0).cast("long")
    for feed, key in P.RECORD_KEYS.items():
        json_count = F.when(F.col("feed") == feed, F.coalesce(
            F.json_array_length(P.record_list(F.col("body"), key)).cast("long"), F.lit(0))).otherwise(json_count)
    json_count = F.when(F.col("feed") == "crowdfunding_description", F.lit(1).cast("long")).otherwise(json_count)
    parsed_json = classified.filter((F.col("outcome") == "parsed") & is_json_feed) \
        .withColumn("n_records", json_count)

    grid_pages = classified.filter((F.col("outcome") == "parsed") & F.col("feed").isin(*HTML_GRID_SUFFIX))
    counted = H.grid_pages(grid_pages, HTML_GRID_SUFFIX).select(
        "payload_id", F.col("n_rows").cast("long").alias("n_records"))
    html_parts = [grid_pages.drop("body").join(counted, "payload_id")]
    panels = classified.filter((F.col("outcome") == "parsed") & (F.col("feed") == "instrument_detail")) \
        .withColumn("n_records", F.lit(0).cast("long"))
    quarantined = classified.filter(F.col("outcome") == "quarantined").withColumn(
        "n_records", F.lit(None).cast("long"))
    out = parsed_json.select(*TRIAGE_COLUMNS).unionByName(panels.select(*TRIAGE_COLUMNS)) \
        .unionByName(quarantined.select(*TRIAGE_COLUMNS))
    for part in html_parts:
        out = out.unionByName(part.select(*TRIAGE_COLUMNS))
    other_html = classified.filter((F.col("outcome") == "parsed") & ~is_json_feed
                                   & ~F.col("feed").isin("instrument_detail", *HTML_GRID_SUFFIX))
    return out.unionByName(other_html.withColumn("n_records", F.lit(0).cast("long")).select(*TRIAGE_COLUMNS))


def parsed_records(payloads: DataFrame) -> DataFrame:
    """Records of good responses, as JSON: payload_id, feed, ``record_no`` from 0 and ``record``.

    A record is an element of a JSON body's record array or the cells of a
    grid row; a description is one record, its body as it came.
    """
    from sarraf.sources import html as H

    listed = F.coalesce(*[F.when(F.col("feed") == feed, P.record_list(F.col("body"), key))
                          for feed, key in P.RECORD_KEYS.items()])
    records = F.when(F.col("feed") == "crowdfunding_description", F.array("body")).otherwise(
        F.from_json(listed, "array<string>"))
    bodies = payloads.filter(F.col("feed").isin(*P.JSON_FEEDS)).select(
        "payload_id", "feed", F.posexplode(records).alias("record_no", "record"))
    pages = H.grid_pages(payloads.filter(F.col("feed").isin(*HTML_GRID_SUFFIX)), HTML_GRID_SUFFIX)
    rows = pages.select("payload_id", "feed", F.posexplode("rows").alias("record_no", "row"))
    return bodies.unionByName(rows.select("payload_id", "feed", "record_no", F.to_json("row.cells").alias("record")))


def landing_triage_stream(spark: SparkSession, source: str, folder: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route each landed response: triage rows, quarantined responses and parsed records by feed.

    Keeps the merged tables ``<folder>/triage``, ``<folder>/quarantine`` (read
    both with ``TRIAGE``) and ``<folder>/parsed`` (``PARSED``, partitioned by
    feed), so a repeated micro-batch changes nothing.
    """
    stream = S.read_stream(spark, source, "payloads", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch", F.lit(batch_id).cast("long")).persist()
        try:
            result = triage(batch).withColumn("batch", F.lit(batch_id).cast("long")).persist()
            TRIAGE.merge(result, f"{folder}/triage")
            kept = batch.join(result.select("payload_id", "outcome"), "payload_id")
            TRIAGE.merge(kept.filter("outcome = 'quarantined'").drop("outcome"), f"{folder}/quarantine")
            records = parsed_records(kept.filter("outcome = 'parsed'"))
            PARSED.merge(records.withColumn("batch", F.lit(batch_id).cast("long")), f"{folder}/parsed")
            result.unpersist()
        finally:
            batch.unpersist()

    return _start(stream, handle, checkpoint, available_now, "landing_triage_stream")


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
