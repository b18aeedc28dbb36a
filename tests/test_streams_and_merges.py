"""Streams resume without loss or repeats; merges are idempotent and order-independent."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sarraf import jobs
from sarraf.operators import equities, indexes, options
from sarraf.plans import merged
from sarraf.plans import tables as T
from sarraf.plans.merged import MergedTable
from sarraf.sources import tables as S
from sarraf.streaming import jobs as streams


def _split_landing(spark, sf, name, parts, repeat_first=False):
    """A landing folder holding ``name`` as several files, optionally with a re-landed copy of one."""
    root = tempfile.mkdtemp(prefix="sarraf-landing-")
    src = S.read(spark, sf, name).withColumn("_part", F.abs(F.xxhash64(*S.schema(name).fieldNames())) % parts)
    for p in range(parts):
        chunk = src.filter(F.col("_part") == p).drop("_part")
        chunk.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
        if repeat_first and p == 0:
            chunk.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_option_board_stream_resumes_without_loss_or_repeats(spark, sf):
    landing = _split_landing(spark, sf, "option_quotes", 3, repeat_first=True)
    out = tempfile.mkdtemp(prefix="sarraf-out-")
    table, ckpt = f"{out}/board", f"{out}/ckpt"
    first = streams.option_board_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    first.awaitTermination(5)
    first.stop()
    streams.run_to_end(streams.option_board_stream(spark, landing, table, ckpt, max_files_per_trigger=1))
    streams.run_to_end(streams.option_board_stream(spark, landing, table, ckpt, max_files_per_trigger=1))
    got = spark.read.parquet(table).select(*options.BOARD_COLUMNS)
    assert _sorted(got) == _sorted(jobs.option_board(spark, sf))


def test_intraday_stream_keeps_latest_copy(spark, sf):
    landing = _split_landing(spark, sf, "intraday_trades", 3, repeat_first=True)
    out = tempfile.mkdtemp(prefix="sarraf-out-")
    query = streams.intraday_trades_stream(spark, landing, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    streams.run_to_end(query)
    got = streams.TRADES.read(spark, f"{out}/t").select(*equities.TICK_COLUMNS)
    assert _sorted(got) == _sorted(jobs.intraday_trade_ticks(spark, sf))


def test_index_status_stream_equals_batch(spark, sf):
    landing = _split_landing(spark, sf, "index_ticks", 2)
    out = tempfile.mkdtemp(prefix="sarraf-out-")
    streams.run_to_end(streams.index_status_stream(spark, landing, f"{out}/s", f"{out}/c", max_files_per_trigger=1))
    got = streams.STATUS.read(spark, f"{out}/s").select(*indexes.STATUS_COLUMNS)
    assert _sorted(got) == _sorted(jobs.index_status(spark, sf))


def test_triage_counts(spark, sf):
    got = {r.payload_id: r for r in jobs.landing_triage_stream(spark, sf).collect()}
    payloads = S.read(spark, sf, "payloads").collect()
    assert set(got) == {p.payload_id for p in payloads}
    for p in payloads:
        row = got[p.payload_id]
        if p.status != 200:
            assert (row.outcome, row.reason, row.n_records) == ("quarantined", "http_error", None)
        elif p.body is None or not p.body.strip():
            assert row.reason == "empty"
        else:
            assert row.n_records is not None or row.outcome == "quarantined"


def test_merge_is_idempotent_and_order_free(spark, sf):
    prices = S.read(spark, sf, "daily_prices")
    batches = [r.batch_id for r in prices.select("batch_id").distinct().orderBy("batch_id").collect()][:4]
    rows = equities.shape_bars(prices.filter(F.col("batch_id").isin(batches)), keep=["fetched_at", "batch_id"])
    results = []
    for order in (batches, list(reversed(batches)), batches + batches[:1]):
        path = tempfile.mkdtemp(prefix="sarraf-merge-") + "/bars"
        for b in order:
            table = jobs.DAILY_BARS.merge(rows.filter(F.col("batch_id") == b), path)
        results.append(_sorted(table.select(*equities.BAR_COLUMNS)))
    once = _sorted(equities.daily_price_bars(prices.filter(F.col("batch_id").isin(batches))))
    assert results[0] == results[1] == results[2] == once


def test_pairing_the_legs_gives_the_board_back(spark, sf):
    board = jobs.option_board(spark, sf)
    legs = options.stack_legs(board)
    assert legs.count() == 2 * board.count()
    paired = options.pair_legs(legs).withColumnRenamed("instrument_code_c", "instrument_code_c")
    assert _sorted(paired.select(*options.BOARD_COLUMNS)) == _sorted(board)


@pytest.mark.parametrize("name", ["priced_option_board"])
def test_priced_legs_pair_back(spark, sf, name):
    board = jobs.priced_option_board(spark, sf)
    legs = jobs.priced_option_legs(spark, sf)
    calls = legs.filter("type = 'Call'").select("batch_id", "pair_code", "bsm_price", "implied_volatility")
    puts = legs.filter("type = 'Put'").select("batch_id", "pair_code", F.col("bsm_price").alias("p"),
                                              F.col("implied_volatility").alias("ivp"))
    joined = calls.join(puts, ["batch_id", "pair_code"]).select(
        "batch_id", F.col("pair_code").alias("instrument_code_c"), "bsm_price", "p", "implied_volatility", "ivp")
    assert _sorted(joined) == _sorted(board.select("batch_id", "instrument_code_c", "bsm_price_c", "bsm_price_p",
                                                   "implied_volatility_c", "implied_volatility_p"))


def test_merge_and_append_survive_an_interrupted_first_write(spark, sf):
    prices = S.read(spark, sf, "daily_prices").limit(50)
    rows = equities.shape_bars(prices, keep=["fetched_at", "batch_id"])
    for action in ("merge", "append"):
        path = tempfile.mkdtemp(prefix="sarraf-interrupted-") + "/t"
        os.makedirs(os.path.join(path, "_temporary", "0"))  # what a job killed before its commit leaves behind
        if action == "merge":
            table = jobs.DAILY_BARS.merge(rows, path)
        else:
            T.append_new(rows, path, ["ins_code", "date"], ["date"])
            table = spark.read.parquet(path)
        assert table.count() == rows.dropDuplicates(["ins_code", "date"]).count()


def test_a_failed_merge_loses_no_stored_row(spark):
    stored = spark.createDataFrame([(i, 1, "old") for i in range(8)], "key long, version int, value string")
    path = tempfile.mkdtemp(prefix="sarraf-failed-") + "/t"
    keyed = MergedTable(["key"], ["version"])
    keyed.merge(stored, path)
    later = spark.createDataFrame([(0, 2, "new")], stored.schema)
    failing = later.withColumn("value", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        keyed.merge(failing, path)
    assert keyed.read(spark, path).count() == 8
    for _ in range(2):
        table = keyed.merge(later, path)
        assert sorted((r.key, r.value) for r in table.collect()) == [(0, "new"), *[(i, "old") for i in range(1, 8)]]


def test_latest_board_is_merged_from_all_batches(spark, sf):
    got = {r.instrument_code_c: r for r in jobs.latest_option_board(spark, sf).collect()}
    newest = {}
    for r in S.read(spark, sf, "option_quotes").select("instrument_code_c", "fetched_at", "batch_id").collect():
        newest[r[0]] = max(newest.get(r[0], (r[1], r[2])), (r[1], r[2]))
    assert {k: (r.fetched_at, r.batch_id) for k, r in got.items()} == newest


def _versions(batch, keys=6):
    """Every batch holds a new version of all keys but one."""
    return [(key, batch, f"b{batch}") for key in range(keys) if key != batch % keys]


def test_folding_keeps_few_parts_and_all_rows(spark):
    keyed, path = MergedTable(["key"], ["version"], width=3), tempfile.mkdtemp(prefix="sarraf-folds-") + "/t"
    for batch in range(11):
        table = keyed.merge(spark.createDataFrame(_versions(batch), "key long, version int, value string"), path)
    assert sorted(map(tuple, table.collect())) == sorted((k, 9 if k == 4 else 10, "b9" if k == 4 else "b10") for k in range(6))
    # 11 = one part of nine merges (level 2) and two single ones
    assert [p.partition("-")[0] for p in merged.live_parts(spark, path)] == ["0", "0", "2"]
    unused = merged.unused_folders(spark, path)
    assert len(unused) == 12 and all(os.path.isdir(f) for f in unused)


@pytest.mark.parametrize("stop_at", ["part begun", "part written", "list begun"])
def test_a_fold_that_stops_loses_no_row(spark, monkeypatch, stop_at):
    keyed, path = MergedTable(["key"], ["version"]), tempfile.mkdtemp(prefix="sarraf-stopped-") + "/t"
    for batch in range(4):
        keyed.merge(spark.createDataFrame(_versions(batch), "key long, version int, value string"), path)
    before, folding = _sorted(keyed.read(spark, path)), MergedTable(["key"], ["version"], width=4)
    if stop_at == "part written":  # the write of the list fails at once
        monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped on purpose")))
        with pytest.raises(RuntimeError, match="stopped on purpose"):
            folding.fold(spark, path)
        monkeypatch.undo()
        assert len(merged.live_parts(spark, path)) == 5
    else:  # a killed job leaves files without the mark of a finished write
        folder = f"{path}/parts/{merged.PART}=1-dead" if stop_at == "part begun" else f"{path}/folds/1-dead"
        rows = spark.createDataFrame([(0, 99, "half")], "key long, version int, value string") if stop_at == "part begun" else \
            spark.createDataFrame([(p,) for p in merged.live_parts(spark, path)], "part string")
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    assert _sorted(keyed.read(spark, path)) == before
    folding.fold(spark, path)
    # The new part of a fold that was not recorded stays as one more part.
    assert _sorted(keyed.read(spark, path)) == before and len(merged.live_parts(spark, path)) == 1 + (stop_at == "part written")


def test_a_later_run_merges_into_the_stored_bars(spark, sf):
    path = tempfile.mkdtemp(prefix="sarraf-kept-") + "/bars"
    stored = equities.shape_bars(S.read(spark, sf, "daily_prices").limit(1), keep=jobs.FETCH_ORDER).withColumn(
        "ins_code", F.lit("only here before"))
    jobs.DAILY_BARS.merge(stored, path)
    table = jobs.published_daily_price_bars(spark, sf, path)
    assert _sorted(table.filter("ins_code <> 'only here before'")) == _sorted(jobs.daily_price_bars(spark, sf))
    assert table.filter("ins_code = 'only here before'").count() == 1


def test_tables_refuse_other_columns_and_may_be_empty(spark):
    keyed, path = MergedTable(["key"], ["version"], ["key"]), tempfile.mkdtemp(prefix="sarraf-columns-") + "/t"
    with pytest.raises(FileNotFoundError):
        keyed.read(spark, path)
    assert keyed.merge(spark.createDataFrame([], "key date, version int"), path).dtypes == [("key", "date"), ("version", "int")]
    with pytest.raises(ValueError, match="version"):
        keyed.merge(spark.createDataFrame([], "key date, other int"), path)
