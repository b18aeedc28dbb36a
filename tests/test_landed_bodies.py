"""Which landed bodies count as JSON, and how many records they hold.  All bodies are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sarraf.operators import commodities
from sarraf.sources import payloads as P
from sarraf.sources import tables as S
from sarraf.streaming import jobs as streams

BODIES = {
    '{"d": [1]}': True, ' {"d": [1]} \n': True, '[]': True, '"text"': True, '3': True, 'null': True, '{}': True,
    '{"d": "[1, 2]"}': True, '{"a": "}], [{"}': True,
    '{"d":[1]}] junk': False, "{'d':[1]}": False, '{"a":1}],[{"b":2}': False, '1], [2': False, '{"d": [1]} junk': False,
    '{"d": [1]': False, '': False, '<html></html>': False, '1, 2': False, '{"d": [1]}]': False, '{"d": 1}{"d": 2}': False, None: False,
}


def test_only_one_whole_value_is_json(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = {r.body: r.ok for r in rows.select("body", P.is_json(F.col("body")).alias("ok")).collect()}
    assert got == BODIES


def _landed(spark, rows):
    at = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(i, feed, "b", params, 1, at + dt.timedelta(hours=i), status, body)
                                  for i, (feed, params, status, body) in enumerate(rows)], S.schema("payloads"))


def test_triage_counts_lists_only(spark):
    rows = [("physical_window", {}, 200, '{"d": [1, 2, 3]}'), ("physical_window", {}, 200, '{"d": "[1,2]"}'),
            ("physical_window", {}, 200, '{"d": "1], [2"}'), ("physical_window", {}, 200, '{"d": 7}'),
            ("institutions", {}, 200, '{"data": "[1,2]"}'), ("institutions", {}, 200, '{"data": [{}]}'),
            ("institutions", {}, 200, '[1]'), ("institutions", {}, 200, '{"data": [1]}] junk'),
            ("crowdfunding_description", {}, 200, 'plain text'), ("physical_window", {}, 500, '{"d": []}'),
            ("physical_window", {}, 200, ' \n')]
    got = {r.payload_id: (r.reason, r.n_records) for r in streams.triage(_landed(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == [
        (None, 3), (None, 2), (None, 0), (None, 0), (None, 0), (None, 1), (None, 0), ("bad_json", None), (None, 1),
        ("http_error", None), ("empty", None)]


@pytest.mark.parametrize("body, good", [('{"d": []}', True), ('{"d": "[1]"}', True), ('{"d":[1]}] junk', False), ("{'d':[1]}", False),
                                        ('{"d": {}}', False), ('{"d": "x"}', False), ('[]', False), (None, False)])
def test_a_window_is_good_only_with_a_list(spark, body, good):
    window = {"from": "1403/01/01", "to": "1403/01/02"}
    days = commodities.reconcile_trade_windows(_landed(spark, [("physical_window", window, 200, body)]))
    assert days.count() == (0 if good else 2)
