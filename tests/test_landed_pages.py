"""Rules for landed bodies: complete JSON, links, domains, descriptions and sections of a grid."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sarraf.operators import commodities
from sarraf.plans import tables
from sarraf.sources import payloads
from sarraf.streaming import jobs as streams

LANDED = ("payload_id long, feed string, batch_id string, params map<string,string>, page int, fetched_at timestamp, "
          "status int, body string")
NOW = dt.datetime(2025, 1, 1)


def landed(spark, *rows):
    """Made-up responses: (feed, status, body, params)."""
    return spark.createDataFrame([(i, feed, "b", params, 1, NOW, status, body)
                                  for i, (feed, status, body, params) in enumerate(rows)], LANDED)


def one(spark, column, value):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


@pytest.mark.parametrize("body, valid", [("{\"d\": [1,2]}", True), ("{\"d\": [1,2]} trailing", False), ("[1] [2]", False),
                                         ("", False), ("<html>", False), (None, False), ("1, 2", False)])
def test_complete_json(spark, body, valid):
    assert one(spark, payloads.is_json, body) is valid


GRID = ("<table id='x_grdPBs'><thead><tr><td>head</td></tr></thead><tbody><tr><td>1</td><td>2</td></tr></tbody>"
        "<tfoot><tr><td>foot</td></tr></tfoot></table>")


def test_grid_sections_and_triage(spark):
    rows = landed(spark, ("payment_schedule", 200, GRID, {}), ("institutions", 200, "\n\t ", {}),
                  ("institutions", 200, "{\"data\": [{\"a\": 1}, {\"a\": 2}]}", {}), ("institutions", 200, "{} x", {}),
                  ("otc_index", 500, None, {}), ("crowdfunding_description", 200, "plain", {}))
    got = {r.payload_id: (r.reason, r.n_records) for r in streams.triage(rows).collect()}
    assert got == {0: (None, 1), 1: ("empty", None), 2: (None, 2), 3: ("bad_json", None), 4: ("http_error", None), 5: (None, 1)}
    records = streams.parsed_records(rows.filter("payload_id in (0, 2, 5)")).orderBy("payload_id", "record_no").collect()
    assert [(r.payload_id, r.record_no) for r in records] == [(0, 0), (2, 0), (2, 1), (5, 0)]
    assert [r.record for r in records[1:]] == ["{\"a\":1}", "{\"a\":2}", "plain"]


def test_windows_with_trailing_text_are_bad(spark):
    days = {"from": "1403/01/01", "to": "1403/01/02"}
    bad = commodities.reconcile_trade_windows(landed(spark, ("physical_window", 200, "{\"d\": []} x", days)))
    assert [(r.date_jalali, r.n_bad_windows) for r in bad.orderBy("date").collect()] == [("1403-01-01", 1), ("1403-01-02", 1)]
    good = landed(spark, ("physical_window", 200, "{\"d\": []} x", days), ("physical_window", 200, "{\"d\": []}", days))
    assert commodities.reconcile_trade_windows(good).count() == 0


def test_an_empty_result_is_published_with_its_schema(spark):
    empty = spark.createDataFrame([], "a long, date date")
    assert tables.publish(empty, tables.new_location(spark, "empty"), ["date"]).columns == ["a", "date"]
