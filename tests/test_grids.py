"""Typed grids from small made-up pages, with the expected rows written out."""

import datetime as dt

from pyspark.sql import functions as F

from sarraf.operators import commodities, register

LANDED = ("payload_id long, feed string, batch_id string, params map<string,string>, page int, fetched_at timestamp_ntz, "
          "status int, body string")
NEW_YEAR = dt.date(2024, 3, 20)  # 1403-01-01


def landed(spark, *pages):
    """Responses (feed, batch, page, body[, params]), fetched one after another."""
    start = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, feed, batch, dict(*params), page, start + dt.timedelta(minutes=i), 200, body)
         for i, (feed, batch, page, body, *params) in enumerate(pages)], LANDED)


def link(text, href):
    return f"<td><a href='{href}'>{text}</a></td>"


def standard(number, ticker, href, coupon="18%", issued="1403/01/01"):
    return [number, link(ticker, href), "1,000", "۲۰", "x", coupon, issued, "maker", "method", "range", ""]


def special(number, ticker, href):
    return [number, link(ticker, href), "5", "6", "7", "fixed", "1404/07/31", "maker", "&nbsp;", ""]


def panel(title, *rows):
    body = "".join(f"<tr>{''.join(f'<td>{c}</td>' for c in row)}</tr>" for row in rows)
    return (f"<div class='subpanel'><div class='panelheader'><label>{title}</label></div>"
            f"<table class='insTable'>{body}</table></div>")


def test_trades_of_one_producer(spark):
    rows = [(1, "a", dt.date(2024, 3, 19)), (2, "a", NEW_YEAR), (3, "a", dt.date(2024, 3, 21)), (4, "a ", NEW_YEAR), (5, None, NEW_YEAR),
            (6, "b", NEW_YEAR), (7, "b", NEW_YEAR)]
    trades = spark.createDataFrame(rows, "report_id long, producer_name string, date date")

    def ids(df):
        return sorted(r.report_id for r in df.collect())

    assert ids(commodities.producer_trades(trades, "a")) == [1, 2, 3]
    assert ids(commodities.producer_trades(trades, "a", start="1403/01/01")) == [2, 3]
    assert ids(commodities.producer_trades(trades, "a", start="1403/01/01", end="1403-01-01")) == [2]
    assert ids(commodities.producer_trades(trades, "unknown")) == []
    assert ids(commodities.busiest_producer_trades(trades)) == [1, 2, 3]


def test_code_lists_keep_each_entry_as_seen_last(spark):
    pages = landed(
        spark, ("cities", "a", 1, '[{"id": 1, "name": " شهر  كرد ", "provinceId": 2}, {"id": 2, "name": "gone later", "provinceId": 3}]'),
        ("cities", "b", 1, '[{"id": 1, "name": "new name", "provinceId": 2}]'), ("cities", "c", 1, '{"error": "timeout"}'),
        ("license_statuses", "a", 1, '[{"id": 0, "name": "live"}]'), ("institute_kinds", "a", 1, '[{"id": 1, "name": "k", "instituteTypeId": 4}]'),
        ("activity_types", "a", 1, '[{"id": 1, "name": "x"}] junk'), ("static_data", "a", 1,
         '{"staticData": [{"id": 1, "code": "01", "name": "metals", "type": "IndustrialGroup"}, {"id": 2, "code": "1", "name": "b", "type": "Board"},'
         ' {"id": 3, "code": "300", "name": "share", "type": "PaperType"}]}'))
    got = sorted(tuple(r)[:4] for r in register.register_lookups(pages).collect())
    assert got == [("cities", 1, "new name", 2), ("cities", 2, "gone later", 3), ("institute_kinds", 1, "k", 4),
                   ("license_statuses", 0, "live", None)]
    instruments = spark.createDataFrame([("a", "300", "01"), ("b", "300", "99")], "ins_code string, paper_type string, industry_code string")
    static = sorted(map(tuple, register.static_dimensions(pages, instruments).collect()))
    assert static == [("industry_group", "01", "metals", 1), ("industry_group", "99", None, 1), ("paper_type", "300", "share", 2)]
