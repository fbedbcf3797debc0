"""Per-row expressions on hand-built rows, including malformed ones."""

import datetime

import pytest
from pyspark.sql import functions as F

from visitlens.functions import expressions as X

H = "autohub.example"


def _values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_conversion_flag(spark):
    actions = [None, "sub_submit_success", "SUB_SUBMIT_SUCCESS", "sub_submit_success ", "sub_submit_fail",
               "sub_car_claim_view", "sub_call_number_click"]
    assert _values(spark, actions, X.conversion_flag) == [0, 1, 0, 0, 0, 0, 1]


def test_car_page_flag(spark):
    paths = [None, f"{H}/cars/fiat", f"{H}/cars/all/kia", f"m.{H}/cars/all/kia/rio",
             "autohub-example/cars/all/kia/rio", f"{H}/cars/all/kia/rio?x=1"]
    assert _values(spark, paths, X.car_page_flag) == [False, False, False, True, True, True]


def test_extract_item(spark):
    paths = [f"{H}/cars/all/kia/rio/abc?x=1", f"{H}/cars/all/kia/rio?x=1", f"{H}/cars/all/Škoda/Octavia",
             f"{H}/home", None]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    b, m = X.extract_item("p")
    got = [tuple(r) for r in df.select(b, m).collect()]
    assert got == [("kia", "rio"), ("kia", "rio?x=1"), ("Škoda", "Octavia"), (None, None), (None, None)]


def test_item_key_keeps_case(spark):
    df = spark.createDataFrame([("Kia", "rio"), ("kia", "rio")], "b string, m string")
    assert [r[0] for r in df.select(X.item_key("b", "m")).collect()] == ["Kia rio", "kia rio"]


@pytest.mark.parametrize(
    "os_, brand, category, expected",
    [
        (None, "Apple", "tablet", "iOS"),
        (None, "Apple", "desktop", "Macintosh"),
        (None, "Apple", None, "iOS"),
        (None, "Samsung", "mobile", "Android"),
        (None, "Samsung", "desktop", "(not set)"),
        (None, "Samsung", None, "Android"),
        ("(not set)", "Apple", "mobile", "(not set)"),
        (None, "samsung", "mobile", "(not set)"),
        (None, "apple ", "mobile", "(not set)"),
        (None, None, "mobile", "(not set)"),
        ("Windows", "Apple", "mobile", "Windows"),
    ],
)
def test_infer_device_os(spark, os_, brand, category, expected):
    df = spark.createDataFrame([(os_, brand, category)], "o string, b string, c string")
    assert df.select(X.infer_device_os("o", "b", "c")).collect()[0][0] == expected


def test_resolution_class(spark):
    cases = {
        "479x800": "low", "480x800": "medium", "1919x1080": "medium", "1920x1080": "high", "0x0": "low",
        "-1x800": "low", " 360x640": "low", "480 x 800": "medium", "+480x800": "medium",
        None: "unknown", "": "unknown", "(not set)": "unknown", "1x2x3": "unknown", "800X600": "unknown",
        "1.0x2": "unknown", "x768": "unknown", "1_0x5": "unknown", "360x640x2": "unknown",
        "99999999999x99999999999": "unknown", "99999999999999999999x1": "unknown",
    }
    got = _values(spark, list(cases), X.resolution_class)
    assert dict(zip(cases, got)) == cases


def test_visit_hour(spark):
    cases = {"7:5:9": 7, "00:00:00": 0, "23:59:59": 23, "24:00:00": None, "23:59:60": None, "12:61:00": None,
             "11:00": None, " 10:15:00": None, "bad": None, None: None, "007:05:09": None}
    got = _values(spark, list(cases), X.visit_hour)
    assert dict(zip(cases, got)) == cases


def test_parse_visit_date_and_calendar(spark):
    cases = ["2022-09-19", "2022-06-31", "31.12.2022", "2022/07/14", "", None, "2022-6-3", "2021-02-30"]
    df = spark.createDataFrame([(c,) for c in cases], "d string")
    day = X.parse_visit_date("d")
    month, weekday, dom = X.calendar_parts(day)
    rows = df.select(day, month, weekday, dom).collect()
    assert tuple(rows[0]) == (datetime.date(2022, 9, 19), 9, 0, 19)
    assert all(tuple(r) == (None, None, None, None) for r in rows[1:])


def test_visit_hour_rejects_a_trailing_newline(spark):
    from visitlens.functions.expressions import visit_hour

    df = spark.createDataFrame([("10:15:00\n",), ("10:15:00",)], "t string")
    assert [r[0] for r in df.select(visit_hour("t")).collect()] == [None, 10]
