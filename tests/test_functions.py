"""Column functions on small hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    decode_descent,
    geodesic_km,
    is_firearm,
    is_present,
    normal_location,
    parse_money,
    parse_report_time,
    part_of_day,
    read_int,
    read_zip5,
)


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_report_time_clock_and_bad_text(spark):
    texts = ["03/09/2015 12:00:00 AM", "03/09/2015 12:00:00 PM", "03/09/2015 01:30:15 PM", "junk", "",
             None, "N/A", "2015-03-09", "00/00/0000 12:00:00 AM", "02/30/2015 01:00:00 AM", "3/9/2015 01:00:00 AM",
             "03/09/2015 13:00:00 PM", "03/09/2015 10:10:60 AM", "03/09/2015 10:60:00 AM", "03/09/0000 10:10:00 AM"]
    got = values(spark, [(t,) for t in texts], "t string", parse_report_time("t"))
    assert got[:3] == [dt.datetime(2015, 3, 9, 0, 0), dt.datetime(2015, 3, 9, 12, 0), dt.datetime(2015, 3, 9, 13, 30, 15)]
    assert got[3:] == [None] * 12


def test_report_time_type_is_timestamp_ntz(spark):
    df = spark.createDataFrame([("03/09/2015 12:00:00 AM",)], "t string").select(parse_report_time("t").alias("x"))
    assert df.dtypes == [("x", "timestamp_ntz")]


def test_read_int_and_zip(spark):
    got = values(spark, [("0030",), ("07",), ("2400",), ("",), (None,), (" 7",), ("-1",), ("x1",)], "t string",
                 read_int("t"))
    assert got == [30, 7, 2400, None, None, None, None, None]
    assert values(spark, [("-1",)], "t string", read_int("t", signed=True)) == [-1]
    zips = values(spark, [("90001",), ("90001-1234",), (None,), ("9000",)], "z string", read_zip5("z"))
    assert zips == [90001, None, None, None]


def test_parse_money(spark):
    got = values(spark, [("$41,250",), ("n/a",), (None,), ("$100,075",), ("",)], "m string", parse_money("m"))
    assert got == [41250, None, None, 100075, None]


@pytest.mark.parametrize("hhmm,label", [
    (0, "Night"), (459, "Night"), (2100, "Night"), (2359, "Night"), (500, "Morning"), (1159, "Morning"),
    (1175, "Morning"), (1200, "Noon"), (1659, "Noon"), (1700, "Afternoon"), (2059, "Afternoon"),
    (-1, "NoPartOfDay"), (2400, "NoPartOfDay"), (9183, "NoPartOfDay"), (None, "NoPartOfDay"),
])
def test_part_of_day_bands(spark, hhmm, label):
    assert values(spark, [(hhmm,)], "t int", part_of_day("t")) == [label]


def test_presence_firearm_and_descent(spark):
    assert values(spark, [("K",), ("-",), ("",), (None,), (" H",)], "d string", is_present("d")) == \
        [True, True, False, False, True]
    assert values(spark, [(99,), (100,), (199,), (200,), (1000,), (None,)], "w int", is_firearm("w")) == \
        [False, True, True, False, False, False]
    assert values(spark, [("K",), ("-",), ("h",), (" H",), ("",), (None,), ("Q",)], "d string",
                  decode_descent("d")) == ["Korean", "-", "h", " H", "", None, "Q"]


def test_normal_location(spark):
    got = values(spark, [("  600 W  BAYSHORE     ST ",), ("a",)], "l string", normal_location("l"))
    assert got == ["600 W BAYSHORE ST", "a"]


# Known ellipsoidal distances (km), from Vincenty's inverse method.
KNOWN = [
    ((34.0, -118.0), (34.0, -118.0), 0.0),
    ((0.0, 0.0), (0.0, 1.0), 111.319491),
    ((0.0, 0.0), (90.0, 0.0), 10001.965729),
    ((0.0, 0.0), (34.05, -118.25), 12585.548269),
]


def test_geodesic_known_distances(spark):
    rows = [(a[0], a[1], b[0], b[1]) for a, b, _ in KNOWN]
    got = values(spark, rows, "a double, b double, c double, d double", geodesic_km("a", "b", "c", "d"))
    for (_, _, want), km in zip(KNOWN, got):
        if want == 0:
            assert km == 0.0
        else:
            assert math.isclose(km, want, rel_tol=1e-5)


def test_geodesic_null_and_symmetry(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0), (34.05, -118.25, 33.9, -118.4)], "a double, b double, c double, d double")
    got = df.select(geodesic_km("a", "b", "c", "d").alias("x"), geodesic_km("c", "d", "a", "b").alias("y")).collect()
    assert got[0].x is None
    assert math.isclose(got[1].x, got[1].y, rel_tol=1e-12)


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("03/09/2015 12:00:00 AM", "0030", "$1,000")], "d string, t string, m string")
    plan = df.select(parse_report_time("d"), part_of_day(read_int("t")), parse_money("m"),
                     geodesic_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(1.0)))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_raw_csv_keeps_text_and_cleans_headers(spark, scratch):
    from blotter.schemas import RAW_REPORT_SCHEMA
    from blotter.sources.csv import cast_by_name, clean_name, read_headed_csv
    assert clean_name("﻿DR_NO") == "dr_no" and clean_name(" Part 1-2 ") == "part_1_2"
    assert clean_name("Date Rptd") == "date_rptd" and clean_name("Crm Cd 1") == "crm_cd_1"
    headers = ["﻿DR_NO", "Date Rptd", "DATE OCC", "TIME OCC", "AREA", "AREA NAME", "Rpt Dist No", "Part 1-2",
               "Crm Cd", "Crm Cd Desc", "Mocodes", "Vict Age", "Vict Sex", "Vict Descent", "Premis Cd", "Premis Desc",
               "Weapon Used Cd", "Weapon Desc", "Status", "Status Desc", "Crm Cd 1", "Crm Cd 2", "Crm Cd 3", "Crm Cd 4",
               " LOCATION ", "Cross Street", "LAT", "LON", "Extra Filler"]
    # A made-up report row: quoted comma, non-ASCII letter, padded clock time.
    row = ["1001", "03/09/2015 12:00:00 AM", "03/07/2015 12:00:00 AM", "0030", "07", "Peña Hills", "0701", "1",
           "230", '"ATTACK, SERIOUS"', "0416 1822", "41", "F", "K", "101", "STREET", "102", "FIREARM", "IC",
           "Open", "230", "", "", "", '"600 W  BAYSHORE  ST"', "", "34.0512", "-118.2531", "x"]
    path = f"{scratch}/raw.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(headers) + "\n" + ",".join(row) + "\n")
    raw = read_headed_csv(spark, path)
    assert raw.columns[:2] == ["dr_no", "date_rptd"] and "location" in raw.columns
    r = raw.collect()[0]
    assert r.time_occ == "0030" and r.area_name == "Peña Hills" and r.crm_cd_desc == "ATTACK, SERIOUS"
    typed = cast_by_name(raw, RAW_REPORT_SCHEMA).collect()[0]
    assert typed.dr_no == 1001 and typed.crm_cd_2 is None and typed.lat == 34.0512 and typed.time_occ == "0030"


def test_parsing_and_utc_dates_ignore_the_session_zone(spark):
    import datetime as dt
    from blotter.functions import utc_date
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("03/08/2015 02:30:00 AM",)], "t string")
        assert df.select(parse_report_time("t")).collect()[0][0] == dt.datetime(2015, 3, 8, 2, 30)
        ts = spark.sql("SELECT TIMESTAMP '2021-01-01 23:30:00 UTC' AS ts")
        assert ts.select(utc_date("ts")).collect()[0][0] == dt.date(2021, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_trailing_line_break_is_not_a_number(spark):
    got = spark.createDataFrame([("0030\n", "90001\n", "$1,000\n", "03/09/2015 12:00:00 AM\n")],
                                "a string, b string, c string, d string").select(
        read_int("a"), read_zip5("b"), parse_money("c"), parse_report_time("d")).collect()[0]
    assert list(got) == [None, None, None, None]
