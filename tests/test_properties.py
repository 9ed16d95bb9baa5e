"""Column functions against plain-Python versions over generated inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.functions import parse_money, parse_report_time, part_of_day, read_int

FORM = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M")


def python_parse(text):
    if text is None or not FORM.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def python_part(t):
    if t is None:
        return "NoPartOfDay"
    if 500 <= t < 1200:
        return "Morning"
    if 1200 <= t < 1700:
        return "Noon"
    if 1700 <= t < 2100:
        return "Afternoon"
    if 2100 <= t < 2400 or 0 <= t < 500:
        return "Night"
    return "NoPartOfDay"


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
dates = st.builds(lambda m, d, y, h, mi, s, ap: f"{m}/{d}/{y:04d} {h}:{mi}:{s} {ap}",
                  st.integers(0, 13).map(lambda n: f"{n:02d}"), st.integers(0, 32).map(lambda n: f"{n:02d}"),
                  st.integers(1, 9999), st.integers(0, 13).map(lambda n: f"{n:02d}"), two, two,
                  st.sampled_from(["AM", "PM", "am", "XM"]))
texts = st.one_of(dates, st.none(), st.text(max_size=24))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=200))
def test_report_time_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_report_time("t")).collect()]
    assert got == [python_parse(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-3000, 12000)), min_size=1, max_size=300))
def test_part_of_day_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t int")
    assert [r[0] for r in df.select(part_of_day("t")).collect()] == [python_part(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 10**6).map(lambda n: f"${n:,}"), st.text(max_size=8)),
                min_size=1, max_size=200))
def test_money_and_integers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(parse_money("t"), read_int("t")).collect()
    for v, (money, whole) in zip(values, rows):
        digits = None if v is None else v.replace("$", "").replace(",", "")
        want_money = int(digits) if digits is not None and re.fullmatch(r"-?[0-9]+", digits) and abs(int(digits)) < 2**63 else None
        want_int = int(v) if v is not None and re.fullmatch(r"[0-9]+", v) and int(v) < 2**31 else None
        assert money == want_money and whole == want_int, v
