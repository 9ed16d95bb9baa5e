"""Comparing Spark results with expected rows as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["crime_reports", "crime_reports_recent", "report_updates", "geocode", "income_by_zip", "police_stations", "station_history",
          "documents", "embeddings", "road_nodes", "road_segments"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def rows_of(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits=6, rel=1e-9):
    """Equal as multisets; doubles compared after rounding, then by relative tolerance."""
    a, e = rows_of(actual, digits), rows_of(expected, digits)
    if a == e:
        return
    # Fall back to pairing sorted rows with a relative tolerance on floats.
    sa = sorted(a.elements(), key=repr)
    se = sorted(e.elements(), key=repr)
    assert len(sa) == len(se), f"row counts differ: {len(sa)} vs {len(se)}; only in actual {list((a - e).items())[:5]}; only in expected {list((e - a).items())[:5]}"
    for ra, re_ in zip(sa, se):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_, list((a - e).items())[:5], list((e - a).items())[:5])
