"""Jobs without a single fixed answer, checked against exact or brute-force versions,
and the file-writing jobs checked by round trip."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans import feed, income, ingest, monthly, stations, trends
from blotter.plans.ingest import require_extract_schema, typed_reports
from blotter.plans.metrics import read_metrics
from blotter.schemas import RAW_REPORT_SCHEMA
from blotter.sources.csv import read_csv, write_csv
from blotter.sources.tables import EXTRACTS, read_reports
from blotter.streaming.ingest import incremental_ingest_restart


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_approx_quantiles_rank_error(spark, small):
    approx = {r.division: r for r in stations.approx_distance_quantiles(spark, small).collect()}
    pairs = stations.nearest_station(spark, small).collect()
    by_div = {}
    for r in pairs:
        by_div.setdefault(r.division, []).append(r.distance_km)
    assert set(approx) == set(by_div)
    for div, vals in by_div.items():
        vals.sort()
        n = len(vals)
        assert approx[div].pairs == n
        for q, got in ((0.5, approx[div].p50_km), (0.9, approx[div].p90_km)):
            assert got in vals
            lo = sum(v < got for v in vals) + 1
            hi = sum(v <= got for v in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_trend_and_forecast_recover_a_straight_line(spark):
    series = spark.createDataFrame([(1, x, 10 + 2 * x) for x in range(30)] + [(2, 5, 7)], "area int, x int, y bigint")
    fit = {r.area: r for r in trends.least_squares(series).collect()}
    assert math.isclose(fit[1].slope, 2.0) and math.isclose(fit[1].intercept, 10.0) and math.isclose(fit[1].r2, 1.0)
    assert fit[2].slope is None and fit[2].r2 is None and fit[2].months == 1
    fc = {r.area: r for r in trends.forecast_next_month(series).collect()}
    assert math.isclose(fc[1].forecast, 10 + 2 * 30)
    assert (fc[1].year, fc[1].month) == (2012, 7)
    assert fc[2].forecast == 7.0


def test_forecast_of_held_out_months_beats_the_mean_of_all_history(spark, small):
    series = trends.monthly_series(read_reports(spark, small))
    last = series.groupBy("area").agg(F.max("x").alias("m"))
    off, off_mean = 0.0, 0.0
    for back in range(1, 7):
        history = series.join(last, "area").where(F.col("x") < F.col("m") - back).drop("m")
        actual = {r.area: r.y for r in series.join(last, "area").where(F.col("x") == F.col("m") - back).collect()}
        means = {r.area: r.mean for r in history.groupBy("area").agg(F.avg("y").alias("mean")).collect()}
        for r in trends.forecast_next_month(history).collect():
            assert r.forecast >= 0
            off += abs(r.forecast - actual[r.area])
            off_mean += abs(means[r.area] - actual[r.area])
    assert off < off_mean


def test_nearest_is_never_farther_than_assigned(spark, odd):
    rows = stations.assigned_vs_nearest(spark, odd).collect()
    assert rows and all(r.nearest_km <= r.assigned_km for r in rows)
    by_year_a = {r.year: r.incidents for r in stations.assigned_station_by_year(spark, odd).collect()}
    by_div_a = {r.division: r.incidents for r in stations.assigned_station_by_division(spark, odd).collect()}
    assert sum(by_year_a.values()) == sum(by_div_a.values())


@pytest.mark.parametrize("strategy,node", [
    ("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin"),
    ("shuffle_replicate_nl", "CartesianProduct"),
])
def test_join_strategies_give_the_same_rows(spark, small, strategy, node):
    base = sorted(map(tuple, income.join_incident_income(spark, small).collect()))
    hinted = income.hinted_income_join(spark, small, strategy)
    assert node in hinted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, hinted.collect())) == base


def test_unknown_strategy_fails_before_reading(spark):
    with pytest.raises(ValueError):
        income.hinted_income_join(spark, "/nonexistent/folder", "bogus")


def test_default_paths_have_no_python_evaluation(spark, small):
    for job in (income.descent_lowest_income, stations.nearest_station_by_year, stations.assigned_station_by_year):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "BatchEvalPython" not in plan


def test_consolidate_rerun_replaces(spark, small, scratch):
    out = f"{scratch}/reports"
    n = read_reports(spark, small).count()
    assert ingest.consolidate_extracts(spark, small, out).count() == n
    assert ingest.consolidate_extracts(spark, small, out).count() == n


def test_schema_check_stops_a_bad_extract(spark, odd, scratch):
    require_extract_schema(spark, odd)
    bad = f"{scratch}/bad"
    reports = spark.read.parquet(f"{odd}/crime_reports.parquet")
    reports.write.parquet(f"{bad}/crime_reports.parquet")
    reports.drop("lat").withColumn("crm_cd", F.col("crm_cd").cast("string")).write.parquet(
        f"{bad}/crime_reports_recent.parquet")
    rows = {(r.source, r.column_name): r for r in ingest.extract_schema_check(spark, bad).collect()}
    assert rows[("crime_reports_recent", "lat")].position is None and not rows[("crime_reports_recent", "lat")].ok
    assert rows[("crime_reports_recent", "crm_cd")].found_type == "string"
    assert all(r.ok for (s, _), r in rows.items() if s == "crime_reports")
    with pytest.raises(ValueError):
        require_extract_schema(spark, bad)


def test_csv_round_trip_loses_nothing(spark, odd, scratch):
    typed = typed_reports(read_reports(spark, odd))
    back = ingest.csv_roundtrip(spark, odd, f"{scratch}/csv")
    assert back.schema == typed.schema
    assert typed.exceptAll(back).count() == 0 and back.exceptAll(typed).count() == 0


def test_report_export_writes_one_ordered_file(spark, odd, scratch):
    out = f"{scratch}/export"
    for _ in range(2):
        ingest.report_export(spark, odd, out)
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "part_of_day,incidents"
    counts = [(int(x.split(",")[1]), x.split(",")[0]) for x in lines[1:]]
    assert counts == sorted(counts, key=lambda c: (-c[0], c[1]))


def test_keyed_upsert_is_idempotent(spark, odd, scratch):
    table = f"{scratch}/reports"
    first = sorted(map(tuple, feed.keyed_upsert(spark, odd, table).collect()), key=repr)
    second = sorted(map(tuple, feed.keyed_upsert(spark, odd, table).collect()), key=repr)
    assert first == second


def test_quarantine_writes_both_tables(spark, odd, scratch):
    from blotter.plans.quality import report_quarantine
    got = report_quarantine(spark, odd, f"{scratch}/q")
    clean = spark.read.parquet(f"{scratch}/q/clean")
    failing = spark.read.parquet(f"{scratch}/q/quarantine").select(*RAW_REPORT_SCHEMA.fieldNames(), "source").distinct()
    # Copies of a row fail alike, so the passing rows are those equal to no failing one.
    reports = read_reports(spark, odd, with_source=True)
    same = [reports[c].eqNullSafe(failing[c]) for c in reports.columns]
    want = typed_reports(reports.join(failing, same, "left_anti"))
    assert got.count() > 0 and clean.count() > 0
    assert Counter(map(tuple, clean.collect())) == Counter(map(tuple, want.collect()))


def test_command_line_runs_a_report(data_dir, scratch):
    import subprocess
    import sys
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    cmd = [sys.executable, "-m", "blotter", "day_parts", "--data", f"{data_dir}/sf0.001", "--out", f"{scratch}/out",
           "--metrics", f"{scratch}/metrics", "--master", "local[2]"]
    done = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "part_of_day" in done.stdout
    assert len(glob.glob(f"{scratch}/out/*.csv")) == 1
    bad = subprocess.run(cmd[:3] + ["bogus"] + cmd[4:], env=env, capture_output=True, text=True, timeout=120)
    assert bad.returncode != 0


def test_padded_headers_keep_their_values_and_missing_columns_stop_every_ingest(spark, odd, scratch):
    main = spark.read.parquet(f"{odd}/crime_reports.parquet")
    main.withColumnsRenamed({"lat": " LAT ", "status": "Status"}).write.parquet(f"{scratch}/crime_reports.parquet")
    spark.read.parquet(f"{odd}/crime_reports_recent.parquet").write.parquet(f"{scratch}/crime_reports_recent.parquet")
    got = ingest.consolidate_extracts(spark, scratch, f"{scratch}/all")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, read_reports(spark, odd).collect()))
    main.drop("lat").write.mode("overwrite").parquet(f"{scratch}/crime_reports.parquet")
    for job in (ingest.consolidate_extracts, ingest.normalize_reports, incremental_ingest_restart,
                lambda s, f: feed.open_reports_table(s, f, f"{scratch}/stored")):
        with pytest.raises(ValueError, match="lat"):
            job(spark, scratch)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Invented values that CSV readers tend to damage.
    texts = ["\\N", "", None, " a ", '"', 'x"y', "a,b", "line\nbreak", "\\", "\\\\", "null", "é–ñ", "NaN", "0030", '""', ","]
    df = spark.createDataFrame([(i, t, i / 7) for i, t in enumerate(texts)], "i long, t string, d double")
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", df.schema).collect())) == [(i, t, i / 7) for i, t in enumerate(texts)]


def test_busiest_months_from_the_typed_table_read_only_the_years_asked_for(spark, small, scratch):
    typed = ingest.store_typed_by_year(read_reports(spark, small), f"{scratch}/typed")
    got = monthly.busiest_months(typed)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, monthly.top_months(spark, small).collect()))
    one = got.where("year = 2015")
    assert one.count() >= 3
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_year" in plan and "= 2015)" in plan


def test_typed_rows_are_stored_by_the_tasks_that_read_them(spark, small, scratch):
    one_year = read_reports(spark, small).where(F.col("date_rptd").rlike("^../../2015 ")).repartition(4)
    typed = ingest.store_typed_by_year(one_year, f"{scratch}/typed")
    assert len(glob.glob(f"{scratch}/typed/report_year=2015/*.parquet")) == 4
    assert typed.count() == one_year.count() > 0


def test_assessment_from_the_command_line_runs_every_strategy_asked_for(spark, odd, scratch):
    import subprocess
    import sys
    for name in (*EXTRACTS, "geocode", "income_by_zip", "police_stations"):
        write_csv(spark.read.parquet(f"{odd}/{name}.parquet"), f"{scratch}/raw/{name}")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    command = [sys.executable, "-m", "blotter", "assessment", "--raw", f"{scratch}/raw", "--out", f"{scratch}/out", "--master", "local[4]", "--strategies"]
    refused = subprocess.run([*command, "bogus"], env=env, capture_output=True, text=True, timeout=300)
    assert refused.returncode and "bogus" in refused.stderr and not os.path.exists(f"{scratch}/out")
    done = subprocess.run([*command, "merge"], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    by_year = [read_csv(spark, f"{scratch}/out/assigned_station_by_year{end}", T.StructType.fromDDL("year int, avg_distance_km double, incidents long"))
               for end in ("", "-merge")]
    rows = [[(r.year, round(r.avg_distance_km, 6), r.incidents) for r in df.collect()] for df in by_year]
    assert rows[0] and rows[0] == rows[1]
    names = {r.name for r in read_metrics(spark, f"{scratch}/out/metrics").collect()}
    assert len(names) == 14 and {"day_parts", "descent_lowest_income merge"} <= names


def test_large_csv_tables_are_written_as_many_files(spark, scratch):
    df = spark.range(0, 450_000, 1, 1).withColumn("text", F.lit("a\nb"))
    write_csv(df, f"{scratch}/csv")
    assert len(glob.glob(f"{scratch}/csv/*.csv")) == 3
    assert read_csv(spark, f"{scratch}/csv", df.schema).where("text = 'a\\nb'").count() == 450_000


def test_compressed_csv_tables_read_back_whole(spark, scratch):
    df = spark.range(0, 1000, 1, 2).withColumn("text", F.lit('a\n"b",'))
    write_csv(df, f"{scratch}/csv", compression="gzip")
    assert len(glob.glob(f"{scratch}/csv/*.csv.gz")) == 2
    assert sorted(read_csv(spark, f"{scratch}/csv", df.schema).collect()) == df.collect()
