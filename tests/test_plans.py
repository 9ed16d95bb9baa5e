"""Physical-plan properties the reports rely on to scale: pruned scans, pushed
filters, no nested loops or Python on default paths, and no join for the
nearest-station search."""

from __future__ import annotations

import pytest

from blotter.plans import day_parts, income, monthly, profiles, stations


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


DEFAULT_PATHS = [
    monthly.top_months, monthly.top_months_sql, day_parts.day_parts, income.descent_lowest_income,
    income.descent_by_income_level, income.zip_incident_income, stations.assigned_station_by_year,
    stations.nearest_station_by_year, stations.nearest_station, stations.distance_percentiles_by_division,
    profiles.top_locations_by_area, profiles.mocode_frequencies,
]


@pytest.mark.parametrize("job", DEFAULT_PATHS, ids=lambda j: j.__name__)
def test_no_nested_loop_or_python(spark, folder, job):
    text = plan(job(spark, folder))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text


def test_scans_read_only_needed_columns_with_pushed_filters(spark, folder):
    text = plan(stations.nearest_station_by_year(spark, folder))
    assert "ReadSchema: struct<date_rptd:string,weapon_used_cd:int,lat:double,lon:double>" in text or \
        "struct<date_rptd:string,weapon_used_cd:int,lat:double,lon:double>" in text
    formatted = stations.nearest_station_by_year(spark, folder)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(weapon_used_cd), GreaterThanOrEqual(weapon_used_cd,100), LessThanOrEqual(weapon_used_cd,199), IsNotNull(lat), IsNotNull(lon)]" in formatted


def test_nearest_station_needs_no_join(spark, folder):
    text = plan(stations.nearest_station(spark, folder))
    assert "Join" not in text and "Exchange" not in text
    assert "Generate" in text or "explode" in text


def test_day_parts_counts_map_side(spark, folder):
    text = plan(day_parts.day_parts(spark, folder))
    assert "partial_count" in text
