"""Named report jobs, for the command-line entry and for tests.

Each job takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from blotter.plans import day_parts, feed, geocode, income, ingest, monthly, planning, profiles, quality, refresh, stations, trends, victims
from blotter.streaming import ingest as ingest_stream

REPORTS = {
    "monthly_counts": monthly.monthly_counts,
    "top_months": monthly.top_months,
    "top_months_sql": monthly.top_months_sql,
    "top_months_by_area": monthly.top_months_by_area,
    "monthly_trend_yoy": monthly.monthly_trend_yoy,
    "cumulative_by_year": monthly.cumulative_by_year,
    "rolling_12_month_by_area": monthly.rolling_12_month_by_area,
    "filter_street": day_parts.filter_street,
    "part_of_day": day_parts.part_of_day,
    "day_parts": day_parts.day_parts,
    "day_parts_rdd": day_parts.day_parts_rdd,
    "top_day_parts": day_parts.top_day_parts,
    "hourly_profile": day_parts.hourly_profile,
    "day_parts_by_area_pivot": day_parts.day_parts_by_area_pivot,
    "part_of_day_cube": day_parts.part_of_day_cube,
    "decode_descent": victims.decode_descent,
    "filter_known_descent": victims.filter_known_descent,
    "unlisted_descent_codes": victims.unlisted_descent_codes,
    "victim_age_by_descent": victims.victim_age_by_descent,
    "parse_income": income.parse_income,
    "dedup_income": income.dedup_income,
    "join_income_geocode": income.join_income_geocode,
    "join_incident_income": income.join_incident_income,
    "hinted_income_join": income.hinted_income_join,
    "descent_lowest_income": income.descent_lowest_income,
    "descent_highest_income": income.descent_highest_income,
    "descent_by_income_level": income.descent_by_income_level,
    "income_level_ranks": income.income_level_ranks,
    "zip_incident_income": income.zip_incident_income,
    "zip_income_gaps": income.zip_income_gaps,
    "income_parse_failures": income.income_parse_failures,
    "geocode_coverage": income.geocode_coverage,
    "complete_geocode": geocode.complete_geocode,
    "geocode_conflicts": income.geocode_conflicts,
    "filter_firearm": stations.filter_firearm,
    "join_assigned_station": stations.join_assigned_station,
    "assigned_station_by_year": stations.assigned_station_by_year,
    "assigned_station_by_division": stations.assigned_station_by_division,
    "assigned_station_by_year_clean": stations.assigned_station_by_year_clean,
    "distance_band_histogram": stations.distance_band_histogram,
    "station_distances": stations.station_distances,
    "nearest_station": stations.nearest_station,
    "nearest_station_first": stations.nearest_station_first,
    "two_nearest_stations": stations.two_nearest_stations,
    "nearest_station_by_year": stations.nearest_station_by_year,
    "nearest_station_by_division": stations.nearest_station_by_division,
    "assigned_vs_nearest": stations.assigned_vs_nearest,
    "station_mismatch_by_division": stations.station_mismatch_by_division,
    "station_radius_counts": stations.station_radius_counts,
    "distance_percentiles_by_division": stations.distance_percentiles_by_division,
    "approx_distance_quantiles": stations.approx_distance_quantiles,
    "area_year_counts": profiles.area_year_counts,
    "area_year_rollup": profiles.area_year_rollup,
    "arrest_rate_by_area_year": profiles.arrest_rate_by_area_year,
    "crime_type_top5_by_year": profiles.crime_type_top5_by_year,
    "reporting_delay_by_year": profiles.reporting_delay_by_year,
    "premise_top3_by_area": profiles.premise_top3_by_area,
    "top_locations_by_area": profiles.top_locations_by_area,
    "mocode_frequencies": profiles.mocode_frequencies,
    "consolidate_extracts": ingest.consolidate_extracts,
    "normalize_reports": ingest.normalize_reports,
    "parse_timestamps": ingest.parse_timestamps,
    "table_profile": ingest.table_profile,
    "csv_roundtrip": ingest.csv_roundtrip,
    "report_export": ingest.report_export,
    "extract_schema_check": ingest.extract_schema_check,
    "report_quarantine": quality.report_quarantine,
    "data_quality_report": quality.data_quality_report,
    "extract_overlap": quality.extract_overlap,
    "dedup_reports": quality.dedup_reports,
    "area_station_coverage": quality.area_station_coverage,
    "placeholder_coordinates": quality.placeholder_coordinates,
    "premise_variants": quality.premise_variants,
    "keyed_upsert": feed.keyed_upsert,
    "revision_sessions": feed.revision_sessions,
    "incremental_ingest_restart": ingest_stream.incremental_ingest_restart,
    "monthly_trend_fit": trends.monthly_trend_fit,
    "area_count_forecast": trends.area_count_forecast,
    "weekly_surge_alerts": trends.weekly_surge_alerts,
    "firearm_share_by_premise": profiles.firearm_share_by_premise,
    "victim_sex_by_area_year": profiles.victim_sex_by_area_year,
    "repeat_location_reports": profiles.repeat_location_reports,
    "station_workload_balance": stations.station_workload_balance,
    "station_catchment_by_year": stations.station_catchment_by_year,
    "reporting_delay_by_crime_type": profiles.reporting_delay_by_crime_type,
    "new_station_sites": planning.new_station_sites,
    "patrol_route_coverage": planning.patrol_route_coverage,
    "station_caseload_by_period": stations.station_caseload_by_period,
    "area_crime_bulletin": profiles.area_crime_bulletin,
    "refresh_assessment": refresh.refresh_assessment,
}
