"""Plan checks: no Python evaluation, no cartesian products, filters reach the scan."""

import pytest

from compare import data_dir
from firnline import jobs

BATCH_JOBS = [
    "station_trend", "enso_phase_summary", "snow_flow_peak_lag", "annual_phase_series",
    "basin_decade_matrix", "snow_vs_summer_flow", "curate_observations", "curate_streamflow",
    "observations_with_indices", "snow_index_correlation", "enso_swe_regression",
    "summer_flow_forecast", "elevation_band_outliers", "station_report_ingest",
    "gauge_document_ingest", "ingest_audit", "approx_top_reporting_stations",
    "approx_station_swe_quantiles", "pdo_wide_clean", "index_type_rejects",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cartesian(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_april1_filter_reaches_the_scan_and_dedupe_is_partial(spark):
    plan = physical_plan(jobs.station_trend(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line
            and "snow_readings" in line][0]
    assert "(month(date" in scan and "dayofmonth(date" in scan
    assert "temp_avg_f" not in scan.split("]")[0]
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["station_annual_peak", "network_peak_swe_day"])
def test_peaks_need_no_sorted_aggregation_of_readings(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    largest = [line for line in plan.splitlines() if "Aggregate" in line and "swe_in" in line]
    assert largest and not any("SortAggregate" in line for line in largest)
