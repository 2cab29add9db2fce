"""Every job with reference SQL returns the same rows as DuckDB on the smallest tables."""

import pytest

from compare import data_dir, duckdb_rows, same_rows
from firnline import jobs
from firnline.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, name):
    folder = data_dir("sf0.001")
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(REFERENCE_SQL[name], folder)
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg


def test_station_trend_is_ordered(spark):
    rows = jobs.station_trend(spark, data_dir("sf0.001")).collect()
    keys = [(r.station_name, r.yr, r.station_id) for r in rows]
    assert keys == sorted(keys)
