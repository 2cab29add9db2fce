"""Landed payloads: repeated loads, restarts and the status of each source (all payloads are made up)."""

import datetime as dt
import json

import pytest

from compare import data_dir, same_rows
from rows import flow, readings, stations
from firnline import jobs, schemas
from firnline.plans import ingest, quality
from firnline.sources.gauge_json import flatten_gauge_documents
from firnline.streaming import jobs as stream_jobs

T0 = dt.datetime(2026, 1, 1)


def reports(spark, rows):
    """rows: (report_id, station_id, days after T0, error, body)."""
    return spark.createDataFrame([(i, s, "x", T0 + dt.timedelta(t), e, b) for i, s, t, e, b in rows],
                                 schemas.STATION_REPORTS)


def documents(spark, rows):
    """rows: (doc_id, site_no, days after T0, error, number of readings)."""
    def body(n):
        values = [{"value": "1", "dateTime": f"2020-01-0{i + 1}T00:00:00.000"} for i in range(n)]
        return json.dumps({"value": {"timeSeries": [{"values": [{"value": values}]}]}})
    return spark.createDataFrame([(i, s, "x", T0 + dt.timedelta(t), e, None if n is None else body(n))
                                  for i, s, t, e, n in rows], schemas.GAUGE_DOCUMENTS)


def test_a_reused_batch_number_keeps_earlier_reports(spark, workdir):
    for ids in ((1, 2), (3,), (2, 3), (1, 2, 3)):
        landing = stream_jobs.report_landing(spark, workdir)  # as a new run would
        landing.load(reports(spark, [(i, i, 0, None, "2001-01-01,1") for i in ids]), batch_id=0)
    assert sorted(r.report_id for r in landing.output("rows").collect()) == [1, 2, 3]


def test_a_stream_that_begins_anew_keeps_the_old_store(spark, tmp_path):
    root = str(tmp_path / "job")
    for i in (1, 2):
        feed = str(tmp_path / f"feed{i}")
        reports(spark, [(i, i, 0, None, "2001-01-01,1\n2001-01-02,1")]).write.parquet(feed)
        landing = stream_jobs.report_landing(spark, f"{root}/landing")
        writer = stream_jobs.read_feed(spark, feed, schemas.STATION_REPORTS).writeStream.foreachBatch(landing.load)
        stream_jobs._run(writer, f"{root}/checkpoint{i}", True).awaitTermination()
    assert sorted(r.report_id for r in landing.output("rows").collect()) == [1, 1, 2, 2]


def test_load_and_upsert_continue_a_lasting_store(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = jobs.report_incremental_load(spark, folder, str(tmp_path / "reports")).count()
    landing = stream_jobs.report_landing(spark, str(tmp_path / "reports"))
    assert first > 0 and jobs.report_incremental_load(spark, folder, str(tmp_path / "reports")).count() == first
    assert len(landing.committed()) == 2
    expected = [tuple(r) for r in jobs.curate_observations(spark, folder).collect()]
    for _ in range(2):
        stored = jobs.readings_upsert(spark, folder, str(tmp_path / "observations"))
        assert same_rows([tuple(r) for r in stored.collect()], expected)[0]


@pytest.mark.parametrize("after", ["] x", "]", ", {}", ",{}] x", " x", ""])
def test_text_after_a_gauge_document_makes_it_invalid(spark, after):
    doc = documents(spark, [(1, "01", 0, None, 2)]).collect()[0].asDict()
    doc["body"] += after
    assert flatten_gauge_documents(spark.createDataFrame([doc], schemas.GAUGE_DOCUMENTS)).count() == (0 if after else 2)


def test_source_status_over_both_streams_with_restarts_and_late_fetches(spark, tmp_path):
    cat = stations(spark, [(1, "A", None, None), (2, "B", None, None), (3, "C", None, None)])
    gauges = flow(spark, [("01", "G", "2001-01-01", 1), ("02", "H", "2001-01-01", 1)])
    manifest = ingest.source_manifest(cat, gauges)
    steps = [
        ([(1, 1, 5, None, "2001-01-01,1\nDate\nx,1\n2001-01-02,1"), (2, 2, 1, None, "# none")],
         [(1, "01", 1, "http", None)]),
        # Station 1's failure is older than its success; two fetches of gauge 01 share a time.
        ([(3, 1, 2, "timeout", None), (4, 2, 3, "timeout", None), (5, 99, 9, None, "2001-01-01,1")],
         [(2, "01", 2, None, 3), (3, "01", 2, None, 2)]),
    ]
    root, paths = str(tmp_path / "job"), (str(tmp_path / "reports"), str(tmp_path / "documents"))
    for batch in steps:
        for make, path, rows in zip((reports, documents), paths, batch):
            make(spark, rows).coalesce(1).write.mode("append").parquet(path)
        for _ in range(2):  # the second start finds nothing new
            query, table = stream_jobs.source_status_stream(spark, *paths, root, files_per_batch=1)
            query.awaitTermination()
    rows = ingest.source_status(manifest, table.read()).collect()
    got = {(r.kind, r.source_id): (r.name, r.status, r.fetched_at and (r.fetched_at - T0).days, r.n_rows,
                                   r.n_fetches, r.n_failed) for r in rows}
    assert len(rows) == 5 and got == {
        ("report", "1"): ("A", "ok", 5, 2, 2, 1), ("report", "2"): ("B", "timeout", 3, 0, 2, 1),
        ("report", "3"): ("C", "missing", None, 0, 0, 0), ("gauge", "01"): ("G", "ok", 2, 2, 3, 1),
        ("gauge", "02"): ("H", "missing", None, 0, 0, 0)}
    again = ingest.failed_sources(ingest.source_status(manifest, table.read()))
    assert sorted(r.source_id for r in again.collect()) == ["02", "2", "3"]


def test_source_status_agrees_with_the_audit(spark):
    folder = data_dir("sf0.01")
    audit = {}
    for r in jobs.ingest_audit(spark, folder).collect():
        audit.setdefault((r.kind, r.source_id), {})[r.fetch_id] = (r.status, r.n_rows)
    rows = jobs.source_status_stream(spark, folder).collect()
    manifest = {(r.kind, r.source_id) for r in jobs.source_manifest(spark, folder).collect()}
    assert {(r.kind, r.source_id) for r in rows} == manifest and len(rows) == len(manifest)
    for r in rows:
        fetches = audit.get((r.kind, r.source_id), {})
        assert r.n_fetches == len(fetches) and r.n_failed == sum(s != "ok" for s, _ in fetches.values())
        assert (r.status, r.n_rows) in fetches.values() if fetches else r.status == "missing"
    # Counts within a report agree with its parsed rows.
    parsed = {r.report_id: r["count"] for r in jobs.station_report_ingest(spark, folder).groupBy("report_id").count().collect()}
    for r in jobs.ingest_audit(spark, folder).filter("kind = 'report'").collect():
        assert r.n_rows == parsed.get(r.fetch_id, 0)


def test_strict_range_checks_raise(spark):
    good = readings(spark, [(1, 1, "x", "2001-01-01", 1, None, -99.9, 120, None)])
    assert quality.observation_range_violations(good, strict=True).count() == 0
    bad = readings(spark, [(1, 1, "x", "2001-01-01", 1, None, None, 121, None)])
    with pytest.raises(quality.RuleViolation):
        quality.observation_range_violations(bad, strict=True)
