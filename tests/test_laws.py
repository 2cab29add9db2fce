"""Laws and brute-force checks on the real tables for jobs without reference SQL."""

import math
from fractions import Fraction

from pyspark.sql import functions as F

from compare import data_dir
from firnline import jobs
from firnline.sources.tables import RawTables
from firnline.streaming import jobs as stream_jobs


def test_report_lines_are_accounted_for_exactly_once(spark):
    folder = data_dir("sf0.001")
    bodies = RawTables(spark, folder).station_reports.filter(F.col("body").isNotNull()).select(
        "report_id", "body").collect()
    parsed = {(r.report_id, r.line_no) for r in jobs.station_report_ingest(spark, folder).collect()}
    rejected = {(r.report_id, r.line_no) for r in jobs.report_reject_lines(spark, folder).collect()}
    assert not parsed & rejected
    skipped = set()
    for b in bodies:
        for i, line in enumerate(b.body.split("\n"), start=1):
            if (line.startswith("#") or line.startswith("Date") or not line.strip()
                    or not line.split(",")[0].strip()):
                skipped.add((b.report_id, i))
    every = {(b.report_id, i) for b in bodies for i in range(1, len(b.body.split("\n")) + 1)}
    assert parsed | rejected | skipped == every
    assert len(parsed) + len(rejected) + len(skipped) == len(every)


def test_daily_reporting_estimates_within_tolerance(spark):
    folder = data_dir("sf0.01")
    est = {r.date: r.est_stations for r in jobs.approx_daily_reporting_stations(spark, folder).collect()}
    exact = {r.date: (r.n, r.rows) for r in RawTables(spark, folder).snow_readings.groupBy("date")
             .agg(F.countDistinct("station_id").alias("n"), F.count(F.lit(1)).alias("rows"))
             .collect()}
    assert set(est) == set(exact)
    good = sum(abs(est[k] - n) <= max(1, 0.05 * n) for k, (n, _) in exact.items())
    assert good >= 0.99 * len(exact)
    assert all(1 <= est[k] <= rows for k, (_, rows) in exact.items())


def test_clipping_on_real_tables_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    got = {(r.station_id, r.date): r.removed_round
           for r in jobs.iterative_outlier_clipping(spark, folder).collect()}
    obs = jobs.curate_observations(spark, folder).filter(F.col("swe_in").isNotNull()).collect()
    groups = {}
    for r in obs:
        groups.setdefault((r.station_id, r.date.month), {})[r.date] = Fraction(r.swe_in)
    expected = {}
    for (sid, _), kept in groups.items():
        rnd = 1
        while len(kept) >= 3:
            n = len(kept)
            mean = sum(kept.values()) / n
            var = sum((v - mean) ** 2 for v in kept.values()) / (n - 1)
            if var == 0:
                break
            out = [k for k, v in kept.items() if (v - mean) ** 2 > 9 * var]
            if not out:
                break
            for k in out:
                expected[(sid, k)] = rnd
                del kept[k]
            rnd += 1
    assert got == expected


def test_quantiles_on_real_tables_respect_rank_error(spark):
    folder = data_dir("sf0.001")
    got = {(r.station_id, r.month): r for r in jobs.approx_station_swe_quantiles(spark, folder).collect()}
    obs = jobs.curate_observations(spark, folder).filter(F.col("swe_in").isNotNull()).collect()
    groups = {}
    for r in obs:
        groups.setdefault((r.station_id, r.date.month), []).append(r.swe_in)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_heavy_hitters_on_real_tables(spark):
    folder = data_dir("sf0.01")
    feed = RawTables(spark, folder).snow_readings
    n = feed.count()
    counts = {r.station_id: r["count"] for r in feed.groupBy("station_id").count().collect()}
    got = {r.station_id: r.est_rows for r in jobs.approx_top_reporting_stations(spark, folder).collect()}
    assert {k for k, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(got[k] - counts[k]) <= 0.005 * n for k in got)


def test_ingest_audit_accounts_for_every_fetch_and_row(spark):
    folder = data_dir("sf0.01")
    raw = RawTables(spark, folder)
    audit = jobs.ingest_audit(spark, folder).collect()
    assert len(audit) == raw.station_reports.count() + raw.gauge_documents.count()
    by_kind = {}
    for r in audit:
        by_kind[r.kind] = by_kind.get(r.kind, 0) + r.n_rows
        assert r.status == "ok" or r.n_rows == 0
    assert by_kind.get("report", 0) == jobs.station_report_ingest(spark, folder).count()
    assert by_kind.get("gauge", 0) == jobs.gauge_document_ingest(spark, folder).count()


def test_payload_streams_land_rows_and_audit_counts_once(spark, tmp_path):
    tables = RawTables(spark, data_dir("sf0.001"))
    audit, rows = [], {}
    for table, start in (("station_reports", stream_jobs.report_file_stream_ingest),
                         ("gauge_documents", stream_jobs.gauge_document_stream_ingest)):
        feed = str(tmp_path / table)
        getattr(tables, table).repartition(2).write.parquet(feed)
        for _ in range(2):  # the second start meets payloads that were sent again
            query, landing = start(spark, feed, str(tmp_path / f"{table}_store"), files_per_batch=1)
            query.awaitTermination()
            spark.read.parquet(feed).limit(5).write.mode("append").parquet(feed)
        audit += map(tuple, landing.output("audit").select("kind", "fetch_id", "status", "n_rows").collect())
        rows[table] = landing.output("rows").count()
    expected = jobs.ingest_audit(spark, data_dir("sf0.001")).select("kind", "fetch_id", "status", "n_rows")
    assert sorted(audit) == sorted(map(tuple, expected.collect()))
    assert sum(rows.values()) == sum(n for *_, n in audit)
