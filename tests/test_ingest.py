import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql.types import StructType

from firnline import schemas
from firnline.plans.ingest import audit_totals, ingest_audit
from firnline.sources.csv_files import MalformedInput, read_named_csv
from firnline.sources.gauge_json import flatten_gauge_documents
from firnline.sources.reports import parse_station_reports

T0 = dt.datetime(2026, 1, 1)


def reports(spark, bodies):
    rows = [(i, 100 + i, f"Station {i}", T0, err, body) for i, (body, err) in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, schemas.STATION_REPORTS)


def test_report_lines_are_parsed_skipped_or_quarantined(spark):
    # A made-up report exercising every line rule.
    body = "\n".join([
        "# note", "Date,SWE", "", "   ", ",1,2",
        "2001-04-01, 7.5 ,,30,28,extra",
        "2001-04-02,7.4\r",
        "date,swe,precip",
        "2001-02-30,1,1,1,1",
        "04/03/2001,1,1,1,1",
        "2001-04-04,abc,1,1,1\r",
        "2001-04-05,-99.9,1000,1,1",
    ])
    parsed = parse_station_reports(reports(spark, [(body, None), (None, "timeout")]))
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert sorted(rows) == [6, 7]
    assert (rows[6].swe_in, rows[6].precip_in, rows[6].snow_depth_in, rows[6].temp_avg_f) == (
        D("7.50"), None, D("30.00"), D("28.00"))
    assert (rows[7].swe_in, rows[7].precip_in) == (D("7.40"), None)
    rejects = {r.line_no: (r.reason, r.line) for r in parsed.rejects.collect()}
    assert rejects == {8: ("bad_date", "date,swe,precip"), 9: ("bad_date", "2001-02-30,1,1,1,1"),
                       10: ("bad_date", "04/03/2001,1,1,1,1"),
                       11: ("bad_number", "2001-04-04,abc,1,1,1"),
                       12: ("bad_number", "2001-04-05,-99.9,1000,1,1")}


def gauge_doc(series):
    return json.dumps({"value": {"timeSeries": series}})


def test_gauge_documents_read_only_the_first_block(spark):
    first = {"values": [{"value": [
        {"value": "10", "dateTime": "2020-06-01T23:30:00.000-07:00"},
        {"value": "-999999", "dateTime": "2020-06-02T00:00:00.000"},
        {"value": "x", "dateTime": "2020-06-03T00:00:00.000"}]},
        {"value": [{"value": "99", "dateTime": "2020-07-01T00:00:00.000"}]}]}
    second = {"values": [{"value": [{"value": "55", "dateTime": "2020-06-01T00:00:00.000"}]}]}
    docs = spark.createDataFrame([
        (1, "0901", "G", T0, None, gauge_doc([first, second])),
        (2, "0902", "H", T0, None, gauge_doc([])),
        (3, "0903", "I", T0, None, "not json"),
        (4, "0904", "J", T0, "http", None),
    ], schemas.GAUGE_DOCUMENTS)
    got = sorted(tuple(r) for r in flatten_gauge_documents(docs).collect())
    assert got == [(1, 0, "0901", "G", dt.date(2020, 6, 1), D("10.0000")),
                   (1, 1, "0901", "G", dt.date(2020, 6, 2), D("-999999.0000")),
                   (1, 2, "0901", "G", dt.date(2020, 6, 3), None)]
    audit = ingest_audit(reports(spark, [("2001-01-01,1\n2001-01-02,2", None), ("# empty", None),
                                         (None, "timeout")]), docs)
    got = {(r.kind, r.fetch_id): (r.status, r.n_rows) for r in audit.collect()}
    assert got == {("report", 1): ("ok", 2), ("report", 2): ("ok", 0), ("report", 3): ("timeout", 0),
                   ("gauge", 1): ("ok", 3), ("gauge", 2): ("ok", 0), ("gauge", 3): ("ok", 0),
                   ("gauge", 4): ("http", 0)}
    totals = {r.kind: (r.n_ok, r.n_timeout, r.n_http, r.total_rows)
              for r in audit_totals(audit).collect()}
    assert totals == {"report": (2, 1, 0, 2), "gauge": (3, 0, 1, 3)}


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ANOM,note,YR,SEAS\n-1.53,x,1950,DJF\n,\"a, b\",1951,JFM\n")
    schema = "seas string, yr int, anom decimal(5,2)"
    got = read_named_csv(spark, str(tmp_path), StructType.fromDDL(schema))
    assert sorted(map(tuple, got.collect())) == [("DJF", 1950, D("-1.53")), ("JFM", 1951, None)]
    with pytest.raises(MalformedInput, match="total"):
        read_named_csv(spark, str(tmp_path), StructType.fromDDL("total string"))
    (tmp_path / "b.csv").write_text("YR,note,ANOM,SEAS\n1952,x,1,DJF\n")
    with pytest.raises(Exception, match="header"):
        read_named_csv(spark, str(tmp_path), StructType.fromDDL(schema)).collect()
