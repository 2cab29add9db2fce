"""Collection bookkeeping: what should land (manifest) and what did (audit).

Fetching happens outside the library; it lands one row per fetch in
``station_reports`` and ``gauge_documents`` with the body or an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.sources import gauge_json
from firnline.sources import reports as reports_source

# Default request templates; '{id}' is replaced by the station id or gauge
# number.  Station reports ask for the full period of record of four daily
# elements (SWE, accumulated precipitation, snow depth, mean air
# temperature); gauge requests ask for daily mean discharge (parameter
# 00060, statistic 00003) over the study period.
REPORT_TEMPLATE = (
    "https://wcc.sc.egov.usda.gov/reportGenerator/view_csv/customSingleStationReport/daily/"
    "start_of_period/{id}:CO:SNTL/POR_BEGIN,POR_END/"
    "WTEQ::value,PREC::value,SNWD::value,TAVG::value"
)
GAUGE_TEMPLATE = (
    "https://waterservices.usgs.gov/nwis/dv/?format=json&sites={id}"
    "&startDT=1980-10-01&endDT=2025-09-30&parameterCd=00060&statCd=00003"
)


def source_manifest(stations: DataFrame, flow: DataFrame, report_template: str = REPORT_TEMPLATE,
                    gauge_template: str = GAUGE_TEMPLATE) -> DataFrame:
    """One expected payload per catalogued station and per gauge seen in the flow table."""
    def url(template: str) -> F.Column:
        return F.replace(F.lit(template), F.lit("{id}"), F.col("source_id"))

    reports = stations.select(
        F.lit("report").alias("kind"), F.col("station_id").cast("string").alias("source_id"),
        F.col("station_name").alias("name"))
    gauges = flow.groupBy(F.col("site_no").alias("source_id")).agg(
        F.min("site_name").alias("name")).select(F.lit("gauge").alias("kind"), "source_id", "name")
    return (reports.withColumn("url", url(report_template))
            .unionByName(gauges.withColumn("url", url(gauge_template))))


def _fetches(payloads: DataFrame, kind: str, fetch_id: str, source_id: str, name: str, n_rows: Column) -> DataFrame:
    return payloads.select(
        F.lit(kind).alias("kind"), F.col(fetch_id).alias("fetch_id"),
        F.col(source_id).cast("string").alias("source_id"), F.col(name).alias("name"), "fetched_at",
        F.coalesce("error", F.lit("ok")).alias("status"), F.col("error").isNotNull().alias("failed"),
        n_rows.alias("n_rows"))


def report_fetches(reports: DataFrame) -> DataFrame:
    """One row per station report: source, time, status ('ok' or the error) and how many rows its body gives.

    The rows are counted within the report, so this also works on a stream.
    """
    return _fetches(reports, "report", "report_id", "station_id", "station_name", reports_source.count_rows())


def gauge_fetches(documents: DataFrame) -> DataFrame:
    """The same for gauge documents."""
    return _fetches(documents, "gauge", "doc_id", "site_no", "site_name", gauge_json.count_readings())


AUDIT_COLUMNS = ("kind", "fetch_id", "source_id", "name", "status", "n_rows")


def ingest_audit(reports: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per landed fetch: status ('ok' or the error) and rows produced."""
    return report_fetches(reports).unionByName(gauge_fetches(documents)).select(*AUDIT_COLUMNS)


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Per source its latest fetch, by time and then by number, with how many there were and failed.

    All parts are folds that don't depend on the order of rows, so a stream can keep them.
    """
    latest = F.max_by(F.struct("status", "fetched_at", "n_rows"), F.struct("fetched_at", "fetch_id"))
    return fetches.groupBy("kind", "source_id").agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("n_fetches"), F.count_if("failed").alias("n_failed")
    ).select("kind", "source_id", "latest.*", "n_fetches", "n_failed")


def source_status(manifest: DataFrame, latest: DataFrame) -> DataFrame:
    """Every source of the manifest with its latest fetch; status 'missing' where there was none.

    Fetches of sources that the manifest doesn't list are left out.
    """
    def or_zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return manifest.select("kind", "source_id", "name").join(latest, ["kind", "source_id"], "left").select(
        "kind", "source_id", "name", F.coalesce("status", F.lit("missing")).alias("status"), "fetched_at",
        or_zero("n_rows"), or_zero("n_fetches"), or_zero("n_failed"))


def audit_totals(audit: DataFrame) -> DataFrame:
    """Totals per kind: fetches ok, failed by cause, and rows produced."""
    return audit.groupBy("kind").agg(
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "timeout").alias("n_timeout"),
        F.count_if(F.col("status") == "http").alias("n_http"),
        F.count_if(~F.col("status").isin("ok", "timeout", "http")).alias("n_other"),
        F.sum("n_rows").alias("total_rows"))


def failed_sources(audit: DataFrame) -> DataFrame:
    """Sources to fetch again: those of an audit or a status table with any status but 'ok'."""
    return audit.filter(F.col("status") != "ok").select("kind", "source_id", "name", "status")
