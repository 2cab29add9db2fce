"""Structured Streaming maintenance jobs.

Every job reads its feed with ``readStream`` and a fixed schema, keeps its
progress in a checkpoint folder, and resumes from it after a stop.  Two
kinds of sink are used:

* Spark's own stateful aggregation (state store, checkpointed) where the
  result is an order-free fold per key: latest reading per station, the
  first-seen name of a station;
* ``foreachBatch`` into an idempotent merge (``ObservationStore``,
  ``FlowStore``, ``BatchLanding``) where a reading replaces or deletes an
  earlier result.  A batch replayed after a failure is merged again, which
  changes nothing.

No watermark drops late rows: telemetry may arrive years late and must
still correct its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firnline import schemas
from firnline.functions import calendar_year
from firnline.plans import curate, flow as flow_plans, snow
from firnline.plans.ingest import AUDIT_COLUMNS, gauge_fetches, latest_fetches, report_fetches
from firnline.sources.gauge_json import flatten_gauge_documents
from firnline.sources.observation_store import ObservationStore
from firnline.sources.partitioned import Staging, VersionedTable, path_exists, replace_partitions
from firnline.sources.reports import parse_station_reports
from firnline.streaming.loaders import BatchLanding


def read_feed(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder (or file pattern) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Curated observations -------------------------------------------------------

def readings_stream_ingest(spark: SparkSession, feed_path: str, stations: DataFrame, root: str,
                           available_now: bool = True, files_per_batch: int | None = None
                           ) -> tuple[StreamingQuery, ObservationStore]:
    """Keep the curated observation table current from the telemetry stream."""
    store = ObservationStore(spark, f"{root}/store", stations)
    feed = read_feed(spark, feed_path, schemas.SNOW_READINGS, files_per_batch)
    writer = feed.writeStream.foreachBatch(lambda df, _: store.merge(df))
    return _run(writer, f"{root}/checkpoint", available_now), store


class DailyTotals:
    """Network daily SWE totals, computed anew for the days that a batch touched."""

    def __init__(self, spark: SparkSession, store: ObservationStore, root: str):
        self.spark = spark
        self.store = store
        self.totals = VersionedTable(spark, f"{root}/daily_totals")

    def refresh(self, batch: DataFrame) -> None:
        """Take the totals of all days of the batch from the curated store."""
        # The days and their totals are read several times; there is one row for each day, whatever the batch holds.
        days = batch.select("date").distinct().persist()
        years = [r.year for r in days.select(calendar_year(F.col("date")).alias("year")).distinct().collect()]
        obs = self.store.observations(years).join(days, "date", "left_semi")
        # A day whose last value was removed keeps a row without a total.
        totals = days.join(snow.network_daily_swe_total(obs), "date", "left").persist()
        try:
            self.totals.upsert(totals, ["date"])
        finally:
            totals.unpersist()
            days.unpersist()

    def table(self) -> DataFrame:
        columns = ["date", "yr", "total_swe", "n_stations"]
        found = self.totals.read()
        if found is None:
            return self.spark.createDataFrame([], "date date, yr int, total_swe decimal(15,2), n_stations long")
        return found.filter("n_stations is not null").select(*columns)


def network_daily_total_stream(spark: SparkSession, feed_path: str, stations: DataFrame, root: str,
                               available_now: bool = True, files_per_batch: int | None = None
                               ) -> tuple[StreamingQuery, DailyTotals]:
    """Keep daily network totals current, late corrections included."""
    store = ObservationStore(spark, f"{root}/store", stations)
    totals = DailyTotals(spark, store, root)

    def each(df: DataFrame, _: int) -> None:
        # The stored readings have the batch's days, and only this column of them is read.
        totals.refresh(store.merge(df))

    feed = read_feed(spark, feed_path, schemas.SNOW_READINGS, files_per_batch)
    return _run(feed.writeStream.foreachBatch(each), f"{root}/checkpoint", available_now), totals


# Streamflow -----------------------------------------------------------------

class FlowStore:
    """Curated streamflow kept by merging batches, with yearly gauge peaks.

    The winner of a (site_no, date) is the largest discharge (NULL lowest),
    then the smallest name: an order-free choice, so merges are idempotent.
    Both tables are partitioned by year; a batch rewrites only its years.
    """

    FLOW = "site_no string, site_name string, date date, discharge_cfs decimal(18,4), yr int"
    PEAKS = ("site_no string, site_name string, peak_date date, peak_discharge_cfs decimal(18,4), "
             "n_values long, yr int")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.flow_path = f"{root}/streamflow"
        self.peaks_path = f"{root}/gauge_peaks"
        self.staging = Staging(spark, f"{root}/staging", self._publish)

    def _read(self, path: str, schema: str) -> DataFrame:
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch; days outside the study period leave the tables as they are."""
        self.staging.recover()
        new = curate.curate_streamflow(batch).table.withColumn("yr", calendar_year(F.col("date")))
        current = self._read(self.flow_path, self.FLOW).join(
            F.broadcast(new.select("yr").distinct()), "yr", "left_semi")
        merged = curate.curate_streamflow(new.unionByName(current).drop("yr")).table
        self.staging.merge(merged.withColumn("yr", calendar_year(F.col("date"))), ["yr"])

    def _publish(self, staged: DataFrame) -> None:
        touched = staged.select("yr").distinct()
        replace_partitions(staged, self.flow_path, ["yr"], touched)
        replace_partitions(flow_plans.gauge_annual_peak(staged.drop("yr")), self.peaks_path, ["yr"], touched)

    def peaks(self) -> DataFrame:
        return self._read(self.peaks_path, self.PEAKS).select(
            "site_no", "yr", "site_name", "peak_date", "peak_discharge_cfs", "n_values")


def gauge_peak_stream(spark: SparkSession, feed_path: str, root: str, available_now: bool = True,
                      files_per_batch: int | None = None) -> tuple[StreamingQuery, FlowStore]:
    """Keep each gauge's yearly peak current as gauge readings stream in."""
    store = FlowStore(spark, root)
    feed = read_feed(spark, feed_path, schemas.FLOW_READINGS, files_per_batch)
    writer = feed.writeStream.foreachBatch(lambda df, _: store.merge(df))
    return _run(writer, f"{root}/checkpoint", available_now), store


# Stateful aggregations ------------------------------------------------------

def latest_reading_per_station(feed: DataFrame) -> DataFrame:
    """Streaming fold: per station, the reading with the greatest date, then arrival, then sequence."""
    order = F.struct(F.col("date"), F.col("received_at").isNotNull(), F.col("received_at"),
                     F.col("reading_seq"))
    payload = F.struct(*[F.col(c) for c in schemas.SNOW_READINGS.fieldNames()])
    return (feed.groupBy("station_id").agg(F.max_by(payload, order).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in schemas.SNOW_READINGS.fieldNames()
                      if c != "station_id"], "station_id"))


def station_latest_reading_stream(spark: SparkSession, feed_path: str, root: str,
                                  available_now: bool = True, files_per_batch: int | None = None
                                  ) -> tuple[StreamingQuery, str]:
    """Keep per station its most recent observation (state store, upserted by station)."""
    out = f"{root}/latest_by_station"
    table = VersionedTable(spark, out)
    feed = read_feed(spark, feed_path, schemas.SNOW_READINGS, files_per_batch)
    cols = ["station_id", "reading_seq", "station_name", "date", *schemas.MEASURES, "received_at"]
    agg = latest_reading_per_station(feed).select(*cols)
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.upsert(df, ["station_id"]))
    return _run(writer, f"{root}/checkpoint", available_now), out


def first_seen_names(feed: DataFrame) -> DataFrame:
    """Streaming fold: each station's name on its smallest reading sequence."""
    return feed.groupBy("station_id").agg(
        F.min_by("station_name", "reading_seq").alias("station_name"))


def station_catalog_stream(spark: SparkSession, feed_path: str, root: str,
                           available_now: bool = True, files_per_batch: int | None = None
                           ) -> tuple[StreamingQuery, str]:
    """Keep the station dimension current, each station named as first seen."""
    out = f"{root}/stations"
    table = VersionedTable(spark, out)
    feed = read_feed(spark, feed_path, schemas.SNOW_READINGS, files_per_batch)
    writer = first_seen_names(feed).writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.upsert(df, ["station_id"]))
    return _run(writer, f"{root}/checkpoint", available_now), out


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    return VersionedTable(spark, path).read()


# Payload landing --------------------------------------------------------------

def report_landing(spark: SparkSession, root: str) -> BatchLanding:
    def parse(reports: DataFrame) -> dict[str, DataFrame]:
        parsed = parse_station_reports(reports)
        return {"rows": parsed.rows, "rejects": parsed.rejects,
                "audit": report_fetches(reports).select(*AUDIT_COLUMNS)}
    return BatchLanding(spark, root, "report_id", parse)


def gauge_landing(spark: SparkSession, root: str) -> BatchLanding:
    def parse(documents: DataFrame) -> dict[str, DataFrame]:
        return {"rows": flatten_gauge_documents(documents),
                "audit": gauge_fetches(documents).select(*AUDIT_COLUMNS)}
    return BatchLanding(spark, root, "doc_id", parse)


def report_file_stream_ingest(spark: SparkSession, feed_path: str, root: str,
                              available_now: bool = True, files_per_batch: int | None = None
                              ) -> tuple[StreamingQuery, BatchLanding]:
    """Parse station reports as they land; each report once across restarts."""
    landing = report_landing(spark, f"{root}/landing")
    feed = read_feed(spark, feed_path, schemas.STATION_REPORTS, files_per_batch)
    writer = feed.writeStream.foreachBatch(lambda df, batch_id: landing.load(df, batch_id))
    return _run(writer, f"{root}/checkpoint", available_now), landing


def gauge_document_stream_ingest(spark: SparkSession, feed_path: str, root: str,
                                 available_now: bool = True, files_per_batch: int | None = None
                                 ) -> tuple[StreamingQuery, BatchLanding]:
    """Flatten gauge documents as they land; each document once across restarts."""
    landing = gauge_landing(spark, f"{root}/landing")
    feed = read_feed(spark, feed_path, schemas.GAUGE_DOCUMENTS, files_per_batch)
    writer = feed.writeStream.foreachBatch(lambda df, batch_id: landing.load(df, batch_id))
    return _run(writer, f"{root}/checkpoint", available_now), landing


# Source status ------------------------------------------------------------------

def source_status_stream(spark: SparkSession, reports_path: str, documents_path: str, root: str,
                         available_now: bool = True, files_per_batch: int | None = None
                         ) -> tuple[StreamingQuery, VersionedTable]:
    """Keep per source its latest fetch and the numbers of fetches and failures.

    Reports and documents are two streams that end in one state, keyed by kind and
    source and stored with the progress of both.  A batch that is run again starts from
    the state before it, so no fetch counts twice; a late fetch never replaces a newer one.
    """
    table = VersionedTable(spark, f"{root}/latest_by_source")
    reports = read_feed(spark, reports_path, schemas.STATION_REPORTS, files_per_batch)
    documents = read_feed(spark, documents_path, schemas.GAUGE_DOCUMENTS, files_per_batch)
    latest = latest_fetches(report_fetches(reports).unionByName(gauge_fetches(documents)))
    writer = latest.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.upsert(df, ["kind", "source_id"]))
    return _run(writer, f"{root}/checkpoint", available_now), table
