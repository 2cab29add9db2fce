"""Column layouts of the raw inputs and the curated tables.

Measures are exact decimals: snow readings are DECIMAL(5,2) inches and
discharge is DECIMAL(18,4) cubic feet per second.  Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(5, 2)
DISCHARGE = T.DecimalType(18, 4)

# The four snow-sensor measures, in the order station reports carry them.
MEASURES = ("swe_in", "precip_in", "snow_depth_in", "temp_avg_f")

# Monthly column names of the wide climate-index file, January first.
MONTH_COLUMNS = ("jan", "feb", "mar", "apr", "may", "jun",
                 "jul", "aug", "sep", "oct", "nov", "dec")

SNOW_STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("huc", T.StringType()),
    T.StructField("elevation_ft", T.IntegerType()),
])

SNOW_READINGS = T.StructType([
    T.StructField("reading_seq", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(m, MEASURE) for m in MEASURES],
    T.StructField("received_at", T.TimestampType()),
])

STATION_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

FLOW_READINGS = T.StructType([
    T.StructField("site_no", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("discharge_cfs", DISCHARGE),
])

GAUGE_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("site_no", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

ONI_SEASONS = T.StructType([
    T.StructField("seas", T.StringType()),
    T.StructField("yr", T.StringType()),
    T.StructField("total", T.StringType()),
    T.StructField("anom", T.StringType()),
])

PDO_WIDE = T.StructType([
    T.StructField("year", T.StringType()),
    *[T.StructField(m, T.StringType()) for m in MONTH_COLUMNS],
])

RAW_TABLES = {
    "snow_stations": SNOW_STATIONS,
    "snow_readings": SNOW_READINGS,
    "station_reports": STATION_REPORTS,
    "flow_readings": FLOW_READINGS,
    "gauge_documents": GAUGE_DOCUMENTS,
    "oni_seasons": ONI_SEASONS,
    "pdo_wide": PDO_WIDE,
}

# Curated tables.
OBSERVATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(m, MEASURE) for m in MEASURES],
])

STREAMFLOW = FLOW_READINGS

REPORT_OBSERVATIONS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("date", T.DateType()),
    *[T.StructField(m, MEASURE) for m in MEASURES],
])

GAUGE_READINGS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("site_no", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("discharge_cfs", DISCHARGE),
])
