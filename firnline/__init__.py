"""firnline: snowpack, streamflow and climate-index analytics on Spark.

The library turns raw snow-sensor telemetry, landed station reports, gauge
JSON documents and raw climate-index files into curated tables, validates
them, and computes the analyses built on them: April 1 snow trends, El Nino /
La Nina comparisons, snow-to-runoff lags and fits, coverage and data-quality
reports.  Every function returns a lazy Spark DataFrame built from Spark's
own operators, so Catalyst plans the work and executors run it.

Layout:

* ``functions``  column expressions (rounding, dates, text, climate codes)
* ``sources``    table readers, payload parsers, CSV and partitioned sinks
* ``operators``  reusable DataFrame operators (top-per-group, trends, fits)
* ``plans``      the curated tables and analyses, plus reference SQL
* ``streaming``  Structured Streaming versions of the maintenance jobs
* ``jobs``       one ``(spark, data_dir) -> DataFrame`` function per job
"""

__version__ = "0.1.0"
