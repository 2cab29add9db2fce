"""Landed gauge JSON documents -> one row per daily discharge reading.

Only ``value.timeSeries[0].values[0].value`` is read: later series (other
variables) and later values blocks are ignored.  ``from_json`` parses with
a fixed schema that names just that path, so the rest of the document is
skipped by the parser.  A document that is not valid JSON, or whose series
or values list is empty, gives no rows.  The date is the first ten
characters of ``dateTime``: an offset such as -07:00 never shifts the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAUGE_JSON_SCHEMA = (
    "ARRAY<STRUCT<value: STRUCT<timeSeries: ARRAY<STRUCT<values: ARRAY<STRUCT<"
    "value: ARRAY<STRUCT<value: STRING, dateTime: STRING>>>>>>>, end_of_body: BOOLEAN>>"
)


def document_readings(body: Column | str = "body") -> Column:
    """The readings of a document as an array; NULL if it is not valid JSON or has none.

    The body is parsed as the first of two elements of an array.  Text after its
    end, even a closing bracket, then hides the second one or adds another.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end_of_body":true}]')), GAUGE_JSON_SCHEMA)
    whole = (F.size(parsed) == 2) & F.coalesce(F.get(parsed, F.lit(1))["end_of_body"], F.lit(False))
    series = F.get(F.get(parsed, F.lit(0))["value"]["timeSeries"], F.lit(0))
    return F.when(whole, F.get(series["values"], F.lit(0))["value"])


def count_readings(body: Column | str = "body") -> Column:
    """How many rows ``flatten_gauge_documents`` makes of a body; 0 for NULL."""
    return F.coalesce(F.array_size(document_readings(body)), F.lit(0)).cast("long")


def flatten_gauge_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, position, site_no, site_name, date, discharge_cfs) per reading.

    The value text becomes DECIMAL(18,4), NULL when it is not a number; the
    no-data code is kept as a value here and nulled by curation.
    """
    readings = documents.filter(F.col("body").isNotNull()).select(
        "doc_id", "site_no", "site_name", F.posexplode(document_readings()).alias("position", "r"))
    return readings.selectExpr(
        "doc_id", "CAST(position AS int) AS position", "site_no", "site_name",
        "CASE WHEN substr(r.dateTime, 1, 10) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' "
        "THEN try_cast(substr(r.dateTime, 1, 10) AS date) END AS date",
        "try_cast(regexp_replace(r.value, '^\\\\s+|\\\\s+$', '') AS decimal(18,4)) AS discharge_cfs",
    )
