"""Landed station text reports -> typed daily observation rows.

A report body is the text a station fetch returned: ``#`` comment lines, a
``Date,...`` header, then ``date,swe,precip,depth,temp`` lines.  Each body
is split into lines with ``posexplode``, so parsing is a narrow, per-row
transformation: reports are spread over tasks and no report is gathered
with another.

Rules, in order:

* lines are the LF-separated pieces of the body, numbered from 1;
* a line starting with ``#`` or ``Date`` (case-sensitive, untrimmed) or
  blank after trimming (CR counts as white space) is skipped;
* the rest is split on every comma (quotes are ordinary characters) and
  skipped if its first field is blank;
* fields 1-5 are trimmed, empty ones are NULL, field 6 onward is ignored;
* field 1 must be a real YYYY-MM-DD date (else ``bad_date``) and fields 2-5
  numbers fitting DECIMAL(5,2) (else ``bad_number``); such lines are
  quarantined with their text (trailing CR removed).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline import schemas
from firnline.functions import strict_iso_date, strip_ws

# The first five fields of a ``line``, trimmed.
_FIELDS = (r"transform(slice(split(line, ',', -1), 1, 5), "
           r"field -> regexp_replace(field, '^\\s+|\\s+$', ''))")


class ParsedReports(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def count_rows(body: Column | str = "body") -> Column:
    """How many observation rows ``parse_station_reports`` makes of a body; 0 for NULL."""
    lines = F.filter(F.split(body, "\n", -1), lambda line: ~(line.startswith("#") | line.startswith("Date")))
    fields = F.transform(lines, lambda line: F.transform(F.slice(F.split(line, ",", -1), 1, 5), strip_ws))
    rows = F.filter(fields, lambda f: strict_iso_date(f[0]).isNotNull() & F.forall(
        F.slice(f, 2, 4), lambda number: (number == "") | number.try_cast(schemas.MEASURE).isNotNull()))
    return F.coalesce(F.array_size(rows), F.lit(0)).cast("long")


def report_lines(reports: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Candidate data lines of every non-NULL body, with trimmed fields and parse results."""
    # The generator splits and trims each line once; the filters read its finished columns.
    lines = reports.filter(F.col("body").isNotNull()).select(
        "report_id", "station_id", "station_name", *carry,
        F.expr("inline(transform(split(body, '\n', -1), (line, i) -> struct("
               "CAST(i + 1 AS int) AS line_no, line, "
               f"{_FIELDS} AS fields)))"))
    parsed = lines.filter(
        "NOT (startswith(line, '#') OR startswith(line, 'Date')) AND fields[0] <> ''"
    ).selectExpr(
        "report_id", "station_id", "station_name", *carry, "line_no", "line",
        *[f"nullif(get(fields, {i}), '') AS __f{i}" for i in range(5)])
    measures = schemas.MEASURES
    return parsed.selectExpr(
        "report_id", "line_no", "station_id", "station_name", *carry, "line",
        "CASE WHEN __f0 RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_cast(__f0 AS date) END AS date",
        *[f"try_cast(__f{i + 1} AS decimal(5,2)) AS {m}" for i, m in enumerate(measures)],
        "(" + " OR ".join(f"(__f{i + 1} IS NOT NULL AND try_cast(__f{i + 1} AS decimal(5,2)) IS NULL)"
                          for i in range(4)) + ") AS __bad_number",
    )


def parse_station_reports(reports: DataFrame, carry: Sequence[str] = ()) -> ParsedReports:
    """Typed observation rows (with the ``carry`` columns of their report) and quarantined lines."""
    lines = report_lines(reports, carry)
    good = F.col("date").isNotNull() & ~F.col("__bad_number")
    rows = lines.filter(good).select(*schemas.REPORT_OBSERVATIONS.fieldNames(), *carry)
    rejects = lines.filter(~good).select(
        "report_id", "line_no",
        F.regexp_replace("line", "\r$", "").alias("line"),
        F.when(F.col("date").isNull(), F.lit("bad_date")).otherwise(F.lit("bad_number"))
        .alias("reason"))
    return ParsedReports(rows, rejects)
