"""Small hand-built input tables (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from firnline import schemas


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def readings(spark, rows):
    """rows: (seq, station_id, name, date, swe, precip, depth, temp, received_at)."""
    data = [(r[0], r[1], r[2], d(r[3]), *[None if v is None else D(str(v)) for v in r[4:8]],
             None if r[8] is None else ts(r[8])) for r in rows]
    return spark.createDataFrame(data, schemas.SNOW_READINGS)


def stations(spark, rows):
    return spark.createDataFrame(rows, schemas.SNOW_STATIONS)


def obs(spark, rows):
    """rows: (station_id, date, swe) with the other measures NULL."""
    data = [(r[0], d(r[1]), None if r[2] is None else D(str(r[2])), None, None, None) for r in rows]
    return spark.createDataFrame(data, schemas.OBSERVATIONS)


def flow(spark, rows):
    data = [(r[0], r[1], d(r[2]), None if r[3] is None else D(str(r[3]))) for r in rows]
    return spark.createDataFrame(data, schemas.FLOW_READINGS)
