"""The curated observation table, kept current as telemetry arrives in batches.

Telemetry can be years late, so a batch touches many old days.  A merge therefore only
writes the batch's own readings, as one more folder of changes.  Readers put changes and the
compacted table together: the latest arrival of a station-day wins, in whatever order the
batches came.  Now and then the years with changes are compacted.

A change counts once its folder is complete.  A manifest names the folder of each
compacted year and the changes that are already in there; a new version of it is the last
step of a compaction.  So a reader sees a merge or a compaction wholly or not at all, and
one that stopped can simply be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline import schemas
from firnline.functions import calendar_year
from firnline.operators.ranking import latest_arrival
from firnline.plans.curate import (
    check_observations, distinct_arrivals, observation_versions, rejected_readings, split_observations)
from firnline.sources.partitioned import VersionedTable, list_folder, path_exists, remove_folder

KEY = ["station_id", "date"]


class ObservationStore:
    """Curated observations maintained by merging batches of telemetry."""

    def __init__(self, spark: SparkSession, root: str, stations: DataFrame, compact_after: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stations = stations
        self.compact_after = compact_after
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")
        # Folders of this run that no new reader uses; the next compaction removes them.
        self.written: set[str] = set()
        self.unused: set[str] = set()

    def merge(self, batch: DataFrame) -> DataFrame:
        """Store one batch of raw readings and return what was kept of it; merging it again changes nothing."""
        name = self._write(self.kept(batch.select(*schemas.SNOW_READINGS.fieldNames())), "changes")
        if len(self._files()[1]) >= self.compact_after:
            self.compact()
        return self._read([f"changes/{name}"])

    def kept(self, readings: DataFrame) -> DataFrame:
        """Those of some readings that the store needs."""
        return latest_arrival(readings)

    def observations(self, years: Collection[int] | None = None) -> DataFrame:
        """The curated table, or some calendar years of it."""
        return split_observations(check_observations(self.latest(years), self.stations)).table

    def quarantine(self) -> DataFrame:
        """The current winners that fail a rule, as sent; one row per station-day."""
        return rejected_readings(self.latest(), self.stations)

    def latest(self, years: Collection[int] | None = None) -> DataFrame:
        """The latest arrival of every station-day, accepted or not."""
        compacted, changes = self._files()
        folders = [folder for year, folder in compacted.items() if years is None or year in years]
        stored = self._read(folders)
        if not changes:
            return stored
        changed = latest_arrival(self._read([f"changes/{name}" for name in changes]))
        if years is not None:
            changed = changed.filter(calendar_year(F.col("date")).isin(*years))
        if not folders:  # nothing to put them together with
            return changed

        def arrival() -> Column:
            return F.struct(F.col("received_at").isNotNull(), "received_at", "reading_seq")

        # Changes are few next to the table, which stays where it is in both joins.
        theirs = changed.select(*KEY, arrival().alias("theirs"))
        both = stored.withColumn("ours", arrival()).join(theirs, KEY, "left")
        wins = F.col("ours") > F.col("theirs")
        columns = schemas.SNOW_READINGS.fieldNames()
        older = stored.select(*KEY, arrival().alias("ours")).join(theirs, KEY).filter(wins).select(*KEY)
        return both.filter(F.col("theirs").isNull() | wins).select(*columns).unionByName(
            changed.join(older, KEY, "left_anti").select(*columns))

    def stored(self, years: Collection[int] | None = None) -> DataFrame:
        """All readings that the store needs, once each."""
        return self.latest(years)

    def compact(self) -> None:
        """Write the years that have changes anew, and leave out these changes from then on."""
        compacted, changes = self._files()
        if not changes:
            return
        year = calendar_year(F.col("date"))
        touched = [r.year for r in self._read([f"changes/{name}" for name in changes]).select(
            year.alias("year")).distinct().collect()]
        rows = self.stored(touched).withColumn("year", year).hint("rebalance", "year")
        name = self._write(rows, "years", partition_by=["year"])
        now = compacted | {y: f"years/{name}/year={y}" for y in touched}
        before = set(self._folded())
        self.manifest.replace(self.spark.createDataFrame(
            [*now.items(), *((None, change) for change in before | set(changes))], "year int, folder string").coalesce(1))
        for folder in self.unused:
            remove_folder(self.spark, f"{self.root}/{folder}")
        in_use = {"/".join(folder.split("/")[:2]) for folder in now.values()}
        self.written -= self.unused
        self.unused = self.written - in_use

    def _write(self, rows: DataFrame, kind: str, partition_by: Collection[str] = ()) -> str:
        name = uuid.uuid4().hex
        rows.write.partitionBy(*partition_by).parquet(f"{self.root}/{kind}/{name}")
        self.written.add(f"{kind}/{name}")
        return name

    def _read(self, folders: list[str]) -> DataFrame:
        """Raw readings from some folders, also from none."""
        schema = schemas.SNOW_READINGS
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def _folded(self) -> list[str]:
        """Changes that are part of the compacted years, as far as their folders still exist."""
        manifest = self.manifest.read()
        there = set(list_folder(self.spark, f"{self.root}/changes"))
        return [] if manifest is None else [
            r.folder for r in manifest.filter("year is null").collect() if r.folder in there]

    def _files(self) -> tuple[dict[int, str], list[str]]:
        """The folder of each compacted year, and the changes that are complete and not in there."""
        # Changes are listed first: one that is compacted in between is then in both, which does no harm.
        names = list_folder(self.spark, f"{self.root}/changes")
        manifest = self.manifest.read()
        rows = [] if manifest is None else manifest.collect()
        folded = {r.folder for r in rows if r.year is None}
        return ({r.year: r.folder for r in rows if r.year is not None},
                [name for name in names if name not in folded
                 and path_exists(self.spark, f"{self.root}/changes/{name}/_SUCCESS")])


class ObservationHistory(ObservationStore):
    """Curated observations with all earlier versions, maintained by merging batches of telemetry.

    It keeps every reading that was the latest of its station-day at some time, so that an
    analysis can be repeated on what was known at a past moment.
    """

    def kept(self, readings: DataFrame) -> DataFrame:
        return distinct_arrivals(readings)

    def stored(self, years: Collection[int] | None = None) -> DataFrame:
        compacted, changes = self._files()
        rows = self._read([*(folder for year, folder in compacted.items() if years is None or year in years),
                           *(f"changes/{name}" for name in changes)])
        return self.kept(rows if years is None else rows.filter(calendar_year(F.col("date")).isin(*years)))

    def latest(self, years: Collection[int] | None = None) -> DataFrame:
        return latest_arrival(self.stored(years))

    def versions(self) -> DataFrame:
        """Every version of each curated station-day, with the time during which it held."""
        return observation_versions(self.stored(), self.stations)

    def known_at(self, moment: datetime) -> DataFrame:
        """The curated table as it was known at ``moment``."""
        arrived = self.stored().filter(F.col("received_at").isNull() | (F.col("received_at") <= F.lit(moment)))
        return split_observations(check_observations(latest_arrival(arrived), self.stations)).table
