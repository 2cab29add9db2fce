"""Exactly-once landing of parsed payloads, for batch reruns and streams alike.

Each load writes its outputs under a new name and then records the ids of its
sources under that name in a ``loaded`` table; that last write is the commit.
Readers see only committed loads, so one that stopped midway leaves nothing
visible and is simply run again.  Sources already loaded are skipped, so a
payload that lands twice is parsed once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firnline.sources.partitioned import list_folder, path_exists


class BatchLanding:
    """Committed, de-duplicated landing of parsed outputs keyed by a source id."""

    def __init__(self, spark: SparkSession, root: str, id_column: str,
                 parse: Callable[[DataFrame], dict[str, DataFrame]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.id_column = id_column
        self.parse = parse
        self.loaded_path = f"{self.root}/loaded"

    def committed(self) -> list[str]:
        """Folder names of all complete loads."""
        return [name for name in list_folder(self.spark, self.loaded_path)
                if path_exists(self.spark, f"{self.loaded_path}/{name}/_SUCCESS")]

    def _read(self, name: str) -> DataFrame | None:
        folders = [f"{self.root}/{name}/{load}" for load in self.committed()]
        return self.spark.read.parquet(*folders) if folders else None

    def loaded_ids(self) -> DataFrame | None:
        return self._read("loaded")

    def load(self, sources: DataFrame, batch_id: str | int = "load") -> None:
        """Parse and land the sources not loaded yet, then commit them.

        ``batch_id`` only makes the load's folders easier to find: it may come again,
        as it does when a stream begins anew, without touching earlier loads.
        """
        done = self.loaded_ids()
        if done is not None:
            sources = sources.join(done, self.id_column, "left_anti")
        sources = sources.dropDuplicates([self.id_column])
        load = f"batch={batch_id}-{uuid.uuid4().hex}"
        for name, df in self.parse(sources).items():
            df.write.parquet(f"{self.root}/{name}/{load}")
        sources.select(self.id_column).write.parquet(f"{self.loaded_path}/{load}")

    def output(self, name: str) -> DataFrame | None:
        """Rows of committed loads only."""
        return self._read(name)
