"""Incrementally written tables. Each batch is stored as one `sources.tables` version."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podium.errors import LocationError
from podium.operators.ordering import newest_per_key
from podium.operators.sieves import newest_in_place
from podium.sources.tables import (
    latest_version,
    read_folder,
    list_versions,
    write_table,
)

# A key filter applied before deduplication, so it must keep all or none of each key's entries.
RowFilter = Callable[[DataFrame], DataFrame]


def read_batches(spark: SparkSession, location: str, after: int = 0) -> DataFrame:
    """Read all committed batches numbered above `after` from an append-only table."""
    paths = [
        version.folder
        for version in list_versions(spark, location)
        if version.number > after
    ]
    if not paths:
        raise LocationError(f"there is no complete batch at {location}")
    return spark.read.parquet(*paths)


def append_batch_if_absent(
    rows: DataFrame, location: str, batch: int, about_rows: int = 0
) -> None:
    """Append a numbered batch, unless an earlier attempt already committed it."""
    if latest_version(rows.sparkSession, location) < batch:
        write_table(rows, location, version=batch, about_rows=about_rows)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Upserts write only the changed rows.

    Each batch is appended, and reads keep the latest row per key, ordered by the `newest` columns
    and then by batch number. Every `compact_every` batches, the latest rows are compacted into a
    snapshot, which bounds both the number of files and the rows per key that a read must scan.
    With `by_date`, large batches and snapshots are partitioned by `race_date`.
    """

    spark: SparkSession
    location: str
    key: Sequence[str]
    newest: Sequence[str] = ()
    compact_every: int = 16
    by_date: bool = False

    @property
    def last_batch(self) -> int:
        return latest_version(self.spark, f"{self.location}/changes")

    def upsert(
        self, rows: DataFrame, batch: int | None = None, about_rows: int = 0
    ) -> None:
        """Upsert rows that are unique by key. Rows where `deleted` is true are tombstones."""
        batch = batch or self.last_batch + 1
        is_deleted = col("deleted") if "deleted" in rows.columns else lit(False)
        changes = rows.withColumns(
            {"deleted": is_deleted, "batch": lit(batch).cast("bigint")}
        )
        append_batch_if_absent(
            changes, f"{self.location}/changes", batch, about_rows * self.by_date
        )
        if len(self._live_folders()) > self.compact_every:
            snapshot_dir = f"{self.location}/snapshots"
            estimated_rows = self.stored().count() * self.by_date
            write_table(
                self.entries(),
                snapshot_dir,
                version=self.last_batch,
                about_rows=estimated_rows,
            )

    def read(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys selected by `key_filter`."""
        return self.entries(key_filter).filter(~col("deleted")).drop("deleted", "batch")

    def entries(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Return the latest entry per key with its `batch`, including tombstones."""
        entries = self.stored()
        if key_filter:
            entries = key_filter(entries).select(*entries.columns)
        if len(self._live_folders()) == 1:
            return entries
        deduplicate = newest_per_key if key_filter else newest_in_place
        return deduplicate(entries, self.key, [*self.newest, "batch"])

    def stored(self) -> DataFrame:
        """Return the latest snapshot and all later entries, without deduplication or a shuffle."""
        return self._read(self._live_folders())

    def changes(self, after: int) -> DataFrame:
        """Return all entries from batches numbered above `after`."""
        batches = list_versions(self.spark, f"{self.location}/changes")
        return self._read([batch.folder for batch in batches if batch.number > after])

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise LocationError(f"there is no complete batch at {self.location}")
        return reduce(
            DataFrame.unionByName, [read_folder(self.spark, path) for path in paths]
        )

    def _live_folders(self) -> list[str]:
        snapshot = list_versions(self.spark, f"{self.location}/snapshots")[-1:]
        snapshot_batch = snapshot[0].number if snapshot else 0
        changes = list_versions(self.spark, f"{self.location}/changes")
        return [v.folder for v in snapshot] + [
            v.folder for v in changes if v.number > snapshot_batch
        ]
