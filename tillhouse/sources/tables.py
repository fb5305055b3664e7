"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder and is committed by adding a small version record that lists the
table's folders. Readers never see a partial write, and an interrupted write has no effect. Upserts
are merge-on-read: only changed rows are written, and they supersede stored rows with the same key.

This module never deletes data. `Table.unused_folders` lists what a retention job may remove.
Concurrent writers to the same table are not supported.
"""

import dataclasses
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tillhouse.operators.joins import lookup_join
from tillhouse.sources import files
from tillhouse.sources.records import add_record, read_latest_record

TOMBSTONE_COLUMN = "_removed"
_VERSIONS_FOLDER = "_versions"


class RowCountMismatch(RuntimeError):
    """Raised when a write fails row count validation. The new version is not published."""


@dataclasses.dataclass(frozen=True)
class Version:
    """Metadata for a published table snapshot. `stamp` is a writer-supplied identifier of its inputs."""

    number: int
    schema: dict
    base: str
    stamp: str | None = None
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    change_sets: Sequence[str] = ()

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def folders(self) -> list[str]:
        return [self.base, *self.change_sets]


class Table:
    """A versioned table at a path. Change sets are compacted once `max_change_sets` have accumulated."""

    def __init__(self, spark: SparkSession, path: str, max_change_sets: int = 16):
        self.spark = spark
        self.path = path
        self.max_change_sets = max_change_sets

    def version(self) -> Version | None:
        """Return the latest published version, or None if no write has completed."""
        record = read_latest_record(self.spark, f"{self.path}/{_VERSIONS_FOLDER}")
        return Version(**record) if record else None

    def published(self) -> Version:
        """Return the latest published version. Raises FileNotFoundError if there is none."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return version

    def stamp(self) -> str | None:
        """Return the stamp of the last completed write, if any."""
        version = self.version()
        return version.stamp if version else None

    def read(self, with_removed: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self.published()
        df = self._resolve(version, version.folders)
        if not with_removed:
            df = df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True))
        return df.drop(TOMBSTONE_COLUMN)

    def create_if_absent(self, schema: StructType) -> None:
        """Publish an empty table if none exists."""
        if self.version() is None:
            base_folder = _new_folder_name()
            files.make_folder(self.spark, f"{self.path}/{base_folder}")
            self._publish(Version(1, schema.jsonValue(), base_folder))

    def replace(
        self,
        df: DataFrame,
        stamp: str | None = None,
        partition_by: Sequence[str] = (),
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite the table. If `expected_rows` is given, validate the row count before publishing."""
        previous = self.version()
        version_number = previous.number + 1 if previous else 1
        base_folder = self._write(df, partition_by)
        version = Version(
            version_number, df.schema.jsonValue(), base_folder, stamp, partition_by
        )
        if expected_rows is not None:
            row_count = self._scan(version, base_folder).count()
            if row_count != expected_rows:
                raise RowCountMismatch(
                    f"{self.path}: wrote {row_count} rows, not {expected_rows}"
                )
        self._publish(version)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        removed: Column | None = None,
        stamp: str | None = None,
    ) -> None:
        """Upsert rows, replacing all stored rows with the same key. Key matching is null-safe.

        Rows matching `removed` are written as tombstones, which soft-delete their key. New columns
        are added to the schema and read as null for existing rows.
        """
        previous = self.published()
        if previous.change_sets and list(previous.key) != list(key):
            raise ValueError(f"{self.path} is keyed by {previous.key}, not by {key}")
        if len(previous.change_sets) >= self.max_change_sets:
            previous = self._compacted(previous)
        changes_df = df if removed is None else df.withColumn(TOMBSTONE_COLUMN, removed)
        version = dataclasses.replace(
            previous,
            number=previous.number + 1,
            schema=df.schema.jsonValue(),
            stamp=stamp,
            key=key,
            change_sets=[
                *previous.change_sets,
                self._write(changes_df, previous.partition_by),
            ],
        )
        self._publish(version)

    def append(self, df: DataFrame, stamp: str | None = None) -> None:
        """Append rows to the table."""
        self.upsert(df, key=(), stamp=stamp)

    def last_change(self) -> DataFrame:
        """Return the rows of the latest upsert or append, for incremental updates to downstream tables."""
        version = self.published()
        return self._scan(version, version.change_sets[-1]).drop(TOMBSTONE_COLUMN)

    def written_rows(self, index_column: str) -> DataFrame:
        """Return all published rows, including superseded rows and tombstones, with write order in `index_column`.

        Unlike `read`, this needs no shuffle. Use it when the caller already groups by the table's key.
        """
        version = self.published()
        dfs = (
            self._scan(version, folder).drop(TOMBSTONE_COLUMN)
            for folder in version.folders
        )
        return reduce(
            DataFrame.union,
            (df.withColumn(index_column, F.lit(index)) for index, df in enumerate(dfs)),
        )

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted writes. Delete them only while no job uses the table."""
        version = self.version()
        referenced = (
            {_VERSIONS_FOLDER, *version.folders} if version else {_VERSIONS_FOLDER}
        )
        folders = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _publish(self, version: Version) -> None:
        add_record(
            self.spark, f"{self.path}/{_VERSIONS_FOLDER}", dataclasses.asdict(version)
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = _new_folder_name()
        df.write.partitionBy(*partition_by).parquet(
            f"{self.path}/{folder}", compression=files.PARQUET_CODEC
        )
        return folder

    def _scan(self, version: Version, folder: str) -> DataFrame:
        schema = version.struct.add(TOMBSTONE_COLUMN, BooleanType())
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
        return df.select(*schema.names) if version.partition_by else df

    def _resolve(self, version: Version, folders: Sequence[str]) -> DataFrame:
        """Merge the given folders, keeping each key's rows from the latest folder that contains it."""
        first_df, *later_dfs = (self._scan(version, folder) for folder in folders)
        if not later_dfs or not version.key:
            return reduce(DataFrame.union, later_dfs, first_df)
        indexed_dfs = [
            df.withColumn("_set", F.lit(index))
            for index, df in enumerate((first_df, *later_dfs))
        ]
        # Rows in the last folder are never superseded, so they need no shuffle.
        latest_df = (
            reduce(DataFrame.union, indexed_dfs[1:])
            .groupBy(*version.key)
            .agg(F.max("_set").alias("_last"))
        )
        earlier_df = lookup_join(
            reduce(DataFrame.union, indexed_dfs[:-1]), latest_df, *version.key
        )
        current_df = earlier_df.filter(
            F.isnull("_last") | (F.col("_last") == F.col("_set"))
        )
        return current_df.drop("_set", "_last").union(later_dfs[-1])

    def _compacted(self, version: Version) -> Version:
        """Compact the change sets into one, or into the base once they reach a quarter of its size."""
        base_bytes, *change_bytes = (
            files.size_in_bytes(self.spark, f"{self.path}/{folder}")
            for folder in version.folders
        )
        if sum(change_bytes) * 4 < base_bytes:
            merged_folder = self._write(
                self._resolve(version, version.change_sets), version.partition_by
            )
            return dataclasses.replace(version, change_sets=[merged_folder])
        base_folder = self._write(
            self._resolve(version, version.folders), version.partition_by
        )
        return dataclasses.replace(version, base=base_folder, change_sets=[])


def _new_folder_name() -> str:
    return f"rows-{uuid.uuid4().hex}"
