"""Keyed, versioned Parquet tables that stay readable if a write is interrupted.

A write puts the partitions it changes into a new ``version=`` folder and then publishes a manifest
that lists the table's current folders. Until then readers see the previous snapshot. Nothing is
overwritten or deleted, so a DataFrame read before a write can still be recomputed after it.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, first, isnull, lit
from pyspark.sql.types import StructType

from afterbell.execution import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    repartition_for_compute,
)
from afterbell.files import Folder
from afterbell.functions.numeric import count_true
from afterbell.operators import calendar
from afterbell.schemas import assert_schema, empty_df

# Spark's folder name for a partition value that is null or empty.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDERS_PER_PILE = 32

Partition = tuple[str, ...]

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when incoming rows contain duplicate keys."""


class NoSuchTableError(LookupError):
    """Raised when the requested table or section does not exist."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first; nothing from the failed write is published."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key and partition expressions.

    Set ``rows_move`` if partitioning depends on non-key columns, so that an update may move a row
    to another partition. Set ``tiny_partitions`` if each partition holds only a few rows, so that
    file creation dominates and should be spread over many tasks. Set ``seed_by_key`` if the seed
    is already aggregated by the key, so that a join on the key does not shuffle it.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    layout: Callable[[], dict[str, Column]] = dict
    rows_move: bool = False
    tiny_partitions: bool = False
    file_format: str = "parquet"
    seed_by_key: bool = False


@dataclass(frozen=True)
class AppendResult:
    """The appended rows and the full contents of the affected partitions."""

    rows: DataFrame
    partitions: DataFrame


@dataclass(frozen=True)
class ChangeSet:
    """The current ``version``, rows written since an earlier one, and the partitions retained."""

    version: int
    rows: DataFrame
    kept: set[Partition]


@dataclass(frozen=True)
class _Manifest:
    version: int
    folders: Sequence[str]
    columns: str = ""
    file_format: str = "parquet"

    def folders_of(self, partitions: Iterable[Partition]) -> set[str]:
        requested = set(partitions)
        return {
            folder for folder in self.folders if _parse_partition(folder) in requested
        }


def _read_latest_manifest(root: Folder) -> _Manifest:
    latest_path = root.last("_manifests/*.json")
    return (
        _Manifest(**json.loads(root.read_text(latest_path)))
        if latest_path
        else _Manifest(0, [])
    )


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("version=").partition("-")[0])


def _parse_partition(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple("" if value == _NULL_PARTITION else value for value in values)


def _partition_from_values(values: Sequence[object]) -> Partition:
    return tuple("" if value is None else str(value) for value in values)


class Table:
    """A versioned table that supports one writer at a time.

    ``seed`` supplies initial data, which reads return until the first write copies it into the
    table. The seed itself is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        seed: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spec = spec
        self._spark = spark
        self._root = Folder(spark, path)
        self._seed = seed

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table for reading, using the schema stored in its manifest."""
        manifest = _read_latest_manifest(Folder(spark, path))
        if not manifest.columns:
            raise NoSuchTableError(f"no table has been written at {path}")
        schema = StructType.fromDDL(manifest.columns)
        return cls(
            spark, path, TableSpec(path, schema, (), file_format=manifest.file_format)
        )

    def folders(self) -> list[str]:
        """Return the data paths of the current snapshot; all other version folders are history."""
        return [self._root / folder for folder in self._manifest().folders]

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the result."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.folders)

    def read_days(self, start: date | None, end: date) -> DataFrame:
        """Read the rows of a month-partitioned table whose ``date`` is in an inclusive range."""
        manifest, month = self._manifest(), col("month")
        month_filter = (
            month.between(start.replace(day=1), end) if start else month <= end
        )
        return calendar.between(
            self._scan(manifest, manifest.folders, month_filter), start, end
        )

    def last_date(self, on_or_before: date | None = None) -> date | None:
        """Return the latest ``date`` up to a cutoff, scanning monthly partitions newest first."""
        manifest = self._manifest()
        if not manifest.folders:
            return calendar.last_trading_day(self.read(), on_or_before)
        for partition in sorted(
            set(map(_parse_partition, manifest.folders)), reverse=True
        ):
            if date.fromisoformat(partition[-1]) <= (on_or_before or date.max):
                month_df = self._scan(manifest, manifest.folders_of([partition]))
                if day := calendar.last_trading_day(month_df, on_or_before):
                    return day
        return None

    def changes_since(self, version: int) -> ChangeSet:
        """Return the changes written after ``version``; pass 0 to read everything."""
        manifest = self._manifest()
        unchanged = {
            folder for folder in manifest.folders if _parse_version(folder) <= version
        }
        rows = self._scan(manifest, set(manifest.folders) - unchanged)
        return ChangeSet(manifest.version, rows, set(map(_parse_partition, unchanged)))

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``. A small key set needs a scan but no table shuffle."""
        manifest = self._manifest()
        existing = self._scan(manifest, manifest.folders)
        keys = broadcast_if_small(keys.distinct()) if manifest.folders else keys
        return existing.join(keys, list(self.spec.key), "left_semi").select(
            existing.columns
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, whose keys must be unique, and read it back."""
        manifest = self._commit(self._manifest(), rows, kept=[])
        return self._scan(manifest, manifest.folders)

    def upsert(
        self,
        incoming: DataFrame,
        near: DataFrame | None = None,
        *,
        unique: bool = False,
    ) -> int:
        """Insert or replace whole rows by key and return the incoming row count.

        ``incoming`` is read several times, so materialize it first if it is expensive. If rows can
        change partition, the whole table is searched for existing keys unless ``near`` limits the
        search to its partitions. Duplicate keys raise ``DuplicateKeyError``. Set ``unique`` for
        rows already aggregated by the key to skip the duplicate check and its shuffle.
        """
        assert_schema(incoming, self.spec.schema, self.spec.name)
        counts = self._count_by_partition(incoming, unique)
        row_count = sum(counts.values())
        key_cols = list(self.spec.key)
        if row_count == 0:
            return 0
        keys = incoming.select(key_cols)
        keys = broadcast(keys) if row_count <= MAX_BROADCAST_ROWS else keys

        manifest = self._manifest()
        affected = manifest.folders_of(counts)
        if self.spec.rows_move:
            if near is None:
                near = self._scan(manifest, manifest.folders).join(
                    keys, key_cols, "left_semi"
                )
            affected.update(self._folders_for(manifest, near))
        existing = self._scan(manifest, affected)
        unchanged = set(manifest.folders) - affected
        if row_count > MAX_BROADCAST_ROWS and self._merging_saves_a_shuffle(manifest):
            self._write(manifest, self._merged(incoming, existing), unchanged)
        else:
            self._commit(
                manifest,
                incoming.unionByName(existing.join(keys, key_cols, "left_anti")),
                unchanged,
            )
        log.info("upserted %d rows into %s", row_count, self.spec.name)
        return row_count

    def revise(self, incoming: DataFrame) -> DataFrame:
        """Upsert rows and return the full contents of the rewritten partitions."""
        before = self._manifest()
        self.upsert(incoming)
        after = self._manifest()
        return self._scan(after, set(after.folders) - set(before.folders))

    def append(self, rows: DataFrame) -> AppendResult:
        """Append rows without rewriting data or checking keys, which suits a journal table."""
        before = self._manifest()
        if before.version == 0 and self._seed is not None:
            rows = self._seed().unionByName(rows)
        after = self._commit(before, rows, kept=before.folders)
        added = set(after.folders) - set(before.folders)
        affected = after.folders_of(map(_parse_partition, added))
        return AppendResult(self._scan(after, added), self._scan(after, affected))

    def append_new(self, incoming: DataFrame, near: DataFrame | None = None) -> None:
        """Append rows with new keys. Keys must be unique; see ``upsert`` for ``near``."""
        self.compact()
        manifest = self._manifest()
        near = near if self.spec.rows_move else incoming
        search_folders = (
            manifest.folders if near is None else self._folders_for(manifest, near)
        )
        new_rows = incoming.join(
            self._scan(manifest, search_folders), list(self.spec.key), "left_anti"
        )
        self.append(new_rows.select(self.spec.schema.names))

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Rewrite any partitions fragmented by many appends, applying ``transform`` to them."""
        manifest = self._manifest()
        folder_counts = Counter(map(_parse_partition, manifest.folders))
        fragmented = manifest.folders_of(
            part for part, n in folder_counts.items() if n >= _FOLDERS_PER_PILE
        )
        if fragmented:
            rows = transform(self._scan(manifest, fragmented)).select(
                self.spec.schema.names
            )
            self._commit(manifest, rows, kept=set(manifest.folders) - fragmented)

    def _manifest(self) -> _Manifest:
        return _read_latest_manifest(self._root)

    def _scan(
        self,
        manifest: _Manifest,
        folders: Collection[str],
        partition_filter: Column | None = None,
    ) -> DataFrame:
        schema = self.spec.schema
        if manifest.version == 0 and self._seed is not None:
            return assert_schema(self._seed(), schema, self.spec.name)
        if not folders:
            return empty_df(self._spark, schema)
        paths = [self._root / folder for folder in sorted(folders)]
        rows = self._spark.read.load(
            paths, self.spec.file_format, schema, basePath=self._root.path
        )
        rows = (
            rows if partition_filter is None else rows.filter(partition_filter)
        ).select(schema.names)
        partition_cols = [name for name in schema.names if f"/{name}=" in min(folders)]
        return rows.fillna("", partition_cols) if partition_cols else rows

    def _count_by_partition(
        self, rows: DataFrame, unique: bool
    ) -> dict[Partition, int]:
        layout = {f"_{name}": expr for name, expr in self.spec.layout().items()}
        if unique:
            key_counts = rows.withColumns({"copies": lit(1), **layout})
        else:
            partition_aggs = (first(expr).alias(name) for name, expr in layout.items())
            key_counts = rows.groupBy(*self.spec.key).agg(
                F.count("*").alias("copies"), *partition_aggs
            )
        counts = (
            key_counts.groupBy(*layout).agg(F.count("*"), F.max("copies")).collect()
        )
        if any(count and max_per_key > 1 for *_, count, max_per_key in counts):
            raise DuplicateKeyError(
                f"{self.spec.name}: incoming rows repeat {self.spec.key}"
            )
        return {_partition_from_values(values): count for *values, count, _ in counts}

    def _folders_for(self, manifest: _Manifest, rows: DataFrame) -> Collection[str]:
        layout = self.spec.layout()
        if not layout or not manifest.folders:
            return manifest.folders
        # Safe to collect: one row per partition, comparable in size to a directory listing.
        partitions = rows.select(*layout.values()).distinct().collect()
        return manifest.folders_of(map(_partition_from_values, partitions))

    def _arranged(self, rows: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Repartition and sort rows for writing.

        Rebalancing writes one file for a small partition and splits a large one across many.
        """
        is_tiny = self.spec.tiny_partitions
        repartitioned = (
            repartition_for_compute(rows, *partition_cols)
            if is_tiny
            else rows.hint("rebalance", *partition_cols)
        )
        return repartitioned.sortWithinPartitions(
            *dict.fromkeys([*partition_cols, *self.spec.key])
        )

    def _merging_saves_a_shuffle(self, manifest: _Manifest) -> bool:
        is_partitioned_by_key = manifest.version == 0 and self.spec.seed_by_key
        return (
            bool(self.spec.layout())
            and not self.spec.rows_move
            and not is_partitioned_by_key
        )

    def _merged(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Merge incoming rows into existing rows by key, partitioned and sorted for writing.

        A join would shuffle the existing rows by key, and the write would shuffle them again.
        Range partitioning on the partition and key columns needs only one shuffle, and spreads a
        large partition over many tasks. As in a join, a key containing a null never matches.
        """
        layout = self.spec.layout()
        is_stored = col("_is_stored")
        sort_cols = list(dict.fromkeys([*layout, *self.spec.key]))
        has_non_null_key = count_true(*map(isnull, self.spec.key)) == 0
        has_update = bool_or(~is_stored).over(Window.partitionBy(*sort_cols))
        return (
            incoming.withColumn("_is_stored", lit(False))
            .unionByName(existing.withColumn("_is_stored", lit(True)))
            .withColumns(layout)
            .repartitionByRange(*sort_cols)
            .withColumn("_is_replaced", is_stored & has_non_null_key & has_update)
            .filter(~col("_is_replaced"))
            .drop("_is_stored", "_is_replaced")
            .sortWithinPartitions(*sort_cols)
        )

    def _commit(
        self, base: _Manifest, rows: DataFrame, kept: Collection[str]
    ) -> _Manifest:
        assert_schema(rows, self.spec.schema, self.spec.name)
        if layout := self.spec.layout():
            rows = self._arranged(rows.withColumns(layout), list(layout))
        return self._write(base, rows, kept)

    def _write(
        self, base: _Manifest, rows: DataFrame, kept: Collection[str]
    ) -> _Manifest:
        version = base.version + 1
        layout = self.spec.layout()
        target = f"version={version:06d}-{uuid.uuid4().hex[:8]}"
        rows.write.save(
            self._root / target, self.spec.file_format, partitionBy=list(layout)
        )
        written = self._root.glob("/".join([target, *(f"{name}=*" for name in layout)]))
        folders = sorted([*kept, *written])
        manifest = _Manifest(
            version, folders, self.spec.schema.toDDL(), self.spec.file_format
        )
        try:
            self._root.publish_text(
                f"_manifests/{version:012d}.json", json.dumps(asdict(manifest))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.spec.name} changed during this write"
            ) from error
        return manifest
