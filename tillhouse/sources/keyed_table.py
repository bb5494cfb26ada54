"""Merge-on-read upserts on plain Parquet: a snapshot sorted by key, plus subsequent deltas.

Each batch writes only its changed rows to a new directory, then commits a manifest listing the
directories (parts) of the new version. A job can therefore fail at any point without corrupting
the table, and readers never see a partial batch. Reads apply the latest change for each key on
top of the snapshot.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import estimate_size_bytes, semi_join, anti_join
from tillhouse.operators.rows import first_per_key
from tillhouse.session import checkpoint
from tillhouse.sources.folder import TableFolder

# Snapshots and compacted deltas are sorted, with min/max key statistics recorded for each file.
_SNAPSHOT = "snapshot"
_MERGED = "merged"
_CHANGES = "changes"

# Compaction rewrites a sorted part only when newer parts have at least a tenth as many rows.
_GROWTH_FACTOR = 10

# Maximum key ranges per batch for file pruning. With fewer keys, each key gets its own range.
_MAX_KEY_RANGES = 4096

# About 50,000 keys. Above this, the ranges cover nearly every gap between keys and prune little.
_SMALL_KEY_SET_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with ``keys`` as its primary key. It is empty until the first write.

    Deltas are compacted once ``merge_every`` of them have accumulated, so each version has few
    parts and small updates never rewrite a large snapshot. Parts that the latest manifests do
    not reference are no longer read and may be archived.

    If ``base`` is set, the table stores only the changes to those externally stored rows.
    """

    folder: TableFolder
    name: str
    keys: Sequence[str]
    schema: str
    merge_every: int = 8
    base: DataFrame | None = None
    as_of: int | None = None

    def at(self, version: int) -> "KeyedTable":
        """Return the table as of ``version`` (time travel), ignoring later writes."""
        return replace(self, as_of=version)

    def exists(self) -> bool:
        return bool(self._note()["parts"])

    def load(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. Sorting reads ``df`` twice."""
        version = self._note()["version"] + 1 if version is None else version
        snapshot = self._write_sorted(_SNAPSHOT, version, self._stamped(df, version))
        self._commit(version, [snapshot])

    def apply(
        self,
        changes: DataFrame,
        deleted: Column | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Upsert ``changes``, delete those matching ``deleted``, and return the rest as stored.

        ``changes`` must have at most one row per key. Streams pass their batch ID as ``version``
        so that a retried batch replaces its previous attempt.
        """
        version = self._note()["version"] + 1 if version is None else version
        parts = [
            *self.at(version - 1)._note()["parts"],
            _new_part_name(_CHANGES, version),
        ]
        written_df = self._home.write(
            parts[-1], self._stamped(changes, version, deleted)
        )
        if sum(part.startswith(_CHANGES) for part in parts) >= self.merge_every:
            parts = self._merge(parts, version)
        self._commit(version, parts)
        return written_df.filter("NOT _deleted").select(*self._fields.names)

    def read(self) -> DataFrame:
        """Return the current rows."""
        parts, base_df = self._note()["parts"], self.base
        if parts and parts[0].startswith(_SNAPSHOT):
            base_df, parts = self._scan(parts[:1]), parts[1:]
        if base_df is None:
            return self._current(self._scan(parts))
        base_df = base_df.select(*self._fields.names)
        if not parts:
            return base_df
        changed_keys = self._scan(parts).select(*self.keys)
        unchanged_df = anti_join(
            base_df, changed_keys, estimate_size_bytes(changed_keys)
        )
        return unchanged_df.union(self._current(self._scan(parts)))

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_df`` on the primary key prefix it contains.

        ``lookup_df`` should be checkpointed. Files are pruned by key range, and their rows are
        filtered before any shuffle. ``base`` is not searched.
        """
        on = [key for key in self.keys if key in lookup_df.columns]
        if on != list(self.keys[: len(on)]):
            raise ValueError(
                f"Rows are found by the first of the keys {list(self.keys)}."
            )
        parts = self._note()["parts"]
        keys = lookup_df.select(*on)
        if not parts:
            return self._scan([]).select(*self._fields.names)
        key_bytes = estimate_size_bytes(keys)
        if key_bytes > _SMALL_KEY_SET_BYTES:
            keys = checkpoint(keys.distinct())
            key_bytes = estimate_size_bytes(keys)
        is_small = key_bytes <= _SMALL_KEY_SET_BYTES
        cast_keys = keys.select(
            *[F.col(key).try_cast(self._fields[key].dataType) for key in on]
        )
        candidates = self._scan(
            self._holding(parts, _compute_key_ranges(cast_keys, is_small), on)
        )
        matches = semi_join(candidates, keys, key_bytes)
        is_snapshot_only = parts[-1].startswith(_SNAPSHOT)
        return (
            matches.select(*self._fields.names)
            if is_snapshot_only
            else self._current(matches)
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _home(self) -> TableFolder:
        return self.folder.subfolder(self.name)

    def _note(self) -> dict:
        """Return the latest committed manifest (version and parts), up to ``as_of`` if set."""
        if self.as_of is None:
            manifests = self._home.notes_descending("versions")
        else:
            pinned = self._home.read_note(f"versions/{self.as_of:010d}")
            manifests = chain(
                [pinned] if pinned else [], self._home.notes_descending("versions")
            )
            manifests = (
                manifest for manifest in manifests if manifest["version"] <= self.as_of
            )
        return next(manifests, {"version": -1, "parts": []})

    def _commit(self, version: int, parts: list[str]) -> None:
        self._home.write_note(
            f"versions/{version:010d}", {"version": version, "parts": parts}
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [F.desc("_version")])

    def _current(self, df: DataFrame) -> DataFrame:
        return self._latest(df).filter("NOT _deleted").select(*self._fields.names)

    def _scan(self, paths: list[str]) -> DataFrame:
        storage_schema = f"{self.schema}, _version bigint, _deleted boolean"
        if not paths:
            return self.folder.spark.createDataFrame([], storage_schema).limit(0)
        return self.folder.spark.read.schema(storage_schema).parquet(
            *map(self._home.path, paths)
        )

    def _stamped(
        self, df: DataFrame, version: int, deleted: Column | None = None
    ) -> DataFrame:
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self._fields],
            F.lit(version).cast("long").alias("_version"),
            (F.lit(False) if deleted is None else deleted).alias("_deleted"),
        )

    def _write_sorted(self, part_type: str, version: int, df: DataFrame) -> str:
        part = _new_part_name(part_type, version)
        key = F.struct(*self.keys)
        clustered = df.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
        by_file = self._home.write(part, clustered).groupBy("_metadata.file_name")
        file_stats = by_file.agg(F.min(key), F.max(key), F.count("*"))
        self._home.write(
            f"ranges/{part}", file_stats.toDF("file_name", "low", "high", "rows")
        )
        return part

    def _ranges(self, part: str) -> DataFrame:
        """Read a sorted part's statistics: ``low`` and ``high`` keys and ``rows`` per ``file``."""
        key = StructType([self._fields[name] for name in self.keys])
        schema = (
            StructType.fromDDL("file_name string, rows long")
            .add("low", key)
            .add("high", key)
        )
        stats = self.folder.spark.read.schema(schema).parquet(
            self._home.path(f"ranges/{part}")
        )
        return stats.withColumn("file", F.concat(F.lit(f"{part}/"), "file_name"))

    def _holding(
        self, parts: list[str], key_ranges: DataFrame, on: Sequence[str]
    ) -> list[str]:
        """Return the paths to scan: all unsorted parts, and sorted files overlapping a range."""
        unsorted = [part for part in parts if part.startswith(_CHANGES)]
        stats = [self._ranges(part) for part in parts if part not in unsorted]
        if not stats:
            return unsorted
        low, high = [
            F.struct(*[f"{bound}.{key}" for key in on]) for bound in ("low", "high")
        ]
        overlaps = (F.col("first") <= high) & (low <= F.col("last"))
        files = reduce(DataFrame.union, stats).join(
            F.broadcast(key_ranges), overlaps, "left_semi"
        )
        return unsorted + [row.file for row in files.select("file").collect()]

    def _merge(self, parts: list[str], version: int) -> list[str]:
        retained_parts = [part for part in parts if not part.startswith(_CHANGES)]
        newer_row_count = self._scan(parts[len(retained_parts) :]).count()
        while retained_parts:
            part_row_count = (
                self._ranges(retained_parts[-1]).agg(F.sum("rows")).first()[0] or 0
            )
            if part_row_count > _GROWTH_FACTOR * newer_row_count:
                break
            newer_row_count += part_row_count
            retained_parts.pop()
        compacted_df = self._latest(self._scan(parts[len(retained_parts) :]))
        if retained_parts or self.base is not None:
            return [*retained_parts, self._write_sorted(_MERGED, version, compacted_df)]
        return [
            self._write_sorted(_SNAPSHOT, version, compacted_df.filter("NOT _deleted"))
        ]


def _new_part_name(part_type: str, version: int) -> str:
    return f"{part_type}-{version:08d}-{uuid.uuid4().hex[:8]}"


def _compute_key_ranges(keys: DataFrame, is_small: bool) -> DataFrame:
    """Return the ``first`` and ``last`` key of each of a bounded number of key ranges.

    A small key set is bucketed in a single task. A large one yields a single range, which avoids
    sorting and sampling.
    """
    key = F.struct(*keys.columns)
    bounds = F.min(key).alias("first"), F.max(key).alias("last")
    if not is_small:
        return keys.agg(*bounds)
    bucket = F.ntile(_MAX_KEY_RANGES).over(Window.orderBy(*keys.columns))
    return keys.withColumn("_slice", bucket).groupBy("_slice").agg(*bounds)
