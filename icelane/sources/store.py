"""A store of versioned Parquet tables with atomic writes.

Parquet folders cannot be updated in place, so each write goes to a new numbered version folder:

    <root>/<table>/00000007-full        full version: all rows of the table
    <root>/<table>/00000008-added-41    delta version: rows added since, here by micro-batch 41

A version becomes visible once Spark commits it with `_SUCCESS`. Readers therefore never see a
partial write, and a DataFrame that was already read is unaffected by later writes. Each table
supports one writer at a time. Nothing is deleted here; `superseded` lists what may be expired.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from icelane.operators.keyed import get_latest_records, build_join_condition
from icelane.sources import filesystem
from icelane.sources.filesystem import Location
from icelane.sources.spec import TableSpec, keep_all
from icelane.sources.tables import (
    MissingTableError,
    Source,
    empty_table,
    has_table,
    read_as_written,
    read_table,
)

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>full|added)(?:-(?P<batch>\d+))?"
)
_DELTA_NUMBER_PATTERN = r"/(\d+)-added[^/]*/[^/]+$"

# Deltas are compacted into a full version once they reach both the minimum count and the minimum
# fraction of its size. This bounds write amplification regardless of table size. The cap on delta
# versions keeps a large number of tiny deltas from slowing down every file listing.
MIN_ADDITIONS_TO_COMPACT = 8
MIN_COMPACTION_RATIO = 0.25
MAX_DELTA_VERSIONS = 500


@dataclass(frozen=True)
class _Version:
    number: int
    full: bool
    batch_id: int | None
    path: str


class StoredTable:
    """A table in a store. Its writes skip constraint checks; use `writers` for validated writes."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        initial: Source,
        lasting: bool,
    ):
        self.spark = spark
        self.location = location
        self.spec = spec
        self._initial = initial
        self._lasting = lasting
        self._precedence = [field.name for field in spec.precedence]

    def exists(self) -> bool:
        return bool(self._current()) or has_table(self.spark, self._initial, self.spec)

    def stands_alone(self) -> bool:
        """Return whether the store has a full version, and so no longer needs the initial table."""
        return any(version.full for version in self._current())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined with `keys_df` on all its columns.

        `keys_df` contains key columns. It is applied before versions are merged, so that only the
        matching rows are shuffled.
        """
        return self.read_with_precedence(keys_df).drop(*self._precedence)

    def read_with_precedence(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Like `read`, but include the precedence columns (null for rows written without them)."""
        versions = self._current()
        delta_paths = [version.path for version in versions if not version.full]
        base_df = (
            self._scan(versions[0].path)
            if versions and versions[0].full
            else self._start()
        )

        def apply_key_filter(df: DataFrame) -> DataFrame:
            return df if keys_df is None else _filter_by_keys(df, keys_df, "left_semi")

        if not delta_paths:
            return apply_key_filter(base_df)
        delta_df = self._scan(*delta_paths)
        if self.spec.merge or not self.spec.key:
            return (self.spec.merge or keep_all)(
                apply_key_filter(base_df.unionByName(delta_df))
            )
        version_number = F.regexp_extract(
            "_metadata.file_path", _DELTA_NUMBER_PATTERN, 1
        ).cast("int")
        versioned_df = delta_df.withColumn(
            "_number", version_number if len(delta_paths) > 1 else F.lit(1)
        )
        return self._merged(apply_key_filter(base_df), apply_key_filter(versioned_df))

    def _merged(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Upsert deltas into the base. Base rows with no matching delta skip the aggregation."""
        key = self.spec.row_key or self.spec.key
        preserved_columns = self.spec.kept
        unmatched_df, matched_df = (
            _filter_by_keys(base_df, delta_df.select(*key), how)
            for how in ("left_anti", "left_semi")
        )
        if preserved_columns or self._precedence:
            delta_df = delta_df.unionByName(matched_df.withColumn("_number", F.lit(0)))
        first_values = {
            f"_first_{name}": F.min_by(name, "_number") for name in preserved_columns
        }
        latest_df = get_latest_records(
            delta_df, key, [*self._precedence, "_number"], **first_values
        )
        merged_df = latest_df.withColumns(
            {name: F.col(f"_first_{name}") for name in preserved_columns}
        )
        return unmatched_df.unionByName(merged_df.drop("_number", *first_values))

    def read_or_empty(self, keys_df: DataFrame | None = None) -> DataFrame:
        return (
            self.read(keys_df) if self.exists() else empty_table(self.spark, self.spec)
        )

    def read_as_written(self) -> DataFrame:
        """Read the latest full version with its on-disk schema, for schema migration."""
        versions = self._current()
        if versions and versions[0].full:
            return self.spark.read.parquet(versions[0].path).drop(*self._precedence)
        return read_as_written(self.spark, self._initial, self.spec)

    def has_additions(self) -> bool:
        return any(not version.full for version in self._current())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` as a new full version."""
        self._write(df, "full", self._last_batch_id())

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without rewriting the table; they are merged by key on read.

        Streams pass `batch_id` for idempotent writes: a replay of the last batch is skipped.
        """
        last_batch_id = self._last_batch_id()
        if batch_id is not None and last_batch_id is not None:
            if batch_id == last_batch_id:
                return
            if batch_id < last_batch_id:
                raise ValueError(
                    f"{self.location} is at batch {last_batch_id}; its checkpoint was reset"
                )
        kind = "added" if self.exists() else "full"
        output_df = self._with_precedence(df).select(
            *self.spec.columns, *self._precedence
        )
        self._write(output_df, kind, last_batch_id if batch_id is None else batch_id)
        if self._additions_have_piled_up():
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as one full version of evenly sized, clustered and sorted files."""
        df = self.read_with_precedence().hint("rebalance", *self.spec.cluster_by)
        sort_columns = self.spec.sort_order
        self.replace(df.sortWithinPartitions(*sort_columns) if sort_columns else df)

    def adopt(self) -> None:
        """Copy the initial table into a persistent store, so that the store is self-contained."""
        if self._lasting and self.exists() and not self.stands_alone():
            self.compact()

    def superseded(self) -> list[str]:
        """Return the folders older than the latest full version, which new readers don't need."""
        current = self._current()
        if not current or not current[0].full:
            return []
        return [v.path for v in self._versions() if v.number < current[0].number]

    def _additions_have_piled_up(self) -> bool:
        versions = self._current()
        delta_count = sum(not version.full for version in versions)
        if delta_count < MIN_ADDITIONS_TO_COMPACT:
            return False
        delta_bytes, full_bytes = (
            sum(
                filesystem.size_in_bytes(self.spark, v.path)
                for v in versions
                if v.full == is_full
            )
            for is_full in (False, True)
        )
        return (
            delta_count >= MAX_DELTA_VERSIONS
            or delta_bytes >= MIN_COMPACTION_RATIO * full_bytes
        )

    def _start(self) -> DataFrame:
        if not has_table(self.spark, self._initial, self.spec):
            raise MissingTableError(
                f"there is no table {self.spec.name} at {self.location}"
            )
        return self._with_precedence(read_table(self.spark, self._initial, self.spec))

    def _with_precedence(self, df: DataFrame) -> DataFrame:
        missing = (
            field for field in self.spec.precedence if field.name not in df.columns
        )
        return df.withColumns(
            {field.name: F.lit(None).cast(field.type) for field in missing}
        )

    def _scan(self, *paths: str) -> DataFrame:
        fields = (*self.spec.fields, *self.spec.precedence)
        schema = StructType([StructField(field.name, field.type) for field in fields])
        return self.spark.read.schema(schema).parquet(*paths)

    def _versions(self) -> list[_Version]:
        """List all versions, including uncommitted ones, oldest first."""
        names = filesystem.list_names(self.spark, self.location)
        versions = [
            _Version(
                int(match["number"]),
                match["kind"] == "full",
                None if match["batch"] is None else int(match["batch"]),
                filesystem.join_path(self.location, match.string),
            )
            for match in map(_VERSION_NAME_PATTERN.fullmatch, names)
            if match
        ]
        return sorted(versions, key=lambda version: version.number)

    def _current(self) -> list[_Version]:
        """List the committed versions from the latest full version onward, oldest first."""
        current = []
        for version in reversed(self._versions()):
            if filesystem.exists(
                self.spark, filesystem.join_path(version.path, "_SUCCESS")
            ):
                current.append(version)
                if version.full:
                    break
        return current[::-1]

    def _last_batch_id(self) -> int | None:
        current = self._current()
        return current[-1].batch_id if current else None

    def _write(self, df: DataFrame, kind: str, batch_id: int | None) -> None:
        next_number = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        folder_name = f"{next_number:08d}-{kind}" + (
            "" if batch_id is None else f"-{batch_id}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(filesystem.join_path(self.location, folder_name))


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return df.alias("rows").join(
        keys.alias("keys"), build_join_condition("rows", "keys", keys.columns), how
    )


class Store:
    """A collection of tables under `root`, or under a new working folder if no root is given.

    Until a table has a full version, its base rows are read from `initial`, which is never
    modified. This lets a job work on a logical copy of existing tables without copying any data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location | None = None,
        initial: Source | None = None,
    ):
        self.spark = spark
        self.lasting = bool(root)
        self.root = root or filesystem.new_working_folder(spark, "store")
        self.initial = self.root if initial is None else initial

    def path(self, *parts: str) -> str:
        return filesystem.join_path(self.root, *parts)

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(
            self.spark, self.path(spec.name), spec, self.initial, self.lasting
        )

    def snapshot(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Return the tables' current state as a `Source` for any job, isolated from later writes."""
        return {spec.name: self.table(spec).read() for spec in specs}
