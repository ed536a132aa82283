"""Parquet tables that remain readable after a failed write. This module never deletes files.

Partition values must be numbers, dates or simple strings that Spark doesn't escape in folder names.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlag.functions.filters import all_of
from airlag.operators.ranking import latest_per_key
from airlag.sources import files, retention
from airlag.sources.workspace import computed_once

BUCKETS_SETTING = "spark.airlag.tableBuckets"

# Spark's folder name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUCKET_COLUMN = "key_bucket"
_METADATA_FILE = "_note.json"
# By default, a table with this many partitions has about one bucket per shuffle partition.
_TYPICAL_PARTITION_COUNT = 32


def _partition_folder_names(columns: Sequence[str], value: object) -> tuple[str, ...]:
    """Return the nested folder names for a partition value, or for a tuple with one value per column."""
    values = value if isinstance(value, tuple) else (value,)
    return tuple(
        f"{column}={_NULL_PARTITION if part is None else part}"
        for column, part in zip(columns, values)
    )


def _read_parquet(
    spark: SparkSession, root: str, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read `folders` under `root`. If there are none, the result is empty and `root` need not exist."""
    options = {"basePath": root} if folders else {}
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*(f"{root}/{folder}" for folder in folders))
    )


def _rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while still splitting large partitions across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


@dataclass(frozen=True)
class AppendTable:
    """An append-only table stored as plain partitioned Parquet, so it can also be read as a stream."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str

    def exists(self) -> bool:
        return bool(files.list_names(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written."""
        return (
            self.spark.read.schema(self.schema).parquet(self.path)
            if self.exists()
            else self.read_partitions([])
        )

    def read_partitions(self, values: Sequence) -> DataFrame:
        existing_folders = [
            f"{self.partition_by}={value}"
            for value in values
            if self.has_partition(value)
        ]
        return _read_parquet(self.spark, self.path, existing_folders, self.schema)

    def append(self, rows: DataFrame) -> None:
        _rebalance(rows, [self.partition_by]).write.mode("append").partitionBy(
            self.partition_by
        ).parquet(self.path)

    def has_partition(self, value: str | int) -> bool:
        return files.exists(self.spark, f"{self.path}/{self.partition_by}={value}")

    def add_partition(
        self, rows: DataFrame, value: str | int, metadata: dict | None = None
    ) -> None:
        """Atomically add `rows` as a new partition, together with its optional `metadata`."""
        staging_path = f"{self.path}/_draft-{uuid4().hex}"
        rows.write.parquet(staging_path)
        if metadata is not None:
            files.write_json(self.spark, f"{staging_path}/{_METADATA_FILE}", metadata)
        files.publish(
            self.spark, staging_path, f"{self.path}/{self.partition_by}={value}"
        )

    def notes(self) -> list[dict]:
        """Return the metadata of each partition that has a metadata file."""
        paths = (
            f"{self.path}/{name}/{_METADATA_FILE}"
            for name in files.list_names(self.spark, self.path)
        )
        return [
            files.read_json(self.spark, path)
            for path in paths
            if files.exists(self.spark, path)
        ]


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table that supports overwrites and upserts with concurrent readers.

    Each commit writes its data to a new folder, then writes a small manifest listing the folders
    in the new version. Concurrent writers are not supported.

    With `bucket_by`, each partition is hash-bucketed on those columns, so updating a key rewrites
    only one bucket. The bucket count is set whenever the whole table is written.
    A `values` argument accepts partition values or the tuples returned by `partitions_of`.

    Each file is sorted by `sort_by`. Without `rebalance`, rows are written by the tasks that
    computed them, which avoids a shuffle at the cost of one file per task and partition.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    rebalance: bool = True

    def exists(self) -> bool:
        return files.exists(self.spark, self._version_file(1))

    def version(self) -> int:
        """Find the current version number by binary search, to avoid listing the many versions a stream creates."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later commits don't affect the returned DataFrame."""
        return self._read(self._folders())

    def read_partitions(self, values: Sequence) -> DataFrame:
        return self._read(self._divide(values)[0])

    def read_other_partitions(self, values: Sequence) -> DataFrame:
        return self._read(self._divide(values)[1])

    def partitions_of(self, rows: DataFrame) -> list[tuple]:
        """Return the distinct partition tuples of `rows`, including the bucket if the table is bucketed."""
        return [
            tuple(row)
            for row in rows.select(*self._layout(self._buckets()).values())
            .distinct()
            .collect()
        ]

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot."""
        self._commit(rows, [], self._new_buckets())
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Append `rows`. An empty append to an existing table doesn't create a new version."""
        if self.partition_by or not self.exists() or not rows.isEmpty():
            self._commit(rows, self._folders(), self._buckets())

    def replace_partitions(self, rows: DataFrame, values: Sequence) -> None:
        """Overwrite the given partitions with `rows`, leaving other partitions untouched."""
        if values or not self.exists():
            self._commit(rows, self._divide(values)[1], self._buckets())

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        version_cols: Sequence[str | Column] = (),
    ) -> None:
        """Upsert `rows` by key, keeping the row with the highest `version_cols` and preferring incoming rows on ties.

        A key must always map to the same partition. Existing rows with unmatched keys are copied unchanged.
        """
        incoming = rows.withColumn("_incoming", F.lit(True))

        def deduplicate(candidates: DataFrame) -> DataFrame:
            return latest_per_key(candidates, keys, [*version_cols, "_incoming"]).drop(
                "_incoming"
            )

        if not self.exists():
            self.replace(deduplicate(incoming))
            return
        with computed_once(incoming):
            affected_partitions = self.partitions_of(incoming)
            existing = self.read_partitions(affected_partitions)
            incoming_keys = incoming.select(
                *(F.col(key).alias(f"_new_{key}") for key in keys)
            ).distinct()
            join_cond = all_of(
                F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys
            )
            matched = existing.join(incoming_keys, join_cond, "left_semi").withColumn(
                "_incoming", F.lit(False)
            )
            merged = existing.join(incoming_keys, join_cond, "left_anti").unionByName(
                deduplicate(matched.unionByName(incoming))
            )
            self.replace_partitions(merged, affected_partitions)

    def obsolete_folders(self) -> list[str]:
        """List folders not referenced by the current version, for a retention job to delete when the table is idle."""
        referenced = {tuple(folder.split("/")) for folder in self._folders()}
        ancestors = {
            parts[:depth] for parts in referenced for depth in range(1, len(parts))
        }
        stack = [
            (name,)
            for name in files.list_names(self.spark, self.path)
            if name.startswith("write=")
        ]
        obsolete = []
        while stack:
            folder = "/".join([self.path, *(parts := stack.pop())])
            if parts in ancestors:
                stack += [
                    (*parts, name) for name in files.list_names(self.spark, folder)
                ]
            elif parts not in referenced:
                obsolete.append(folder)
        return sorted(obsolete)

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version}.json"

    def _current(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return files.read_json(self.spark, self._version_file(self.version()))

    def _folders(self) -> list[str]:
        return self._current()["folders"] if self.exists() else []

    def _new_buckets(self) -> int:
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        default = (
            math.ceil(shuffle_partitions / _TYPICAL_PARTITION_COUNT)
            if self.partition_by
            else shuffle_partitions
        )
        return (
            int(self.spark.conf.get(BUCKETS_SETTING, str(default)))
            if self.bucket_by
            else 1
        )

    def _buckets(self) -> int:
        return (
            self._current().get("buckets", 1) if self.exists() else self._new_buckets()
        )

    def _layout(self, num_buckets: int) -> dict[str, Column]:
        """Return the partition and bucket columns that define the folder layout, outermost first."""
        layout = (
            {self.partition_by: F.col(self.partition_by)} if self.partition_by else {}
        )
        return layout | (
            {_BUCKET_COLUMN: F.pmod(F.xxhash64(*self.bucket_by), F.lit(num_buckets))}
            if num_buckets > 1
            else {}
        )

    def _divide(self, values: Sequence) -> tuple[list[str], list[str]]:
        """Split the current folders into those in the given partitions and the rest."""
        columns = (
            [self.partition_by, _BUCKET_COLUMN]
            if self.partition_by
            else [_BUCKET_COLUMN]
        )
        requested = {_partition_folder_names(columns, value) for value in values}
        matched = []
        unmatched = []
        for folder in self._folders():
            parts = tuple(folder.split("/")[1:])
            (
                matched if parts in requested or parts[:1] in requested else unmatched
            ).append(folder)
        return matched, unmatched

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._current()["schema"])
        return _read_parquet(self.spark, self.path, folders, schema).select(
            *schema.names
        )

    def _commit(self, rows: DataFrame, retained: list[str], num_buckets: int) -> None:
        version = self.version() + 1
        layout = self._layout(num_buckets)
        new_folder = f"write=v{version}-{uuid4().hex[:8]}"
        partitioned = _rebalance(
            rows.withColumns(layout), list(layout) if self.rebalance else []
        )
        ordered = (
            partitioned.sortWithinPartitions(*layout, *self.sort_by)
            if self.sort_by
            else partitioned
        )
        ordered.write.partitionBy(*layout).parquet(f"{self.path}/{new_folder}")
        added = [new_folder]
        for _ in layout:
            added = [
                f"{parent}/{name}"
                for parent in added
                for name in files.list_names(self.spark, f"{self.path}/{parent}")
            ]
        manifest = {
            "schema": rows.schema.jsonValue(),
            "buckets": num_buckets,
            "folders": retained + added,
        }
        if version == 1 or manifest != self._current():
            files.write_json(self.spark, self._version_file(version), manifest)
        retention.record_commit(
            self.path,
            new_folder,
            {folder.partition("/")[0] for folder in manifest["folders"]},
        )


def list_obsolete(spark: SparkSession, table: str) -> dict:
    """List folders not referenced by the table's current version. They are safe to delete when no job is running."""
    return {"obsolete_folders": VersionedTable(spark, table).obsolete_folders()}


def filter_new_rows(
    rows: DataFrame,
    table: AppendTable | VersionedTable,
    keys: Sequence[str],
    rising: str,
) -> DataFrame:
    """Return the `rows` whose key is not yet in `table`, so that appending them is idempotent.

    To avoid a full table scan for a small batch, the read is pruned to the batch's partitions (if it
    has the partition column) and to its min/max range of the `rising` column. Duplicate rows must
    have the same values in both columns, and neither may be null.
    """
    if not table.exists():
        return rows
    partition_aggs = (
        [F.collect_set(table.partition_by)]
        if table.partition_by in rows.columns
        else []
    )
    min_value, max_value, *partition_values = rows.agg(
        F.min(rising), F.max(rising), *partition_aggs
    ).first()
    existing = (
        table.read_partitions(*partition_values) if partition_values else table.read()
    )
    in_range = existing.filter(F.col(rising).between(min_value, max_value))
    return (
        rows
        if in_range.isEmpty()
        else rows.join(in_range, list(keys), "left_anti").select(*rows.columns)
    )
