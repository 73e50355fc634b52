"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes before it commits, can't empty a partition and can't read the table that
it replaces; a failed append can leave partial output. Instead, each write here is a plain Parquet write to a new
folder, followed by a small version file that lists the table's active folders:

    <table>/data/write=<id>/[<column>=<value>/...]part-*.parquet
    <table>/_versions/<number>.json

A job that fails before creating the version file leaves the table unchanged. Superseded folders are never deleted,
so concurrent readers are unaffected. Each table supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from casaflow import storage
from casaflow.frames import first_per_key, null_safe_join
from casaflow.schemas import parse_column_types

Partition = tuple[str, ...]

# Once a partition has this many writes at one compaction level (generation), they are merged into one at the next.
# For streaming tables, this keeps both the folder count and the number of rewrites per row logarithmic.
MERGE_WRITES = 16


class BatchMarker(NamedTuple):
    """A writer's monotonically increasing batch number. Already committed batches are skipped for idempotency."""

    writer: str
    number: int


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    adopted: str | None = None
    batches: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)


def _parse_partition(folder: str) -> Partition:
    values = (name.partition("=")[2] for name in folder.split("/")[1:])
    return tuple(
        "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
        for value in values
    )


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix("write=")


def _get_compaction_level(folder: str) -> int:
    """Return the compaction level, encoded as the number of leading "w" characters in the write ID."""
    return _parse_write_id(folder).count("w")


class StoredTable:
    """A versioned table at `path`. Partition columns must not be null; readers can omit `partition_by`."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self._newest_seen = _TableVersion()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._version().number > 0

    def notes(self) -> Mapping[str, str]:
        """Return the metadata that writers committed with their data."""
        return self._version().notes

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions, with their values as strings."""
        return {_parse_partition(folder) for folder in self._version().folders}

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes."""
        version = self._version()
        if not version.number:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        return self._scan(version, version.folders, version.adopted).selectExpr(
            *version.columns
        )

    def read_with_origins(self) -> DataFrame:
        """Read a partitioned table with an extra `write` column, which `revise` uses to locate rows."""
        version = self._version()
        return self._scan(version, version.folders)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table if it exists; otherwise return an empty DataFrame with the schema of `template_df`."""
        return self.read() if self.exists() else template_df.limit(0)

    def adopt(self, parquet_path: str, schema: str) -> None:
        """Initialise an unpartitioned table from existing Parquet files without copying or modifying them."""
        self._publish(
            _TableVersion(
                1,
                parse_column_types(schema),
                adopted=storage.qualify_path(self.spark, parquet_path),
            )
        )

    def append(self, df: DataFrame, batch: BatchMarker | None = None) -> None:
        """Append rows and merge schemas. Columns missing from either side are read as null."""
        self._commit(df, lambda folder, written_partitions: True, batch)
        self._merge_writes()

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making the call idempotent."""
        if self.exists() and set(keys) <= set((existing_df := self.read()).columns):
            df = null_safe_join(
                df, existing_df.selectExpr(*keys).distinct(), keys, "left_anti"
            )
        self.append(df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Update rows with matching keys and insert the rest. This rewrites the whole table."""
        combined_df = df.selectExpr("*", "0 AS _age").unionByName(
            self.read_or_empty(df).selectExpr("*", "1 AS _age")
        )
        self.replace(first_per_key(combined_df, keys, ["_age"]).selectExpr(*df.columns))

    def replace(self, df: DataFrame, batch: BatchMarker | None = None) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself."""
        self._commit(df, lambda folder, written_partitions: False, batch)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Sequence] = (),
        batch: BatchMarker | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` and clear any others listed in `partitions`."""
        explicit_partitions = {tuple(map(str, partition)) for partition in partitions}
        self._commit(
            df,
            lambda folder, written_partitions: _parse_partition(folder)
            not in explicit_partitions | written_partitions,
            batch,
            notes,
        )

    def revise(
        self,
        outdated_df: DataFrame,
        keys: Sequence[str],
        df: DataFrame,
        batch: BatchMarker | None = None,
    ) -> None:
        """Delete the rows in `outdated_df` (from `read_with_origins`) by key and insert `df`.

        Only folders containing an outdated row are rewritten.
        """
        version = self._version()
        origins = outdated_df.selectExpr(
            "write", *(f"string({column})" for column in self.partition_by)
        ).distinct()
        origins = set(map(tuple, origins.collect()))
        stale_folders = {
            folder
            for folder in version.folders
            if (_parse_write_id(folder), *_parse_partition(folder)) in origins
        }
        if stale_folders:
            retained_df = null_safe_join(
                self._scan(version, stale_folders),
                outdated_df.select(*keys),
                keys,
                "left_anti",
            )
            df = df.unionByName(retained_df.drop("write"))
        self._commit(
            df.hint("rebalance", *self.partition_by),
            lambda folder, written_partitions: folder not in stale_folders,
            batch,
        )
        self._merge_writes()

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by repeated appends."""
        table = StoredTable(self.spark, self.path, self._version().partition_by)
        table.replace(self.read().hint("rebalance", *table.partition_by))

    def superseded_folders(self) -> list[str]:
        """List unreferenced write folders for a retention job, which must not run concurrently with a writer."""
        active_folders = {
            folder.partition("/")[0] for folder in self._version().folders
        }
        all_folders = storage.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def _scan(
        self, version: _TableVersion, folders: Iterable[str], adopted: str | None = None
    ) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in version.columns.items()
        )
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        if not version.partition_by:
            return self.spark.read.schema(schema).parquet(
                *paths, *filter(None, [adopted])
            )
        df = (
            self.spark.read.schema(f"{schema}, write string")
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
        )
        # Spark reads an empty partition value back as null.
        return df.selectExpr(*version.columns, "write").fillna(
            "", subset=list(version.partition_by)
        )

    def _merge_writes(self) -> None:
        for generation in count(1):
            version = self._version()
            generation_folders = [
                folder
                for folder in version.folders
                if _get_compaction_level(folder) == generation
            ]
            write_counts = Counter(map(_parse_partition, generation_folders))
            to_compact = {
                folder
                for folder in generation_folders
                if write_counts[_parse_partition(folder)] >= MERGE_WRITES
            }
            if not to_compact:
                return
            df = (
                self._scan(version, to_compact)
                .selectExpr(*version.columns)
                .hint("rebalance", *self.partition_by)
            )
            self._commit(
                df,
                lambda folder, written_partitions, to_compact=to_compact: folder
                not in to_compact,
                generation=generation + 1,
            )

    def _commit(
        self,
        df: DataFrame,
        should_retain: Callable[[str, set[Partition]], bool],
        batch: BatchMarker | None = None,
        notes: Mapping[str, str] | None = None,
        generation: int = 1,
    ) -> None:
        base_version = self._version()
        if batch and batch.number <= base_version.batches.get(batch.writer, -1):
            return
        if base_version.number and list(base_version.partition_by) != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {base_version.partition_by}, not {self.partition_by}"
            )
        new_folders = self._write(df, generation)
        written_partitions = set(map(_parse_partition, new_folders))
        retained_folders = [
            folder
            for folder in base_version.folders
            if should_retain(folder, written_partitions)
        ]
        adopted = (
            base_version.adopted if should_retain("", written_partitions) else None
        )
        self._publish(
            _TableVersion(
                number=base_version.number + 1,
                columns={
                    **(base_version.columns if retained_folders or adopted else {}),
                    **dict(df.dtypes),
                },
                partition_by=self.partition_by,
                folders=retained_folders + new_folders,
                adopted=adopted,
                batches={
                    **base_version.batches,
                    **({batch.writer: batch.number} if batch else {}),
                },
                notes={**base_version.notes, **(notes or {})},
            )
        )

    def _write(self, df: DataFrame, generation: int) -> list[str]:
        folders = [f"write={'w' * generation}{uuid4().hex}"]
        df.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/data/{folders[0]}"
        )
        for column in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in storage.list_names(self.spark, f"{self.path}/data/{folder}")
                if name.startswith(f"{column}=")
            ]
        return folders

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}.json"

    def _version(self) -> _TableVersion:
        """Find the latest version by exponential search from the cached one. Version numbers are contiguous."""
        number = self._newest_seen.number
        step = 1
        is_expanding = True
        while step:
            found = storage.exists(self.spark, self._version_path(number + step))
            number += step * found
            is_expanding &= found
            step = step * 2 if is_expanding else step // 2
        if number > self._newest_seen.number:
            self._newest_seen = _TableVersion(
                **json.loads(storage.read_text(self.spark, self._version_path(number)))
            )
        return self._newest_seen

    def _publish(self, version: _TableVersion) -> None:
        storage.create_text(
            self.spark, self._version_path(version.number), json.dumps(asdict(version))
        )
        self._newest_seen = version
