"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder deletes the old data before the new data exists, and cannot span multiple tables. Instead,
data is written to a new, unreferenced folder, and a small versioned manifest then lists the folders of each table.
Readers use the latest manifest. This module never deletes data; `unused_folders` lists candidates for cleanup.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinderline.schemas import TableSpec
from cinderline.session import run_concurrently
from cinderline.sources.folders import resolve_target_folder
from cinderline.sources.tables import run_query, create_local_df


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer modifies a table between a read and the commit based on it."""


@dataclass(frozen=True)
class TableFiles:
    """The Parquet folders holding a table's committed or staged data, relative to its base path `home`."""

    home: str
    schema: StructType
    folders: tuple[str, ...] = ()

    @property
    def partition_column(self) -> str | None:
        """The partition column inferred from the folder paths, or None if there are no partition folders."""
        return next(
            (
                folder.split("/")[1].partition("=")[0]
                for folder in self.folders
                if "/" in folder
            ),
            None,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.folders:
            return create_local_df(spark, [], self.schema)
        paths = [f"{self.home}/{folder}" for folder in self.folders]
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.home)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def after(self, existing: "TableFiles | None") -> "TableFiles":
        """Return these folders appended to those of `existing`, without rewriting any files."""
        return replace(
            self, folders=(existing.folders if existing else ()) + self.folders
        )

    def divide(
        self, predicate: Callable[[int], bool]
    ) -> tuple["TableFiles", "TableFiles"]:
        """Split an integer-partitioned table into the partitions that match `predicate` and those that don't."""
        matched = tuple(
            folder
            for folder in self.folders
            if predicate(int(folder.rpartition("=")[2]))
        )
        unmatched = tuple(folder for folder in self.folders if folder not in matched)
        return replace(self, folders=matched), replace(self, folders=unmatched)


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables and the progress of each incremental writer as of one commit."""

    number: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)


class Warehouse:
    """Versioned tables stored under `<target>/tables`.

    Jobs in one application can write to different tables concurrently. Separate applications can do so only on file
    systems where rename never overwrites a file, such as HDFS.
    """

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self._folder = resolve_target_folder(spark, target).child("tables")
        self._commits = self._folder.child("_commits")
        self._last_seen = 0

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so the log need not be listed."""
        version, step = self._last_seen, 1
        while step:
            if self._commits.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        return version

    def snapshot(self) -> Snapshot:
        """Return the snapshot for the latest commit."""
        version = self._latest_number()
        if not version:
            return Snapshot()
        manifest = self._commits.read_record(f"{version}.json")
        tables = {
            name: self.files(
                name, StructType.fromJson(metadata["schema"]), metadata["folders"]
            )
            for name, metadata in manifest["tables"].items()
        }
        return Snapshot(version, tables, manifest["progress"])

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit. Later commits do not affect the result."""
        return self.read_together([name])[name]

    def read_together(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Read multiple tables from one consistent snapshot."""
        tables = self.snapshot().tables
        if missing_tables := [name for name in names if name not in tables]:
            raise LookupError(
                f"{self._folder.path} has no table {', '.join(missing_tables)}"
            )
        return {name: tables[name].read(self.spark) for name in names}

    def files(
        self, name: str, schema: StructType, folders: Iterable[str] = ()
    ) -> TableFiles:
        """Build the `TableFiles` for table `name` from `folders`. With no folders, the table is empty."""
        return TableFiles(self._folder.child(name).path, schema, tuple(folders))

    def stage(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> TableFiles:
        """Write data files for a table. They are not visible to readers until published."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        folder = self._folder.child(name).child(write_dir)
        if partition_by is None:
            df.write.parquet(folder.path)
            return self.files(name, df.schema, [write_dir])
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            folder.path
        )
        return self.files(
            name,
            df.schema,
            (f"{write_dir}/{subdir}" for subdir in folder.names(f"{partition_by}=*")),
        )

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """Stage data for multiple tables concurrently."""
        write_actions = [partial(self.stage, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_actions)))

    def publish(
        self,
        changes: Mapping[str, TableFiles | None],
        base_snapshot: Snapshot | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Replace the tables in `changes` in one atomic commit. A value of None drops the table.

        If `base_snapshot` is given, raise `ConcurrentChangeError` when any of these tables has changed since then.
        """
        while True:
            latest = self.snapshot()
            if base_snapshot and any(
                latest.tables.get(name) != base_snapshot.tables.get(name)
                for name in changes
            ):
                raise ConcurrentChangeError(
                    f"another writer has changed one of {', '.join(changes)}"
                )
            tables = {
                name: {"schema": files.schema.jsonValue(), "folders": files.folders}
                for name, files in {**latest.tables, **changes}.items()
                if files is not None
            }
            manifest = {
                "tables": tables,
                "progress": {**latest.progress, **(progress or {})},
            }
            # If a writer of other tables commits this version first, retry on top of its commit.
            with suppress(FileExistsError):
                self._commits.write_record(f"{latest.number + 1}.json", manifest)
                return

    def replace_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table and read it back."""
        self.publish({name: self.stage(name, df, partition_by)})
        return self.read(name)

    def create_table(self, *specs: TableSpec) -> None:
        """Create empty tables with the declared schemas, skipping any that already exist."""
        base = self.snapshot()
        if missing := {
            spec.name: StructType.fromDDL(spec.schema)
            for spec in specs
            if spec.name not in base.tables
        }:
            self.publish(
                {name: self.files(name, schema) for name, schema in missing.items()},
                base,
            )

    def reset_table(self, *specs: TableSpec) -> None:
        """Drop the tables if they exist and recreate them empty with the declared schemas."""
        self.publish({spec.name: None for spec in specs})
        self.create_table(*specs)

    def compact(self, name: str) -> None:
        """Compact a table's small files. Raise `ConcurrentChangeError` if the table changes in the meantime."""
        base = self.snapshot()
        files = base.tables[name]
        self.publish(
            {name: self.stage(name, files.read(self.spark), files.partition_column)},
            base,
        )

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit: superseded, uncommitted or still being written."""
        tables = self.snapshot().tables
        referenced = {
            (name, folder.split("/")[0])
            for name, files in tables.items()
            for folder in files.folders
        }
        return [
            f"{self._folder.path}/{name}/{write_dir}"
            for name in self._folder.names("*")
            for write_dir in self._folder.child(name).names("write=*")
            if (name, write_dir) not in referenced
        ]

    def query_tables(self, statement: str) -> DataFrame:
        """Run a SQL query against the latest snapshot, with table names scoped to this query."""
        tables = {
            name: files.read(self.spark)
            for name, files in self.snapshot().tables.items()
        }
        return run_query(self.spark, statement, tables)
