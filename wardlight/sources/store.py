"""A versioned table store with atomic multi-table commits.

Every write is a plain Spark write to a new subfolder. A small versioned manifest, written last, lists
the subfolders that make up each table, and readers use the latest manifest. Nothing is overwritten,
so partial writes from a failed job are never visible to readers, and earlier versions stay readable.

    <root>/_versions/0000000007.json
    <root>/<table>/write=<id>[/<partition column>=<value>]/part-*.parquet
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit
from pyspark.sql.types import StructType

from wardlight.operators.combine import create_empty_df
from wardlight.session import run_concurrently
from wardlight.sources import csv_files, files
from wardlight.sources.scratch import scratch_path


class MissingTable(KeyError):
    """Raised when the requested table does not exist at the given location."""

    def __str__(self) -> str:
        name, location = self.args
        return f"There is no table {name} at {location}"


class PublishConflictError(RuntimeError):
    """Raised when another job has published to the store since this draft was created."""


@dataclass
class _ManifestEntry:
    """Manifest metadata for one table. Folders are relative to the table's root folder."""

    schema: dict[str, Any]
    file_format: str
    partition_by: list[str]
    folders: list[str]
    revision: str = ""


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("write=v").partition("-")[0])


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


class Store:
    """A table store at ``root``. If no root is given, a temporary store that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark, "store")).rstrip("/")

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest published version number, or 0 if nothing has been published."""
        latest_manifest = files.last_glob_match(
            self.spark, f"{self.root}/_versions/*.json"
        )
        return (
            int(latest_manifest.rpartition("/")[2].removesuffix(".json"))
            if latest_manifest
            else 0
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the published tables at ``version``, which defaults to the latest."""
        return Snapshot(self, self.latest_version() if version is None else version)

    def draft(self) -> Draft:
        """Create a draft of the next version."""
        return Draft(self, self.latest_version())

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Create or replace the given tables atomically."""
        draft = self.draft()
        draft.replace_all(tables)
        return draft.publish()

    def unused_folders(self, oldest_version: int) -> list[str]:
        """List write folders not referenced by ``oldest_version`` or any later version, for a retention job to delete.

        Writes for the next version are excluded, because a running job may still publish them.
        """
        latest = self.latest_version()
        referenced = {
            folder.partition("/")[0]
            for snapshot in map(
                self.snapshot, range(min(oldest_version, latest), latest + 1)
            )
            for name in snapshot
            for folder in snapshot.folders(name)
        }
        paths = {
            path.rpartition("/")[2]: path
            for path in files.glob_paths(self.spark, f"{self.root}/*/write=v*")
        }
        return [
            path
            for folder, path in paths.items()
            if folder not in referenced and _parse_version(folder) <= latest
        ]


class Snapshot(Mapping[str, DataFrame]):
    """A view of a store at one version: its tables by name, plus the job metadata (``notes``) published with them."""

    def __init__(self, store: Store, version: int):
        self.store = store
        self.spark = store.spark
        self.version = version
        manifest = (
            json.loads(files.read_text(self.spark, store.manifest_path(version)))
            if version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._entries = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTable(name, self.store.root)
        hidden_columns = [
            column
            for column in self._entries[name].partition_by
            if column.startswith("_")
        ]
        return self._read(name, self.folders(name)).drop(*hidden_columns)

    def __contains__(self, name: object) -> bool:
        return name in self._entries

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def revisions(self, names: Iterable[str]) -> dict[str, str | None]:
        """Return each table's revision ID, or None if it is missing. Writes change the ID, but compaction does not."""
        return {
            name: self._entries[name].revision if name in self else None
            for name in names
        }

    def folders(self, name: str) -> list[str]:
        """Return the subfolders that make up a table."""
        return list(self._entries[name].folders)

    def paths(self, name: str) -> list[str]:
        """Return the full paths of a table's subfolders, for use by external readers."""
        return [f"{self.store.root}/{name}/{folder}" for folder in self.folders(name)]

    def partitions(self, name: str) -> list[str]:
        """Return the leaf partition folders of a partitioned table."""
        return [
            leaf for folder in self.folders(name) for leaf in self._leaves(name, folder)
        ]

    def _leaves(self, name: str, folder: str) -> list[str]:
        if _parse_partition(folder):
            return [folder]
        pattern = f"{self.store.root}/{name}/{folder}" + "/*=*" * len(
            self._entries[name].partition_by
        )
        return [
            path[path.index(folder) :] for path in files.glob_paths(self.spark, pattern)
        ]

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        entry = self._entries[name]
        schema = StructType.fromJson(entry.schema)
        base_path = f"{self.store.root}/{name}"
        paths = [f"{base_path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        if entry.file_format == "csv":
            return csv_files.read_typed(self.spark, paths, schema)
        if entry.partition_by:
            return (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
                .select(schema.names)
            )
        return self.spark.read.schema(schema).parquet(*paths)


class Draft(Snapshot):
    """The uncommitted next version of a store. It reads its own writes; others see them only after ``publish``."""

    def __init__(self, store: Store, version: int):
        super().__init__(store, version)
        self.appended: set[str] = set()

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        self._entries[name] = _ManifestEntry(
            schema.toNullable().jsonValue(), file_format, list(partition_by), []
        )

    def drop(self, name: str) -> None:
        """Drop a table from this version. Its files are retained for earlier versions."""
        self._entries.pop(name, None)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as stored."""
        if name not in self:
            self.create(name, df.schema, partition_by)
        folder = self._write(name, df)
        self._add_folder(name, folder)
        self.appended.add(name)
        return self._read(name, [folder])

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Create or replace a table with the contents of ``df``."""
        self.create(name, df.schema, partition_by, file_format)
        self._add_folder(name, self._write(name, df))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def merge(
        self,
        name: str,
        df: DataFrame,
        delete_keys: DataFrame,
        partition_by: Sequence[str],
    ) -> None:
        """Delete stored rows that match ``delete_keys`` on all of its columns, then insert ``df``.

        Only partitions with deleted or inserted rows are rewritten. Partitions are calendar periods, so there are
        few enough to collect to the driver. Both inputs are read twice and should be cheap to compute.
        """
        if name not in self:
            self.replace(name, df, partition_by)
            return
        entry = self._entries[name]
        keys = delete_keys.columns
        if entry.partition_by != list(partition_by):
            raise ValueError(
                f"{name} is partitioned by {entry.partition_by}, not by {list(partition_by)}"
            )
        deletes = (
            delete_keys
            if set(partition_by) <= set(keys)
            else self[name].join(delete_keys, keys, "semi")
        )
        partition = concat_ws(
            "/", *(concat(lit(f"{column}="), column) for column in partition_by)
        )
        affected = {
            row[0]
            for row in deletes.select(partition)
            .union(df.select(partition))
            .distinct()
            .collect()
        }
        retained = self._read(name, self._take_out(name, affected)).join(
            delete_keys, keys, "anti"
        )
        self._add_folder(name, self._write(name, retained.unionByName(df)))

    def compact(self, name: str, after_version: int = 0) -> None:
        """Compact the folders written after ``after_version`` into one. Older folders are left unchanged."""
        entry = self._entries[name]
        older_folders = [
            folder
            for folder in entry.folders
            if _parse_version(folder) <= after_version
        ]
        newer_folders = [
            folder for folder in entry.folders if _parse_version(folder) > after_version
        ]
        if len(newer_folders) > 1:
            entry.folders = [
                *older_folders,
                self._write(name, self._read(name, newer_folders)),
            ]

    def publish(self) -> Snapshot:
        """Atomically commit the draft's changes and notes as a new version."""
        version = self.version + 1
        tables = {name: asdict(entry) for name, entry in self._entries.items()}
        manifest = json.dumps({"tables": tables, "notes": self.notes}, sort_keys=True)
        try:
            files.create_text_file(
                self.spark, self.store.manifest_path(version), manifest
            )
        except FileExistsError as error:
            raise PublishConflictError(
                f"{self.store.root} already has version {version}"
            ) from error
        return self.store.snapshot(version)

    def _add_folder(self, name: str, folder: str) -> None:
        self._entries[name].folders.append(folder)
        self._entries[name].revision = folder

    def _take_out(self, name: str, partitions: set[str]) -> list[str]:
        """Remove the given partitions from a table's manifest entry and return their folders."""
        retained_folders, removed_folders = [], []
        for folder in self.folders(name):
            leaves = self._leaves(name, folder)
            unaffected = [
                leaf for leaf in leaves if _parse_partition(leaf) not in partitions
            ]
            retained_folders += (
                [folder] if unaffected and unaffected == leaves else unaffected
            )
            removed_folders += [
                leaf for leaf in leaves if _parse_partition(leaf) in partitions
            ]
        self._entries[name].folders = retained_folders
        return removed_folders

    def _write(self, name: str, df: DataFrame) -> str:
        entry = self._entries[name]
        folder = f"write=v{self.version + 1}-{uuid4().hex}"
        path = f"{self.store.root}/{name}/{folder}"
        schema = StructType.fromJson(entry.schema)
        df = df.select(schema.names).to(schema)
        if entry.file_format == "csv":
            csv_files.write(df, path)
        elif entry.partition_by:
            # Rebalancing limits the files per partition while still splitting large partitions across tasks.
            df.hint("rebalance", *entry.partition_by).write.partitionBy(
                entry.partition_by
            ).parquet(path)
        else:
            df.write.parquet(path, compression="zstd")
        return folder
