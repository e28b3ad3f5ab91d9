"""Read tables from either a versioned store or a plain folder of ``<table>.parquet`` datasets."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlight.schema import TABLES
from wardlight.sources import files
from wardlight.sources.store import MissingTable, Snapshot, Store

Tables = Mapping[str, DataFrame]


class TableFolder(Mapping[str, DataFrame]):
    """The Parquet tables in a folder, read with their declared schemas to avoid schema inference."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTable(name, self.folder)
        return self.spark.read.schema(TABLES[name].ddl).parquet(self.path(name))

    def __contains__(self, name: object) -> bool:
        return name in TABLES and files.exists(self.spark, self.path(name))

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


StoredTables = Snapshot | TableFolder


def open_tables(spark: SparkSession, location: str) -> StoredTables:
    """Return the tables at a location, keyed by name. A store is opened at its latest version."""
    store = Store(spark, location)
    version = store.latest_version()
    return store.snapshot(version) if version else TableFolder(spark, location)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read several tables from one location, all at the same version."""
    tables = open_tables(spark, location)
    return [tables[name] for name in names]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return open_tables(spark, location)[name]


def fingerprint_files(spark: SparkSession, patterns: Sequence[str]) -> str:
    """Return a fingerprint of the files' paths, sizes and modification times, without reading their contents."""
    files.require_paths(spark, patterns)
    listing = spark.read.format("binaryFile").load(list(patterns))
    return listing.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def fingerprint_tables(tables: StoredTables, names: Sequence[str]) -> str:
    """Return a fingerprint that changes whenever any of the named tables changes."""
    if isinstance(tables, Snapshot):
        return repr(tables.revisions(names))
    return fingerprint_files(tables.spark, [tables.path(name) for name in names])
