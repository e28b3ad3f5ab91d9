import csv
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import create_df, rows, write_tables
from wardlight.sources import csv_files
from wardlight.sources.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_path,
    temporary_tables,
)
from wardlight.sources.store import PublishConflictError, Store
from wardlight.sources.tables import open_tables


def local_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_draft_is_not_visible_until_published(spark, store):
    store.publish({"a": spark.range(1)})
    draft = store.draft()
    draft.append("a", spark.range(1, 3))
    draft.replace("b", spark.range(5))
    assert draft["a"].count() == 3
    assert {name: df.count() for name, df in store.snapshot().items()} == {"a": 1}
    draft.publish()
    assert {name: df.count() for name, df in store.snapshot().items()} == {
        "a": 3,
        "b": 5,
    }
    assert store.snapshot(1)["a"].count() == 1


def test_publish_is_atomic_when_one_table_fails(spark, store):
    store.publish({"a": spark.range(1)})
    with pytest.raises(PySparkException, match="on purpose"):
        store.publish(
            {
                "a": spark.range(9),
                "b": spark.range(1).selectExpr("int(raise_error('on purpose')) as x"),
            }
        )
    assert list(store.snapshot()) == ["a"]
    assert store.snapshot()["a"].count() == 1


def test_second_concurrent_publish_raises_conflict(spark, store):
    first, second = store.draft(), store.draft()
    first.replace("a", spark.range(1))
    second.replace("b", spark.range(1))
    first.publish()
    with pytest.raises(PublishConflictError):
        second.publish()
    assert list(store.snapshot()) == ["a"]


def test_merge_rewrites_only_changed_partitions(spark, store):
    draft = store.draft()
    draft.replace(
        "t", spark.range(4).selectExpr("id", "int(id) as month"), partition_by=["month"]
    )
    original_partitions = set(draft.partitions("t"))
    upserts = spark.createDataFrame([(0, 1)], "id long, month int")
    draft.merge("t", upserts, spark.createDataFrame([(0,), (2,)], "id long"), ["month"])
    assert rows(draft["t"]) == [(0, 1), (1, 1), (3, 3)]
    assert [
        Path(folder).name for folder in original_partitions & set(draft.partitions("t"))
    ] == ["month=3"]
    assert len(draft.partitions("t")) == 2


def test_compaction_preserves_rows_and_partitions(spark, store):
    draft = store.draft()
    for start in (0, 2):
        draft.append(
            "t",
            spark.range(start, start + 2).selectExpr("id", "id % 2 as month"),
            partition_by=["month"],
        )
    draft.compact("t")
    assert rows(draft["t"]) == [(0, 0), (1, 1), (2, 0), (3, 1)]
    assert len(draft.partitions("t")) == 2


def test_unused_folders_are_reported_but_not_deleted(spark, store):
    old_snapshot = store.publish({"a": spark.range(1), "b": spark.range(1)})
    store.publish({"a": spark.range(2)})
    store.draft().replace("unpublished", spark.range(1))
    assert store.unused_folders(oldest_version=1) == []
    assert [
        urlparse(path).path for path in store.unused_folders(oldest_version=2)
    ] == old_snapshot.paths("a")
    assert old_snapshot["a"].count() == 1


def test_store_supports_special_characters_in_path(spark, tmp_path):
    draft = Store(spark, str(tmp_path / "ward 7, 50% é")).draft()
    draft.replace(
        "t", spark.range(2).selectExpr("id", "int(id) as month"), partition_by=["month"]
    )
    draft.publish()
    assert rows(draft.store.snapshot()["t"]) == [(0, 0), (1, 1)]


def test_open_tables_accepts_plain_folder_or_store(spark, store, tmp_path):
    doctors = [(1, "Dee Dale")]
    store.publish({"doctor": create_df(spark, "doctor", doctors)})
    for location in (store.root, write_tables(tmp_path / "plain", doctor=doctors)):
        tables = open_tables(spark, location)
        assert list(tables) == ["doctor"]
        assert rows(tables["doctor"]) == doctors


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    unscoped_files = local_files(materialize(spark.range(3)))
    with temporary_tables(spark):
        scoped_files = local_files(materialize(spark.range(3)))
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in unscoped_files + scoped_files
    )
    assert all(file.exists() for file in unscoped_files)
    assert not any(file.exists() for file in scoped_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark, "table")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random strings from characters that CSV writers and readers often mishandle.
    rng, alphabet = random.Random(3), "a,\"\\\n\r \t\0#'é😀\ufeff\u2028\x85"
    expected = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3))
        for _ in range(5000)
    ]
    df = spark.createDataFrame(expected, "a string, b string, c string")
    csv_files.write(df, str(tmp_path / "out"))
    assert rows(
        csv_files.read_typed(spark, [str(tmp_path / "out")], df.schema)
    ) == sorted(expected)

    csv_reader_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == ["a", "b", "c"]
        csv_reader_rows += map(tuple, records)
    assert sorted(csv_reader_rows) == sorted(expected)


def test_iteration_checkpoints_are_deleted_and_kept_result_remains_readable(spark):
    with temporary_tables(spark) as keep:
        checkpoint = IterationCheckpoint(spark)
        first = checkpoint.replace(spark.range(3))
        second = checkpoint.replace(first.selectExpr("id + 1 as id"))
        assert not any(file.exists() for file in local_files(first))
        result = keep(second)
    assert not any(file.exists() for file in local_files(second))
    assert rows(result) == [(1,), (2,), (3,)]
