"""File stream sources and a sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardlight.schema import TABLES
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.scratch import temporary_tables
from wardlight.sources.store import Draft, Store

# Partition column for streaming output tables: the first day of a UTC month.
MONTH = "month_start"

# By default, Spark skips new files that are over a week older than the newest one, which can happen in a backfill.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_parquet_stream(
    spark: SparkSession, base_path: str, name: str, max_batch_bytes: int = 2**38
) -> DataFrame:
    """Read the file or directory at ``<base_path>/<name>.parquet`` as a stream with the table's declared schema."""
    reader = spark.readStream.schema(TABLES[name].ddl).options(
        **MAX_FILE_AGE_OPTIONS, maxBytesPerTrigger=max_batch_bytes
    )
    # A streaming source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{base_path.rstrip('/')}/{{{name}.parquet}}")


@dataclass(frozen=True)
class Sink:
    """A stream's target store and trigger. Without an ``interval``, the stream processes available data and stops.

    Each batch adds a directory to the tables it appends to. Compaction is tiered: every ``compact_every`` versions,
    those directories are merged into one, and every ``compact_every`` merged directories are merged again. A table's
    directory count and the number of rewrites per row therefore grow logarithmically with the number of batches.
    """

    store: Store
    interval: str | None = None
    compact_every: int = 16

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError("compact_every must be at least 2")

    def start(
        self,
        name: str,
        stream: DataFrame,
        apply_batch: Callable[[Draft, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the stream ``name``, calling ``apply_batch`` to write each micro-batch to a draft.

        The batch ID is committed together with the batch's tables, so a batch replayed after a restart
        is detected. The checkpoint is stored under the store's root and must be kept with the store.
        """
        note_key = f"stream:{name}"
        checkpoint = f"{self.store.root}/_streams/{name}"
        if note_key in self.store.snapshot().notes and not files.exists(
            self.store.spark, checkpoint
        ):
            raise RuntimeError(
                f"Stream {name} has published before, but its checkpoint is gone"
            )

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            draft = self.store.draft()
            last_batch_id = draft.notes.get(note_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of stream {name} is older than its tables"
                )
            if batch_id == last_batch_id:
                # A stateful stream commits its state only when the batch is consumed.
                batch.write.format("noop").mode("append").save()
                return
            with temporary_tables(draft.spark):
                apply_batch(draft, batch)
            self._compact(draft)
            draft.notes[note_key] = batch_id
            draft.publish()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(publish_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def _compact(self, draft: Draft) -> None:
        version, span = draft.version + 1, 1
        while version % (span * self.compact_every) == 0:
            span *= self.compact_every
        if span > 1:
            run_concurrently(
                draft.spark,
                [
                    partial(draft.compact, name, version - span)
                    for name in draft.appended
                ],
            )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def filter_nearby_months(table: DataFrame, days: DataFrame, reach: int) -> DataFrame:
    """Prune a table to the month partitions within ``reach`` days of any date in the single-column ``days``."""
    months_expr = f"explode(sequence(trunc(day - {reach}, 'month'), day + {reach}, interval 1 month))"
    month_rows = (
        days.toDF("day").distinct().selectExpr(months_expr).distinct().collect()
    )
    return table.filter(col(MONTH).isin([row[0] for row in month_rows]))
