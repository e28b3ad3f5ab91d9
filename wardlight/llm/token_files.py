"""Count tokens per document in flat, unindexed token files.

Each file is an array of fixed-width token ids in which a separator id ends each document. Files of any size are
split into blocks, and each block is scanned for separators in one vectorised comparison. A document can span any
number of blocks, so a prefix scan over per-block summary rows gives each block the number of preceding documents
and the end offset of the last one.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from wardlight.llm.batches import Batches, map_batches
from wardlight.operators.lookup import lookup_join
from wardlight.operators.ordered import running_max, running_sum, with_window_columns
from wardlight.session import get_shuffle_partitions
from wardlight.sources.scratch import materialize

BLOCK_TOKENS = 4 << 20


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified Spark path to an Arrow filesystem and path, so that tasks can read byte ranges."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """List the full ``path`` and ``n_bytes`` of each file in a directory or matching a glob, without opening it."""
    listing = spark.read.format("binaryFile").load(location)
    return listing.select("path", col("length").alias("n_bytes"))


def count_tokens(
    files: DataFrame,
    separator_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens in each document.

    Returns ``path``, ``doc_no`` (0-based within the file), ``start`` (token offset), ``n_tokens`` and ``terminated``.

    ``files`` has the schema returned by ``list_token_files``, and ``dtype`` is the NumPy dtype of the token ids.
    Separators are not counted, so two consecutive ones yield an empty document. Tokens after a file's last separator
    form a document that is not ``terminated``; documents never span files. Empty files and rows with nulls are
    skipped, and a file listed twice is read once. A file size that is not a multiple of the id width raises an error.
    """
    bytes_per_token = np.dtype(dtype).itemsize

    def find_document_ends(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_pylist():
                if block["n_bytes"] % bytes_per_token:
                    raise ValueError(
                        f"{block['path']} does not hold a whole number of {bytes_per_token}-byte ids."
                    )
                block_start = block["block"] * block_tokens
                filesystem, path = resolve_arrow_path(block["path"])
                with filesystem.open_input_file(path) as file:
                    read_size = min(
                        block_tokens * bytes_per_token,
                        block["n_bytes"] - block_start * bytes_per_token,
                    )
                    ids = np.frombuffer(
                        file.read_at(read_size, block_start * bytes_per_token),
                        dtype,
                        read_size // bytes_per_token,
                    )
                ends = block_start + np.flatnonzero(ids == separator_id)
                if (block_start + len(ids)) * bytes_per_token == block[
                    "n_bytes"
                ] and ids[-1] != separator_id:
                    ends = np.append(ends, block_start + len(ids))
                yield pa.RecordBatch.from_pylist([{**block, "ends": ends}])

    last_block = expr(f"(n_bytes - 1) div {block_tokens * bytes_per_token}")
    blocks = (
        files.select("path", col("n_bytes").cast("bigint"))
        .filter("path is not null and n_bytes > 0")
        .distinct()
        .withColumn("block", explode(sequence(lit(0), last_block)))
        .repartition(get_shuffle_partitions(files.sparkSession), "path", "block")
    )
    scanned_blocks = materialize(
        map_batches(
            blocks,
            find_document_ends,
            "path string, n_bytes bigint, block bigint, ends array<bigint>",
        )
    )
    return _merge_blocks(
        scanned_blocks.withColumn("key", struct("path", "block")), bytes_per_token
    )


def _merge_blocks(blocks: DataFrame, bytes_per_token: int) -> DataFrame:
    summaries = materialize(
        blocks.select(
            "key",
            "path",
            "block",
            size("ends").alias("n_ends"),
            array_max("ends").alias("last_end"),
        )
    )
    prefix_columns = {
        "docs_before": running_sum("n_ends", include_own=False),
        "end_before": running_max("last_end", include_own=False),
    }
    block_offsets = with_window_columns(
        summaries, ["path"], ["block"], prefix_columns
    ).select("key", *prefix_columns)

    def build_document_struct(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), col("end_before"), lit(-1)) + 1
        return struct(
            (col("docs_before") + index).alias("doc_no"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end * bytes_per_token < col("n_bytes")).alias("terminated"),
        )

    return lookup_join(blocks, block_offsets, "key", "inner").select(
        "path", inline(transform("ends", build_document_struct))
    )
