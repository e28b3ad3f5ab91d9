"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Best-fit packing (Ding et al., ICML 2024) is sequential, so it is parallelized as a tree:

1. Pieces are hash-partitioned into groups of bounded size, so each group reflects the corpus's length distribution.
2. Each group packs its items with best-fit decreasing and emits the bins that are nearly full.
3. Underfull bins become the items of a parent group, which packs the bins of several children in the same way.

Only ids and lengths are shuffled through the tree.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from wardlight.llm.batches import (
    Batches,
    map_batches,
    pack_column,
    segment_positions,
    ship_library,
    slice_batches_by_bytes,
)
from wardlight.llm.documents import text_or_empty
from wardlight.llm.tokenizer import SLICE_BYTES, encoder_for, broadcast_tokenizer
from wardlight.operators.lookup import lookup_join
from wardlight.sources.scratch import materialize

DEFAULT_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0


@dataclass(frozen=True)
class PackingTreeConfig:
    """The shape of the packing tree, and the fill ratio at which a bin is emitted early.

    A group promotes at most ``group_items / fan_in`` of its emptiest bins and emits the rest unchanged. A parent
    therefore never receives more items than a leaf, even if none of the corpus's pieces can be combined.
    """

    group_items: int = 65_536
    fan_in: int = 16
    nearly_full: float = 0.99


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize into pieces: ``doc_id``, ``piece`` (0-based), ``start`` (token offset), ``length``, ``token_ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields one single-token piece. A document longer
    than ``capacity`` is split into full-length pieces, except that the first may be shorter. ``token_ids`` holds
    little-endian unsigned 32-bit integers. Duplicate rows are each split and packed.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                batch["text"], eos_id
            )
            lengths = np.diff(offsets)
            piece_counts = -(-lengths // capacity)
            row = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece = segment_positions(piece_counts)
            end = lengths[row] - (piece_counts[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "token_ids": pack_column(
                        ids.astype("<u4", copy=False),
                        np.append(offsets[row] + start, len(ids)),
                    ),
                }
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_batches(
        texts,
        tokenize_and_split,
        "piece int, start bigint, length bigint, token_ids binary",
        keep="doc_id",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    tree: PackingTreeConfig = PackingTreeConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows with a ``length`` between 1 and ``capacity``."""
    indexed_pieces = materialize(
        pieces.select(
            monotonically_increasing_id().alias("item"), struct("*").alias("row")
        )
    )
    short_pieces = indexed_pieces.select("item", "row.length").filter(
        col("length") < capacity
    )
    num_groups = max(1, math.ceil(short_pieces.count() / tree.group_items))
    assignments = _pack_level(
        short_pieces.withColumn("group", pmod(xxhash64("item"), num_groups)),
        num_groups,
        capacity,
        tree,
    )
    with_sequence_id = col("row").withField("sequence_id", coalesce("bin", "item"))
    packed_row = with_sequence_id.withField("offset", zeroifnull("offset"))
    return (
        lookup_join(indexed_pieces, assignments, "item")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into sequences: ``sequence_id``, ``length``, ``token_ids`` and ordered ``pieces``."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "token_ids")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(piece_struct)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "length",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin that fits it. Return each item's bin and offset."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    assignments, num_bins = [], 0
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        assignments.append((bin_id, capacity - free_space))
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    bins, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
    return bins, offsets


def _pack_level(
    items: DataFrame, num_groups: int, capacity: int, tree: PackingTreeConfig
) -> DataFrame:
    """Assign rows of ``item``, ``length`` and ``group`` a final ``bin`` (the id of its first item) and ``offset``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        is_promoted = bin_loads < tree.nearly_full * capacity
        is_promoted[
            np.argsort(bin_loads, kind="stable")[tree.group_items // tree.fan_in :]
        ] = False
        packed = {
            "item": ids,
            "group": group["group"],
            "bin": ids[offsets == 0][bins],
            "offset": offsets,
        }
        return pa.table(
            {**packed, "fill": bin_loads[bins], "handed_up": is_promoted[bins]}
        )

    ship_library(items.sparkSession)
    schema = "item bigint, group bigint, bin bigint, offset bigint, fill bigint, handed_up boolean"
    assignments = materialize(items.groupBy("group").applyInArrow(pack_group, schema))
    if num_groups == 1:
        return assignments.select("item", "bin", "offset")
    promoted_bins = assignments.filter("handed_up and offset = 0").selectExpr(
        "bin as item", "fill as length", f"group div {tree.fan_in} as group"
    )
    parent_assignments = _pack_level(
        promoted_bins, math.ceil(num_groups / tree.fan_in), capacity, tree
    ).toDF("bin", "outer_bin", "shift")
    return assignments.join(parent_assignments, "bin", "left").select(
        "item",
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + zeroifnull("shift")).alias("offset"),
    )
