"""Skew-aware joins against a computed lookup table whose size is not known in advance.

The lookup table is materialized and measured first, and broadcast only if it is small. Otherwise both sides are
shuffled, and keys that exceed the average partition size are salted. The result is the same either way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wardlight.session import get_shuffle_partitions
from wardlight.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.wardlight.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20
_SLOT_BYTES = 8

# Split hot keys into salt buckets smaller than an average partition, since several may hash to the same partition.
_SALTS_PER_SHARE = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    uses: str | None = None,
) -> DataFrame:
    """Materialize ``lookup_df`` and join ``df`` with it on the column ``key``.

    ``uses`` names a column of ``lookup_df`` holding the approximate number of ``df`` rows per key. Without it,
    skew handling is left to adaptive query execution.
    """
    return lookup_join_materialized(df, materialize(lookup_df), key, how, uses)


def lookup_join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    uses: str | None = None,
) -> DataFrame:
    """Like ``lookup_join``, for a lookup table that is already cheap to re-read."""
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    if uses is None:
        return df.join(lookup_df, key, how)
    return _salted_join(df, lookup_df, key, how, uses)


def lookup_join_with_skew_detection(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Like ``lookup_join_materialized``, for a lookup table without key frequencies.

    If the lookup table is too large to broadcast, the keys of ``df`` are counted and only matching lookup rows are
    joined. ``counted_in`` is an optional DataFrame with the same keys, row for row, that is cheaper to scan.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    key_counts = (
        (df if counted_in is None else counted_in)
        .groupBy(key)
        .agg(F.count("*").alias("_uses"))
    )
    return lookup_join(df, lookup_df.join(key_counts, key), key, how, "_uses").drop(
        "_uses"
    )


def _is_broadcastable(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum(
        _estimate_size_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        total_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return coalesce(total_bytes, slot_bytes)
    return slot_bytes


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, uses: str
) -> DataFrame:
    """Join with hot keys salted and their lookup rows replicated once per salt.

    Null keys are also salted if the join type keeps them. They never match, so they need no replication.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    salt_counts = _compute_hot_key_salt_counts(lookup_df, key, uses, num_partitions)
    if not salt_counts and how in ("inner", "left_semi"):
        return df.join(lookup_df, key, how)
    num_salts = lit(1)
    for count in set(salt_counts.values()):
        num_salts = when(
            xxhash64(key).isin(
                [key_hash for key_hash in salt_counts if salt_counts[key_hash] == count]
            ),
            count,
        ).otherwise(num_salts)
    salted_df = df.withColumn(
        "_salt",
        spark_partition_id() % when(isnull(key), num_partitions).otherwise(num_salts),
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _compute_hot_key_salt_counts(
    lookup_df: DataFrame, key: str, uses: str, num_partitions: int
) -> dict[int, int]:
    """Map the hash of each hot key to its salt count, a power of two proportional to the key's frequency.

    A key is hot if it exceeds the average partition size. There are fewer than ``num_partitions`` such keys,
    and together they have only a few salts per partition.
    """
    rows_per_partition = max(
        1, (lookup_df.agg(F.sum(uses)).first()[0] or 0) / num_partitions
    )
    hot_keys = (
        lookup_df.filter(col(uses) > rows_per_partition)
        .select(xxhash64(key), uses)
        .collect()
    )
    return {
        key_hash: min(
            num_partitions,
            2 ** math.ceil(math.log2(_SALTS_PER_SHARE * count / rows_per_partition)),
        )
        for key_hash, count in hot_keys
    }
