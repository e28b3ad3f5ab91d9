"""Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) for signatures within a small Hamming distance.

A signature is split into chunks. By the pigeonhole principle, two signatures within ``max_distance`` have some chunk
with at most ``errors`` mismatches. Each chunk produces one bucket key for every way of omitting that many positions,
so the two signatures are guaranteed to share a key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size, zip_with

from wardlight.llm.batches import Batches, map_batches
from wardlight.llm.shingles import mix64
from wardlight.operators.lookup import lookup_join


@dataclass(frozen=True)
class MultiIndex:
    chunks: int
    chunk_length: int
    errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_probability: float = 1e-5
    ) -> MultiIndex:
        """Return the index with the fewest chunks that meets ``miss_probability``.

        A miss occurs when two MinHash signatures with the given Jaccard similarity exceed ``max_distance``.
        """
        chunk_length = min(8, max(2, round(1 / max(1 - similarity, 0.01))))
        indexes = (cls(n_chunks, chunk_length) for n_chunks in count(1))
        return next(
            index
            for index in indexes
            if index.miss_probability(similarity) <= miss_probability
        )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        return sum(
            math.comb(self.length, distance)
            * (1 - similarity) ** distance
            * similarity ** (self.length - distance)
            for distance in range(self.max_distance + 1, self.length + 1)
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a matrix of bucket keys with one row per signature."""
        chunks = signatures.astype(np.uint64).reshape(
            -1, self.chunks, self.chunk_length
        )
        keys = []
        for combination_index, positions in enumerate(
            combinations(range(self.chunk_length), self.chunk_length - self.errors)
        ):
            key = mix64(
                np.arange(self.chunks, dtype=np.uint64)
                + (combination_index * self.chunks + 1)
            )
            for position in positions:
                key = mix64(key + chunks[:, :, position])
            keys.append(key)
        return np.hstack(keys).view(np.int64)

    def is_near(self, left: Column, right: Column) -> Column:
        mismatches = F.filter(
            zip_with(left, right, lambda x, y: x != y), lambda is_mismatch: is_mismatch
        )
        return size(mismatches) <= self.max_distance

    def near_matrix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate ``is_near`` pairwise between the rows of two signature matrices."""
        distance = np.zeros((len(left), len(right)), np.uint16)
        for left_values, right_values in zip(left.T, np.ascontiguousarray(right.T)):
            distance += left_values[:, None] != right_values
        return distance <= self.max_distance


def find_shared_buckets(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Return the members of every multi-node bucket, given materialized rows of ``node`` and ``signature``.

    Each row has ``key``, ``node``, the bucket's ``size`` and its minimum node, ``pivot``. Any two nodes with
    signatures within ``max_distance`` share a bucket. Buckets are counted, not collected, so they can be of any size.
    """

    def explode_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys = index.keys(batch["signature"].flatten().to_numpy())
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                }
            )

    keys = map_batches(
        nodes.select("node", "signature"), explode_keys, "key bigint, node bigint"
    )
    buckets = keys.groupBy("key").agg(
        F.count("*").alias("size"), F.min("node").alias("pivot")
    )
    return lookup_join(keys, buckets.filter("size > 1"), "key", "inner", uses="size")
