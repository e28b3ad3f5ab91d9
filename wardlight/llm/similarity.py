"""When two documents count as near duplicates."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardlight.llm.hamming_index import MultiIndex


@dataclass(frozen=True)
class JaccardSimilarity:
    """Their sets of ``shingle_words``-word shingles share at least ``percent`` of their union.

    The tests use whole numbers, so a pair exactly at the threshold is similar. They take numbers, arrays or columns.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must be from 10 to 100."
            )

    @cached_property
    def index(self) -> MultiIndex:
        return MultiIndex.for_similarity(self.percent / 100)

    def is_enough(self, part, whole):
        return 100 * part >= self.percent * whole

    def allows_sizes(self, one, other):
        return self.is_enough(one, other) & self.is_enough(other, one)

    def holds(self, shared, one_size, other_size):
        return self.is_enough(shared, one_size + other_size - shared)

    def holds_between(self, one: np.ndarray, other: np.ndarray) -> bool:
        return self.holds(
            len(np.intersect1d(one, other, assume_unique=True)), len(one), len(other)
        )
