"""Deterministic random splits based on a hash of the seed and each row's key.

``randomSplit`` assigns rows by their position in a partition, so its result depends on the file
layout and can change when a task is retried. Hashing avoids both problems and requires no sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def assign_split(
    key_cols: Sequence[str], weights: Sequence[float], seed: int
) -> Column:
    """Assign each row a 1-based split number, with probability proportional to ``weights``."""
    if not weights or min(weights) <= 0:
        raise ValueError(f"Shares must be positive, not {weights}")
    # The top 53 bits of the hash fit exactly in a double and are uniform in [0, 1) once scaled.
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(
        2**53
    )
    split = F.lit(1)
    for boundary in accumulate(weights[:-1]):
        split += (uniform_hash >= boundary / sum(weights)).cast("int")
    return split


def assign_train_test(
    key_cols: Sequence[str], seed: int, test_fraction: float = 0.2
) -> Column:
    """Label each row as ``train`` or ``test``."""
    split = assign_split(key_cols, (1 - test_fraction, test_fraction), seed)
    return F.when(split == 1, TRAIN).otherwise(TEST)
