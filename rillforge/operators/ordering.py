"""Row numbering, prefix sums and top-k that never process a whole table or group in one task.

A standard window sorts its entire partition in a single task. This module instead splits the sort
order into blocks, sums each block independently, and derives each block's starting offset from a
much smaller table of block totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillforge.sources.scratch import materialize

SortKey = Column | str

# A unique 64-bit key is split into 24 + 24 + 16 bits. This caps each block at 2**16 rows and each
# of the two windows over block totals at 2**24 rows, regardless of the key distribution.
_BLOCK_SHIFTS = (40, 16)


def sums_before_key(
    df: DataFrame,
    key: Sequence[str],
    sums: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``sums``, ordered by ``key`` per ``within`` group.

    ``key`` must be unique in its group and end in an integer column, which may have arbitrary gaps.
    Leading key columns must have low cardinality, such as a topic partition. Blocks are derived
    from the key alone, so the rows are shuffled once, with no sampling or materialization.
    """
    *leading_cols, last_col = key
    coarse, fine = (
        F.shiftright(F.col(last_col).cast("bigint"), bits) for bits in _BLOCK_SHIFTS
    )
    block_cols = {
        "_coarse": F.struct(*leading_cols, coarse.alias("bits")),
        "_fine": fine,
    }
    blocks_df = df.withColumns({**block_cols, **sums})
    return _sum_preceding(blocks_df, within, [*block_cols], [last_col], [*sums]).drop(
        *block_cols
    )


def sums_before(
    df: DataFrame,
    order_by: Sequence[SortKey],
    sums: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add exclusive prefix sums like :func:`sums_before_key`, for any ordering without ties.

    A distributed sort gives each row an increasing surrogate key. Range partitioning relies on
    sampling, so the keys are materialized to keep them stable across later reads and task retries.
    """
    keyed_df = df.orderBy(*within, *order_by).withColumn(
        "_key", F.monotonically_increasing_id()
    )
    return sums_before_key(materialize(keyed_df), ["_key"], sums, within).drop("_key")


def _sum_preceding(
    df: DataFrame,
    within: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[SortKey],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Replace ``sum_cols`` with exclusive prefix sums. ``block_cols`` go from coarse to fine."""
    if not block_cols:
        return df.withColumns(_window_sums(within, order_by, sum_cols))
    # A struct join key makes the join null-safe. The window leaves the rows partitioned and sorted
    # by that key, so the sort-merge join does not shuffle them again.
    join_key = F.struct(*within, *block_cols).alias("_block")
    totals_df = df.groupBy(*within, *block_cols).agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    offsets_df = _sum_preceding(
        totals_df, within, block_cols[:-1], block_cols[-1:], sum_cols
    )
    return (
        df.select("*", join_key)
        .withColumns(_window_sums(["_block"], order_by, sum_cols))
        .join(
            offsets_df.select(join_key, F.struct(*sum_cols).alias("_start")).hint(
                "merge"
            ),
            "_block",
        )
        .withColumns({c: F.col(c) + F.col(f"_start.{c}") for c in sum_cols})
        .drop("_block", "_start")
    )


def _window_sums(
    partition_by: Sequence[str], order_by: Sequence[SortKey], sum_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {c: F.coalesce(F.sum(c).over(preceding_window), F.lit(0)) for c in sum_cols}


def number_by_key(
    df: DataFrame,
    key: Sequence[str],
    name: str,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers, ordered by a unique integer key."""
    indexed_df = sums_before_key(df, key, {name: F.lit(1)}, within)
    return indexed_df.withColumn(name, F.col(name) + start)


def number_rows(
    df: DataFrame,
    order_by: Sequence[SortKey],
    name: str,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers for any ordering without ties."""
    indexed_df = sums_before(df, order_by, {name: F.lit(1)}, within)
    return indexed_df.withColumn(name, F.col(name) + start)


def in_first_half(df: DataFrame, key: str) -> Column:
    """Return a predicate for the first half of the rows (rounded up) by a unique integer key."""
    keys_df = df.select(key)
    midpoint = (keys_df.count() + 1) // 2
    cutoff_row = (
        number_by_key(keys_df, [key], "place")
        .filter(F.col("place") == midpoint)
        .first()
    )
    return F.col(key) <= cutoff_row[key] if cutoff_row else F.lit(True)


def top_rows(
    df: DataFrame, order_by: Sequence[SortKey], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with their 1-based rank in ``place``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so hot keys are cheap.
    """
    candidates_df = df if within else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return candidates_df.withColumn("place", row_number).filter(F.col("place") <= k)
