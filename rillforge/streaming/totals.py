"""Maintain grouped counts and sums incrementally, without rescanning the source table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.schema import RecordSchema
from rillforge.streaming.tables import IncrementTable

# Values share a partial sum only if their magnitudes are within this factor of each other.
_MAGNITUDE_STEP = 1000.0


class RunningTotals:
    """Maintains each group's ``row_count`` and measure sums as rows are added and retracted.

    A very large erroneous value causes precision loss in a floating-point sum, and retracting it
    does not restore the lost digits. Each group therefore keeps one partial sum per magnitude
    bucket, and a partial sum is dropped when its last row is retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        by: RecordSchema,
        measures: Sequence[str],
    ) -> None:
        self._by = by.names
        self._measures = measures
        measures_ddl = ", ".join(f"{name} double" for name in measures)
        ddl = f"{by.ddl}, magnitudes array<bigint>, row_count bigint, {measures_ddl}"
        self._partials = IncrementTable(spark, folder, ddl)

    def update(
        self, increment: int, added_df: DataFrame, retracted_df: DataFrame
    ) -> DataFrame:
        """Apply an increment idempotently and return the totals as of that increment."""
        partials_df = (
            self._partials.latest(before=increment)
            .unionByName(self._signed(added_df, 1))
            .unionByName(self._signed(retracted_df, -1))
        )
        remaining_df = self._sum(partials_df, "magnitudes").filter(
            F.col("row_count") > 0
        )
        self._partials.write(increment, remaining_df)
        return self._sum(self._partials.read([increment]))

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        magnitudes = [
            F.floor(F.log(_MAGNITUDE_STEP, F.abs(name))) for name in self._measures
        ]
        return df.select(
            *self._by,
            F.array(*magnitudes).alias("magnitudes"),
            F.lit(sign).alias("row_count"),
            *((F.col(name) * sign).alias(name) for name in self._measures),
        )

    def _sum(self, partials_df: DataFrame, *extra_group_columns: str) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("row_count", *self._measures)]
        return partials_df.groupBy(*self._by, *extra_group_columns).agg(*sum_exprs)
