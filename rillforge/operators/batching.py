"""Split ordered rows into numbered, fixed-size batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.operators.ordering import sums_before_key


def assign_batches(
    df: DataFrame,
    key_cols: Sequence[str],
    size: int,
    row_offset: int = 0,
    counted: Column | None = None,
) -> DataFrame:
    """Add a 1-based ``batch_id`` and 1-based position in the batch (``place``), in key order.

    ``row_offset`` resumes the numbering after that many earlier rows. Rows where ``counted`` is
    false are assigned to the current batch but do not count towards its size.
    """
    if size < 1:
        raise ValueError(f"A batch needs room for at least one row, not {size}")
    weight = F.lit(1) if counted is None else counted.cast("int")
    index_sql = f"(_earlier + {row_offset:d})"
    columns = {
        "batch_id": F.expr(f"{index_sql} div {size:d} + 1"),
        "place": F.expr(f"{index_sql} % {size:d} + 1"),
    }
    return (
        sums_before_key(df, key_cols, {"_earlier": weight})
        .withColumns(columns)
        .drop("_earlier")
    )
