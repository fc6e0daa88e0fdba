"""Run vectorized code in Spark's Python workers on bounded-size batches of a partition."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillforge.llm.arrays import TextArray, bounded_slices, run_starts

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[object]

BLOCK_BYTES = 2**19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23


def _configure_session(spark: SparkSession) -> None:
    """Cap Arrow batch size for long texts, and let workers import this package if not installed."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_texts(
    text: Column,
    func: Callable[[TextArray], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF to blocks of whole texts, treating null as empty."""

    def apply_to_blocks(values: pa.Array) -> pa.Array:
        texts = TextArray.of(values)
        blocks = bounded_slices(texts.offsets, block_bytes)
        return pa.concat_arrays([func(texts[rows]) for rows in blocks])

    _configure_session(SparkSession.active())
    return F.arrow_udf(apply_to_blocks, return_type)(text)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches and cast its output to the ``ddl`` schema."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_and_cast(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), names=schema.names).cast(arrow_schema)

    _configure_session(df.sparkSession)
    return df.mapInArrow(apply_and_cast, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Batches], Iterable[Columns]],
    ddl: str,
    order_by: Sequence[Column | str] = (),
    groups: int | None = None,
) -> DataFrame:
    """Like :func:`map_batches`, but per group of integer ``keys``, streamed in ``order_by`` order.

    If the key ranges from 0 to ``groups - 1``, pass ``groups`` to assign groups to partitions
    round-robin.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in itertools.pairwise([*run_starts(*columns), len(batch)]):
                yield tuple(column[start] for column in columns), batch[start:stop]

    def apply_to_groups(batches: Batches) -> Iterator[Columns]:
        for key, group in itertools.groupby(split_by_key(batches), itemgetter(0)):
            yield from func(key, map(itemgetter(1), group))

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        df.repartitionById(min(groups, num_partitions), *keys)
        if groups
        else df.repartition(*keys)
    )
    return map_batches(
        partitioned.sortWithinPartitions(*keys, *order_by), apply_to_groups, ddl
    )
