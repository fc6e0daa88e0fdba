"""Shared helpers for corpus operators: document keys, materialisation and bounded sampling.

A document table has an integer ``doc_id`` and a ``text`` column. Operators that compare documents
identify them by :func:`document_key`, so null or duplicate ids never conflate two texts. Operators
that return input rows pack them into a struct, so extra columns cannot cause name collisions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rillforge.sources.scratch import materialize

KEY_TYPE = "struct<id: bigint, tag: int>"
NULL_ID_SENTINEL = 2**63 - 1

_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shingle aggregations have more groups per task than the fast hash map's default capacity.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
}
_BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"
_FILTER_BITS_PER_KEY = 16
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, _UPPER, _UPPER.lower())


def document_key() -> Column:
    """Build a key that identifies documents and sorts by id (nulls last), then by text hash."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    # Match the stored key type exactly so that joins need no cast and can reuse partitioning.
    return F.struct(doc_id, F.hash(text_or_empty())).cast(KEY_TYPE)


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(NULL_ID_SENTINEL))


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast."""
    return df.hint("merge")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded_keys``, deduplicated by key."""
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return select_documents(keyed_docs, excluded_keys, listed=False).select("row.*")


def select_documents(keyed_docs: DataFrame, keys: DataFrame, listed: bool) -> DataFrame:
    """Return one row per ``key`` present in ``keys``, or absent from it if ``listed`` is false.

    This avoids a semi or anti join because Spark would push it below the key projection and
    then rehash the full text for every sort comparison.
    """
    key_flags = keys.select("key").distinct().withColumn("listed", F.lit(True))
    flagged = keyed_docs.join(hint_merge_join(key_flags), "key", "left")
    return (
        flagged.filter(F.isnotnull("listed") == listed)
        .drop("listed")
        .dropDuplicates(["key"])
    )


def uniform(*cols: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring or unsetting each one on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared scratch directory and have Spark clean up its shuffle files.

    Peak disk usage of a multi-step job is then that of its largest step, not the sum of all steps.
    """
    with configured(df.sparkSession, _MATERIALISE_CONF):
        return materialize(df)


def store_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Materialise ``df`` with :func:`store` and also return aggregate metrics over its rows."""
    # An Observation would avoid this scan, but in Spark 4.1 it leaves the session unserializable,
    # which breaks scoring for any MLlib classifier fitted later in the same session.
    stored_df = store(df)
    return (
        stored_df,
        stored_df.agg(*(expr.alias(name) for name, expr in metrics.items())).first(),
    )


def bloom_filter_settings(spark: SparkSession, num_keys: int) -> dict[str, str]:
    """Return runtime Bloom filter settings for a sort-merge join against ``num_keys`` keys.

    The filter drops most non-matching rows before the shuffle. Spark caps it at ``maxNumBits``
    (8 MiB by default). Below one bit per key, it would drop too few rows to be worth building.
    """
    if not 0 < num_keys <= int(spark.conf.get(f"{_BLOOM_FILTER}.maxNumBits")):
        return {}
    return {
        f"{_BLOOM_FILTER}.expectedNumItems": str(num_keys),
        f"{_BLOOM_FILTER}.maxNumItems": str(num_keys),
        f"{_BLOOM_FILTER}.numBits": str(num_keys * _FILTER_BITS_PER_KEY),
        # The key count already justifies the filter, so disable Spark's file size heuristics.
        f"{_BLOOM_FILTER}.creationSideThreshold": str(sys.maxsize),
        f"{_BLOOM_FILTER}.applicationSideScanSizeThreshold": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


def bounded_sample(
    df: DataFrame, sample_key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` rows by lowest uniform ``sample_key``."""
    candidates = df.filter(sample_key < 2 * max_rows / max(total_rows, 1))
    # Duplicate rows share a sample key, so a heavily duplicated table may have no candidates.
    if total_rows > 2 * max_rows and not candidates.isEmpty():
        df = candidates
    return df.orderBy(sample_key).limit(max_rows)
