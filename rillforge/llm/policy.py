"""Shared settings for the corpus reports and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.llm.url_filter import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (1, 2, 3)


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the quality model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Return the ids of the quality model's positive examples, excluding the holdout set."""
    return labels.filter((F.col("quality") == 1) & ~held_out()).select("doc_id")
