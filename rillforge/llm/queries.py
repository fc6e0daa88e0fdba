"""Full-table reports over a corpus directory, using each operator's standard settings."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillforge.llm.decontamination import find_contamination
from rillforge.llm.exact_dedup import find_exact_duplicates
from rillforge.llm.frames import text_or_empty
from rillforge.llm.jaccard_join import cluster_documents
from rillforge.llm.line_dedup import dedup_lines
from rillforge.llm.mixing import assign_cyclic_weights, plan_mix
from rillforge.llm.policy import (
    CONTEXT_TOKENS,
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    URL_RULES,
    held_out,
    trusted_documents,
)
from rillforge.llm.quality import score_quality
from rillforge.llm.secret_samples import generate_labelled_samples
from rillforge.llm.secret_scan import (
    KNOWN_PATTERNS,
    RANDOM_KIND,
    find_secrets,
    fit_secret_model,
)
from rillforge.llm.suffix_dedup import remove_repeats
from rillforge.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from rillforge.llm.token_counts import count_tokens
from rillforge.llm.url_filter import classify_urls


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by the longest matching rule, or a model trained on matched URLs."""
    pages = PAGES.read(spark, data_dir).select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(DOCUMENTS.read(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, excluding holdout labels from training."""
    trusted = trusted_documents(LABELS.read(spark, data_dir))
    return score_quality(DOCUMENTS.read(spark, data_dir), trusted).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = DOCUMENTS.read(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    exploded_plan = plan.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows")))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return exploded_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the retained id, size and digest of its exact-duplicate group."""
    return find_exact_duplicates(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of known-pattern spans, and all spans.

    A known pattern's span covers its whole match, so an assignment starts at its keyword.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    patterns = [replace(pattern, whole_match=True) for pattern in KNOWN_PATTERNS]
    scanned_docs = find_secrets(
        docs, fit_secret_model(generate_labelled_samples(docs)), patterns
    )

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scanned_docs.select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in KNOWN_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(DOCUMENTS.read(spark, data_dir).select("doc_id", "text"))
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return deduplicated.select("doc_id", n_removed, "removed_lines", "text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes removed as 50-byte repeats of earlier documents, and hash the remaining text."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeats(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        F.aggregate(
            span_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using word 5-grams and a 0.8 Jaccard threshold."""
    return cluster_documents(DOCUMENTS.read(spark, data_dir))
