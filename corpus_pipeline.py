"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
return a subset of their input rows, preserving extra columns. Every stage handles nulls, duplicate
rows and empty input; see the individual operators' docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillforge.llm.decontamination import drop_contaminated
from rillforge.llm.exact_dedup import drop_exact_duplicates
from rillforge.llm.frames import store
from rillforge.llm.jaccard_join import drop_near_duplicates
from rillforge.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from rillforge.llm.policy import MIN_QUALITY, SOURCE_WEIGHTS, trusted_documents
from rillforge.llm.quality import drop_low_quality, fit_quality_model
from rillforge.llm.tables import BENCHMARK, DOCUMENTS, LABELS


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    model = fit_quality_model(docs, trusted_documents(LABELS.read(spark, sf_dir)))
    return drop_low_quality(docs, model, MIN_QUALITY)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by word n-gram similarity and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; ``copy_no`` numbers the copies."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising each stage's output in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
