"""Find near-duplicate documents with a Jaccard similarity join on word shingles (n-grams).

Texts are split on ASCII whitespace and ASCII letters are lowercased. Identical word sequences are
deduplicated first. An LSH forest generates candidates from the rest, and their shingle sets are
compared exactly. Pairs are never materialised: candidates are packed into size-bounded blocks, and
each task compares two blocks, emitting each text's link count and one edge that keeps its cluster
connected. A text is shuffled only to blocks that contain one of its candidates, so sparse
neighbourhoods stay cheap and very large ones are spread across many tasks. Oversized buckets of
texts that only share a template are pruned beforehand by counting the shingles unique to each text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.llm.arrays import (
    TextArray,
    TokenizedTexts,
    combined_hash,
    lengths_to_offsets,
    run_starts,
)
from rillforge.llm.components import find_connected_components
from rillforge.llm.frames import (
    KEY_TYPE,
    document_key,
    hint_merge_join,
    doc_id_from_key,
    select_documents,
    store,
    exclude_documents,
)
from rillforge.llm.lsh_forest import LshForest
from rillforge.llm.tasks import Batches, Columns, map_groups, map_texts

_SKETCH_SCHEMA = "struct<digest: binary, words: bigint, signature: binary>"
# Each text counts as at least this many words, which also bounds the number of texts per block.
_MIN_WORDS = 256
_SHINGLE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and the target recall for pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    forest: LshForest = LshForest()
    block_words: int = 200_000


def cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per input row.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact
    duplicates. A cluster is a connected component of these links, and ``class_id`` is its smallest
    id. A text shorter than the shingle size forms a single shingle, so all texts without words,
    including nulls, are duplicates of each other. Null ids sort last, and identical rows count as
    duplicates. Other columns are ignored, and an empty input produces an empty result.
    """
    return _classes(docs, similarity).select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        doc_id_from_key(F.col("root")).alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id, unchanged, in each :func:`cluster_documents` cluster."""
    return exclude_documents(
        docs, store(_classes(docs, similarity).filter("key != root"))
    )


def _classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("key"), "text")
    sketch = map_texts(
        F.col("text"),
        lambda texts: _compute_sketches(texts, similarity),
        _SKETCH_SCHEMA,
    )
    sketches = store(
        keyed_docs.select("key", sketch.alias("sketch")).select("key", "sketch.*")
    )
    distinct_texts = store(
        sketches.groupBy("digest", "words").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )
    signatures = sketches.select("key", "signature").join(
        hint_merge_join(distinct_texts), "key", "left_semi"
    )
    buckets = similarity.forest.buckets(
        signatures, similarity.threshold, similarity.recall
    )
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("key").alias("head"), F.count("*").alias("size")
    )
    members = store(
        buckets.join(hint_merge_join(store(bucket_stats.filter("size > 1"))), "bucket")
    )
    candidates = store(select_documents(keyed_docs, members, listed=True))
    assignments = _assign_blocks(
        _prune_isolated_candidates(members, candidates, similarity),
        distinct_texts,
        similarity.block_words,
    )
    links = store(_compare_blocks(candidates, assignments, similarity))

    roots = find_connected_components(links.select("key", "anchor")).withColumnRenamed(
        "node", "key"
    )
    link_counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    linked_texts = (
        distinct_texts.join(link_counts.join(roots, "key", "left"), "key", "left")
        .select(
            "digest",
            F.coalesce("root", "key").alias("root"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    return sketches.join(store(linked_texts), "digest", "left").select(
        "key",
        F.coalesce("root", "key").alias("root"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _compute_sketches(texts: TextArray, similarity: SimilarityConfig) -> pa.Array:
    words = TokenizedTexts.of(texts)
    columns, counts = words.shingles(words.hashes(), similarity.shingle_words)
    signatures = similarity.forest.sign(combined_hash(columns), counts)
    digests = [
        hashlib.sha256(words.texts.text(row)).digest() for row in range(len(texts))
    ]
    fields = [digests, words.counts, [signature.tobytes() for signature in signatures]]
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields)), ["digest", "words", "signature"]
    )


def _prune_isolated_candidates(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove texts from oversized buckets if they cannot have a match in any of those buckets.

    To match, the fraction of a text's shingles shared with other texts in oversized buckets must
    reach the similarity threshold.
    """
    is_oversized = F.col("size") * _MIN_WORDS > similarity.block_words
    if members.filter(is_oversized).isEmpty():
        return members

    def hash_shingles(texts: TextArray) -> pa.Array:
        words = TokenizedTexts.of(texts)
        columns, counts = words.shingles(words.hashes(), similarity.shingle_words)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), combined_hash(columns).view(np.int64)
        )

    docs = select_documents(candidates, members.filter(is_oversized), listed=True)
    docs = docs.select(
        "key", map_texts(F.col("text"), hash_shingles, "array<bigint>").alias("grams")
    )
    doc_info = F.struct("key", F.size("grams").alias("grams")).alias("holder")
    shingles = docs.select(doc_info, F.explode(F.array_distinct("grams")).alias("gram"))
    doc_freqs = shingles.groupBy("gram").agg(
        F.min("holder").alias("holder"), F.count("*").alias("n")
    )
    unique_counts = (
        doc_freqs.filter("n = 1").groupBy("holder.key", "holder.grams").count()
    )
    shared_fraction = (F.col("grams") - F.col("count")) / F.col("grams")
    isolated_keys = store(
        unique_counts.filter(shared_fraction < similarity.threshold).select("key")
    )
    remaining_members = members.filter(is_oversized).join(
        isolated_keys, "key", "left_anti"
    )
    return remaining_members.unionByName(members.filter(~is_oversized))


def _assign_blocks(
    members: DataFrame, distinct_texts: DataFrame, block_words: int
) -> DataFrame:
    """Assign each text a ``block``, with one row per ``other`` block containing a candidate match.

    Texts are grouped by the smallest key in their buckets, and each group is hash-partitioned into
    blocks of about ``block_words`` words.
    """
    grouped_texts = store(
        members.groupBy("key")
        .agg(F.min("head").alias("leader"), F.collect_list("bucket").alias("buckets"))
        .join(distinct_texts.select("key", "words", "copies"), "key")
    )
    total_words = F.sum(F.greatest("words", F.lit(_MIN_WORDS)))
    block_counts = store(
        grouped_texts.groupBy("leader").agg(
            F.ceil(total_words / block_words).alias("parts")
        )
    )
    block_id = F.xxhash64("leader", F.pmod(F.xxhash64("key"), F.col("parts"))).alias(
        "block"
    )
    assignments = grouped_texts.join(block_counts, "leader").select(
        "key", "copies", block_id, F.explode("buckets").alias("bucket")
    )
    bucket_blocks = store(
        assignments.select("bucket", F.col("block").alias("other")).distinct()
    )
    return store(
        assignments.join(hint_merge_join(bucket_blocks), "bucket")
        .drop("bucket")
        .distinct()
    )


def _compare_blocks(
    candidates: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each matched text's ``links`` count and local root (``anchor``) per block pair.

    ``seats`` holds the block assignments from :func:`_assign_blocks`.
    """

    def compare_pair(block_ids: tuple, batches: Batches) -> Iterator[Columns]:
        batch = pa.concat_batches(list(batches))
        if len(batch) < 2:
            return
        sides = [
            np.flatnonzero(batch["block"].to_numpy() == block_id)
            for block_id in block_ids
        ]
        left, right = _find_similar_pairs(
            TextArray.of(batch["text"]), *sides, similarity
        )
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        link_counts = np.bincount(src, batch["copies"].to_numpy()[dst], len(batch))
        linked = np.flatnonzero(link_counts)
        roots = _find_local_roots(len(batch), src, dst)
        yield batch["key"].take(linked), batch["key"].take(roots[linked]), link_counts[
            linked
        ]

    pair_cols = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    assigned_docs = candidates.join(hint_merge_join(seats), "key").withColumns(
        pair_cols
    )
    return map_groups(
        assigned_docs,
        [*pair_cols],
        compare_pair,
        f"key {KEY_TYPE}, anchor {KEY_TYPE}, links bigint",
    )


def _find_similar_pairs(
    texts: TextArray, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of ``left`` and ``right`` texts that meet the Jaccard threshold.

    Shingles are dictionary-encoded from their words, so hash collisions cannot affect the result.
    """
    words = TokenizedTexts.of(texts)
    columns, counts = words.shingles(words.codes(), similarity.shingle_words)
    shingles = np.column_stack(columns).view(np.uint8)
    shingle_keys = TextArray(
        shingles.ravel(), np.arange(0, shingles.size + 1, shingles.shape[1])
    )
    codes = (
        shingle_keys.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    postings = np.sort(codes * len(texts) + np.repeat(np.arange(len(texts)), counts))
    codes, text_ids = np.divmod(postings[run_starts(postings)], len(texts))
    sizes = np.bincount(text_ids)

    shared = np.bincount(codes) > 1
    text_ids = text_ids[shared[codes]]
    codes = (np.cumsum(shared) - 1)[codes[shared[codes]]]
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, shared.sum(), _SHINGLE_BATCH_SIZE):
        chunk = slice(*np.searchsorted(codes, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros((len(texts), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[text_ids[chunk], codes[chunk] - start] = 1
        overlap += incidence[left] @ incidence[right].T

    is_similar = (
        overlap / (sizes[left, None] + sizes[right] - overlap) >= similarity.threshold
    )
    rows, cols = np.nonzero(
        np.triu(is_similar, 1) if np.array_equal(left, right) else is_similar
    )
    return left[rows], right[cols]


def _find_local_roots(num_texts: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each text's connected component within one block pair."""
    roots = np.arange(num_texts)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
