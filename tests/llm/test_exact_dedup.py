"""Tests for the cuckoo hash index and exact deduplication."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillforge.llm import exact_dedup
from rillforge.llm.cuckoo import CuckooTable
from rillforge.llm.exact_dedup import (
    DigestIndex,
    compute_digests,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_indexed_duplicates,
)
from rillforge.llm.frames import store
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    preserves_extra_columns,
    make_rows_from_texts,
    rank,
)
from tests.support.counters import counting
from tests.support.settings import session_settings


def group_ids_by_content(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return {content: sorted(ids, key=rank) for content, ids in groups.items()}


def test_cuckoo_table_tracks_inserts_and_deletes_across_resizes():
    rng = np.random.default_rng(4)
    keys = rng.integers(2**63, size=(6_000, 4)).astype("<u8")
    # Force collisions: these keys differ only in bits that the filter ignores.
    keys[1:4, 1:3] = keys[0, 1:3]
    table, expected_counts = CuckooTable.empty(buckets=1), Counter()
    for step in range(12):
        indices = np.append(rng.integers(len(keys), size=1_500), step % 4)
        if step % 3 == 2:
            table.delete(keys[indices], np.ones_like(indices))
            expected_counts -= Counter(indices)
        else:
            table.insert(keys[indices], np.ones_like(indices))
            expected_counts += Counter(indices)
        stored_counts = {key.tobytes(): count for key, count in table.entries if count}
        assert stored_counts == {
            keys[i].tobytes(): count for i, count in expected_counts.items()
        }
        assert table.may_hold(keys[list(expected_counts)]).all()
    assert len(table.fingerprints) == 8_192
    assert (
        table.may_hold(rng.integers(2**63, size=(50_000, 4)).astype("<u8")).mean()
        < 0.001
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_finds_duplicates_by_content_despite_hash_collisions(
    docs, rows, colliding, monkeypatch
):
    if colliding:
        original = exact_dedup.digest_of
        monkeypatch.setattr(
            exact_dedup, "digest_of", lambda text: original(F.substring(text, 1, 1))
        )
    expected = [
        (doc_id, ids[0], len(ids), i == 0, hashlib.sha256(hash_input.encode()).digest())
        for content, ids in group_ids_by_content(rows).items()
        for hash_input in [content[:1] if colliding else content]
        for i, doc_id in enumerate(ids)
    ]
    actual_df = find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "digest"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_shuffles_only_duplicate_texts_at_most_twice(spark):
    # Use random hex strings so that shuffle compression does not reduce the byte count.
    texts = [random.Random(seed).randbytes(10_000).hex() for seed in range(180)]
    docs = store(make_documents_df(spark, make_rows_from_texts(texts + texts[:20])))
    with counting(spark) as metrics:
        actual = find_exact_duplicates(docs).collect()
    assert Counter(row.group_size for row in actual) == {1: 160, 2: 40}
    assert 0 < metrics.bytes_shuffled < 2.5 * 40 * len(texts[0])


@pytest.mark.parametrize("filter_bits", ["1", "64", "65536"])
def test_groups_nulls_and_duplicates_for_any_bloom_filter_size(
    spark, rows, filter_bits
):
    expected = [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in group_ids_by_content(rows).values()
        for i, doc_id in enumerate(ids)
    ]
    conf = {"spark.sql.optimizer.runtime.bloomFilter.maxNumBits": filter_bits}
    with session_settings(spark, conf):
        actual_df = find_exact_duplicates(store(make_documents_df(spark, rows)))
    actual_df = actual_df.select("doc_id", "keep_id", "group_size", "kept")
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_keeps_one_row_per_distinct_text(docs, no_docs, rows):
    deduped = drop_exact_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduped) == Counter(
        ids[0] for ids in group_ids_by_content(rows).values()
    )
    assert preserves_extra_columns(deduped)
    assert find_exact_duplicates(no_docs).collect() == []


def test_saved_index_retains_digest_until_last_document_is_deleted(spark, tmp_path):
    initial_df = make_documents_df(
        spark, make_rows_from_texts(["one  text", "one text", "other"])
    )
    added_df = make_documents_df(spark, [(7, "third", "web")])
    DigestIndex.empty(spark, 10).insert(compute_digests(initial_df)).save(
        str(tmp_path / "index")
    )
    index = DigestIndex.load(spark, str(tmp_path / "index")).insert(
        compute_digests(added_df)
    )
    index = index.delete(compute_digests(initial_df.filter("doc_id != 1")))

    incoming_df = make_documents_df(
        spark, make_rows_from_texts(["other", "one\ntext", "third", "new"])
    )
    assert index.hits(compute_digests(incoming_df)).count() == 2
    indexed_df = initial_df.filter("doc_id = 1").union(added_df)
    assert sort_rows(
        find_indexed_duplicates(incoming_df, index, indexed_df).collect()
    ) == [(1, 1), (2, 7)]
