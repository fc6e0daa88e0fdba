"""Check external suffix sorting and substring deduplication against brute-force references."""

import hashlib
import itertools
import os
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillforge.llm import queries
from rillforge.llm.induced_sort import sorted_suffixes
from rillforge.llm.spill import Workspace
from rillforge.llm.suffix_dedup import ShardingConfig, remove_repeats
from rillforge.llm.tables import DOCUMENTS
from tests.llm.corpus import sort_rows, preserves_extra_columns, rank

REPETITIVE_BYTES = st.lists(
    st.builds(
        lambda chunk, repeats: chunk.encode() * repeats,
        st.text("abc"),
        st.integers(1, 9),
    )
).map(b"".join)


def brute_force_suffix_dedup(rows, length):
    """Yield the document ID, removed byte spans and remaining bytes for each row."""
    first_seen = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: rank(row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen.setdefault(data[start : start + length], doc_id) != doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            itertools.compress(data, (not is_removed for is_removed in removal_mask))
        )


@settings(max_examples=120, deadline=None, database=None)
@given(
    st.binary() | REPETITIVE_BYTES,
    st.sampled_from([1, 7, 50]),
    st.sampled_from([5, 40, 10_000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, text, limit, capacity
):
    workspace = Workspace(str(tmp_path_factory.getbasetemp()), capacity)
    blocks = list(sorted_suffixes(np.frombuffer(text, np.uint8), limit, workspace))
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [b"", *(text[start : start + limit] for start in expected_order)]
    assert [
        position for positions, _ in blocks for position in positions
    ] == expected_order
    assert [length for _, lcp in blocks for length in lcp] == [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)
    ]


def test_peak_sort_memory_is_well_below_suffix_array_size(tmp_path):
    half = np.random.default_rng(8).integers(97, 123, 200_000, np.uint8)
    text = np.concatenate([half, half])
    tracemalloc.start()
    blocks = sorted_suffixes(text, 50, Workspace(str(tmp_path), capacity=4_000))
    num_repeats = sum(int((lcp == 50).sum()) for _, lcp in blocks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_repeats == len(half) - 49
    assert peak_bytes < 12 * len(text) / 2


@pytest.mark.parametrize(
    ("length", "sharding"),
    [(50, ShardingConfig(memory_tuples=900)), (13, ShardingConfig(shard_bytes=3_000))],
)
def test_removes_previously_seen_substrings_from_edge_case_rows(
    docs, rows, length, sharding
):
    deduped = remove_repeats(docs, length, sharding).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed], row.kept) for row in deduped
    ]
    assert sort_rows(actual) == sort_rows(brute_force_suffix_dedup(rows, length))
    assert preserves_extra_columns(deduped)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeats(no_docs).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    rows = DOCUMENTS.read(spark, sample_dir).collect()
    expected = [
        (
            doc_id,
            len(remaining) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in brute_force_suffix_dedup(rows, 50)
        for num_removed in [sum(end - start for start, end in spans)]
    ]
    assert sort_rows(queries.repeated_bytes(spark, sample_dir).collect()) == sort_rows(
        expected
    )
