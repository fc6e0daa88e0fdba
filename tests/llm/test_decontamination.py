"""Test Wu-Manber search and benchmark contamination detection against brute-force references."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillforge.llm.arrays import TextArray
from rillforge.llm.decontamination import (
    PART_BYTES,
    drop_contaminated,
    find_contamination,
)
from rillforge.llm.wu_manber import PatternSet
from rillforge.sources.tables import create_literal_df
from tests.llm.corpus import sort_rows, preserves_extra_columns

BENCHMARK_DDL = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) if item else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.fixture(scope="module")
def items(rows):
    tokenized_texts = [text.split() for _, text, _ in rows if text and len(text) > 400]
    passages = [
        ", ".join(words[5 : 5 + size])
        for size, words in enumerate(tokenized_texts[:22])
    ]
    edge_cases = [
        (30, None),
        (31, "?!"),
        (None, "A"),
        (32, "ab " * 12),
        (33, "a" * 9_000),
        (34, "a\xa0b"),
    ]
    return [*enumerate(passages), *edge_cases, (100, passages[20]), (20, passages[20])]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.text("ab", max_size=90),
    st.lists(st.tuples(st.integers(0, 99), st.integers(1, 70))),
)
def test_finds_all_pattern_occurrences(fragment, pattern_spans):
    text = (fragment * 4 + "c" + fragment * 3).encode()
    patterns = [
        text[start : start + size] or b"ca" for start, size in pattern_spans
    ] + [b"c" * 30]
    batches = PatternSet(TextArray.of(pa.array(patterns))).find(
        np.frombuffer(text, np.uint8)
    )
    assert sorted(match for batch in batches for match in zip(*batch, strict=True)) == [
        (start, pattern_id)
        for start in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 8_000])
def test_matches_are_independent_of_benchmark_partitioning(
    spark, docs, rows, items, part_bytes
):
    benchmark_df = create_literal_df(spark, items, BENCHMARK_DDL)
    result = find_contamination(docs, benchmark_df, part_bytes=part_bytes).collect()
    actual = [(row.doc_id, row.n_words, row.hit_words, row.item_ids) for row in result]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_overlap(text, items)) for doc_id, text, _ in rows
    )
    assert preserves_extra_columns(result)


def test_drop_contaminated_keeps_only_clean_rows(spark, docs, no_docs, rows, items):
    benchmark_df = create_literal_df(spark, items, BENCHMARK_DDL)
    expected = [row for row in rows if not brute_force_overlap(row[1], items)[1]]
    actual = drop_contaminated(docs, benchmark_df).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(rows)
    assert drop_contaminated(no_docs, benchmark_df).collect() == []
