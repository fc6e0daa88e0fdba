"""Check token counts against the Hugging Face tokenizers library."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rillforge.llm import queries
from rillforge.llm.arrays import TextArray
from rillforge.llm.policy import TOKENIZER_FILE
from rillforge.llm.tables import DOCUMENTS
from rillforge.llm.token_counts import UnsupportedTokenizer, count_tokens, load_counter
from tests.llm.corpus import sort_rows, preserves_extra_columns

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 'stmd1²é日!😀",
    "re",
    "ll",
    "  ",
    "'S",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def by_library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_counts_match_reference_tokenizer_for_arbitrary_text(path, by_library, texts):
    counts = load_counter(path).count(TextArray.of(pa.array(texts)))
    assert counts.to_pylist() == [by_library(text) for text in texts]


def test_whole_tokens_excludes_vocab_entries_unreachable_by_merges(path, tmp_path):
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    config["added_tokens"] = []
    config["model"]["vocab"] = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    counter = load_counter(str(tmp_path / "tiny.json"))
    assert counter.whole_tokens.to_pylist() == [b"a", b"ab", b"b", b"bc", b"c"]
    assert counter.count(TextArray.of(pa.array(["abc", "ab"]))).to_pylist() == [2, 1]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(UnsupportedTokenizer):
        load_counter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_tokens_for_each_edge_case_row(docs, no_docs, rows, path, by_library):
    actual = count_tokens(docs, path).collect()
    expected = [(doc_id, by_library(text)) for doc_id, text, _ in rows]
    assert sort_rows((row.doc_id, row.n_tokens) for row in actual) == sort_rows(
        expected
    )
    assert preserves_extra_columns(actual)
    assert count_tokens(no_docs, path).collect() == []


def test_report_matches_reference_tokenizer(spark, sample_dir, by_library):
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            num_tokens := by_library(row.text),
            num_tokens > 1024,
        )
        for row in DOCUMENTS.read(spark, sample_dir).collect()
    ]
    assert sort_rows(queries.token_counts(spark, sample_dir).collect()) == sort_rows(
        expected
    )
