"""Language-agnostic text statistics: byte and word composition, and repetition."""

from __future__ import annotations

import string

import numpy as np

from rillforge.llm.arrays import TextArray, TokenizedTexts, combined_hash, run_starts

_BYTE_KINDS = {
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~" + bytes(range(9)),
}
_MEMBERSHIP = np.array(
    [[byte in members for members in _BYTE_KINDS.values()] for byte in range(256)],
    float,
)

STATISTICS = (
    "log_words",
    *_BYTE_KINDS,
    "one_byte_words",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_phrases",
)

# Smoothing terms added to the denominators to stabilize the ratios of very short texts.
_EXTRA_BYTES = 20
_EXTRA_WORDS = 4
_NGRAM_WORDS = 3
_ROW_SHIFT = np.uint64(40)


def text_statistics(texts: TextArray) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. All columns but the first are ratios."""
    histograms = [
        np.bincount(texts.text(row), minlength=256) for row in range(len(texts))
    ]
    byte_ratios = (
        np.array(histograms) @ _MEMBERSHIP / (texts.lengths + _EXTRA_BYTES)[:, None]
    )

    words = TokenizedTexts.of(texts)
    lengths, hashes = words.lengths, words.hashes()
    word_masks = [
        lengths == 1,
        lengths <= 3,
        lengths > 16,
        hashes == np.roll(hashes, 1),
    ]
    counts = [
        np.add.reduceat(mask & (lengths > 0), words.first_slots[:-1])
        for mask in word_masks
    ]
    counts.append(_count_repeated_ngrams(words, hashes))
    word_ratios = np.column_stack(counts) / (words.counts + _EXTRA_WORDS)[:, None]
    return np.column_stack([np.log1p(words.counts), byte_ratios, word_ratios])


def _count_repeated_ngrams(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    columns, counts = words.shingles(hashes, _NGRAM_WORDS)
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    ngram_keys = np.sort(
        rows << _ROW_SHIFT | combined_hash(columns) >> (64 - _ROW_SHIFT)
    )
    return counts - np.bincount(rows[run_starts(ngram_keys)].astype(np.int64))
