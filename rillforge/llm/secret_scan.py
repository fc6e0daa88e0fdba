"""Detect secrets in text using known patterns and a randomness score for long tokens.

Regex patterns match secrets with a known format. Every long token that they do not fully cover is
scored by the log-likelihood ratio of two character-level Markov models, one of random strings and
one of ordinary identifiers. Scanning takes a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.llm.arrays import (
    TextArray,
    lists_by_row,
    lengths_to_offsets,
    concat_ranges,
)
from rillforge.llm.frames import store
from rillforge.llm.markov import RatioModel, fit_ratio_model
from rillforge.llm.tasks import map_texts

RANDOM_KIND = "random"
MODEL_ORDER = 2
MODEL_GRAMS = 50_000
MIN_TOKEN_LENGTH = 8

_TOKEN_BYTES = (string.ascii_letters + string.digits + "+/_-").encode()
_TOKEN_BYTE_TABLE = bytes(byte in _TOKEN_BYTES for byte in range(256))
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_BLOCK_BYTES = 2**22


@dataclass(frozen=True)
class SecretPattern:
    """A rule that finds secrets in the leftmost non-overlapping matches of ``regex``.

    The secret is the capture ``group``, which must be at least ``min_length`` long. The reported
    span is that group or, if ``whole_match`` is set, the entire match, such as an assignment
    including its keyword.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)


def fit_secret_model(samples: DataFrame) -> RatioModel:
    """Fit a model on ``text`` samples: random strings if ``flagged``, otherwise identifiers."""
    return fit_ratio_model(store(samples), MODEL_ORDER, MODEL_GRAMS)


def find_secrets(
    docs: DataFrame,
    model: RatioModel,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    min_probability: float = 0.99,
    min_token_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    Offsets are 0-based code point positions with an exclusive end. Spans are sorted by start, then
    by pattern order, and spans of different kinds may overlap. A token of at least
    ``min_token_length`` characters that the patterns do not fully cover is reported as ``random``
    if the model scores it at least ``min_probability``. Shorter tokens are more prone to false
    positives. Null and empty texts have no secrets. Rows are scanned independently, and an existing
    ``secrets`` column is overwritten.
    """
    if min_token_length < 1:
        raise ValueError("The minimum token length must be at least 1")
    min_log_odds = math.log(min_probability / (1 - min_probability))
    sc = docs.sparkSession.sparkContext
    scanner = sc.broadcast(_Scanner(patterns, model, min_log_odds, min_token_length))
    spans = map_texts(
        F.col("text"),
        lambda texts: scanner.value.scan(texts),
        _SPANS_SCHEMA,
        _BLOCK_BYTES,
    )
    return docs.withColumn("secrets", spans)


def mask_secrets(scanned_docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace the ``secrets`` in each ``text`` with ``mask``, merging overlapping spans."""
    text = F.col("text")

    def mask_span(acc, span):
        masked_segment = F.concat(
            F.substring(text, acc["end"] + 1, span["start"] - acc["end"]), F.lit(mask)
        )
        segment = F.when(span["start"] >= acc["end"], masked_segment).otherwise("")
        end = F.greatest(acc["end"], span["end"].cast("int"))
        return F.struct(F.concat(acc["text"], segment).alias("text"), end.alias("end"))

    def append_remainder(acc):
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    initial_state = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return scanned_docs.withColumn(
        "text", F.aggregate("secrets", initial_state, mask_span, append_remainder)
    )


@dataclass(frozen=True)
class _Scanner:
    patterns: Sequence[SecretPattern]
    model: RatioModel
    min_log_odds: float
    min_token_length: int

    def scan(self, texts: TextArray) -> pa.Array:
        raw_bytes = texts.data.tobytes()
        pattern_spans = list(self._matches(texts, raw_bytes))
        spans = sorted(
            [*pattern_spans, *self._random_tokens(texts, raw_bytes, pattern_spans)]
        )
        starts, kind_ids, ends = np.array(spans, np.int64).reshape(-1, 3).T

        rows = texts.rows_at(starts)
        byte_offsets = np.stack([texts.offsets[rows], starts, ends])
        continuation_offsets = np.flatnonzero(texts.data & 0xC0 == 0x80)
        row_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        kind_names = pa.array(
            [*(pattern.kind for pattern in self.patterns), RANDOM_KIND]
        ).take(kind_ids)
        columns = [
            kind_names,
            pa.array(starts - row_starts),
            pa.array(ends - row_starts),
        ]
        span_structs = pa.StructArray.from_arrays(columns, ["kind", "start", "end"])
        return lists_by_row(rows, span_structs, len(texts))

    def _matches(
        self, texts: TextArray, raw_bytes: bytes
    ) -> Iterator[tuple[int, int, int]]:
        for kind_id, pattern in enumerate(self.patterns):
            regex = re.compile(pattern.regex.encode())
            # Prefilter with Arrow's regex engine: it gives no offsets, but rejects most texts much faster.
            for row in np.flatnonzero(
                pc.match_substring_regex(texts.to_arrow(), pattern.regex)
            ):
                for match in regex.finditer(raw_bytes, *texts.offsets[row : row + 2]):
                    if (
                        match.end(pattern.group) - match.start(pattern.group)
                        >= pattern.min_length
                    ):
                        start, end = match.span(
                            0 if pattern.whole_match else pattern.group
                        )
                        yield start, kind_id, end

    def _random_tokens(
        self,
        texts: TextArray,
        raw_bytes: bytes,
        pattern_spans: list[tuple[int, int, int]],
    ) -> list[tuple[int, int, int]]:
        match_mask = bytearray(len(raw_bytes))
        for start, _, end in pattern_spans:
            match_mask[start:end] = b"\1" * (end - start)
        long_tokens = _find_long_tokens(texts, raw_bytes, self.min_token_length)
        candidate_spans = [
            span for span in long_tokens if match_mask.find(0, *span) >= 0
        ]
        starts, ends = np.array(candidate_spans, np.int64).reshape(-1, 2).T
        tokens = TextArray(
            texts.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
        is_random = self.model.log_odds(self.model.ratios(tokens)) >= self.min_log_odds
        return [
            (starts[i], len(self.patterns), ends[i]) for i in np.flatnonzero(is_random)
        ]


def _find_long_tokens(
    texts: TextArray, raw_bytes: bytes, min_length: int
) -> Iterator[tuple[int, int]]:
    token_mask = raw_bytes.translate(_TOKEN_BYTE_TABLE)
    min_run = b"\1" * min_length
    for end, text_end in zip(
        texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True
    ):
        while (start := token_mask.find(min_run, end, text_end)) >= 0:
            end = token_mask.find(0, start, text_end)
            end = text_end if end < 0 else end
            yield start, end
