"""Exact token counts for byte-level BPE, with a fast path for single-token words.

BPE never merges across pre-tokens, so a text's count is the sum of its pre-tokens' counts. Each
vocabulary entry is encoded on its own up front, and those that encode to one token are guaranteed
to count as 1 wherever they appear as a pre-token. Tasks look pre-tokens up in that set and run BPE
merges only for the rest. No shuffle is required.
"""

from __future__ import annotations

import functools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillforge.errors import JobError
from rillforge.llm.arrays import TextArray, lengths_to_offsets
from rillforge.llm.frames import text_or_empty
from rillforge.llm.tasks import map_texts

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes (after the apostrophe) that the byte-level pre-tokenizer splits off.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_BLOCK_BYTES = 2**22
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_BYTES = 48


class UnsupportedTokenizer(JobError):
    """Raised when a tokenizer file does not define a plain byte-level BPE tokenizer."""


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text`` as encoded by ``tokenizers``.

    No special tokens are added, and a special token's string inside a text counts as that token.
    Null and empty texts have 0 tokens; invalid UTF-8 bytes count as replacement characters.
    Rows are counted independently, including duplicates, and an existing ``n_tokens`` is replaced.
    The tokenizer file is read on the driver and broadcast; its vocabulary is fixed.
    """
    counter = docs.sparkSession.sparkContext.broadcast(load_counter(tokenizer_path))
    text = F.make_valid_utf8(text_or_empty())
    counts = map_texts(
        text, lambda texts: counter.value.count(texts), "bigint", _BLOCK_BYTES
    )
    return docs.withColumn("n_tokens", counts)


@functools.cache
def load_counter(tokenizer_path: str) -> TokenCounter:
    """Validate a ``tokenizers`` JSON file and build its token counter, cached per process."""
    config_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model.get("dropout")
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    ):
        raise UnsupportedTokenizer(
            f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
        )
    special_tokens = [token["content"].encode() for token in config["added_tokens"]]
    return TokenCounter(Tokenizer.from_str(config_json), special_tokens)


def _build_byte_char_map() -> dict[int, int]:
    """Map space and non-printable bytes to their vocabulary code points; others are unchanged."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: 256 + index for index, byte in enumerate(remapped_bytes)}


class TokenCounter:
    """Counts tokens using a precomputed single-token set and a per-worker cache for other words."""

    def __init__(self, tokenizer: Tokenizer, special_tokens: list[bytes]) -> None:
        self._tokenizer = tokenizer
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._spelling = _build_byte_char_map()
        self._merged: dict[bytes, int] = {}
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self._ascii_classes = self._classes_of(np.arange(128)).tobytes() + bytes(128)
        self.whole_tokens = pa.array(
            [*self._prove_whole_tokens(), *special_tokens], pa.large_binary()
        )

    def _prove_whole_tokens(self) -> list[bytes]:
        """Return the vocabulary entries that encode to exactly one token.

        Vocabulary membership is not enough: the BPE merges must also produce the entry.
        """
        model = self._tokenizer.model
        char_to_byte = {character: byte for byte, character in self._spelling.items()}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        single_tokens = (
            entry for entry in vocabulary if len(model.tokenize(entry)) == 1
        )
        return sorted(
            entry.translate(char_to_byte).encode("latin-1") for entry in single_tokens
        )

    def count(self, texts: TextArray) -> pa.Array:
        """Return the number of tokens in each text."""
        bounds = self._pre_token_bounds(texts)
        pre_tokens = TextArray(texts.data, bounds).to_arrow().dictionary_encode()
        needs_merge = pc.invert(pc.is_in(pre_tokens.dictionary, self.whole_tokens))
        counts = np.ones(len(needs_merge), np.int64)
        counts[np.asarray(needs_merge)] = self._merge(
            pre_tokens.dictionary.filter(needs_merge)
        )
        cumulative_counts = lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])
        return pa.array(
            np.diff(cumulative_counts[np.searchsorted(bounds, texts.offsets)])
        )

    def _merge(self, pre_tokens: pa.Array) -> list[int]:
        if len(self._merged) > _WORD_CACHE_SIZE:
            self._merged.clear()
        model, cache = self._tokenizer.model, self._merged

        def count_and_cache(word: bytes) -> int:
            count = len(
                model.tokenize(word.decode("latin-1").translate(self._spelling))
            )
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = count
            return count

        return [
            cache.get(word) or count_and_cache(word) for word in np.asarray(pre_tokens)
        ]

    def _pre_token_bounds(self, texts: TextArray) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the end offset of the last."""
        data = texts.data
        classes = self._byte_classes(texts.data)
        special_spans = self._special_spans(texts)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[texts.offsets] = is_boundary[special_spans.ravel()] = True

        # A pre-token is a run of one character class. The last whitespace character before a run is
        # split from any preceding whitespace, and joins the run if it is a plain space.
        is_start, size = is_boundary.copy(), len(data[1:])
        is_start[1 : size + 1] |= classes[1:] != classes[:-1]
        before_run = (
            (classes[:-1] == _SPACE)
            & (classes[1:] != _SPACE)
            & ~is_boundary[1 : size + 1]
        )
        is_start[:size] |= before_run
        is_start[1 : size + 1] &= ~(before_run & (data[:-1] == ord(" ")))
        for last in np.flatnonzero(before_run & (data[:-1] >= 0x80)):
            is_start[last], is_start[last - 1 - (data[last - 1] < 0xC0)] = False, True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        for start, stop in special_spans:
            is_start[start + 1 : stop] = False
        return np.flatnonzero(is_start)

    def _special_spans(self, texts: TextArray) -> np.ndarray:
        raw, spans = texts.data.tobytes(), []
        pattern = re.compile(b"|".join(map(re.escape, self._specials)))
        if self._specials and pattern.search(raw):
            for start, stop in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
                spans += [match.span() for match in pattern.finditer(raw, start, stop)]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._ascii_classes), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the pre-tokenizer, to match its Unicode version."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ):
            matches = (
                char_class
                for char_class, probe in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes[code_points]
