"""Binary string classification using the likelihood ratio of two character-level models.

Each class has a variable-order Markov model over UTF-8 bytes, smoothed by Witten-Bell
interpolation. Spark counts the n-grams of all labelled strings. The model keeps only frequent
n-grams, so contexts are long where the data is dense and short elsewhere. The probability mass of a
pruned n-gram backs off to the next shorter context. A model that grows with its input is stored in
a table and applied one shard at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillforge.llm.arrays import (
    TextArray,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from rillforge.llm.frames import store, uniform
from rillforge.llm.logistic import fit_logistic
from rillforge.llm.tasks import BLOCK_BYTES, Batches, Columns, map_batches, map_texts

MAX_GRAMS = 200_000
PART_GRAMS = 1_000_000
MIN_COUNT = 5
CALIBRATION_SHARE = 0.2

# An n-gram is packed into an integer as 9-bit digits, with the last symbol in the lowest bits.
# Each digit is 1 to 256 for a byte, or this string boundary marker.
_BOUNDARY = 257
_DIGIT_BITS = 9
_MAX_ORDER = 6
# A context's suffix is its last two symbols, packed into an integer below this value.
_NUM_CONTEXT_SUFFIXES = 2 ** (2 * _DIGIT_BITS)
# Resolution and clipping bound of the score histogram used for calibration.
_BINS_PER_UNIT = 200
_SCORE_BOUND = 25.0


@dataclass(frozen=True)
class MarkovModel:
    """An interpolated n-gram model.

    P(symbol | context) = n-gram share + context escape probability * P(symbol | shorter context).
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def of(cls, order: int, table: pa.Table) -> MarkovModel:
        table = table.sort_by("gram")
        ngrams = table["gram"].to_numpy()
        shares = table["share"].to_numpy()
        context_starts = run_starts(ngrams >> _DIGIT_BITS)
        escapes = 1 - np.add.reduceat(shares, context_starts)
        return cls(
            order, ngrams, shares, ngrams[context_starts] >> _DIGIT_BITS, escapes
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each full-length n-gram's last symbol given its context."""
        probabilities = np.full(len(ngrams), 1 / _BOUNDARY)
        for mask in _ngram_masks(self.order):
            suffixes = ngrams & mask
            probabilities *= _look_up(
                self.contexts, self.escapes, suffixes >> _DIGIT_BITS, 1.0
            )
            probabilities += _look_up(self.grams, self.shares, suffixes, 0.0)
        return probabilities


@dataclass(frozen=True)
class RatioModel:
    """Markov models of flagged and ordinary strings, with a calibrated log-likelihood ratio.

    A shard of a larger model only scores symbols whose context suffix is in ``endings``.
    """

    flagged: MarkovModel
    ordinary: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0
    endings: range = range(_NUM_CONTEXT_SUFFIXES)

    @classmethod
    def of(cls, order: int, table: pa.Table) -> RatioModel:
        class_tables = (
            table.filter(pc.field("flagged") == flagged) for flagged in (True, False)
        )
        return cls(*(MarkovModel.of(order, ngrams) for ngrams in class_tables))

    def ratios(self, texts: TextArray) -> np.ndarray:
        """Return each string's mean per-symbol log-likelihood ratio of flagged to ordinary."""
        ngrams = pa.array(extract_ngrams(texts, self.flagged.order)).dictionary_encode()
        distinct_ngrams = ngrams.dictionary.to_numpy()
        suffixes = (distinct_ngrams >> _DIGIT_BITS) % _NUM_CONTEXT_SUFFIXES
        in_shard = (suffixes >= self.endings.start) & (suffixes < self.endings.stop)
        shard_ngrams = distinct_ngrams[in_shard]
        likelihood_ratios = np.ones(len(distinct_ngrams))
        likelihood_ratios[in_shard] = self.flagged.probabilities(
            shard_ngrams
        ) / self.ordinary.probabilities(shard_ngrams)
        symbol_counts = texts.lengths + 1
        log_ratios = np.log(likelihood_ratios)[ngrams.indices.to_numpy()]
        return (
            np.add.reduceat(log_ratios, lengths_to_offsets(symbol_counts)[:-1])
            / symbol_counts
        )

    def with_ratio(self, df: DataFrame, output_col: str, text: Column) -> DataFrame:
        """Add :meth:`ratios` as a column."""
        return df.withColumn(
            output_col,
            _ratio_column(df.sparkSession.sparkContext.broadcast(self), text),
        )

    def log_odds(self, ratio: Column | np.ndarray) -> Column | np.ndarray:
        """Return the calibrated log-odds that a string with this ratio is in the flagged class."""
        return ratio * self.slope + self.intercept


@dataclass(frozen=True)
class StoredRatioModel:
    """A :class:`RatioModel` backed by the ``grams`` table and loaded one shard at a time.

    Backing off to a shorter context preserves its suffix. A shard holds the n-grams for a range of
    context suffixes, plus those too short to have one, so it gives its symbols exactly the same
    probabilities as the full model.
    """

    order: int
    grams: DataFrame
    parts: tuple[range, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def with_ratio(self, df: DataFrame, output_col: str, text: Column) -> DataFrame:
        """Add :meth:`RatioModel.ratios` as a column, making one pass over ``df`` per shard."""
        sc = df.sparkSession.sparkContext
        partial_sums = df.select(
            F.struct("*").alias("row"), text.alias("text"), F.lit(0.0).alias("sum")
        )
        for suffix_range in self.parts:
            broadcast_shard = sc.broadcast(self._part(suffix_range))
            partial_sums = partial_sums.withColumn(
                "sum", F.col("sum") + _ratio_column(broadcast_shard, F.col("text"))
            )
            if suffix_range != self.parts[-1]:
                partial_sums = store(partial_sums)
                broadcast_shard.destroy()
        return partial_sums.select(
            F.col("row").withField(output_col, F.col("sum")).alias("row")
        ).select("row.*")

    def log_odds(self, ratio: Column) -> Column:
        """Return the calibrated log-odds that a string with this ratio is in the flagged class."""
        return ratio * self.slope + self.intercept

    def _part(self, suffix_range: range) -> RatioModel:
        in_shard = (F.col("gram") < _NUM_CONTEXT_SUFFIXES) | _context_suffix().between(
            suffix_range[0], suffix_range[-1]
        )
        model = RatioModel.of(self.order, self.grams.filter(in_shard).toArrow())
        return replace(model, endings=suffix_range)


Model = TypeVar("Model", RatioModel, StoredRatioModel)


def fit_ratio_model(
    samples: DataFrame,
    order: int,
    max_grams: int = MAX_GRAMS,
    min_count: int = MIN_COUNT,
) -> RatioModel:
    """Fit a model on ``text`` and the boolean label ``flagged``, ignoring rows where either is null.

    A fifth of the distinct strings is held out to calibrate the ratio by Platt scaling. Contexts
    have up to ``order`` bytes, and the two models keep at most ``max_grams`` n-grams in total, each
    seen at least ``min_count`` times. A class with no samples gets the uniform model, and with no
    samples at all the log-odds are 0.
    """
    ngrams, holdout = _build_ngrams_and_holdout(samples, order, min_count)
    top_ngrams = (
        ngrams.orderBy(F.desc("count"), "gram", "flagged").limit(max_grams).toArrow()
    )
    return _calibrate(RatioModel.of(order, top_ngrams), holdout)


def fit_stored_ratio_model(
    samples: DataFrame,
    order: int,
    part_grams: int = PART_GRAMS,
    min_count: int = MIN_COUNT,
) -> StoredRatioModel:
    """Like :func:`fit_ratio_model`, but keep every n-gram seen at least ``min_count`` times.

    Each shard covers a range of context suffixes with at most ``part_grams`` n-grams, or a single
    suffix. Shard size trades memory against the number of passes and does not affect the ratios.
    """
    ngrams, holdout = _build_ngrams_and_holdout(samples, order, min_count)
    ngrams = store(ngrams.drop("count"))
    suffix_counts = ngrams.groupBy(_context_suffix().alias("ending")).count().toArrow()
    sizes = np.zeros(_NUM_CONTEXT_SUFFIXES, np.int64)
    sizes[suffix_counts["ending"].to_numpy()] = suffix_counts["count"].to_numpy()
    suffix_ranges = tuple(
        range(_NUM_CONTEXT_SUFFIXES)[shard]
        for shard in bounded_slices(lengths_to_offsets(sizes), part_grams)
    )
    return _calibrate(StoredRatioModel(order, ngrams, suffix_ranges), holdout)


def extract_ngrams(texts: TextArray, order: int) -> np.ndarray:
    """Return a packed n-gram for each byte and end-of-string marker, with ``order`` context symbols."""
    lengths = texts.lengths
    starts = lengths_to_offsets(lengths + order + 1)
    symbols = np.full(starts[-1], _BOUNDARY, np.int64)
    symbols[concat_ranges(starts[:-1] + order, lengths)] = texts.data + np.int16(1)
    ngrams = symbols.copy()
    for lag in range(1, order + 1):
        ngrams[lag:] |= symbols[:-lag] << (_DIGIT_BITS * lag)
    return ngrams[concat_ranges(starts[:-1] + order, lengths + 1)]


def _ngram_masks(order: int) -> list[int]:
    return [2 ** (_DIGIT_BITS * length) - 1 for length in range(1, order + 2)]


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _context_suffix() -> Column:
    return F.shiftright("gram", _DIGIT_BITS) % _NUM_CONTEXT_SUFFIXES


def _ratio_column(model: Broadcast[RatioModel], text: Column) -> Column:
    return map_texts(text, lambda texts: pa.array(model.value.ratios(texts)), "double")


def _build_ngrams_and_holdout(
    samples: DataFrame, order: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the training n-grams seen at least ``min_count`` times, and the holdout samples."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}")
    samples = samples.select("text", "flagged").dropna()
    is_holdout = uniform("text") < CALIBRATION_SHARE
    ngrams = _smoothed_grams(samples.filter(~is_holdout), order)
    return ngrams.filter(F.col("count") >= min_count), samples.filter(is_holdout)


def _smoothed_grams(samples: DataFrame, order: int) -> DataFrame:
    """Return every n-gram up to ``order`` with its count and Witten-Bell discounted probability."""

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for flagged in (True, False):
                texts = TextArray.of(
                    batch["text"].filter(pc.equal(batch["flagged"], flagged))
                )
                for row_slice in bounded_slices(texts.offsets, BLOCK_BYTES):
                    ngrams, counts = np.unique(
                        extract_ngrams(texts[row_slice], order), return_counts=True
                    )
                    yield np.full(len(ngrams), flagged), ngrams, counts

    full_ngrams = map_batches(
        samples, count_ngrams, "flagged boolean, gram bigint, count bigint"
    )
    suffixes = F.array(
        *(F.col("gram").bitwiseAND(mask) for mask in _ngram_masks(order))
    )
    counts = (
        full_ngrams.withColumn("gram", F.explode(suffixes))
        .groupBy("flagged", "gram")
        .agg(F.sum("count").alias("count"))
    )
    # A context has one row per following symbol, so each window partition has at most 257 rows.
    context_window = Window.partitionBy("flagged", F.shiftright("gram", _DIGIT_BITS))
    return counts.withColumn(
        "share", F.col("count") / F.sum(F.col("count") + 1).over(context_window)
    )


def _calibrate(model: Model, holdout: DataFrame) -> Model:
    bound = F.lit(_SCORE_BOUND)
    scored = model.with_ratio(holdout, "ratio", F.col("text"))
    clipped_ratio = F.greatest(F.least("ratio", bound), -bound)
    binned = scored.select(
        "flagged", F.round(clipped_ratio * _BINS_PER_UNIT).alias("bin")
    )
    histogram = binned.groupBy("flagged", "bin").count().toArrow()
    histogram = histogram.sort_by([("flagged", "ascending"), ("bin", "ascending")])
    flagged, bins, counts = (column.to_numpy() for column in histogram.columns)
    # Platt's smoothed targets avoid 0 and 1, keeping the slope finite when classes are separable.
    positives = counts[flagged].sum()
    negatives = counts[~flagged].sum()
    targets = np.where(flagged, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([np.ones(len(bins)), bins / _BINS_PER_UNIT])
    intercept, slope = fit_logistic(features, targets, counts, penalty=0.01)
    return replace(model, slope=float(slope), intercept=float(intercept))
