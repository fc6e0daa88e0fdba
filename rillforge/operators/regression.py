"""Fit many least-squares regressions in a single query.

MLlib fits one model per job, which is impractical for a model per group or per streaming batch.
A fit only needs sufficient statistics, so this module aggregates each group into one row of
*moments* and solves for the coefficients with column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.functions.values import all_finite
from rillforge.operators.ordering import sums_before_key

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11
# Variation below this fraction of a column's sum of squares is floating-point noise on a constant.
_NOISE_TOLERANCE = 1e-24


def _with_formulas(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(formula) for name, formula in formulas.items()})


class LeastSquares:
    """Ordinary least squares regression of ``outcome`` on ``features``, with an intercept.

    Variables are indexed from 0, with the outcome last. A group's moments are its row count ``n``,
    each variable's sum ``total_i`` and sum of squares ``squares_i``, and the scatter matrix entries
    ``scatter_i_j`` (sums of products of deviations from the mean).
    """

    def __init__(self, features: Sequence[str], outcome: str) -> None:
        self.factors = tuple(features)
        self._variables = (*features, outcome)
        self._outcome = len(features)
        self._indexes = range(len(self._variables))
        self._pairs = list(combinations_with_replacement(self._indexes, 2))
        self._totals = ["n", *(f"total_{i}" for i in self._indexes)]
        self.moment_names = [
            *self._totals,
            *(f"squares_{i}" for i in self._indexes),
            *(f"scatter_{i}_{j}" for i, j in self._pairs),
        ]

    def moments(
        self, df: DataFrame, by: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Compute group moments over rows with finite variables, and ``extra_aggs`` over all rows."""
        is_complete = all_finite(self._variables)
        variables = {
            f"_v{i}": F.when(is_complete, F.col(name).cast("double"))
            for i, name in enumerate(self._variables)
        }
        formulas = [
            "count(_v0)",
            *(f"sum(_v{i})" for i in self._indexes),
            *(f"sum(_v{i} * _v{i})" for i in self._indexes),
            *(f"covar_pop(_v{i}, _v{j}) * count(_v0)" for i, j in self._pairs),
        ]
        moment_aggs = [
            F.expr(f"coalesce({formula}, 0) AS {name}")
            for name, formula in zip(self.moment_names, formulas, strict=True)
        ]
        return df.withColumns(variables).groupBy(*by).agg(*extra_aggs, *moment_aggs)

    def solve(self, moments: DataFrame) -> DataFrame:
        """Replace the moments with ``n``, ``intercept``, ``slopes``, ``rmse`` and ``r_squared``.

        A constant or collinear feature gets slope 0, which does not affect the fitted values, and
        sets ``determined`` to false. ``r_squared`` is null if the outcome is constant.
        """
        y, features = self._outcome, range(self._outcome)
        fits = _with_formulas(
            moments, {f"_spread_{i}": f"scatter_{i}_{i}" for i in self._indexes}
        )
        for k in features:
            cutoff = f"{_COLLINEARITY_TOLERANCE} * _spread_{k} + {_NOISE_TOLERANCE} * squares_{k}"
            inv_pivot = f"if(scatter_{k}_{k} > {cutoff}, 1 / scatter_{k}_{k}, 0)"
            # Gaussian elimination: remove feature k's contribution from all later variables.
            residuals = {
                f"scatter_{i}_{j}": (
                    f"scatter_{i}_{j} - scatter_{k}_{i} * _weight_{k} * scatter_{k}_{j}"
                )
                for i, j in self._pairs
                if i > k
            }
            fits = _with_formulas(
                _with_formulas(fits, {f"_weight_{k}": inv_pivot}), residuals
            )
        for k in reversed(features):
            terms = "".join(
                f" - scatter_{k}_{j} * _slope_{j}" for j in features if j > k
            )
            fits = _with_formulas(
                fits, {f"_slope_{k}": f"(scatter_{k}_{y}{terms}) * _weight_{k}"}
            )

        slope_terms = "".join(f" - _slope_{k} * total_{k}" for k in features)
        rss = f"greatest(scatter_{y}_{y}, 0)"
        outcome_varies = f"_spread_{y} > {_NOISE_TOLERANCE} * squares_{y}"
        return fits.selectExpr(
            *(name for name in moments.columns if name not in self.moment_names),
            "n",
            f"try_divide(total_{y}{slope_terms}, n) AS intercept",
            f"array({', '.join(f'_slope_{k}' for k in features)}) AS slopes",
            f"sqrt(try_divide({rss}, n)) AS rmse",
            f"if({outcome_varies}, 1 - {rss} / _spread_{y}, NULL) AS r_squared",
            f"{' AND '.join(f'_weight_{k} > 0' for k in features)} AS determined",
        )

    def solve_levels(self, moments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Fit shared slopes and one intercept per categorical level from collected moments."""
        y = self._outcome
        scatter = np.zeros((len(self._variables),) * 2)
        for i, j in self._pairs:
            scatter[i, j] = scatter[j, i] = np.sum(
                moments[f"scatter_{i}_{j}"].to_numpy()
            )
        sum_squares = np.array(
            [np.sum(moments[f"squares_{i}"].to_numpy()) for i in range(y)]
        )
        varying = np.flatnonzero(
            scatter.diagonal()[:y] > _NOISE_TOLERANCE * sum_squares
        )
        scales = np.sqrt(scatter.diagonal()[varying])
        slopes = np.zeros(y)
        correlations = scatter[np.ix_(varying, varying)] / np.outer(scales, scales)
        scaled_slopes = np.linalg.lstsq(
            correlations, scatter[varying, y] / scales, _COLLINEARITY_TOLERANCE
        )[0]
        slopes[varying] = scaled_slopes / scales
        counts, *totals = (moments[name].to_numpy() for name in self._totals)
        return slopes, (totals[y] - slopes @ np.array(totals)[:y]) / counts

    def make_additive(
        self, moments: DataFrame, step_col: str, level_col: str
    ) -> DataFrame:
        """Convert moments per integer step and categorical level into additive increments.

        Scatter is centered on each group's own mean, so it can only be summed after correcting for
        the difference from the mean of the preceding steps (Chan, Golub and LeVeque, 1983). The new
        ``means`` column holds the level's cumulative means, including the current step.
        """
        prior_sums = {f"_earlier_{name}": F.col(name) for name in self._totals}
        deltas = [
            f"(total_{i} / n - _earlier_total_{i} / _earlier_n)" for i in self._indexes
        ]
        formulas = {
            f"scatter_{i}_{j}": (
                f"scatter_{i}_{j} + if(least(n, _earlier_n) = 0, 0, "
                f"n / (n + _earlier_n) * _earlier_n * {deltas[i]} * {deltas[j]})"
            )
            for i, j in self._pairs
        }
        means = [
            f"try_divide(total_{i} + _earlier_total_{i}, n + _earlier_n)"
            for i in self._indexes
        ]
        formulas["means"] = f"array({', '.join(means)})"
        running_sums = sums_before_key(
            moments, [step_col], prior_sums, within=[level_col]
        )
        return _with_formulas(running_sums, formulas).drop(*prior_sums)

    def solve_expanding(
        self, increments: DataFrame, step_col: str, counters: Sequence[str]
    ) -> DataFrame:
        """Fit an expanding-window regression per step, with ``counters`` as running totals.

        Levels share slopes but have separate intercepts, which is equivalent to one-hot encoding
        the levels at any cardinality. Each level's regression line passes through its ``means``;
        the returned ``intercept`` is for the line through the overall mean.
        """
        columns = [*counters, *self.moment_names]
        per_step = increments.groupBy(step_col).agg(
            *(F.sum(name).alias(name) for name in columns)
        )
        prior_sums = {f"_earlier_{name}": F.col(name) for name in columns}
        running_sums = sums_before_key(per_step, [step_col], prior_sums)
        totals = _with_formulas(
            running_sums, {name: f"{name} + _earlier_{name}" for name in columns}
        )
        return self.solve(totals.drop(*prior_sums))
