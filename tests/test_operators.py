"""Tests for ordering, quantiles, profiling, splits and grouped regression."""

import bisect
import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillforge.operators import ordering, profiling
from rillforge.operators.batching import assign_batches
from rillforge.operators.quantiles import QUARTILES
from rillforge.operators.regression import LeastSquares
from rillforge.operators.splits import assign_split
from rillforge.operators.summaries import group_statistics
from rillforge.plans.ratings import queries as ratings
from rillforge.plans.traffic import queries as traffic
from rillforge.sources.tables import create_literal_df
from tests.support import brute_force as exact
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    read_table_rows,
    collect_tuples,
)


def test_row_numbering_handles_full_bigint_key_range(spark):
    rng = random.Random(2)
    keys = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 17, 41, 63)
        for _ in range(200)
    }
    rows = sorted(
        (lane, key) for key in keys | {-(2**63), 2**63 - 1} for lane in (0, 1)
    )
    df = create_literal_df(spark, rows, "lane int, key bigint").repartition(5)
    numbered = ordering.number_by_key(df, ["lane", "key"], "number")
    assert_same_rows(
        numbered, [(*row, row_no) for row_no, row in enumerate(rows, start=1)]
    )


@pytest.mark.parametrize(
    "running_sums", [ordering.sums_before, ordering.sums_before_key]
)
def test_running_sums_reset_per_group_including_null_group(spark, running_sums):
    keys = {None: range(0, 900_000, 1000), "small": [5], "other": range(3)}
    rows = [(group, key) for group in keys for key in keys[group]]
    df = create_literal_df(spark, rows, "name string, key int").repartition(3)
    expected = [
        (group, key, prefix_sum)
        for group in keys
        for key, prefix_sum in zip(
            keys[group], accumulate(keys[group], initial=0), strict=False
        )
    ]
    assert_same_rows(
        running_sums(df, ["key"], {"before": F.col("key")}, ["name"]), expected
    )


@pytest.mark.parametrize(
    ("keys", "half"), [([], []), ([7], [7]), ([9, -4, 2**50], [-4, 9])]
)
def test_first_half_includes_middle_row(spark, keys, half):
    df = create_literal_df(spark, zip(keys), "key bigint")
    assert_same_rows(df.filter(ordering.in_first_half(df, "key")), zip(half))


def test_only_last_batch_is_partial(spark):
    batches = assign_batches(spark.range(0, 250_000, 100), ["id"], size=1000)
    sizes = batches.groupBy("batch_id").agg(
        F.countDistinct("place"), F.max("place"), F.min("id")
    )
    assert_same_rows(
        sizes, [(1, 1000, 1000, 0), (2, 1000, 1000, 100_000), (3, 500, 500, 200_000)]
    )


def test_splits_depend_on_seed_but_not_partitioning(spark):
    def collect_splits(num_partitions, seed):
        df = spark.range(4000).repartition(num_partitions)
        return sorted(
            collect_tuples(df.select("id", assign_split(["id"], (1, 3), seed)))
        )

    assert (
        collect_splits(1, seed=1)
        == collect_splits(7, seed=1)
        != collect_splits(1, seed=2)
    )
    assert np.mean(
        [split == 1 for _, split in collect_splits(1, seed=1)]
    ) == pytest.approx(0.25, abs=0.03)


def test_group_statistics_and_describe_use_different_stddev_and_quartile_methods(spark):
    df = create_literal_df(spark, zip([1.0, 2.0, 3.0, 4.0, None, math.nan]), "x double")
    columns = ["std_value", *QUARTILES]
    assert collect_tuples(group_statistics(df, [], ["x"]).select(*columns)) == [
        (1.12, 1, 2, 3)
    ]
    assert_same_rows(
        profiling.describe(df).select(*columns), [((5 / 3) ** 0.5, 1.75, 2.5, 3.25)]
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_profiles_include_empty_and_all_null_columns(spark, rows):
    df = create_literal_df(spark, rows, "`a.b` string, n int")
    profile = profiling.describe(df).select("column_name", "distinct_count", "median")
    assert_same_rows(profile, [("a.b", 0, None), ("n", None, None)])
    approx_profile = profiling.estimate_profile(df.select("n"))
    assert collect_tuples(approx_profile) == [("n", 0, None, None, 0, None, None, None)]


def test_column_domains_list_up_to_20_distinct_values_counting_null(spark):
    rows = [(n, n % 20, n if n < 20 else None) for n in range(21)]
    domains = profiling.column_domains(
        create_literal_df(spark, rows, "key int, a int, b int"), "key"
    )
    counts = domains.groupBy("column_name", "listed", "max_value").count()
    assert_same_rows(counts, [("a", True, None, 20), ("b", False, 19.0, 5)])


def assert_quartile_ranks(row, values):
    ordered = sorted(values)
    for name, quantile in QUARTILES.items():
        if not ordered:
            assert row[name] is None
            continue
        min_rank = bisect.bisect_left(ordered, row[name]) + 1
        max_rank = bisect.bisect(ordered, row[name])
        target_rank = math.ceil(quantile * len(ordered))
        tolerance = math.ceil(len(ordered) / 10_000)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_city_quartiles_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for row in read_table_rows(data_dir, "traffic"):
        for feature in ("speed", "energy_consumption", "traffic_density"):
            values[row["city"], feature] += [
                r[feature] for r in exact.filter_finite_rows([row], [feature])
            ]
    result = collect_by_key(traffic.city_quartiles(spark, data_dir), "city", "feature")
    assert result.keys() == values.keys()
    for key, row in result.items():
        assert row["value_count"] == len(values[key])
        assert_quartile_ranks(row, values[key])


def test_merged_quartile_sketches_stay_within_rank_tolerance(spark):
    size = 1_000_003
    shuffled = spark.range(0, size, numPartitions=40).select(
        (F.col("id") * 7919 % size).alias("x")
    )
    assert_quartile_ranks(group_statistics(shuffled, [], ["x"]).first(), range(size))


def test_rating_profile_is_exact_or_within_error_bounds(spark, data_dir):
    rows = read_table_rows(data_dir, "ratings")
    result = collect_by_key(ratings.approx_profile(spark, data_dir), "column_name")
    assert result.keys() == rows[0].keys()
    for name, profile in result.items():
        values = [row[name] for row in rows if row[name] is not None]
        exact_stats = (
            profile["present_count"],
            profile["min_value"],
            profile["max_value"],
        )
        assert exact_stats == (len(values), min(values), max(values))
        assert profile["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.05, abs=1
        )
        assert_quartile_ranks(profile, values)


def test_grouped_regression_handles_large_offsets_and_collinear_features(spark):
    rng = np.random.default_rng(4)
    a, b, y = rng.normal(size=(3, 40))
    designs = {
        "offset": (a + 1e6, b),
        "twice": (a, 2 * a),
        "constant": (np.full(40, 0.1), b),
    }
    rows = [
        (name, *row)
        for name, (p, q) in designs.items()
        for row in zip(p, q, y, strict=True)
    ]
    rows += [("offset", None, 1.0, 1.0), ("empty", 1.0, math.nan, 1.0)]
    df = create_literal_df(
        spark, rows, "name string, a double, b double, y double"
    ).repartition(6)
    regression = LeastSquares(["a", "b"], "y")
    fits = collect_by_key(regression.solve(regression.moments(df, ["name"])), "name")

    assert (fits["empty"]["n"], fits["empty"]["rmse"]) == (0, None)
    for name, columns in designs.items():
        x, fit = np.column_stack(columns), fits[name]
        centered = x - x.mean(axis=0)
        expected = exact.with_intercept(centered) @ exact.fit_least_squares(centered, y)
        assert fit["determined"] == (name == "offset")
        assert fit["intercept"] + x @ fit["slopes"] == pytest.approx(expected, abs=1e-7)
        assert fit["rmse"] == pytest.approx((y - expected).std())
