"""Tests for feature encoding, the model store and segmentation helpers, using inline data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rillforge.errors import (
    InvalidArgument,
    ModelNotFound,
    NotEnoughRows,
    SchemaMismatch,
    TooManyCategories,
)
from rillforge.ml import feature_tables, geometry
from rillforge.ml.evaluation import evaluate_model
from rillforge.ml.models import fit_encoder, fit_model, fit_models
from rillforge.ml.scoring import route_requests, score_with_latest
from rillforge.ml.segments import (
    SEGMENT_PROFILE_SCHEMA,
    find_best_segment_mapping,
    compare_segment_counts,
    profile_segments,
)
from rillforge.ml.specs import (
    CLASSIFICATION_FOREST,
    K_MEANS,
    LEAST_SQUARES,
    LOGISTIC,
    REGRESSION_FOREST,
    Features,
    ModelSpec,
)
from rillforge.ml.store import ModelSet, ModelStore
from rillforge.plans.devices import models as device_models
from rillforge.plans.devices import queries as device_queries
from rillforge.plans.devices.schema import DEVICE
from rillforge.plans.devices.segments import report_segments
from rillforge.plans.devices.training import train_cumulative
from rillforge.plans.traffic import queries as traffic_queries
from rillforge.plans.traffic.models import DENSITY
from rillforge.plans.traffic.schema import OBSERVATION, TRAFFIC
from rillforge.sources.tables import create_literal_df
from tests.support import brute_force as exact
from tests.support.compare import assert_same_rows, collect_by_key, collect_tuples
from tests.support.odd_tables import to_payload, device_row, traffic_row, write_rows
from tests.support.streams import GrowingTopic

ROWS_DDL = "key int, kind string, x double, same double"
TRAINING_ROWS = [
    (1, "b", 1.0, 0.1),
    (2, "b", 2.0, 0.1),
    (3, "c", 3.0, 0.1),
    (4, "", 4.0, 0.1),
]
LINEAR_SPEC = ModelSpec("line", LEAST_SQUARES, Features(("kind",), ("x",)), "y")


def collect_feature_vectors(encoder, df):
    return {
        row.key: list(row.features.toArray()) for row in encoder.transform(df).collect()
    }


def test_unseen_categories_encode_as_zeros_or_unknown_slot(spark):
    train_df = create_literal_df(spark, TRAINING_ROWS, ROWS_DDL)
    df = create_literal_df(
        spark, [(1, "c", 5.0, 0.1), (2, "z", 5.0, 0.1), (3, None, 5.0, 0.1)], ROWS_DDL
    )
    without_slot, with_slot = (
        collect_feature_vectors(
            fit_encoder(train_df, Features(("kind",), ("x",), slot, scaled=False)), df
        )
        for slot in (False, True)
    )
    assert without_slot == {1: [0, 0, 1, 5], 2: [0, 0, 0, 5], 3: [0, 0, 0, 5]}
    assert with_slot == {1: [0, 0, 1, 0, 5], 2: [0, 0, 0, 1, 5], 3: [0, 0, 0, 1, 5]}


@pytest.mark.parametrize("unknown_slot", [False, True])
def test_feature_tables_match_encoder_vectors(spark, unknown_slot):
    features = Features(("kind",), ("x", "same"), unknown_slot)
    train_df = create_literal_df(
        spark, [*TRAINING_ROWS, (5, None, 0.0, 0.1)], ROWS_DDL
    ).repartition(3)
    df = train_df.union(create_literal_df(spark, [(6, "unseen", 7.0, 9.0)], ROWS_DDL))
    expected = [
        (key, slot, value)
        for key, vector in collect_feature_vectors(
            fit_encoder(train_df, features), df
        ).items()
        for slot, value in enumerate(vector)
        if value
    ]
    slots = feature_tables.fit_slots(train_df, features)
    sparse = feature_tables.encode_sparse_vectors(df, "key", features, slots)
    assert_same_rows(sparse.select("key", "slot", "scaled_value"), expected)


def test_null_and_non_finite_rows_are_dropped_or_raise_in_strict_mode(spark):
    df = create_literal_df(spark, zip([1.0, None, math.nan, math.inf]), "x double")
    assert collect_tuples(feature_tables.filter_finite_rows(df, ["x"])) == [(1.0,)]
    with pytest.raises(SchemaMismatch, match="lacks"):
        feature_tables.filter_finite_rows(df, ["x"], strict=True)


def test_fit_encoder_raises_on_empty_input(spark):
    with pytest.raises(NotEnoughRows):
        fit_encoder(create_literal_df(spark, [], ROWS_DDL), LINEAR_SPEC.features)


def test_high_cardinality_feature_has_one_named_slot_per_category(spark):
    cardinality = 132_000
    train_df = spark.range(2 * cardinality).selectExpr(
        "string(id div 2) AS kind", "id % 2 AS x", "3 * (id % 2) + id div 2 AS y"
    )
    model = fit_model(train_df, LINEAR_SPEC)
    assert set(model.slots()) == {("kind", str(n)) for n in range(cardinality)} | {
        ("x", None)
    }
    test_df = create_literal_df(
        spark, [("77", 2), ("unseen", 0), (None, 0)], "kind string, x int"
    )
    average = (cardinality - 1) / 2
    expected = [("77", 2, 83.0), ("unseen", 0, average), (None, 0, average)]
    assert_same_rows(model.predict(test_df), expected)


def test_fit_encoder_raises_above_max_categories(spark):
    df = spark.range(9).selectExpr("string(id) AS kind", "id AS x")
    with pytest.raises(TooManyCategories, match="hold 9 values"):
        fit_encoder(df, LINEAR_SPEC.features, max_categories=8)


def test_least_squares_job_count_is_independent_of_cardinality(spark):
    def count_jobs(cardinality):
        df = spark.range(10_000).selectExpr(
            f"string(id % {cardinality}) AS kind", "id AS x", "id AS y"
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"width {cardinality}")
        fit_model(df, LINEAR_SPEC)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"width {cardinality}")
        )

    assert 0 < count_jobs(5) == count_jobs(5_000)


def test_forest_encodes_training_rows_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda x: udf_calls.add(1) or x, "bigint").asNondeterministic()
    df = spark.range(50).selectExpr("'a' AS kind", "id AS x", "id AS y")
    spec = ModelSpec("forest", REGRESSION_FOREST, LINEAR_SPEC.features, "y")
    fit_model(
        df.withColumn("x", counting_udf("x")), spec, fit_encoder(df, spec.features)
    )
    assert udf_calls.value == 50


def test_forest_is_independent_of_input_partitioning(spark):
    spec = ModelSpec(
        "forest", REGRESSION_FOREST, Features(numeric=("x",), scaled=False), "y"
    )
    df = spark.range(200).selectExpr("id AS x", "hash(id) % 100 AS y")
    single_partition_df, multi_partition_df = (
        fit_model(df.repartition(n), spec).predict(df) for n in (1, 7)
    )
    assert_same_rows(single_partition_df, collect_tuples(multi_partition_df))


@pytest.mark.parametrize("unknown_slot", [True, False])
@pytest.mark.parametrize("algorithm", [REGRESSION_FOREST, CLASSIFICATION_FOREST])
def test_forest_predictions_match_pipeline_without_feature_vectors(
    spark, algorithm, unknown_slot
):
    kind = F.get(F.lit(["a", "it's", "", "é", None]), (F.col("id") % 5).cast("int"))
    df = spark.range(600).select(
        "id", kind.alias("kind"), (F.col("id") % 7 - 3.0).alias("x")
    )
    label = F.expr("int(x + 3 * int(kind IS NULL OR kind = 'a') + hash(id) % 3 > 1)")
    features = Features(("kind",), ("x", "id"), unknown_slot, scaled=False)
    model = fit_model(
        df.withColumn("y", label), ModelSpec("forest", algorithm, features, "y")
    )

    # Split thresholds lie halfway between the training values.
    boundary_df = df.withColumn("x", F.col("x") + 0.5)
    test_df = df.union(boundary_df).union(df.withColumn("kind", F.lit("unseen")))
    actual = model.predict(test_df)
    expected = model.pipeline.transform(test_df)
    if algorithm is CLASSIFICATION_FOREST:
        expected = expected.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    assert Counter(actual.collect()) == Counter(
        expected.select(actual.columns).collect()
    )
    assert "features#" not in actual._jdf.queryExecution().analyzed().toString()


def test_all_segments_are_reported_when_k_exceeds_distinct_rows(spark):
    df = create_literal_df(
        spark, [("a", 1.0)] * 3 + [("a", 2.0)] * 2, "kind string, x double"
    )
    centers = compare_segment_counts(
        df, ModelSpec("few", K_MEANS, LINEAR_SPEC.features), [4]
    )
    sizes = dict(collect_tuples(centers.select("segment_no", "segment_size")))
    assert (sorted(sizes), sorted(sizes.values())) == ([0, 1, 2, 3], [0, 0, 2, 3])


@pytest.mark.parametrize("algorithm", [LOGISTIC, CLASSIFICATION_FOREST, LEAST_SQUARES])
def test_fit_model_handles_constant_label_and_all_null_category(spark, algorithm):
    rows = [(None, 1.0, 0), (None, 2.0, 0), ("incomplete", None, 1)]
    df = create_literal_df(spark, rows, "kind string, x double, y int")
    model = fit_model(df, ModelSpec("flat", algorithm, LINEAR_SPEC.features, "y"))
    assert dict(collect_tuples(model.predict(df).select("x", "prediction"))) == {
        1: 0,
        2: 0,
        None: None,
    }


def test_silhouette_score_is_none_for_identical_rows(spark):
    df = create_literal_df(spark, [("a", 1.0)] * 5, "kind string, x double")
    assert (
        evaluate_model(
            fit_model(df, ModelSpec("one", K_MEANS, LINEAR_SPEC.features)), df
        )
        is None
    )


def test_traffic_forest_has_20_trees_and_35_features(spark):
    rng = random.Random(0)
    df = create_literal_df(
        spark, [traffic_row(rng) for _ in range(200)], OBSERVATION.ddl
    )
    forest = fit_model(df, DENSITY)
    assert len(forest.slots()) == forest.estimator.numFeatures == 35
    assert (len(forest.estimator.trees), forest.estimator.getMaxDepth()) == (20, 5)


def test_requests_with_extreme_numeric_values_are_scored(spark):
    rng = random.Random(0)
    readings = create_literal_df(
        spark, [device_row(rng) for _ in range(100)], DEVICE.ddl
    )
    models = {
        model.spec.name: model
        for model in fit_models(readings, device_models.MODEL_SET)
    }
    body = '{"UsageHoursPerDay": 1.7e308, "EnergyConsumption": -1.7e308, "UserPreferences": 2e9}'
    requests = [(1, endpoint.name, body) for endpoint in device_models.ENDPOINTS]
    responses = route_requests(
        create_literal_df(
            spark, requests, "request_id int, endpoint string, body string"
        ),
        device_models.ENDPOINTS,
        ModelSet(1, models),
    )
    assert [
        (valid, response is None) for *_, valid, response in collect_tuples(responses)
    ] == [(True, False)] * 3


def test_store_serves_latest_save_of_highest_complete_version(spark, tmp_path):
    def fit_linear_model(slope):
        rows = [("a", x, slope * x) for x in (1.0, 2.0, 4.0)]
        return fit_model(
            create_literal_df(spark, rows, "kind string, x double, y double"),
            LINEAR_SPEC,
        )

    def score_sample():
        df = create_literal_df(spark, [("a", 10.0)], "kind string, x double")
        return score_with_latest(store, LINEAR_SPEC, df).select("version", "prediction")

    store = ModelStore(spark, str(tmp_path))
    stale_model = fit_linear_model(1)
    store.stage(11, [stale_model])
    store.save("old", [stale_model])
    with pytest.raises(ModelNotFound, match="no complete model version"):
        score_sample()
    store.save(10, [fit_linear_model(2)])
    store.save(2, [stale_model])
    store.stage(10, [stale_model])
    assert_same_rows(score_sample(), [(10, 20.0)], tolerance=1e-6)
    store.save(10, [fit_linear_model(3)])
    assert_same_rows(score_sample(), [(10, 30.0)], tolerance=1e-6)
    assert store.next_version() == 11
    with pytest.raises(ModelNotFound, match="no density model"):
        store.load_model(DENSITY)


def test_cumulative_training_skips_undersized_snapshot_and_supports_reporting(
    spark, tmp_path
):
    rng = random.Random(0)
    batch_dir = tmp_path / "batches"
    batch_dir.mkdir()
    for batch_id in (1, 2, 10):
        rows = [DEVICE.source_names, *(device_row(rng) for _ in range(30))]
        text = "".join(",".join(map(str, row)) + "\n" for row in rows)
        (batch_dir / f"device_batch_5_{batch_id}.csv").write_text(text)

    with pytest.raises(InvalidArgument, match="1 to 3 versions"):
        train_cumulative(spark, str(batch_dir), str(tmp_path / "models"), versions=4)
    metrics = train_cumulative(
        spark, str(batch_dir), str(tmp_path / "models"), versions=3
    )
    assert_same_rows(metrics.select("version", "snapshot_rows"), [(2, 60), (3, 90)] * 3)
    report_segments(
        spark, str(batch_dir), str(tmp_path / "models"), str(tmp_path / "report")
    )
    assert spark.read.parquet(str(tmp_path / "report" / "assignments")).count() == 90
    assert spark.read.parquet(str(tmp_path / "report" / "centers")).count() == 4 * 10


def test_pipelines_return_empty_result_below_min_row_count(spark, tmp_path):
    rng = random.Random(0)
    observations = [traffic_row(rng) for _ in range(99)]
    readings = [to_payload(DEVICE, device_row(rng)) for _ in range(49)]
    GrowingTopic(tmp_path / "device_messages.parquet").send([*readings, "[]"])
    GrowingTopic(tmp_path / "traffic_messages.parquet").send(
        to_payload(OBSERVATION, row) for row in observations
    )
    numbered = [(row_no, *row) for row_no, row in enumerate(observations)]
    write_rows(tmp_path / "traffic.parquet", TRAFFIC.ddl, numbered)
    pipelines = [device_queries.end_to_end, traffic_queries.end_to_end]
    for pipeline in (*pipelines, traffic_queries.train_per_target):
        assert pipeline(spark, str(tmp_path)).isEmpty()


def test_empty_segment_is_reported_with_size_zero(spark):
    rows = [(0, None, 1), (0, "a", 3)]
    assignments = create_literal_df(spark, rows, "segment_no int, kind string, x int")
    profile = profile_segments(assignments, 2, ["kind"], ["x"])
    assert profile.dtypes == create_literal_df(spark, [], SEGMENT_PROFILE_SCHEMA).dtypes
    assert_same_rows(
        profile.select(*profile.columns[:6]),
        [
            (0, "kind", None, 2, 1, None),
            (0, "kind", "a", 2, 1, None),
            (0, "x", None, 2, 2, 2.0),
            (1, "x", None, 0, 0, None),
        ],
    )


def test_segment_mapping_is_optimal_not_greedy():
    assert find_best_segment_mapping(
        {(0, 0): 10, (0, 1): 9, (1, 0): 8, (2, 2): 1}, 3
    ) == [1, 0, 2]


def test_multi_pass_silhouette_scores_match_reference(spark):
    rng = random.Random(6)
    rows = [(f"c{n % 7}", rng.gauss(n % 7, 1)) for n in range(60)] + [("alone", 0.0)]
    rows += [("twin a", 50.1)] * 3 + [("twin b", 50.1)] * 7
    df = create_literal_df(spark, rows, "kind string, x double")
    labels, x = (np.array(column) for column in zip(*rows, strict=True))
    scores = exact.silhouette_scores(x[:, None], labels)
    for label, row in collect_by_key(
        geometry.compute_silhouette_scores(df, "kind", ["x"], 4), "kind"
    ).items():
        assert row["silhouette"] == pytest.approx(
            scores[labels == label].mean(), abs=1e-9
        )
    single_cluster_df = geometry.compute_silhouette_scores(
        df.filter("kind = 'c1'"), "kind", ["x"]
    )
    assert collect_tuples(single_cluster_df) == [("c1", 9, None, None)]


def test_empty_cluster_keeps_center_and_ties_use_lowest_index(spark):
    df = create_literal_df(spark, zip([0.0, 2.0]), "x double")
    assert geometry.refine_centers(df, ["x"], [[1.0], [1.0], [9.0]]) == [
        [1.0],
        [1.0],
        [9.0],
    ]
    assignments = geometry.assign_nearest_center(df, ["x"], [[1.0], [1.0]])
    assert collect_tuples(assignments.select("segment_no")) == [(0,), (0,)]
