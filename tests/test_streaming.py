"""Tests that streaming results are unaffected by micro-batch boundaries and restarts."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rillforge.errors import ModelNotFound
from rillforge.ml.scoring import SCORE_REQUESTS
from rillforge.plans.common import train_model_store
from rillforge.plans.devices import models as device_models
from rillforge.plans.devices import serving as device_serving
from rillforge.plans.devices.schema import DEVICE, DEVICES
from rillforge.plans.devices.training import malfunction_history
from rillforge.plans.monitoring import equivalent_sql as monitoring_sql
from rillforge.plans.monitoring.topics import track_daily_counts
from rillforge.plans.ratings import equivalent_sql as ratings_sql
from rillforge.plans.ratings.jobs import track_favourites
from rillforge.plans.ratings.schema import RATING
from rillforge.plans.traffic import equivalent_sql as traffic_sql
from rillforge.plans.traffic.conditions import track_conditions
from rillforge.plans.traffic.quality import validate_stream
from rillforge.sources.tables import create_literal_df
from rillforge.sources.topics import subscribe
from rillforge.streaming.tables import KeyedTable
from tests.support import brute_force as exact
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)
from tests.support.odd_tables import START, to_payload, device_row, write_rows
from tests.support.streams import GrowingTopic, crash_at

TRAFFIC_MESSAGE_COUNTS = (
    f"FROM ({monitoring_sql.DAILY_MESSAGE_COUNTS}) WHERE topic = 'traffic'"
)


def count_messages(spark, topic, folder):
    return track_daily_counts(
        subscribe(spark, topic).selectExpr("'traffic' AS topic", "*"), folder
    )


def copy_files_incrementally(data_dir, table, folder):
    """Copy a table's files into a folder one at a time, yielding the index after each copy."""
    folder.mkdir()
    for file_index, path in enumerate(
        sorted(Path(data_dir, f"{table}.parquet").iterdir())
    ):
        shutil.copy(path, folder)
        yield file_index


@pytest.mark.parametrize(
    ("job", "table", "crash", "sql"),
    [
        (track_favourites, "ratings", "changes", ratings_sql.CURRENT_FAVOURITES),
        (track_conditions, "traffic_messages", "changes", traffic_sql.CITY_HOUR_MEANS),
        (
            validate_stream,
            "traffic_messages",
            "quarantine",
            traffic_sql.MESSAGE_VALIDATION_RESULTS,
        ),
        (count_messages, "traffic_messages", "changes", TRAFFIC_MESSAGE_COUNTS),
    ],
    ids=["favourites", "conditions", "validation", "counts"],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    spark, odd_dir, tmp_path, job, table, crash, sql
):
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    for file_index in copy_files_incrementally(odd_dir, table, source):
        if file_index == 1:
            with crash_at(f"{crash}/increment=1"):
                job(spark, str(source), output)
        else:
            job(spark, str(source), output)
    assert_matches_sql(job(spark, str(source), output), sql, odd_dir)


def test_item_is_removed_from_favourites_when_mean_rating_drops(spark, tmp_path):
    source = tmp_path / "ratings"
    output = str(tmp_path / "means")
    write_rows(source, RATING.ddl, [(1, 1, 5, 0), (1, 2, 3, 0)])
    assert collect_tuples(track_favourites(spark, str(source), output)) == [(1, 1, 5.0)]
    write_rows(source, RATING.ddl, [(2, 1, 1, 0), (2, 2, 5, 0)])
    assert collect_tuples(track_favourites(spark, str(source), output)) == [(2, 2, 4.0)]


def test_streaming_scoring_matches_batch_scoring(spark, odd_dir, tmp_path):
    store = train_model_store(DEVICES.read(spark, odd_dir), device_models.MODEL_SET)
    request_dir = tmp_path / "requests"
    for _ in copy_files_incrementally(odd_dir, "score_requests", request_dir):
        responses = device_serving.answer_stream(
            spark, str(request_dir), store.folder, str(tmp_path / "answers")
        )
    assert_same_rows(
        responses,
        collect_tuples(device_serving.answer(spark, str(request_dir), store.folder)),
    )


def test_each_request_has_exactly_one_response_after_retrain_and_crash(
    spark, odd_dir, tmp_path
):
    store = train_model_store(DEVICES.read(spark, odd_dir), device_models.MODEL_SET)
    models = [*store.load_latest(device_models.MODEL_SET).models.values()]

    def score_requests(*request_ids):
        requests = [
            (request_id, START, "segment", '{"DeviceType": "x"}')
            for request_id in request_ids
        ]
        write_rows(tmp_path / "requests", SCORE_REQUESTS.ddl, requests)
        folders = str(tmp_path / "requests"), store.folder, str(tmp_path / "answers")
        return device_serving.answer_stream(spark, *folders).select(
            "request_id", "model_version"
        )

    store.stage(2, models[:1])
    score_requests(1)
    with crash_at("answers/increment=1"):
        score_requests(2)
    store.save(2, models)
    assert_same_rows(score_requests(3), [(1, 1), (2, 2), (3, 2)])
    assert store.versions() == [1, 2]


def test_retraining_handles_unaligned_micro_batches_and_crash_recovery(spark, tmp_path):
    rng = random.Random(1)
    topic = GrowingTopic(tmp_path / "topic", seconds_apart=-1)
    rows = [device_row(rng) for _ in range(100)]
    rows[70] = (1, None, *rows[70][2:])
    for chunk in (rows[:55], rows[55:95], rows[95:]):
        topic.send(["[]", *(to_payload(DEVICE, row) for row in chunk)])
    history = malfunction_history(
        spark, str(tmp_path / "models"), batch_size=30, step_size=45
    )
    with crash_at("sums/increment=1"):
        history.drain(subscribe(spark, topic.path, increment_size=1))
    versions = history.drain(subscribe(spark, topic.path, increment_size=1))

    assert_same_rows(
        versions.select("version", "snapshot_rows"), [(2, 60), (3, 90), (4, 100)]
    )
    for version in (2, 4):
        snapshot = create_literal_df(spark, rows[: 30 * version], DEVICE.ddl)
        scored = collect_dicts(history.predict(snapshot, version))
        expected = exact.linear_predictions(scored, device_models.MALFUNCTION, scored)
        assert exact.to_vector(scored, "prediction") == pytest.approx(
            expected, abs=1e-9
        )
    with pytest.raises(ModelNotFound):
        history.predict(snapshot, 1)


def test_keyed_table_is_consistent_across_snapshots_and_ignores_replays(
    spark, tmp_path
):
    ddl = "k int, v string"
    table = KeyedTable(spark, str(tmp_path), ddl, ["k"], snapshot_every=2)
    expected = {}
    for increment, changes in enumerate(
        [{1: "a", None: "b"}, {1: "c", 2: "d"}, {None: "e"}, {}]
    ):
        table.upsert(increment, create_literal_df(spark, changes.items(), ddl))
        table.upsert(increment, create_literal_df(spark, [(1, "replayed")], ddl))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    keys = create_literal_df(spark, [(1,), (1,), (2,)], "k int")
    assert collect_tuples(table.lookup(keys, before=1)) == [(1, "a")]


def test_keyed_table_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    def make_df(value, *keys):
        return create_literal_df(spark, [(key, value) for key in keys], "k int, v int")

    def extract_key_ranges(paths):
        return {
            part
            for path in paths
            for part in str(path).split("/")
            if "key_range=" in part
        }

    table = KeyedTable(
        spark, str(tmp_path), "k int, v int", ["k"], key_range=F.expr("k div 10")
    )
    table.upsert(0, make_df(0, 1, 11, 12, 21))
    for increment in range(1, 33):
        table.upsert(increment, make_df(increment, 11))

    assert extract_key_ranges(tmp_path.glob("snapshots/increment=31/*")) == {
        "key_range=1"
    }
    result = table.lookup(make_df(0, 21), before=33)
    assert collect_tuples(result) == [(21, 0)] and extract_key_ranges(
        result.inputFiles()
    ) == {"key_range=2"}
    assert_same_rows(table.read(), [(1, 0), (11, 32), (12, 0), (21, 0)])
