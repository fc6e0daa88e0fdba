"""Test restarts and failure recovery for end-to-end flows and stream scoring."""

import json
import random

import pytest

from rillforge.ml.scoring import SCORE_REQUESTS
from rillforge.ml.store import ModelStore
from rillforge.plans.common import train_model_store
from rillforge.plans.devices import serving as device_serving
from rillforge.plans.devices.models import SEGMENTS
from rillforge.plans.devices.schema import DEVICE
from rillforge.plans.health import flow as health_flow
from rillforge.plans.health.schema import COUNTRIES, REPORT
from rillforge.plans.traffic import ingest as traffic_ingest
from rillforge.plans.traffic import serving as traffic_serving
from rillforge.plans.traffic.models import DENSITY
from rillforge.plans.traffic.schema import OBSERVATION
from rillforge.plans.traffic.training import train_forests
from rillforge.sources.catalog import generate_unique_name
from rillforge.sources.tables import create_literal_df
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.odd_tables import (
    START,
    to_payload,
    device_row,
    traffic_row,
    write_rows,
)
from tests.support.streams import GrowingTopic, crash_at


@pytest.fixture
def topic(tmp_path):
    return GrowingTopic(tmp_path / "topic")


@pytest.fixture
def requests(tmp_path):
    endpoints = enumerate(["segment", "density", "mortality"])
    rows = [
        (request_id, START, endpoint, '{"Country": " Aland"}')
        for request_id, endpoint in endpoints
    ]
    write_rows(tmp_path / "requests", SCORE_REQUESTS.ddl, rows)
    return str(tmp_path / "requests")


def make_observations(count):
    rng = random.Random(count)
    return [traffic_row(rng) for _ in range(count)]


def test_device_flow_resumes_with_stable_segment_numbers(
    spark, topic, requests, tmp_path
):
    rng = random.Random(2)
    folder = str(tmp_path / "flow")

    def send_and_run(record_count):
        topic.send(to_payload(DEVICE, device_row(rng)) for _ in range(record_count))
        responses_df = device_serving.run_flow(
            spark, topic.path, requests, folder, batch_size=40
        )
        return collect_tuples(
            responses_df.select("model_version", "record_count", "batch_count")
        )

    with crash_at("progress/increment=0"):
        send_and_run(70)
    assert send_and_run(20) == [(1, 90, 3)]
    assert send_and_run(10) == [(2, 100, 4)]
    segments = ModelStore(spark, f"{folder}/models").load_model(SEGMENTS).segments
    assert sum(segment.size for segment in segments) == 100
    assert sum(segment.kept_rows for segment in segments) >= 25


def test_traffic_flow_resumes_batch_sequence_after_crash(
    spark, topic, requests, tmp_path
):
    def send_and_run(record_count):
        topic.send(
            to_payload(OBSERVATION, row) for row in make_observations(record_count)
        )
        return traffic_serving.run_flow(
            spark, topic.path, requests, str(tmp_path / "flow"), 80
        )

    with crash_at("batches/increment=0"):
        send_and_run(110)
    assert collect_tuples(
        send_and_run(40).select("valid", "record_count", "batch_count")
    ) == [(True, 150, 2)]


def test_health_flow_does_not_republish_source_on_restart(
    spark, odd_dir, requests, tmp_path
):
    lines = [
        ",".join(REPORT.source_names),
        *["1,Aland,Pox,,2000,1,2,3,4,2.5,7"] * 2,
        "2,,,,,,,,,,",
    ]
    (tmp_path / "reports.csv").write_text("\n".join(lines))
    paths = (
        str(tmp_path / "reports.csv"),
        COUNTRIES.path(odd_dir),
        requests,
        str(tmp_path / "lake"),
    )
    database = generate_unique_name("health")
    with crash_at("changes/increment=0"):
        health_flow.run_flow(spark, *paths, database)
    responses_df = health_flow.run_flow(spark, *paths, database)
    assert collect_tuples(responses_df) == [(2, 3, 1, True, None, "Aland", 2.5, 7.0)]


def test_train_forests_handles_different_json_key_order_across_runs(
    spark, topic, tmp_path
):
    rows = make_observations(120)
    for step, run_rows in ((1, rows[:60]), (-1, rows[60:])):
        records = (
            [*zip(OBSERVATION.source_names, row, strict=True)][::step]
            for row in run_rows
        )
        topic.send(json.dumps(dict(record)) for record in records)
        traffic_ingest.consume(spark, topic.path, str(tmp_path / "ingest"))
    result_df = train_forests(
        spark, str(tmp_path / "ingest" / "batches"), str(tmp_path / "models")
    )
    assert_same_rows(result_df.select(*OBSERVATION.names), rows)


def test_density_stream_writes_exactly_once_after_failed_micro_batch(
    spark, topic, tmp_path
):
    rows = make_observations(40)
    store = train_model_store(
        create_literal_df(spark, rows, OBSERVATION.ddl), [DENSITY]
    )

    def score_stream():
        return traffic_serving.watch_density(
            spark, topic.path, store.folder, str(tmp_path / "out")
        )

    topic.send(to_payload(OBSERVATION, row) for row in rows[:25])
    score_stream()
    topic.send(to_payload(OBSERVATION, row) for row in rows[25:])
    # Corrupt the new file's footer to force a read failure, then restore it.
    latest_file = max((tmp_path / "topic").iterdir())
    content = latest_file.read_bytes()
    latest_file.write_bytes(content[:-8] + bytes(8))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        score_stream()
    latest_file.write_bytes(content)
    assert_same_rows(
        score_stream().select("msg_offset", "scored"), [(n, True) for n in range(40)]
    )
