"""Tests for consuming a topic into CSV batches across micro-batches, crashes and runs."""

import csv
import json
from pathlib import Path

import pytest

from rillforge.operators.batch_files import BatchFiles, BatchFormat
from rillforge.operators.publishing import publish_rows
from rillforge.schema import Field, RecordSchema
from rillforge.sources.csv_files import read_batches
from rillforge.sources.tables import create_literal_df
from rillforge.sources.topics import POSITION_COLUMNS, subscribe
from rillforge.streaming import ordered
from rillforge.streaming.consumer import BatchConsumer
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.counters import counting
from tests.support.odd_tables import START
from tests.support.streams import GrowingTopic, crash_at

SCHEMA = RecordSchema(
    Field("n", "int", "N"),
    Field("name", "string", "Full Name"),
    Field("x", "double", "X"),
)


def records(start, stop):
    return [
        json.dumps({"N": n, "Full Name": f"r{n}", "X": n / 2})
        for n in range(start, stop)
    ]


def read_batch_files(consumer):
    """Return each batch's header and rows by file name, asserting one file per batch."""
    files = {}
    for path in Path(consumer.batch_folder).glob("increment=*/file_name=*/part-*"):
        name = path.parent.name.removeprefix("file_name=")
        assert name not in files
        with path.open(newline="") as csv_file:
            files[name] = list(csv.reader(csv_file))
    return files


def numbers_per_batch(consumer):
    return {
        name: [int(row[0]) for row in rows[1:]]
        for name, rows in read_batch_files(consumer).items()
    }


@pytest.fixture
def topic(tmp_path):
    return GrowingTopic(tmp_path / "topic")


@pytest.fixture
def consumer(spark, tmp_path):
    return BatchConsumer(
        spark, str(tmp_path / "out"), SCHEMA, "b", batch_size=4, step_size=5
    )


@pytest.mark.parametrize(
    ("crash", "seconds_apart", "files"),
    [
        ("journal/increment=1", 0, 1),
        ("progress/increment=1", -1, 1),
        ("arrivals/increment=1", -1, 2),
        ("steps/increment=1", -1, None),
        ("batches/increment=2-last", 1, 1),
    ],
)
def test_output_is_unaffected_by_micro_batch_boundaries_and_crashes(
    spark, tmp_path, consumer, crash, seconds_apart, files
):
    topic = GrowingTopic(tmp_path / "topic", seconds_apart)
    topic.send(["[]", *records(0, 3)])
    topic.send([*records(3, 6), None, *records(6, 9)])
    topic.send(["{", *records(9, 10)])
    with crash_at(crash):
        consumer.run(subscribe(spark, topic.path, increment_size=files))
    consumer.run(subscribe(spark, topic.path, increment_size=files))

    step_counts = (
        spark.read.parquet(str(tmp_path / "out" / "journal"))
        .groupBy("increment")
        .count()
    )
    assert_same_rows(step_counts, [(0, 5), (1, 5), (2, 3)])
    expected = {
        "b_1_1.csv": [0, 1, 2, 3],
        "b_1_2.csv": [4, 5, 6, 7],
        "b_1_3.csv": [8, 9],
    }
    assert numbers_per_batch(consumer) == expected
    batch_ids = [(n, n // 4 + 1) for n in range(10)]
    assert_same_rows(consumer.records().select("n", "batch_id"), batch_ids)
    assert_same_rows(
        consumer.audit().select("batch_id", "seen", "saved"),
        [(1, 5, 4), (2, 5, 4), (3, 3, 2)],
    )
    assert_same_rows(
        consumer.rejects.read().select("payload", "reason"),
        [("[]", "not_object"), (None, "empty"), ("{", "malformed")],
    )


def test_each_run_restarts_batch_numbering_and_preserves_existing_files(
    spark, topic, consumer
):
    topic.send(records(0, 5))
    consumer.run(subscribe(spark, topic.path))
    first_run = read_batch_files(consumer)
    topic.send(['{"N": 5}', *records(6, 9)])
    consumer.run(subscribe(spark, topic.path))
    consumer.run(subscribe(spark, topic.path))

    assert sorted(first_run) == ["b_1_1.csv", "b_1_2.csv"]
    assert read_batch_files(consumer) == first_run | {
        "b_2_1.csv": [["N"], ["5"], ["6"], ["7"], ["8"]]
    }
    assert consumer.totals() == (9, 3)


def test_quarantines_late_messages_at_or_below_committed_offsets(
    spark, topic, consumer, caplog
):
    def deliver_and_consume(*positions):
        topic.deliver(
            [(partition, n, START, *records(n, n + 1)) for partition, n in positions]
        )
        consumer.run(subscribe(spark, topic.path))

    deliver_and_consume((0, 5), (0, 7))
    deliver_and_consume((1, 2), (0, 6))
    deliver_and_consume((0, 7), (0, 8), (1, 1))
    assert numbers_per_batch(consumer) == {
        "b_1_1.csv": [5, 7],
        "b_2_1.csv": [2],
        "b_3_1.csv": [8],
    }
    assert_same_rows(
        consumer.late.read().select(*POSITION_COLUMNS), [(0, 6), (0, 7), (1, 1)]
    )
    assert "2 messages came after later ones" in caplog.text


def test_first_record_determines_header_after_many_invalid_messages(
    spark, topic, tmp_path
):
    consumer = BatchConsumer(
        spark, str(tmp_path / "out"), SCHEMA, "b", 4, step_size=160
    )
    first = '{"X": 1, "x": "a,b", "N": "2", "": 0, "${a}": "`"}'
    topic.send(["nothing"] * 160)
    topic.send(
        ["5"] * 150 + [first, '{"N": 3.5, "Full Name": "lost", "${a}": 2}', '{"": "e"}']
    )
    consumer.run(subscribe(spark, topic.path, increment_size=1))
    assert read_batch_files(consumer)["b_1_1.csv"] == [
        ["X", "x", "N", "", "${a}"],
        ["1.0", "a,b", "2", "0", "`"],
        ["", "", "", "", "2"],
        ["", "", "", "e", ""],
    ]
    typed_df = consumer.records().select(*SCHEMA.names)
    assert_same_rows(typed_df, [(2, None, 1.0), (None,) * 3, (None,) * 3])


def test_empty_first_record_produces_rows_without_columns(spark, topic, consumer):
    topic.send(["{}", *records(0, 2)])
    consumer.run(subscribe(spark, topic.path))
    assert read_batch_files(consumer) == {"b_1_1.csv": [[""]] * 4}
    assert collect_tuples(consumer.records().select(*SCHEMA.names)) == [(None,) * 3] * 3


def test_consumed_records_round_trip_through_both_readers(spark, topic, consumer):
    rows = [
        (1, ' a, "b" ', 1e-7),
        (2, "#é\\", -1.25e22),
        (None,) * 3,
        (4, '"', 0.1),
        (5, " ", 0.0),
    ]
    topic.send(
        json.dumps(dict(zip(SCHEMA.source_names, row, strict=True))) for row in rows
    )
    consumer.run(subscribe(spark, topic.path))
    aligned_df = BatchFiles.in_folder(
        spark, consumer.batch_folder, BatchFormat("b", SCHEMA)
    ).rows()
    assert_same_rows(aligned_df.select(*SCHEMA.names), rows)
    scanned_df = read_batches(spark, consumer.batch_folder, "b", SCHEMA)
    assert_same_rows(scanned_df.select(*SCHEMA.names), rows)


def test_published_rows_are_consumed_after_existing_messages(spark, topic, consumer):
    topic.send(records(0, 2))
    for start in (2, 4):
        df = create_literal_df(
            spark, [(start + 1, "b", 0.0), (start, "a", 0.0)], SCHEMA.ddl
        )
        publish_rows(df, SCHEMA, topic.path, order_key="n")
        consumer.run(subscribe(spark, topic.path))
    assert numbers_per_batch(consumer) == {
        "b_1_1.csv": [0, 1, 2, 3],
        "b_2_1.csv": [4, 5],
    }


def test_backlog_is_not_rescanned_for_row_count_or_header(spark, topic, tmp_path):
    topic.send(records(0, 200))
    topic.send(records(200, 4_000))
    consumer = BatchConsumer(
        spark, str(tmp_path / "out"), SCHEMA, "b", batch_size=5_000
    )
    with counting(spark) as metrics:
        consumer.run(subscribe(spark, topic.path))
    assert consumer.totals() == (4_000, 1)
    # Four scans (store, decode, audit, batch file), plus the first few messages for the header.
    assert 4_000 < metrics.rows_read < 4.1 * 4_000


@pytest.mark.parametrize(
    "first", [(0, None), (0, -7), (0, 500), (0, 2**63 - 1), (1, 0)]
)
def test_earliest_record_determines_header_at_any_position(
    spark, topic, consumer, first
):
    topic.deliver([(1, 1, START, '{"X": 1}'), (1, 1, START, '{"X": 1}')])
    topic.deliver([])
    topic.deliver([(0, 3, START, None), (*first, START, '{"N": 1}')])
    consumer.run(subscribe(spark, topic.path, increment_size=1))
    assert read_batch_files(consumer) == {"b_1_1.csv": [["N"], ["1"], [""], [""]]}


def test_backlog_without_summaries_is_still_split_into_steps(
    spark, topic, consumer, tmp_path, monkeypatch
):
    topic.send(records(0, 6))
    with monkeypatch.context() as patch, crash_at("backlogs/increment=0"):
        patch.setattr(ordered, "_SUMMARY", "_unknown")
        consumer.run(subscribe(spark, topic.path))
    consumer.run(subscribe(spark, topic.path))
    step_counts = (
        spark.read.parquet(str(tmp_path / "out" / "journal"))
        .groupBy("increment")
        .count()
    )
    assert_same_rows(step_counts, [(0, 5), (1, 1)])
    assert numbers_per_batch(consumer) == {
        "b_1_1.csv": [0, 1, 2, 3],
        "b_1_2.csv": [4, 5],
    }


def test_empty_topic_produces_no_batches(spark, topic, consumer):
    topic.send([])
    consumer.run(subscribe(spark, topic.path))
    assert (read_batch_files(consumer), consumer.totals()) == ({}, (0, 0))
