"""Tests for JSON encoding, decoding and publishing, using Python's parser as the reference."""

import json
import math
import random

import pytest

from rillforge.errors import SchemaMismatch, SourceNotFound
from rillforge.operators.messages import decode_messages, flag_records, reject_reason
from rillforge.operators.publishing import load_source, publish_rows
from rillforge.operators.requests import coerce_requests
from rillforge.plans.devices import queries as devices
from rillforge.plans.devices.schema import DEVICE
from rillforge.plans.health import queries as health
from rillforge.plans.health.schema import REPORT
from rillforge.plans.traffic import queries as traffic
from rillforge.plans.traffic.schema import OBSERVATION
from rillforge.schema import Field, RecordSchema
from rillforge.sources import topics
from rillforge.sources.tables import create_literal_df
from tests.support import brute_force as exact
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)
from tests.support.odd_tables import EDGE_CASE_JSON_VALUES, EDGE_CASE_PAYLOADS, START

SCHEMA = RecordSchema(
    Field("t", "string", "T"), Field("i", "int", "I"), Field("d", "double", "D")
)


def make_fuzz_payloads():
    """Build payloads from edge-case values and random JSON punctuation, plus corrupted copies."""
    rng = random.Random(3)
    values = EDGE_CASE_JSON_VALUES + [
        json.dumps("".join(rng.choices("\"':, {}[]\\1.-eé\t", k=rng.randrange(5))))
        for _ in range(1500)
    ]
    payloads = [f'{{"T":{value}, "I" : {value},"D":\n{value}}}' for value in values]
    corrupted = []
    for payload in payloads:
        position = rng.randrange(len(payload))
        corrupted.append(
            payload[:position] + rng.choice('":,{} ') + payload[position + 1 :]
        )
    return EDGE_CASE_PAYLOADS + payloads + corrupted


def test_decoding_matches_python_parser(spark):
    messages = create_literal_df(spark, zip(make_fuzz_payloads()), "payload string")
    for row in collect_dicts(decode_messages(messages, SCHEMA)):
        fields = (
            {name: row[name] for name in SCHEMA.names} if row["is_record"] else None
        )
        assert fields == exact.parse_message(row["payload"], SCHEMA), row


def test_coercion_matches_python_parser(spark):
    requests = create_literal_df(spark, zip(make_fuzz_payloads()), "body string")
    for row in collect_dicts(coerce_requests(requests, SCHEMA)):
        fields = None if row["error"] else {name: row[name] for name in SCHEMA.names}
        assert fields == exact.parse_request(row["body"], SCHEMA), row


def test_coercion_reports_first_invalid_field_and_defaulted_fields(spark):
    cases = [
        ('{"T": "a"}', None, None, ["i", "d"], 0),
        ('{"I": "3", "D": 1}', None, None, [], 3),
        ('{"I": -3.7, "d": 1}', None, None, ["d"], -3),
        ('{"I": true, "D": false}', None, None, [], 1),
        ('{"I": "3.7", "D": null}', "bad_field", "i", None, None),
        ('{"I": 1, "D": NaN}', "bad_field", "d", None, None),
        ("{}", "bad_body", None, None, None),
    ]
    requests = create_literal_df(spark, [case[:1] for case in cases], "body string")
    coerced = coerce_requests(requests, SCHEMA)
    assert_same_rows(
        coerced.select("body", "error", "error_field", "defaulted", "i"), cases
    )


def test_decoding_preserves_bigint_precision(spark):
    cases = [
        (str(2**63 - 1), 2**63 - 1),
        (f'"{2**53 + 1}"', 2**53 + 1),
        (str(2**63), None),
    ]
    messages = create_literal_df(
        spark, [(f'{{"N": {text}}}',) for text, _ in cases], "payload string"
    )
    decoded = decode_messages(messages, RecordSchema(Field("n", "bigint", "N")))
    assert_same_rows(decoded.select("n"), [case[1:] for case in cases])


def test_reject_reasons(spark):
    cases = [
        (None, "empty"),
        (" \n", "empty"),
        ("NaN", "not_object"),
        ("[{}]", "not_object"),
    ]
    cases += [("{} {}", "malformed"), ("1,2", "malformed"), (" {} ", None)]
    cases += [('{}],"items":[{}', "malformed"), ('{"unparsed": 1, "items": 2}', None)]
    flagged = flag_records(
        create_literal_df(spark, [case[:1] for case in cases], "payload string")
    )
    assert_same_rows(flagged.select("payload", reject_reason()), cases)


@pytest.mark.parametrize(
    ("query", "table", "schema"),
    [
        (devices.publish_messages, "devices", DEVICE),
        (traffic.publish_messages, "traffic", OBSERVATION),
        (health.publish_messages, "health_stats", REPORT),
    ],
    ids=["devices", "traffic", "health"],
)
def test_published_messages_round_trip(spark, data_dir, query, table, schema):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    source = sorted(
        read_table_rows(data_dir, table), key=lambda row: row.get("row_no", 0)
    )
    expected = [
        tuple(nullify_non_finite(row[name]) for name in schema.names) for row in source
    ]
    published = query(spark, data_dir)
    if "msg_offset" in published.columns:
        expected = [(offset, *row) for offset, row in enumerate(expected)]
    assert_same_rows(published.drop("payload"), expected, tolerance=0)
    for row in collect_dicts(published):
        entries = list(json.loads(row["payload"], parse_constant=pytest.fail).items())
        assert entries == [(field.source_name, row[field.name]) for field in schema]


def test_publish_appends_csv_and_table_rows_in_source_order(spark, tmp_path):
    source = tmp_path / "rows.csv"
    topic = str(tmp_path / "topic")
    source.write_text('D,Other,T,I\n1e-05,x,"b, ""c""",3.0\n,x, a,bad\n')
    rows = [(9, "last", 1, math.inf), (-1, "third", None, 2.0)]
    create_literal_df(
        spark, rows, f"row_no bigint, {SCHEMA.ddl}"
    ).createOrReplaceTempView("to_publish")
    for name in (str(source), "to_publish"):
        publish_rows(
            load_source(spark, name, SCHEMA, "row_no"), SCHEMA, topic, "row_no"
        )
    decoded = decode_messages(topics.read_topic(spark, topic), SCHEMA)
    assert_same_rows(
        decoded.select("msg_offset", *SCHEMA.names),
        [
            (0, 'b, "c"', 3, 1e-5),
            (1, " a", None, None),
            (2, "third", None, 2.0),
            (3, "last", 1, None),
        ],
    )


def test_load_source_raises_on_missing_source_or_schema_mismatch(spark, tmp_path):
    for missing_source in (
        "no_such_table",
        "no such file.csv",
        str(tmp_path / "absent.parquet"),
    ):
        with pytest.raises(SourceNotFound, match="No file or folder matches"):
            load_source(spark, missing_source, SCHEMA)
    (tmp_path / "other.csv").write_text("T,i\n")
    with pytest.raises(SchemaMismatch, match="'I', 'D'"):
        load_source(spark, str(tmp_path / "other.csv"), SCHEMA)


def test_kafka_url_parsing_and_record_conversion(spark):
    options = topics.kafka_options("kafka://a:1,b:2/readings", "subscribe")
    assert options == {"kafka.bootstrap.servers": "a:1,b:2", "subscribe": "readings"}
    with pytest.raises(ValueError, match="<servers>/<topic>"):
        topics.kafka_options("kafka://a:1", "topic")
    records = spark.sql(
        f"SELECT 2 AS partition, 7L AS offset, TIMESTAMP '{START}Z' AS timestamp, X'7B7D' AS value"
    )
    assert collect_tuples(topics.from_kafka(records)) == [(2, 7, START, "{}")]
    sink_df = topics.to_kafka(topics.from_kafka(records))
    assert collect_tuples(sink_df) == [
        ("{}", [{"key": "source_position", "value": b"2:7"}])
    ]


def test_unsupported_infinity_literals_are_malformed(spark):
    cases = [
        ('{"X":+INF}', "malformed"),
        ("-INF", "malformed"),
        ("[+Infinity]", "malformed"),
    ]
    cases += [('{"+INF": "\\"-INF", "X": 1e+5, "Y": -Infinity}', None)]
    flagged = flag_records(
        create_literal_df(spark, cases, "payload string, expected string")
    )
    assert_same_rows(flagged.select("payload", reject_reason()), cases)
