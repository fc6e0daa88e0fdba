"""Small versions of all twelve tables with a high proportion of edge cases.

All data here, including the malformed payloads and lines, is synthetic test data.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rillforge.plans.devices import schema as devices
from rillforge.plans.health import schema as health
from rillforge.plans.ratings import schema as ratings
from rillforge.plans.traffic import schema as traffic

NAN = float("nan")
START = datetime(2024, 3, 1, 23, 0, 0, 123456)
SINGLE_PARTITION_TOPIC_DDL = "msg_offset bigint, sent_at timestamp_ntz, payload string"
PARTITIONED_TOPIC_DDL = f"partition_id int, {SINGLE_PARTITION_TOPIC_DDL}"
REQUEST_LOG_DDL = (
    "request_id bigint, received_at timestamp_ntz, endpoint string, body string"
)

# The last two sort differently by code point than in UTF-16.
EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "NaN",
    "true",
    "12",
    'a, "b"',
    "'q",
    "x:",
    "Voice Hub ",
    "ｚ",
    "😀",
]

EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "NaN",
        "true",
        "false",
        "3.0",
        "3.7",
        "-0.9",
        "1e2",
        "1e999",
        "-Infinity",
    ),
    *(
        "2147483648",
        "12345678.0",
        "9223372036854775808",
        "[1]",
        '{"k":"1"}',
        '"3"',
        '"-41.5"',
    ),
    *('"3.0"', '"1e2"', '" 3"', '""', '"true"', '"NaN"', r'"\"NaN\""', '"1,5"', r'"3"'),
]

EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \t",
        "{}",
        " {} ",
        "5",
        "null",
        "NaN",
        '"ping"',
        '"a:"',
        "[]",
        '[{"a": 1}]',
    ),
    *(
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1,}',
        '{"a": ',
    ),
    *(
        "{'a': 1}",
        "<status/>",
        '{"Größe (%)": 1, "": 2, "src.zone": "a:", "b": {"c": "1"}}',
    ),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(folder, ddl, rows):
    """Write the row tuples to a new Parquet part file in the folder."""
    columns = (column.split() for column in ddl.split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(folder.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), folder / file_name)


def _keys(count):
    """Generate unique, non-contiguous keys, from negative values to beyond double precision."""
    starts = [-70_000, 65_500, 2**40 - 30, 2**62]
    return [starts[index * len(starts) // count] + 3 * index for index in range(count)]


def _inject_edge_cases(rng, schema, row, rate=0.03):
    def pick_edge_case(field):
        if field.is_text:
            return rng.choice(EDGE_CASE_TEXT)
        return rng.choice(
            [None, NAN, -1.0, 0.0] if field.dtype == "double" else [None, -1, 2]
        )

    pairs = zip(schema, row, strict=True)
    return tuple(
        pick_edge_case(field) if rng.random() < rate else value
        for field, value in pairs
    )


def device_row(rng):
    type_index = rng.choice([0, 0, 1, 2, 3, 4])
    hours = rng.uniform(0, 6) + 3 * type_index
    age = rng.randrange(60)
    energy = 0.3 * hours + rng.random()
    faults = int(age / 20 + type_index / 2 + 2 * rng.random())
    efficient = int(rng.gauss(3 - 0.5 * energy - 0.4 * faults, 2) > 0)
    device_type = devices.RULES["device_type"].values[type_index]
    return (
        rng.randrange(99),
        device_type,
        hours,
        energy,
        rng.randrange(2),
        age,
        faults,
        efficient,
    )


def traffic_row(rng):
    categories = [rng.choice(traffic.RULES[name].values) for name in traffic.CATEGORIES]
    hour = rng.randrange(24)
    is_peak = int(hour in (7, 8, 9, 16, 17, 18))
    density = 0.2 + 0.5 * is_peak + 0.1 * rng.random()
    speed = 100 - 80 * density + 5 * rng.random()
    return (
        *categories,
        hour,
        speed,
        is_peak,
        rng.randrange(2),
        speed / 2 + rng.random(),
        density,
    )


def report_row(rng, record_id):
    country = rng.choice(
        ["Aland", "Aland", " Aland ", "Bland", "Cland", "aland", "Nowhere", "\t"]
    )
    disease = rng.choice(
        ["Ague", "Ague", "Ague ", "Pox", "Pox", f"Rare {rng.randrange(14)}"]
    )
    disease_class = rng.choice(["communicable", "noncommunicable", " other "])
    factors = [
        rng.uniform(1e3, 5e4),
        rng.random(),
        rng.uniform(0, 5),
        rng.uniform(10, 100),
    ]
    mortality = 12 - factors[0] / 1e4 - 2 * factors[1] - factors[3] / 50 + rng.random()
    year = rng.choice([2000, 2001, 2002, 2004])
    dalys = 300 * mortality + rng.uniform(0, 99)
    return record_id, country, disease, disease_class, year, *factors, mortality, dalys


def to_payload(schema, row):
    """Serialize a row as a well-formed JSON message payload."""
    return json.dumps(dict(zip(schema.source_names, row, strict=True)))


def _make_edge_case_payload(rng, schema, row):
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_PAYLOADS)
    entries = []
    for key, value in zip(
        schema.source_names, _inject_edge_cases(rng, schema, row, 0.01), strict=True
    ):
        entry = f'"{key}": {json.dumps(value)}'
        fuzzed = f'"{key}":{rng.choice(EDGE_CASE_JSON_VALUES)}'
        variants = [
            [fuzzed],
            [fuzzed],
            [],
            [entry.lower()],
            [fuzzed, entry],
            [entry, fuzzed],
        ]
        entries += rng.choice(variants) if rng.random() < 0.06 else [entry]
    return "{" + ", ".join(entries).replace(": nan", ": NaN") + "}"


def _random_timestamp(rng):
    return START + timedelta(hours=rng.randrange(40))


def _make_typed_rows(rng, schema, make_row, count):
    rows = [_inject_edge_cases(rng, schema, make_row(rng)) for _ in range(count - 30)]
    rows += rng.choices(rows[:20], k=30)
    return [(key, *row) for key, row in zip(_keys(count), rows, strict=True)]


def _make_messages(rng, schema, make_row, first_record):
    payloads = ["[1]", first_record]
    payloads += [
        _make_edge_case_payload(rng, schema, make_row(rng)) for _ in range(1400)
    ]
    return [
        (key, _random_timestamp(rng), text)
        for key, text in zip(_keys(1402), payloads, strict=True)
    ]


def _make_health_messages(rng):
    messages = [
        (
            index % 3,
            index // 3,
            _random_timestamp(rng),
            _make_edge_case_payload(
                rng, health.REPORT, report_row(rng, rng.choice([7, rng.randrange(300)]))
            ),
        )
        for index in range(900)
    ]
    return messages + rng.choices(messages, k=60)


def _make_health_stats(rng):
    fields = health.REPORT.without("record_id")
    rows = [
        (key, *_inject_edge_cases(rng, fields, report_row(rng, key)[1:]))
        for key in _keys(500)
    ]
    for index in range(60):
        row = report_row(rng, 0)
        # One disease has a constant factor, and another has a constant outcome.
        rows.append((index, "Cland", "Flat", *row[3:6], 0.1, *row[7:]))
        rows.append((index + 100, "Cland", "Level", *row[3:9], 0.1, 2400.1))
    rows.append(
        (999, "Bland", "Pox", "communicable", -(2**31), 1.0, 0.5, 1.0, 50.0, 100.0, 0.0)
    )
    return rows + rng.choices(rows, k=40)


def _make_requests(rng):
    request_specs = [
        (
            ["efficiency", "malfunction", "segment", "Segment"],
            devices.DEVICE,
            device_row,
        ),
        (["density", "peak_hour", "energy", None], traffic.OBSERVATION, traffic_row),
        (["mortality"], health.REPORT, lambda rng: report_row(rng, 1)),
    ]
    rows = []
    for key in _keys(900):
        endpoints, schema, make_row = rng.choice(request_specs)
        body = _make_edge_case_payload(rng, schema, make_row(rng))
        rows.append((key, _random_timestamp(rng), rng.choice(endpoints), body))
    return rows


def _make_ratings(rng):
    rows = [
        (
            rng.randrange(50),
            rng.choice([7, rng.randrange(40)]),
            rng.randint(2, 5),
            2**60 + index,
        )
        for index in range(400)
    ]
    rows = [_inject_edge_cases(rng, ratings.RATING, row) for row in rows]
    tied_rows = [(1, item, 10, 0) for item in (None, *range(100, 111))]
    return (
        rows
        + rows[:10]
        + tied_rows
        + [(1, 200, None, 0), (1, 201, 3, 0), (1, 201, 5, 0)]
    )


def _make_line_table(files):
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in zip(_keys(len(lines)), lines, strict=True)
    ]


def _make_rating_lines(rng):
    edge_cases = [
        "",
        "  ",
        "\t\t\t",
        "x",
        "1\t\t5",
        "1\t9\t 4\t1",
        "1\t9\t4.5\t1",
        '1\t9\t"4\t1',
        "#1\t9",
    ]
    edge_cases += [
        "+1\t+50\t+4\t-0\textra",
        "1\t9\t2147483648\t9223372036854775808",
        "1,9,4,1",
        "★\t9",
    ]
    lines = ["\t".join(map(str, row)) for row in _make_ratings(rng)]
    return _make_line_table(
        {"a.tsv": edge_cases + lines, "b c+d%20=é.tsv": lines[:4], "007": [""]}
    )


def _format_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _make_batch_lines(rng):
    columns = list(devices.DEVICE.source_names)

    def make_lines(header, count, **overrides):
        rows = (
            _inject_edge_cases(rng, devices.DEVICE, device_row(rng))
            for _ in range(count)
        )
        records = (dict(zip(columns, row, strict=True)) | overrides for row in rows)
        return [
            _format_csv_line(header),
            *(_format_csv_line(map(record.get, header)) for record in records),
        ]

    edge_cases = [
        "",
        "  ",
        ",,,",
        "1,Door Cam",
        "1,Door Cam,1e2,.5,1.0,3.5,+2,1,spill",
        _format_csv_line(columns),
    ]
    return _make_line_table(
        {
            "device_batch_9_1.csv": make_lines(columns, 20),
            "device_batch_10_1.csv": make_lines(columns, 0),
            "device_batch_10_2.csv": make_lines(columns[::-1], 10, UserID=2**40),
            "device_batch_10_02.csv": make_lines(
                columns[1:], 5, DeviceType="DeviceType"
            ),
            "device_batch_10_10.csv": make_lines(columns, 200) + edge_cases,
            "device_batch_11_1.csv": make_lines(columns, 200, UserID=None),
            "device_batch_11_2.csv": make_lines([*columns, "Signal, dB"], 5),
            "device_batch_11_3.csv": make_lines(columns[:-1], 5),
            "device_batch_11_4.csv": make_lines([name.lower() for name in columns], 5),
            "device_batch_11_5.csv": ["", *make_lines(columns, 3)],
            "device_batch_11_6.csv.tmp": make_lines(columns, 3),
            "device_batch_11_old.csv": make_lines(columns, 3),
            "notes.txt": ["nothing here"],
        }
    )


def write_edge_case_tables(folder):
    """Write each table as a folder of three Parquet files, with rows in random order."""
    rng = random.Random(5)
    # The first device record has a missing column, an extra column and reversed key order.
    entries = list(zip(devices.DEVICE.source_names, device_row(rng), strict=True))
    first_device = json.dumps({**dict(reversed(entries[1:])), "Note, free": "hello"})
    first_traffic = to_payload(traffic.OBSERVATION, traffic_row(rng))
    countries = [
        ("Aland", "North", "high"),
        ("Bland", "North", "low"),
        ("Cland", "South", None),
    ]
    tables = {
        "ratings": (ratings.RATINGS.ddl, _make_ratings(rng)),
        "rating_lines": (ratings.RATING_LINES.ddl, _make_rating_lines(rng)),
        "devices": (
            devices.DEVICES.ddl,
            _make_typed_rows(rng, devices.DEVICE, device_row, 600),
        ),
        "device_batch_lines": (devices.DEVICE_BATCH_LINES.ddl, _make_batch_lines(rng)),
        "device_messages": (
            SINGLE_PARTITION_TOPIC_DDL,
            _make_messages(rng, devices.DEVICE, device_row, first_device),
        ),
        "traffic": (
            traffic.TRAFFIC.ddl,
            _make_typed_rows(rng, traffic.OBSERVATION, traffic_row, 900),
        ),
        "traffic_messages": (
            SINGLE_PARTITION_TOPIC_DDL,
            _make_messages(rng, traffic.OBSERVATION, traffic_row, first_traffic),
        ),
        "score_requests": (REQUEST_LOG_DDL, _make_requests(rng)),
        "health_stats": (health.HEALTH_STATS.ddl, _make_health_stats(rng)),
        "health_messages": (PARTITIONED_TOPIC_DDL, _make_health_messages(rng)),
        "countries": (health.COUNTRIES.ddl, [*countries, ("Silent", None, "low")]),
        "segment_notes": (
            devices.SEGMENT_NOTES.ddl,
            [(0, "first"), (1, None), (9, "stale")],
        ),
    }
    for name, (ddl, rows) in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_rows(folder / f"{name}.parquet", ddl, rows[part::3])
