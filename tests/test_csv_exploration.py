"""Tests for exploring CSV files without a predefined schema."""

import math

import pytest

from rillforge.errors import SourceNotFound, UnreadableSource
from rillforge.plans.devices.schema import DEVICE
from rillforge.plans.health.schema import REPORT
from rillforge.plans.monitoring import queries
from rillforge.plans.monitoring.files import explore_csv
from rillforge.plans.traffic.schema import OBSERVATION
from rillforge.sources.csv_files import read_csv_inferred
from tests.support.compare import assert_same_rows, read_table_rows, collect_tuples
from tests.support.counters import counting
from tests.support.settings import session_settings


def expected_column_profile(values):
    """Yield the expected profile rows for a column, given its typed values in file order."""
    values = [
        None if v == "" or (isinstance(v, float) and math.isnan(v)) else v
        for v in values
    ]
    distinct = [*dict.fromkeys(values)]
    non_null = [value for value in values if value is not None]
    if not non_null or isinstance(non_null[0], str):
        dtype, min_max = "string", (None, None)
    else:
        dtype = (
            "int" if -(2**31) <= min(non_null) <= max(non_null) < 2**31 else "bigint"
        )
        dtype = "double" if isinstance(non_null[0], float) else dtype
        min_max = float(min(non_null)), float(max(non_null))
    all_listed = dtype == "string" or len(distinct) <= 20
    for position, value in enumerate(distinct if all_listed else distinct[:5], start=1):
        pair = (
            (value, None)
            if dtype == "string" or value is None
            else (None, float(value))
        )
        yield position, dtype, values.count(None), len(
            distinct
        ), all_listed, *pair, *min_max


def test_reports_types_and_values_of_source_tables(spark, data_dir):
    expected = []
    for table, schema in (
        ("devices", DEVICE),
        ("traffic", OBSERVATION),
        ("health_stats", REPORT),
    ):
        rows = sorted(
            read_table_rows(data_dir, table), key=lambda row: next(iter(row.values()))
        )
        for field in schema:
            profile_rows = expected_column_profile([row[field.name] for row in rows])
            expected += [(table, field.source_name, *values) for values in profile_rows]
    assert_same_rows(queries.csv_source_explore(spark, data_dir), expected)


def test_writes_size_preview_statistics_and_first_values_reports(spark, tmp_path):
    rows = [
        f"{2**60 + number},{number % 2}.0,{'ab'[number > 4]}," for number in range(7)
    ]
    (tmp_path / "odd.csv").write_text("\n".join(["big.id,Flag,Name,None", *rows]))
    result = explore_csv(
        spark, str(tmp_path / "odd.csv"), str(tmp_path / "out"), "Name,Absent"
    )
    assert_same_rows(
        result.select("column_name", "inferred_type", "distinct_count").distinct(),
        [
            ("big.id", "bigint", 7),
            ("Flag", "double", 2),
            ("Name", "string", 2),
            ("None", "string", 1),
        ],
    )

    def collect_report(report, *columns):
        return collect_tuples(
            spark.read.parquet(str(tmp_path / "out" / report)).select(*columns)
        )

    assert set(collect_report("size", "row_count", "column_count")) == {(7, 4)}
    assert collect_report("preview", "Flag") == [(0.0,), (1.0,), (0.0,), (1.0,), (0.0,)]
    assert ("Name", "a", 5) in collect_report(
        "statistics", "column_name", "top_value", "top_count"
    )
    first_values = collect_report("first_values", "found", "text_value")
    assert set(first_values) == {(True, "a"), (True, "b"), (False, None)}


def test_reports_share_scans_and_avoid_shuffling_source_rows(spark, tmp_path):
    rows = [f"{number % 7},{'abc'[number % 3]}" for number in range(100_000)]
    (tmp_path / "source.csv").write_text("\n".join(["n,name", *rows]))
    with counting(spark) as metrics:
        explore_csv(
            spark, str(tmp_path / "source.csv"), str(tmp_path / "out")
        ).collect()
    # Six scans (line breaks, parsing, type inference, casting, distinct values, totals),
    # plus one page for the preview.
    assert len(rows) < metrics.rows_read < 6.5 * len(rows)
    assert metrics.rows_shuffled < 0.1 * len(rows)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_row_numbers_follow_file_order_regardless_of_splits(
    spark, tmp_path, broadcast_limit
):
    expected = []
    for file_no, size in enumerate([2, 0, 300, 1, 40, 3]):
        row_ids = range(len(expected), len(expected) + size)
        lines = ["first_id,row_count,file_path", *(f"{n},{file_no}," for n in row_ids)]
        (tmp_path / f"{file_no}.csv").write_text("\n\n".join(lines))
        expected += [(n, n, file_no, None) for n in row_ids]
    settings = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with session_settings(spark, settings):
        assert_same_rows(read_csv_inferred(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("lines", "preview", "size", "statistics", "shown"),
    [
        (
            [],
            [],
            [("x", 0, 0), ("name", 0, 0)],
            [("x", 0, None, None, None), ("name", 0, None, None, None)],
            [],
        ),
        (
            [",", "1,a", "1,a", "NaN,", "7,b", ","],
            [None, "a", "a", None, "b"],
            [("x", 3, 6), ("name", 3, 6)],
            [("x", 3, 3.0, 1.0, None), ("name", 3, None, None, 2)],
            [(1, None, None), (2, None, 1.0), (3, None, 7.0)]
            + [(1, None, None), (2, "a", None), (3, "b", None)],
        ),
    ],
)
def test_counts_empty_and_duplicate_rows(
    spark, tmp_path, lines, preview, size, statistics, shown
):
    (tmp_path / "source.csv").write_text("\n".join(["x,name", *lines]))
    result = explore_csv(spark, str(tmp_path / "source.csv"), str(tmp_path / "out"))

    def read_report(report, *columns):
        return spark.read.parquet(str(tmp_path / "out" / report)).select(*columns)

    assert_same_rows(result.select("place", "text_value", "num_value"), shown)
    assert [
        name for (name,) in collect_tuples(read_report("preview", "name"))
    ] == preview
    assert_same_rows(
        read_report("size", "column_name", "present_count", "row_count"), size
    )
    stat_columns = "missing_count", "mean_value", "median", "top_count"
    assert_same_rows(
        read_report("statistics", "column_name", *stat_columns), statistics
    )


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (None, SourceNotFound),
        ("", UnreadableSource),
        ("a,b\n1,2,3\n", UnreadableSource),
    ],
)
def test_missing_or_malformed_source_raises_descriptive_error(
    spark, tmp_path, content, error
):
    if content is not None:
        (tmp_path / "source.csv").write_text(content)
    with pytest.raises(error, match="source.csv"):
        explore_csv(spark, str(tmp_path / "source.csv"), str(tmp_path / "out"))
