"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import brute_force as exact

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def read_table_rows(data_dir, name):
    """Read a Parquet table from the data directory as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    """Collect a DataFrame's rows as plain tuples."""
    return [tuple(row.values()) for row in collect_dicts(df)]


def collect_by_key(df, *key):
    """Collect a DataFrame's rows into a dict by key, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {itemgetter(*key)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def collect_answered_requests(responses, data_dir, endpoint, column):
    """Return an endpoint's valid requests and responses; assert invalid ones have a null result."""
    requests = exact.parse_endpoint_requests(
        read_table_rows(data_dir, "score_requests"), endpoint
    )
    for request_id, fields in requests.items():
        assert responses[request_id]["valid"] == (fields is not None)
        assert (responses[request_id][column] is None) == (fields is None)
    valid_ids = [request_id for request_id, fields in requests.items() if fields]
    assert 0 < len(valid_ids) < len(requests)
    return [requests[key] for key in valid_ids], [responses[key] for key in valid_ids]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return left == right


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert the DataFrame has exactly these rows, comparing doubles with a relative tolerance."""
    actual = sorted(collect_tuples(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected, strict=False):
        pairs = zip(got, want, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{got} is not {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the tables in the data directory and return the cursor."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.execute(sql)


def sql_rows(sql, data_dir):
    """Run SQL against the data directory and return the rows as dicts."""
    result = run_sql(sql, data_dir)
    columns = [name for name, *_ in result.description]
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_matches_sql(df, sql, data_dir):
    """The DataFrame has the columns, types and rows of the SQL's result, which is not empty."""
    result = run_sql(sql, data_dir)
    columns = [(name, str(dtype)) for name, dtype, *_ in result.description]
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == columns, columns
    expected = result.fetchall()
    assert expected, "the SQL returns no rows, so the comparison would prove nothing"
    assert_same_rows(df, expected)
