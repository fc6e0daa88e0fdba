"""Check corpus reports against their equivalent SQL queries run in DuckDB."""

import pytest

from rillforge.llm import equivalent_sql, queries
from rillforge.llm.__main__ import main
from tests.support.compare import assert_matches_sql

QUERIES_AND_SQL = [
    (queries.exact_copies, equivalent_sql.EXACT_COPIES),
    (queries.benchmark_overlap, equivalent_sql.BENCHMARK_OVERLAP),
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_AND_SQL, ids=["copies", "benchmark"])
def test_cli_report_matches_equivalent_sql(spark, sample_dir, tmp_path, query, sql):
    output_path = str(tmp_path / "report")
    assert (
        main([query.__name__.replace("_", "-"), sample_dir, "--save", output_path]) == 0
    )
    assert_matches_sql(spark.read.parquet(output_path), sql, sample_dir)
