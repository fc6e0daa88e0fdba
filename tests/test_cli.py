"""Tests for the command-line interface."""

import pytest

from rillforge import cli
from tests.support.compare import assert_same_rows, collect_tuples


def test_job_exposes_function_parameters_as_arguments(spark, tmp_path, capsys):
    (tmp_path / "ratings.tsv").write_text("1\t77\t3\t0\n1\t88\t2\t0\n")
    command = [
        "ratings",
        "export-favourites",
        str(tmp_path / "ratings.tsv"),
        str(tmp_path / "out"),
    ]
    assert cli.main([*command, "--threshold", "2.5"]) == 0
    stdout = capsys.readouterr().out
    assert "77" in stdout and "88" not in stdout
    assert cli.main(command) == 1
    assert "exists already" in capsys.readouterr().err


def test_save_option_writes_query_result(spark, odd_dir, tmp_path):
    output = str(tmp_path / "top")
    assert cli.main(["ratings", "query", "top-items", odd_dir, "--save", output]) == 0
    items = collect_tuples(
        spark.read.parquet(output).orderBy("place").select("item_id")
    )
    assert items == [(item,) for item in range(100, 110)]


def test_profile_csv_infers_schema(spark, tmp_path):
    source = tmp_path / "unknown.csv"
    output = str(tmp_path / "profile")
    source.write_text(
        'Sky (now),cloud.cover,hour\n"a, b",0.5,1\n"a, b",NaN,2\n,1.5,6\n'
    )
    assert cli.main(["monitoring", "profile-csv", str(source), "--save", output]) == 0
    assert_same_rows(
        spark.read.parquet(output).select(
            "column_name", "data_type", "missing_count", "median"
        ),
        [
            ("Sky (now)", "string", 1, None),
            ("cloud.cover", "double", 1, 1.0),
            ("hour", "int", 0, 2.0),
        ],
    )


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for domain, module in cli.QUERY_MODULES.items():
        commands = [[], ["query"], *([job] for job in cli.JOBS[domain])]
        for command in commands + [
            ["query", name] for name in cli.get_module_queries(module)
        ]:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([domain, *command, "--help"])
            assert "usage: rillforge" in capsys.readouterr().out
