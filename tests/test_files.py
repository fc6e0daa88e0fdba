"""Tests for text files, CSV batches, catalog tables and scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest

from rillforge.errors import (
    SharedFolderNotConfigured,
    OutputExists,
    SchemaMismatch,
    SourceNotFound,
)
from rillforge.operators.batch_files import BatchFiles, BatchFormat
from rillforge.operators.profiling import audit_files
from rillforge.operators.publishing import load_source
from rillforge.plans.ratings.jobs import export_favourites, load_ratings
from rillforge.plans.traffic import ingest, quality
from rillforge.plans.traffic.schema import BATCH_PREFIX, OBSERVATION, TRAFFIC
from rillforge.schema import Field, RecordSchema
from rillforge.sources import catalog
from rillforge.sources.csv_files import (
    read_batches,
    format_source_fields,
    write_batches,
    write_csv,
)
from rillforge.sources.scratch import get_job_folder, materialize, get_shared_folder
from rillforge.sources.tables import create_literal_df
from rillforge.sources.text_files import LINE_TABLE_DDL, write_lines, scan_lines
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.odd_tables import NAN, write_rows
from tests.support.settings import session_settings

PAIR_SCHEMA = RecordSchema(Field("a", "int", "A"), Field("b", "string", "B"))
CLEAN_OBSERVATION = (
    "Varnoth",
    "Pod",
    "Fair",
    "Steady",
    "Monday",
    7,
    1.5,
    1,
    0,
    2.5,
    0.5,
)


def test_line_order_is_preserved_across_file_splits_and_tasks(spark, tmp_path):
    texts = [f"line é {index}" for index in range(300)]
    lines = [("big.txt", index * 7 - 50, text) for index, text in enumerate(texts)]
    write_lines(
        create_literal_df(spark, lines[::-1], LINE_TABLE_DDL),
        str(tmp_path / "landed"),
        170,
    )
    (tmp_path / "plain").mkdir()
    content = "\n".join(texts) + "\n"
    (tmp_path / "plain" / "a+b c.txt").write_text(content)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        for folder, name in (("landed", "big.txt"), ("plain", "a+b c.txt")):
            audit_df = audit_files(
                scan_lines(spark, str(tmp_path / folder)), head_lines=300
            )
            assert collect_tuples(audit_df) == [
                (name, 300, len(content.encode()), content[:-1])
            ]


def test_export_favourites_uses_inclusive_threshold_and_rejects_existing_output(
    spark, tmp_path
):
    source = tmp_path / "ratings.tsv"
    output = str(tmp_path / "favourites")
    source.write_text(
        "1\t1\t4\t0\n" * 99 + "1\t1\t3\t0\n" + "1\t2\t4\t0\n" + "1\t\t5\t0\n"
    )
    assert_same_rows(
        export_favourites(spark, str(source), output), [(2, 4.0), (None, 5.0)]
    )
    with pytest.raises(OutputExists):
        export_favourites(spark, str(source), output, threshold=3.0)


def test_load_ratings_appends_and_preserves_source_files(spark, tmp_path):
    database = catalog.generate_unique_name("films")
    for name, text in (("a.tsv", "1\t2\t3\t4\n"), ("b.tsv", "junk\n \n")):
        (tmp_path / name).write_text(text)
        ratings_df = load_ratings(
            spark, str(tmp_path / name), database, str(tmp_path / "database")
        )
        assert (tmp_path / name).read_text() == text
    assert_same_rows(ratings_df, [(1, 2, 3, 4), (None,) * 4])


def test_publish_table_rejects_schema_mismatch(spark, tmp_path):
    table_name = catalog.generate_unique_name("published")
    catalog.publish_table(
        spark, table_name, str(tmp_path), create_literal_df(spark, [], "a int").schema
    )
    with pytest.raises(SchemaMismatch):
        catalog.publish_table(
            spark,
            table_name,
            str(tmp_path),
            create_literal_df(spark, [], "b int").schema,
        )


def test_plain_batch_files_align_columns_by_name_and_report_mismatches(spark, tmp_path):
    folder = str(tmp_path)
    batch_format = BatchFormat("b", PAIR_SCHEMA)
    (tmp_path / "b_1_3.csv").write_text("A,C\n3,z\n")
    (tmp_path / "notes.txt").write_text("A,B\n")
    with pytest.raises(SourceNotFound, match="b_<run>_<number>.csv"):
        BatchFiles.in_folder(spark, folder, batch_format)

    (tmp_path / "b_1_1.csv").write_text("A,B\n1,x\n")
    (tmp_path / "b_1_2.csv").write_text("B,A\r\ny,2\r\n")
    batches = BatchFiles.in_folder(spark, folder, batch_format)
    assert_same_rows(batches.rows().select("a", "b"), [(1, "x"), (2, "y")])
    assert_same_rows(
        batches.skipped(),
        [
            ("b_1_3.csv", "other_columns", "B", "C", 1),
            ("notes.txt", "other_name", None, None, 0),
        ],
    )
    with pytest.raises(SchemaMismatch, match="b_1_3.csv"):
        batches.rows(strict=True)


def test_files_in_mixed_layouts_are_read_or_reported_as_skipped(spark, tmp_path):
    for batch_id, folder in (
        (1, tmp_path / "a b"),
        (2, tmp_path / "a b" / "increment=0"),
    ):
        ddl = f"{PAIR_SCHEMA.ddl}, batch_id int, place int"
        batch_df = create_literal_df(spark, [(batch_id, "x", batch_id, 1)], ddl)
        write_batches(batch_df, str(folder), "b", 1, format_source_fields(PAIR_SCHEMA))
    (tmp_path / "a b" / "old").mkdir()
    plain_files = {
        "b_1_3.csv": "B,A\ny,3\n",
        "b_1_4.csv": "",
        "a=b.txt": "?",
        "old/b_1_3.csv": "A,B\n9",
    }
    for name, text in plain_files.items():
        (tmp_path / "a b" / name).write_text(text)

    batches = BatchFiles.in_folder(
        spark, str(tmp_path / "a b"), BatchFormat("b", PAIR_SCHEMA)
    )
    assert_same_rows(batches.rows().drop("b"), [(f"b_1_{n}.csv", n) for n in (1, 2, 3)])
    assert_same_rows(
        batches.skipped().select("file_name", "reason"),
        [
            ("b_1_4.csv", "empty"),
            ("a=b.txt", "other_name"),
            ("old/b_1_3.csv", "other_name"),
        ],
    )


def test_audit_preserves_special_file_names_byte_order_marks_and_empty_files(
    spark, tmp_path
):
    names = ["up._COPYING_", "_x", ".y", "", "50% a/b+é", "%5F", "007"]
    lines = [(name, line_no, "\ufeffa") for name in names for line_no in (1, 2)]
    write_lines(
        create_literal_df(spark, lines, LINE_TABLE_DDL), str(tmp_path / "landed")
    )
    (tmp_path / "landed" / "empty é.txt").touch()
    expected = [(name, 2, 10, "\ufeffa\n\ufeffa") for name in names] + [
        ("empty é.txt", 0, 0, "")
    ]
    assert_same_rows(audit_files(scan_lines(spark, str(tmp_path / "landed"))), expected)


def test_read_batches_resolves_columns_by_name_and_rejects_schema_mismatch(
    spark, tmp_path
):
    with pytest.raises(SourceNotFound):
        read_batches(spark, str(tmp_path), "b", PAIR_SCHEMA)
    (tmp_path / "b_1_1.csv").write_text("A,B\n1,x\n")
    (tmp_path / "b_1_2.csv").write_text('B,A\n"A\nB",2\n')
    batches_df = read_batches(spark, str(tmp_path), "b", PAIR_SCHEMA)
    assert_same_rows(batches_df, [("b_1_1.csv", 1, "x"), ("b_1_2.csv", 2, "A\nB")])
    (tmp_path / "b_1_3.csv").write_text("A,B,C\n3,z,0\n")
    with pytest.raises(SchemaMismatch, match="has the columns"):
        read_batches(spark, str(tmp_path), "b", PAIR_SCHEMA)


@pytest.mark.parametrize("text", ['a, "b" ', "Door\nCam", 'say\r\n"'])
def test_csv_round_trip_preserves_row_order(spark, tmp_path, text):
    rows = [(row_no, text if row_no == 7 else str(row_no)) for row_no in range(1, 20)]
    write_csv(
        create_literal_df(spark, rows[::-1], PAIR_SCHEMA.ddl),
        str(tmp_path / "pairs.csv"),
        PAIR_SCHEMA,
        "a",
    )
    loaded_df = load_source(spark, str(tmp_path / "pairs.csv"), PAIR_SCHEMA, "row_no")
    assert_same_rows(loaded_df, [(row[0], *row) for row in rows])


def test_load_source_reads_folder_of_plain_csv_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text('A,B\n1,5" disk\n')
    (tmp_path / "2.csv").write_text("A,B\n2,y\n")
    loaded_df = load_source(spark, str(tmp_path), PAIR_SCHEMA, "row_no")
    assert_same_rows(loaded_df, [(1, 1, '5" disk'), (2, 2, "y")])


def test_duplicate_header_column_is_a_mismatch_even_in_first_file(spark):
    lines = [
        ("b_1_1.csv", 1, "A,B,Id,Id"),
        ("b_1_2.csv", 1, "B,A"),
        ("b_1_3.csv", 1, "A,B,A"),
    ]
    batches = BatchFiles(
        create_literal_df(spark, lines, LINE_TABLE_DDL),
        BatchFormat("b", PAIR_SCHEMA, ("Id",)),
    )
    status_df = batches.inventory().select("place", "status")
    assert_same_rows(status_df, [(1, "mismatch"), (2, "ok"), (3, "mismatch")])


def test_backfill_writes_fixed_size_batches_that_round_trip(spark, tmp_path):
    cities = [' a, "b" ', "two\nlines", "back\\slash", "#é😀", None, "\r", "last"]
    speeds = [1e-9, -1.5e21, 0.1 + 0.2, 12345678.9, None, 5e-324, 1.7e308]
    rows = [
        (index**5, city, *CLEAN_OBSERVATION[1:6], speed, *CLEAN_OBSERVATION[7:])
        for index, (city, speed) in enumerate(zip(cities, speeds, strict=True))
    ]
    write_rows(tmp_path / "source", TRAFFIC.ddl, rows[::-1])
    folder = str(tmp_path / "batches")
    positions_df = ingest.backfill(
        spark, str(tmp_path / "source"), folder, batch_size=3
    )

    assert_same_rows(
        positions_df, [(index**5, index // 3 + 1, index % 3 + 1) for index in range(7)]
    )
    for batch_id in (1, 2, 3):
        (path,) = Path(folder, f"file_name={BATCH_PREFIX}_1_{batch_id}.csv").glob(
            "part-*"
        )
        with path.open(newline="") as csv_file:
            header, *lines = csv.reader(csv_file)
        assert header == list(OBSERVATION.source_names)
        assert [line[0] or None for line in lines] == cities[
            3 * batch_id - 3 : 3 * batch_id
        ]
    loaded_df = read_batches(spark, folder, BATCH_PREFIX, OBSERVATION).drop("file_name")
    assert_same_rows(loaded_df, [row[1:] for row in rows], tolerance=0)


def test_source_validation_and_profiling_write_side_outputs(spark, tmp_path):
    invalid_row = ("varnoth", *CLEAN_OBSERVATION[1:-1], NAN)
    rows = [(row_no, *CLEAN_OBSERVATION) for row_no in range(6, 0, -1)] + [
        (7, *invalid_row)
    ]
    write_rows(tmp_path / "source", TRAFFIC.ddl, rows)
    quality.check_source(spark, str(tmp_path / "source"), str(tmp_path / "checked"))
    quality.profile_source(spark, str(tmp_path / "source"), str(tmp_path / "profile"))

    def read_output(folder, *columns):
        return sorted(
            collect_tuples(spark.read.parquet(str(tmp_path / folder)).select(*columns))
        )

    assert len(read_output("checked/verdict=clean", "row_no")) == 6
    assert read_output("checked/verdict=quarantined", "violations") == [
        (["city", "traffic_density"],)
    ]
    assert read_output("profile/preview", "row_no") == [(1,), (2,), (3,), (4,), (5,)]
    assert read_output("profile/size", "row_count", "column_count") == [(7, 11)]


def test_materialize_writes_to_configured_shared_folder(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert get_job_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert get_job_folder(spark) in path


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SharedFolderNotConfigured, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
