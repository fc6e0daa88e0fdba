"""Tests for segment IDs and descriptions across cumulative retraining."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from rillforge.ml.scoring import SCORE_REQUESTS
from rillforge.ml.store import ModelStore
from rillforge.plans.common import stage_text_files
from rillforge.plans.devices import equivalent_sql, queries
from rillforge.plans.devices.catalog import train_segments
from rillforge.plans.devices.models import SEGMENTS
from rillforge.plans.devices.schema import (
    BATCH_FORMAT,
    DEVICE_BATCH_LINES,
    MEASURES,
    SEGMENT_NOTES,
)
from rillforge.plans.devices.segments import label_segments
from rillforge.sources.tables import create_literal_df
from tests.support import brute_force as exact
from tests.support.compare import (
    collect_by_key,
    collect_dicts,
    sql_rows,
    read_table_rows,
)


def test_stored_version_predictions_match_catalog(spark, sample_dir, tmp_path):
    batches = stage_text_files(spark, sample_dir, DEVICE_BATCH_LINES)
    catalog = train_segments(
        spark, batches, SEGMENT_NOTES.path(sample_dir), str(tmp_path), 2
    )
    catalog = collect_by_key(catalog, "version", "segment_no", "feature")
    descriptions = {
        r["segment_no"]: r["description"]
        for r in read_table_rows(sample_dir, "segment_notes")
    }
    valid_rows = exact.filter_finite_rows(
        sql_rows(equivalent_sql.ALIGNED_ROWS, sample_dir), MEASURES
    )
    numbered = [
        (n, *map(row.get, BATCH_FORMAT.schema.names))
        for n, row in enumerate(valid_rows)
    ]
    devices = create_literal_df(
        spark, numbered, f"row_no bigint, {BATCH_FORMAT.schema.ddl}"
    )

    def predict_segments(version):
        model = ModelStore(spark, str(tmp_path)).load_version(version, [SEGMENTS])[
            SEGMENTS
        ]
        labelled = label_segments(
            model, devices, create_literal_df(spark, [], SCORE_REQUESTS.ddl)
        )
        rows = collect_dicts(labelled.orderBy("source_id"))
        for row in rows:
            assert row["description"] == (
                descriptions.get(row["segment_no"]) or "unknown segment"
            )
        return np.array([row["segment_no"] for row in rows])

    old_ids = predict_segments(1)
    new_ids = predict_segments(2)
    assert np.sum(old_ids == new_ids) == max(
        np.sum(old_ids == np.take(p, new_ids)) for p in permutations(range(4))
    )
    for segment_no in range(4):
        for measure in MEASURES:
            entry = catalog[2, segment_no, measure]
            values = exact.to_vector(valid_rows, measure)
            assert entry["segment_size"] == np.sum(new_ids == segment_no)
            assert entry["kept_rows"] == np.sum(
                (new_ids == segment_no) & (old_ids == segment_no)
            )
            mean = values[new_ids == segment_no].mean()
            assert entry["center"] == pytest.approx(mean, abs=0.1 * values.std())
            assert catalog[1, segment_no, measure]["kept_rows"] is None


def test_catalog_versions_cover_cumulative_thirds_of_files(spark, odd_dir):
    plan = sql_rows(f"{equivalent_sql.SNAPSHOT_SIZES} ORDER BY version", odd_dir)
    aligned = sql_rows(equivalent_sql.ALIGNED_ROWS, odd_dir)
    expected = {}
    for version in (1, 2, 3):
        snapshot_files = {
            row["file_name"] for row in plan[: math.ceil(version * len(plan) / 3)]
        }
        if (
            len(
                snapshot := [
                    row for row in aligned if row["file_name"] in snapshot_files
                ]
            )
            >= 50
        ):
            expected[version] = len(exact.filter_finite_rows(snapshot, MEASURES))
    sizes = Counter()
    for row in collect_dicts(queries.segment_catalog(spark, odd_dir)):
        sizes[row["version"]] += row["segment_size"] * (row["feature"] == MEASURES[0])
    assert sizes == expected
