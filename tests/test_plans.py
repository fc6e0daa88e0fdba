"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from rillforge.operators.batching import assign_batches
from rillforge.operators.messages import decode_messages
from rillforge.operators.ordering import number_by_key, number_rows
from rillforge.plans.common import stage_text_files
from rillforge.plans.devices import equivalent_sql as devices_sql
from rillforge.plans.devices import queries as devices
from rillforge.plans.devices.schema import DEVICE_BATCH_LINES
from rillforge.plans.devices.snapshots import read_snapshots
from rillforge.plans.health import queries as health
from rillforge.plans.ratings import queries as ratings
from rillforge.plans.traffic import queries as traffic
from rillforge.plans.traffic.quality import validate_messages
from rillforge.plans.traffic.schema import OBSERVATION, TRAFFIC, TRAFFIC_MESSAGES
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.settings import session_settings

# The JVM skips JIT compilation for methods with more bytecode than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_top_items_prunes_columns_and_avoids_global_sort(spark, odd_dir, explain):
    plan = explain(ratings.top_items(spark, odd_dir))
    assert "ReadSchema: struct<item_id:bigint,rating:int>" in plan
    assert "partial_avg" in plan and "TakeOrderedAndProject" in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, odd_dir, explain):
    for query in (traffic.busiest_slots, health.top_diseases, ratings.landing_audit):
        assert re.search(
            r"WindowGroupLimit .*, 10, Partial", explain(query(spark, odd_dir))
        )


def test_country_totals_reuse_ranking_exchange(spark, odd_dir, explain):
    ranking = health.top_diseases(spark, odd_dir)
    ranking.collect()
    assert "ReusedExchange" in explain(ranking)


def test_numbered_rows_are_never_broadcast(spark, odd_dir, explain):
    assert "Broadcast" not in explain(
        assign_batches(TRAFFIC.read(spark, odd_dir), ["row_no"], 10)
    )


def test_backfill_does_not_recompute_row_numbers(spark, odd_dir, explain):
    assert not re.search(
        "Window|Exchange", explain(traffic.write_batches(spark, odd_dir))
    )


def test_snapshot_read_prunes_later_version_partitions(spark, sample_dir, explain):
    first_snapshot, _ = read_snapshots(
        spark, stage_text_files(spark, sample_dir, DEVICE_BATCH_LINES), 2
    )
    plan = explain(first_snapshot.rows, "formatted")
    assert re.search(r"PartitionFilters: .*first_version#\w+ <= 1", plan)


def test_forest_evaluation_uses_single_scan(spark, odd_dir, explain):
    assert explain(traffic.forest_evaluation(spark, odd_dir)).count("FileScan") == 1


def test_range_filters_are_pushed_down_to_scan(spark, odd_dir, explain):
    plan = explain(health.top_diseases(spark, odd_dir), "formatted")
    assert (
        "LessThanOrEqual(mortality_rate,100.0)" in plan
        and "income_per_capita" not in plan
    )


def test_unselected_statistics_are_not_computed(spark, odd_dir, explain):
    assert "percentile" not in explain(devices.type_moments(spark, odd_dir))


def test_filters_on_decoded_fields_do_not_reparse_json(spark, odd_dir, explain):
    decoded = decode_messages(TRAFFIC_MESSAGES.read(spark, odd_dir), OBSERVATION)
    filtered = decoded.filter("speed > 1 AND city = 'Varnoth' AND is_record")
    assert (
        explain(filtered).count("from_json") == explain(decoded).count("from_json") == 2
    )


def test_decoding_codegen_stays_within_jit_method_size_limit(spark, odd_dir, explain):
    validated = validate_messages(TRAFFIC_MESSAGES.read(spark, odd_dir))
    for df in (validated, traffic.coerce_requests(spark, odd_dir)):
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("number", [number_by_key, number_rows])
def test_row_numbering_distributes_skewed_group_across_partitions(spark, number):
    df = spark.range(1_500_000).withColumn("group", F.lit("hot"))
    numbered = number(df, ["id"], "place", ["group"])
    mismatch_count = F.count_if(F.col("place") != F.col("id") + 1)
    partition_stats = numbered.groupBy(F.spark_partition_id()).agg(
        F.count("*"), mismatch_count
    )
    _, sizes, mismatches = zip(*collect_tuples(partition_stats), strict=True)
    assert max(sizes) < 0.6 * sum(sizes) and not any(mismatches)


def test_joins_match_sql_with_auto_broadcast_disabled(spark, odd_dir, explain):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for query, sql in [
            (devices.feature_vectors, devices_sql.FEATURE_VECTORS),
            (devices.batches_read_aligned, devices_sql.ALIGNED_ROWS),
        ]:
            result = query(spark, odd_dir)
            assert "Broadcast" not in explain(result)
            assert_matches_sql(result, sql, odd_dir)
