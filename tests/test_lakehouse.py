"""Test the health lakehouse layers with micro-batching, redeliveries, corrections and crashes."""

from datetime import timedelta

import pytest
from pyspark.errors import ParseException

from rillforge.errors import SourceNotFound
from rillforge.plans.health import dashboard, equivalent_sql, jobs
from rillforge.plans.health.lakehouse import Lakehouse
from rillforge.plans.health.layers import Warehouse
from rillforge.plans.health.schema import COUNTRIES, HEALTH_MESSAGES, REPORT
from rillforge.sources.catalog import generate_unique_name
from rillforge.sources.tables import create_literal_df
from rillforge.sources.topics import MESSAGE_TABLE_DDL, read_topic, subscribe
from rillforge.streaming.bronze import BronzeTables
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.odd_tables import START, to_payload
from tests.support.streams import GrowingTopic, crash_at


def report(offset, hour, record_id, disease, dalys, partition_id=0):
    row = (record_id, "Aland", disease, None, 2000, None, None, None, None, 1.0, dalys)
    return partition_id, offset, START + timedelta(hours=hour), to_payload(REPORT, row)


@pytest.fixture
def topic(tmp_path):
    return GrowingTopic(tmp_path / "topic")


def test_out_of_order_stream_recovers_from_crash_in_each_layer(
    spark, odd_dir, tmp_path
):
    lakehouse = Lakehouse(spark, str(tmp_path), COUNTRIES.read(spark, odd_dir))
    gold = lakehouse.add_gold(
        generate_unique_name("health"), "yearly", ["disease", "report_year"]
    )
    stream = subscribe(spark, HEALTH_MESSAGES.path(odd_dir), increment_size=1)
    for folder in (
        "messages/increment=1",
        "changes/increment=1",
        "editions/increment=2",
    ):
        with crash_at(folder):
            lakehouse.drain(stream)
    lakehouse.drain(stream)
    lakehouse.drain(stream)

    silver_df = lakehouse.silver.reports.read()
    version_columns = [
        "record_id",
        "country",
        "disease",
        "mortality_rate",
        "dalys",
        "sent_at",
    ]
    for df, sql in [
        (lakehouse.bronze.messages.read(), equivalent_sql.BRONZE),
        (
            silver_df.select(*REPORT.names, "world_region", "income_group"),
            equivalent_sql.SILVER,
        ),
        (
            silver_df.select(*version_columns, "version_count"),
            equivalent_sql.SILVER_VERSIONS,
        ),
        (gold.read(), equivalent_sql.BURDEN_BY_YEAR),
        (lakehouse.account(), equivalent_sql.MESSAGE_RECONCILIATION),
    ]:
        assert_matches_sql(df, sql, odd_dir)


def test_corrections_retract_previous_versions_but_late_messages_do_not(
    spark, topic, tmp_path
):
    database = generate_unique_name("health")
    lakehouse = Lakehouse(spark, str(tmp_path / "lake"))
    lakehouse.add_gold(database, "burden", ["disease"])
    burden_query = f"SELECT disease, report_count, total_dalys FROM {database}.burden"

    initial_messages = [
        report(0, 5, 1, "Pox", 0.25),
        report(1, 5, 2, "Pox", 1e30),
        report(2, 5, 3, "Ague", 7),
    ]
    topic.deliver(initial_messages)
    lakehouse.drain(subscribe(spark, topic.path))
    assert_same_rows(spark.sql(burden_query), [("Pox", 2, 1e30), ("Ague", 1, 7.0)])

    corrections = [report(3, 6, 2, "Pox", 0.5), report(4, 6, 3, "Rot", 8)]
    late_message = report(5, 1, 1, "Old", 9)
    invalid_message = report(6, 9, 1, "Pox", -1)
    topic.deliver([*corrections, late_message, invalid_message, initial_messages[0]])
    lakehouse.drain(subscribe(spark, topic.path))
    assert_same_rows(spark.sql(burden_query), [("Pox", 2, 0.75), ("Rot", 1, 8.0)])
    assert (
        collect_tuples(lakehouse.silver.reports.read().select("version_count"))
        == [(2,)] * 3
    )

    backfilled_gold = lakehouse.add_gold(database, "by_country", ["country"])
    lakehouse.drain(subscribe(spark, topic.path))
    assert_same_rows(backfilled_gold.read(), [("Aland", 3, 1.0, 8.75)])


def test_bronze_deduplicates_redeliveries_in_many_partitions(spark, topic, tmp_path):
    messages = [
        (partition_id, 1000 * partition_id, START, "") for partition_id in range(150)
    ]
    topic.deliver(messages[:100])
    jobs.land_bronze(spark, topic.path, str(tmp_path / "bronze"))
    topic.deliver(messages + messages)
    assert_same_rows(
        jobs.land_bronze(spark, topic.path, str(tmp_path / "bronze")), messages
    )


def test_redelivery_lookup_prunes_unrelated_increments(spark, tmp_path):
    def make_messages_df(*offsets):
        return create_literal_df(
            spark, [(0, offset, START, "") for offset in offsets], MESSAGE_TABLE_DDL
        )

    bronze = BronzeTables(spark, str(tmp_path))
    for increment, offsets in enumerate([(0, 1), (2, 3, 0), (4, 5), (6, 7)]):
        bronze.land(make_messages_df(*offsets), increment)
    existing_df = bronze.stored_among(make_messages_df(1, 7, 8), [0, 1, 2, 3])
    scanned_increments = {
        path.split("/")[-2] for path in existing_df.inputFiles() if "/messages/" in path
    }
    assert scanned_increments == {"increment=0", "increment=3"}
    assert_same_rows(existing_df, [(0, 1), (0, 7)])


def test_rebuild_overwrites_published_tables(spark, topic, tmp_path):
    database = generate_unique_name("health")
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"), database)
    with pytest.raises(SourceNotFound, match="no silver table"):
        warehouse.build_gold()
    for message in (report(0, 0, 1, "Pox", 2), report(1, 1, 1, "Ague", 3)):
        topic.deliver([message, report(9, 0, 2, " ", -1)])
        warehouse.build_silver(read_topic(spark, topic.path))
        warehouse.build_gold()

    assert collect_tuples(spark.sql(f"SELECT disease FROM {database}.gold_burden")) == [
        ("Ague",)
    ]
    quarantined_df = spark.sql(f"SELECT reason, violations FROM {database}.quarantine")
    assert collect_tuples(quarantined_df) == [("invalid", "disease,dalys")]

    query = """
        SELECT '{x}', total_dalys FROM gold_burden JOIN silver USING (disease) WHERE disease = :d;
    """
    assert collect_tuples(dashboard.run_sql(warehouse, query, {"d": "Ague"})) == [
        ("{x}", 3.0)
    ]
    with pytest.raises(ParseException):
        dashboard.run_sql(warehouse, f"DROP TABLE {database}.silver")
