"""Test each query that has a SQL equivalent against DuckDB's result for that SQL."""

import pytest

from rillforge.plans.devices import equivalent_sql as devices_sql
from rillforge.plans.devices import queries as devices
from rillforge.plans.health import equivalent_sql as health_sql
from rillforge.plans.health import queries as health
from rillforge.plans.monitoring import equivalent_sql as monitoring_sql
from rillforge.plans.monitoring import queries as monitoring
from rillforge.plans.ratings import equivalent_sql as ratings_sql
from rillforge.plans.ratings import queries as ratings
from rillforge.plans.traffic import equivalent_sql as traffic_sql
from rillforge.plans.traffic import queries as traffic
from tests.support.compare import assert_matches_sql

QUERIES_AND_SQL = [
    (ratings.landing_audit, ratings_sql.LANDING_AUDIT),
    (ratings.favourites_export, ratings_sql.EXPORTED_FAVOURITES),
    (ratings.table_load, ratings_sql.LOADED_RATINGS),
    (ratings.item_means, ratings_sql.ITEM_MEANS),
    (ratings.top_items, ratings_sql.TOP_ITEMS),
    (ratings.stream_favourites, ratings_sql.CURRENT_FAVOURITES),
    (devices.ingest_batches, devices_sql.BATCHED_RECORDS),
    (devices.ingest_audit, devices_sql.INGEST_AUDIT),
    (devices.batch_inventory, devices_sql.BATCH_INVENTORY),
    (devices.batches_read_aligned, devices_sql.ALIGNED_ROWS),
    (devices.batches_skipped, devices_sql.SKIPPED_BATCHES),
    (devices.batch_schema_inference, devices_sql.INFERRED_TYPES),
    (devices.batch_header_echo, devices_sql.REPEATED_HEADERS),
    (devices.snapshot_sizes, devices_sql.SNAPSHOT_SIZES),
    (devices.coerce_requests, devices_sql.COERCED_REQUESTS),
    (devices.domain_check, devices_sql.VIOLATIONS),
    (devices.type_moments, devices_sql.TYPE_MOMENTS),
    (devices.feature_vectors, devices_sql.FEATURE_VECTORS),
    (traffic.ingest_batches, traffic_sql.BATCHED_RECORDS),
    (traffic.write_batches, traffic_sql.BATCH_POSITIONS),
    (traffic.table_info, traffic_sql.TABLE_INFO),
    (traffic.profile_report, traffic_sql.COLUMN_PROFILES),
    (traffic.column_domains, traffic_sql.COLUMN_DOMAINS),
    (traffic.domain_check, traffic_sql.VIOLATION_COUNTS),
    (traffic.stream_validation, traffic_sql.MESSAGE_VALIDATION_RESULTS),
    (traffic.drop_duplicates, traffic_sql.DISTINCT_OBSERVATIONS),
    (traffic.city_value_counts, traffic_sql.CITY_VALUE_COUNTS),
    (traffic.busiest_slots, traffic_sql.BUSIEST_SLOTS),
    (traffic.stream_conditions, traffic_sql.CITY_HOUR_MEANS),
    (traffic.category_index, traffic_sql.CATEGORY_INDEX),
    (traffic.feature_scales, traffic_sql.FEATURE_SCALES),
    (traffic.request_vectors, traffic_sql.REQUEST_VECTORS),
    (traffic.coerce_requests, traffic_sql.COERCED_REQUESTS),
    (traffic.peak_hour_baseline_accuracy, traffic_sql.PEAK_HOUR_BASELINE),
    (traffic.baseline_rmse, traffic_sql.GROUP_MEAN_BASELINE),
    (health.bronze_landing, health_sql.BRONZE),
    (health.silver_build, health_sql.SILVER),
    (health.silver_upsert, health_sql.SILVER_VERSIONS),
    (health.gold_burden, health_sql.BURDEN_BY_COUNTRY),
    (health.gold_incremental, health_sql.BURDEN_BY_YEAR),
    (health.dashboard_sql, health_sql.BURDEN_MAP),
    (health.lakehouse_run, health_sql.MESSAGE_RECONCILIATION),
    (health.first_distinct, health_sql.FIRST_DISTINCT),
    (health.income_disparity, health_sql.INCOME_DISPARITY),
    (health.double_burden, health_sql.DOUBLE_BURDEN),
    (health.top_diseases, health_sql.TOP_DISEASES),
    (health.yearly_trend, health_sql.YEARLY_TREND),
    (health.factor_correlations, health_sql.FACTOR_CORRELATIONS),
    (monitoring.message_key_drift, monitoring_sql.KEY_DRIFT),
    (monitoring.message_rejects, monitoring_sql.REJECTS),
    (monitoring.stream_ingest_counts, monitoring_sql.DAILY_MESSAGE_COUNTS),
    (monitoring.request_quality_summary, monitoring_sql.DAILY_REQUEST_QUALITY),
    (monitoring.request_unseen_categories, monitoring_sql.UNSEEN_CATEGORIES),
    (monitoring.source_missing_counts, monitoring_sql.MISSING_COUNTS),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[
        f"{query.__module__.split('.')[2]}.{query.__name__}"
        for query, _ in QUERIES_AND_SQL
    ],
)
def test_query_matches_equivalent_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
