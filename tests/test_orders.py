import pytest

from kestrel.plans import orders as plans
from tests.oracle import assert_same

CASES = [
    ("order_daily_item_counts", plans.order_daily_item_counts, plans.ORDER_DAILY_ITEM_COUNTS_SQL),
    ("order_totals_check", plans.order_totals_check, plans.ORDER_TOTALS_CHECK_SQL),
    ("order_skip_rows", plans.order_skip_rows, plans.ORDER_SKIP_ROWS_SQL),
    ("order_item_hour_profile", plans.order_item_hour_profile, plans.ORDER_ITEM_HOUR_PROFILE_SQL),
    ("order_basket_pairs", plans.order_basket_pairs, plans.ORDER_BASKET_PAIRS_SQL),
    ("order_topic_decode", plans.order_topic_decode, plans.ORDER_TOPIC_DECODE_SQL),
    ("order_quarantine", plans.order_quarantine, plans.ORDER_QUARANTINE_SQL),
    ("order_redelivery_dedup", plans.order_redelivery_dedup, plans.ORDER_REDELIVERY_DEDUP_SQL),
    ("order_late_messages", plans.order_late_messages, plans.ORDER_LATE_MESSAGES_SQL),
    ("order_delivery_audit", plans.order_delivery_audit, plans.ORDER_DELIVERY_AUDIT_SQL),
    ("order_running_count", plans.order_running_count, plans.ORDER_RUNNING_COUNT_SQL),
    ("order_csv_export", plans.order_csv_export, plans.ORDER_CSV_EXPORT_SQL),
    ("order_item_totals_stream", plans.order_item_totals_stream, plans.ORDER_ITEM_TOTALS_SQL),
    ("order_hourly_windows", plans.order_hourly_windows, plans.ORDER_HOURLY_WINDOWS_SQL),
    ("order_assembly_stream", plans.order_assembly_stream, plans.ORDER_ASSEMBLY_SQL),
    ("order_customer_sessions", plans.order_customer_sessions, plans.ORDER_CUSTOMER_SESSIONS_SQL),
    ("order_repeat_customers", plans.order_repeat_customers, plans.ORDER_REPEAT_CUSTOMERS_SQL),
    ("order_fan_out", plans.order_fan_out, plans.ORDER_FAN_OUT_SQL),
    ("order_end_to_end", plans.order_end_to_end, plans.ORDER_END_TO_END_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, sf001, odd, name, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), data_dir, sql)
