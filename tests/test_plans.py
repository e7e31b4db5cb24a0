"""Physical plan shapes: pruning and pushdown reach the scan, top-k stays bounded, no Python."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from kestrel.plans import documents, keyed, nested, orders, relational, tickets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


BATCH_JOBS = [
    tickets.ticket_count, tickets.top_violation_codes, tickets.top_codes_per_time_bin,
    tickets.peak_bins_for_top_codes, tickets.repeat_offender_plates, tickets.ticket_file_ingest,
    orders.order_topic_decode, orders.order_redelivery_dedup, orders.order_late_messages,
    orders.order_basket_pairs, keyed.cell_snapshot, keyed.keyed_scan, keyed.hash_counters,
    keyed.flight_key_corrections, relational.nth_largest, relational.lagged_series_match,
    documents.word_frequencies, documents.validate_text_rules, nested.build_maps,
    nested.filter_typed_values, nested.matrix_elementwise,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_year_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(tickets.top_violation_codes(spark, sf001))
    assert "StringEndsWith(IssueDate,2017)" in text
    assert "ReadSchema: struct<IssueDate:string,ViolationCode:int>" in text
    assert "TakeOrderedAndProject" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    for df in (relational.nth_largest(spark, sf001), tickets.top_codes_per_time_bin(spark, sf001)):
        text = plan_text(df)
        first_exchange = text.index("Exchange")
        assert "WindowGroupLimit" in text[:first_exchange] or text.count("WindowGroupLimit") >= 2


def test_partial_aggregation_before_every_report_shuffle(spark, sf001):
    text = plan_text(tickets.ticket_monthly_summary(spark, sf001))
    assert text.count("HashAggregate") >= 2
    before = text[: text.index("Exchange")]
    assert "HashAggregate" in before


def test_key_lookup_reaches_the_scan(spark, sf001):
    text = plan_text(keyed.keyed_get_row(spark, sf001))
    assert "EqualTo(row_key," in text


def test_top_precincts_and_their_codes_take_one_scan(spark, sf001):
    text = plan_text(tickets.codes_in_top_issuer_precincts(spark, sf001))
    assert "TakeOrderedAndProject" in text and text.count("Scan parquet  (") + text.count("Scan parquet (") == 1


def test_month_partitions_are_pruned(spark, sf001):
    stored = tickets.load_tickets(spark, sf001)
    text = plan_text(stored.where(F.col("month") == "201703").groupBy().count())
    assert "PartitionFilters: [isnotnull(month" in text and "= 201703" in text
