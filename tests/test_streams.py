"""Stream jobs fed in several landing batches, with restarts from the same checkpoint."""

import os
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq

from kestrel.operators import keyed
from kestrel.operators.messages import with_decoded
from kestrel.schemas import CELL_LOG_SCHEMA, MESSAGE_SCHEMA, TICKET_SCHEMA
from kestrel.sources.topic import Topic
from kestrel.streaming import orders as consumers
from kestrel.streaming.keyed import run_cell_snapshot
from kestrel.streaming.tickets import month_counts, run_month_counts
from kestrel.plans import orders as order_plans
from tests.oracle import assert_same, spark_rows


def _land(table_path: str, landing: str, parts: int, order_by: str | None = None, descending=False):
    """Copy a table into ``parts`` files of a landing folder, yielding after each file lands.
    Arrow slices keep every column's type (nullable integers stay integers)."""
    table = pq.read_table(table_path)
    if order_by:
        table = table.sort_by([(order_by, "descending" if descending else "ascending")])
    os.makedirs(landing, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"part-{i}.parquet"))
        yield i


def test_exporter_restart_appends_nothing_twice(spark, sf001, scratch):
    landing, folder = os.path.join(scratch, "topic"), os.path.join(scratch, "exporter")
    topic = Topic("takeaway_orders", path=os.path.join(landing, "*.parquet"), schema=MESSAGE_SCHEMA)
    for _ in _land(os.path.join(sf001, "order_messages.parquet"), landing, 3):
        result = consumers.run_exporter(spark, topic, folder)
    again = consumers.run_exporter(spark, topic, folder)
    assert_same(result, sf001, order_plans.ORDER_CSV_EXPORT_SQL)
    assert again.count() == result.count()


def test_counter_and_item_totals_across_batches(spark, sf001, scratch):
    landing = os.path.join(scratch, "topic")
    topic = Topic("takeaway_orders", path=os.path.join(landing, "*.parquet"), schema=MESSAGE_SCHEMA)
    for _ in _land(os.path.join(sf001, "order_messages.parquet"), landing, 3, order_by="timestamp", descending=True):
        counted = consumers.run_counter(spark, topic, os.path.join(scratch, "counter"))
        totals = consumers.run_item_totals(spark, topic, os.path.join(scratch, "items"))
        hourly = consumers.run_hourly_windows(spark, topic, os.path.join(scratch, "hourly"))
    assert_same(counted, sf001, order_plans.ORDER_RUNNING_COUNT_SQL)
    assert_same(totals, sf001, order_plans.ORDER_ITEM_TOTALS_SQL)
    assert_same(hourly, sf001, order_plans.ORDER_HOURLY_WINDOWS_SQL)


def test_cell_snapshot_stream_any_arrival_order(spark, sf001, scratch):
    landing = os.path.join(scratch, "log")
    for _ in _land(os.path.join(sf001, "cell_mutations.parquet"), landing, 4, order_by="seq", descending=True):
        stream = spark.readStream.schema(CELL_LOG_SCHEMA).parquet(landing)
        result = run_cell_snapshot(stream, os.path.join(scratch, "job"))
    batch = keyed.live_cells(spark.read.parquet(os.path.join(sf001, "cell_mutations.parquet")))
    assert spark_rows(result) == spark_rows(batch)


def test_month_counts_stream_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "tickets")
    for _ in _land(os.path.join(sf001, "parking_tickets.parquet"), landing, 3):
        stream = spark.readStream.schema(TICKET_SCHEMA).parquet(landing)
        result = run_month_counts(stream, os.path.join(scratch, "job"))
    batch = month_counts(spark.read.parquet(os.path.join(sf001, "parking_tickets.parquet")))
    assert spark_rows(result) == spark_rows(batch)


def test_publish_keys_are_distinct_and_values_decode_to_rows(spark, sf001, odd):
    for data_dir in (sf001, odd):
        published = order_plans.order_publish(spark, data_dir).toPandas()
        rows = pd.read_parquet(os.path.join(data_dir, "order_csv_rows.parquet"))
        assert len(published) == len(rows)
        assert published["key"].is_unique
        assert sorted(published["row_no"]) == sorted(rows["row_no"])
        sent = order_plans.order_publish(spark, data_dir)
        decoded = with_decoded(sent.select("row_no", "value")).drop("value")
        source = spark.read.parquet(os.path.join(data_dir, "order_csv_rows.parquet"))
        assert spark_rows(decoded) == spark_rows(source)


def test_message_log_shows_every_field(spark, sf001):
    log = {(r["partition"], r["offset"]): r["line"] for r in order_plans.order_message_log(spark, sf001).collect()}
    decoded = order_plans.order_topic_decode(spark, sf001).collect()
    assert len(log) == len(decoded)
    for r in decoded:
        line = log[(r["partition"], r["offset"])]
        for name in ("OrderNumber", "OrderDate", "ItemName", "Quantity", "Totalproducts"):
            shown = "null" if r[name] is None else str(r[name])
            assert f"{name}={shown}" in line


def test_bounded_dedup_state_gives_same_totals_within_its_bound(spark, sf001, scratch):
    topic = Topic("takeaway_orders", path=os.path.join(sf001, "order_messages.parquet*"), schema=MESSAGE_SCHEMA)
    bounded = consumers.run_item_totals(spark, topic, os.path.join(scratch, "bounded"), lateness="3650 days")
    assert_same(bounded, sf001, order_plans.ORDER_ITEM_TOTALS_SQL)


def test_streaming_publish_then_decode_round_trip(spark, sf001, scratch):
    from kestrel.operators.messages import encode
    from kestrel.sources.topic import FILE_TOPIC_SCHEMA
    landing = os.path.join(scratch, "rows")
    for _ in _land(os.path.join(sf001, "order_csv_rows.parquet"), landing, 2):
        rows = spark.readStream.schema(spark.read.parquet(os.path.join(sf001, "order_csv_rows.parquet")).schema).parquet(landing)
        topic = Topic("takeaway_orders", path=os.path.join(scratch, "topic"), schema=FILE_TOPIC_SCHEMA)
        topic.publish_stream(encode(rows), os.path.join(scratch, "publisher"))
    sent = topic.read(spark)
    assert sent.count() == spark.read.parquet(os.path.join(sf001, "order_csv_rows.parquet")).count()
    assert sent.select("partition", "offset").distinct().count() == sent.count()
    decoded = with_decoded(sent.select("value")).drop("value")
    source = spark.read.parquet(os.path.join(sf001, "order_csv_rows.parquet")).drop("row_no")
    assert spark_rows(decoded) == spark_rows(source)


def test_hour_of_the_earliest_copy_in_any_arrival_order(spark, scratch):
    value = b'{"OrderNumber": 7, "OrderDate": "d", "ItemName": "Naan", "Quantity": 2, "ProductPrice": 3.5, "Totalproducts": 1}'
    hours = [datetime(2026, 3, 1, 11, 5), datetime(2026, 3, 1, 9, 5)]
    for name, order in (("late_first", hours), ("early_first", hours[::-1])):
        folder = os.path.join(scratch, name)
        topic = Topic("t", path=os.path.join(folder, "topic"), schema=MESSAGE_SCHEMA)
        for offset, stamped in enumerate(order):
            row = spark.createDataFrame([("t", 0, offset, b"k", value, stamped)], MESSAGE_SCHEMA)
            row.write.mode("append").parquet(os.path.join(folder, "topic"))
            result = consumers.run_hourly_windows(spark, topic, os.path.join(folder, "job"))
        assert [tuple(r) for r in result.collect()] == [(datetime(2026, 3, 1, 9), datetime(2026, 3, 1, 10), 1, 1, 7.0)]
