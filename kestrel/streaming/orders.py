"""Consumers of the order topic, each with its own checkpoint (its own consumer position).

* printer: renders every non-NULL message as a line into a text sink.
* counter: running count of non-NULL messages (one row of state).
* exporter: appends valid orders to headerless CSV files; the file sink's commit log makes a
  restart append nothing twice.
* item totals, hourly windows and order assembly: aggregations over valid, de-duplicated orders,
  each kept as one current table.

Every function processes what the topic holds now and returns; calling it again with the same
folder resumes from the checkpoint. ``latest_consumer`` starts at the end of the topic the first
time it runs and from its checkpoint afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import messages as msg
from kestrel.schemas import ORDER_NAMES, ORDER_SCHEMA
from kestrel.session import path_exists
from kestrel.sources.exports import CSV_OPTIONS, marker_escaped, read_csv
from kestrel.sources.topic import Topic
from kestrel.streaming.sinks import keep_current, run_until_caught_up


def _paths(folder: str) -> tuple[str, str]:
    return os.path.join(folder, "out"), os.path.join(folder, "checkpoint")


def run_printer(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Each non-NULL message as ``partition, offset, key, line``, written to a file sink."""
    stream = msg.decode(topic.read_stream(spark, "earliest"))
    lines = stream.select("partition", "offset", "key", msg.render_line(stream).alias("line"))
    out, checkpoint = _paths(folder)
    run_until_caught_up(lines, out, checkpoint)
    return spark.read.schema("partition int, offset bigint, key string, line string").parquet(out)


def run_counter(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Running count of messages with a value; empty polls add nothing."""
    counts = msg.present(topic.read_stream(spark, "earliest")).groupBy().agg(
        F.count(F.lit(1)).alias("messages"))
    out, checkpoint = _paths(folder)
    current = keep_current(counts, out, checkpoint, []).read()
    return spark.createDataFrame([(0,)], "messages bigint") if current is None else current


def run_exporter(spark: SparkSession, topic: Topic, folder: str, starting: str = "earliest") -> DataFrame:
    """Valid orders appended as headerless CSV (six fields in export order); returns them read back."""
    orders = msg.valid_orders(topic.read_stream(spark, starting)).select(*ORDER_NAMES)
    out, checkpoint = _paths(folder)
    run_until_caught_up(marker_escaped(orders), out, checkpoint, fmt="csv", options={**CSV_OPTIONS, "header": "false"})
    return read_csv(spark, out, ORDER_SCHEMA, header=False, multiline=True)


MONEY = "decimal(38,6)"


def line_amount():
    """Quantity times price of one order line as a decimal, so sums do not depend on the order
    in which rows are added."""
    return (F.col("Quantity") * F.col("ProductPrice")).cast(MONEY)


def item_totals(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Lines, quantity and revenue per item over valid, de-duplicated orders (``lateness`` bounds
    the de-duplication state, see ``messages.drop_redeliveries``).

    Redeliveries are identical key and value bytes, so they are dropped before decoding: the
    de-duplication shuffle spreads the messages and the JSON work runs after it in parallel."""
    orders = msg.valid_orders(msg.drop_redeliveries(msg.present(stream), lateness))
    return orders.groupBy("ItemName").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity"),
        F.sum(line_amount()).cast("double").alias("revenue"))


def run_item_totals(spark: SparkSession, topic: Topic, folder: str, lateness: str | None = None) -> DataFrame:
    out, checkpoint = _paths(folder)
    totals = item_totals(topic.read_stream(spark, "earliest"), lateness)
    return keep_current(totals, out, checkpoint, ["ItemName"]).read(
        "ItemName string, lines bigint, quantity bigint, revenue double")


def first_order_times(stream: DataFrame) -> DataFrame:
    """Per distinct message: its earliest time, order and amount. A redelivery may arrive before the
    copy stamped earliest, so the hour is known only once all copies are. The state holds a digest
    of each message. No watermark is set, so no message is ever dropped as late."""
    return (msg.valid_orders(stream).groupBy(msg.digest().alias("message"))
            .agg(F.min("timestamp").alias("timestamp"), F.first("OrderNumber").alias("OrderNumber"),
                 F.first(line_amount()).alias("revenue")))


def run_hourly_windows(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    out, checkpoint = _paths(folder)
    state = keep_current(first_order_times(topic.read_stream(spark, "earliest")), out, checkpoint, ["message"]).read()
    if state is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, "
                                         "orders bigint, lines bigint, revenue double")
    hours = state.groupBy(F.window("timestamp", "1 hour").alias("hour")).agg(
        F.count_distinct("OrderNumber").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").cast("double").alias("revenue"))
    return hours.select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"),
                        "orders", "lines", "revenue")


def assembled_orders(stream: DataFrame) -> DataFrame:
    """Orders put together from their line messages: ``lines`` arrived, lines ``stated``, whether the
    order is ``complete``, ``revenue`` and ``first_seen``, the earliest time of any message.

    The state of an order holds a digest and an amount per line, so a redelivery counts once and its
    time still does. An order has few lines; they stand in one row of state.
    """
    orders = msg.valid_orders(stream).groupBy("OrderNumber").agg(
        F.collect_set(F.struct(msg.digest().alias("message"), line_amount().alias("amount"))).alias("_lines"),
        F.max("Totalproducts").alias("stated"), F.min("timestamp").alias("first_seen"))
    lines = F.size("_lines").cast("long")
    revenue = F.aggregate("_lines", F.lit(0).cast(MONEY), lambda total, line: (total + line["amount"]).cast(MONEY))
    return orders.select("OrderNumber", lines.alias("lines"), "stated", (lines >= F.col("stated")).alias("complete"),
                         revenue.cast("double").alias("revenue"), "first_seen")


def run_order_assembly(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Bring the table of assembled orders up to date and return it; one row per order."""
    out, checkpoint = _paths(folder)
    orders = assembled_orders(topic.read_stream(spark, "earliest"))
    return keep_current(orders, out, checkpoint, ["OrderNumber"]).read(
        "OrderNumber bigint, lines bigint, stated bigint, complete boolean, revenue double, first_seen timestamp_ntz")


def start_offsets(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """End offsets of the topic when the consumer first started, saved beside its checkpoint.

    The first call records ``max(offset) + 1`` per partition; later calls read the saved
    table, so a restart resumes instead of jumping to the new end.
    """
    path = os.path.join(folder, "start_offsets")
    if not path_exists(spark, path):
        (topic.read(spark).groupBy("topic", "partition")
         .agg((F.max("offset") + 1).alias("start")).write.parquet(path))
    return spark.read.schema("topic string, partition int, start bigint").parquet(path)


def latest_consumer(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Decoded messages that arrived after the consumer first started."""
    out, checkpoint = _paths(folder)
    if topic.is_kafka:
        stream = msg.decode(topic.read_stream(spark, "latest"))
    else:
        starts = start_offsets(spark, topic, folder)
        raw = topic.read_stream(spark, "earliest")
        stream = msg.decode(raw.join(F.broadcast(starts), ["topic", "partition"], "left")
                            .where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
                            .drop("start"))
    run_until_caught_up(stream.select("topic", "partition", "offset", "key", *ORDER_NAMES), out, checkpoint)
    return spark.read.schema(
        "topic string, partition int, offset bigint, key string, " +
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields)).parquet(out)
