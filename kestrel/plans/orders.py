"""Take-away order jobs: the order file (``order_csv_rows``) and the order topic (``order_messages``).

Topic jobs read ``order_messages`` through a file-backed ``Topic``; pointing the same jobs at a
Kafka cluster only needs a ``Topic`` with connection options.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import customers
from kestrel.operators import messages as msg
from kestrel.operators import orders as ops
from kestrel.operators.column_types import column_types, with_types
from kestrel.schemas import MESSAGE_SCHEMA, ORDER_NAMES, ORDER_SCHEMA
from kestrel.session import run_folder, stored
from kestrel.sources import exports
from kestrel.sources.tables import read_table, table_path
from kestrel.sources.topic import FILE_TOPIC_SCHEMA, Topic
from kestrel.streaming import orders as consumers

TOPIC = "takeaway_orders"


def order_topic(data_dir: str) -> Topic:
    """The recorded order topic under ``data_dir`` as a file topic (one file, or more landing)."""
    return Topic(TOPIC, path=table_path(data_dir, "order_messages") + "*", schema=MESSAGE_SCHEMA)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_csv_rows")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_topic(data_dir).read(spark)


# --- order file -----------------------------------------------------------------------------

def order_daily_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and quantity per order day and item."""
    return ops.daily_item_counts(_rows(spark, data_dir))


def order_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stated product total differs from their line count."""
    return ops.totals_mismatch(_rows(spark, data_dir))


def order_skip_rows(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The order file without its first ``n`` rows."""
    return ops.skip_first_rows(_rows(spark, data_dir), n)


def order_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 item pairs found together in most orders."""
    return ops.basket_pairs(_rows(spark, data_dir))


def order_item_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and quantity per item and hour of day."""
    return ops.item_hour_profile(_rows(spark, data_dir))


def order_customer_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Orders of each customer grouped into sessions at gaps of more than ``gap_minutes``."""
    return customers.customer_sessions(_rows(spark, data_dir), read_table(spark, data_dir, "order_customers"), gap_minutes)


def order_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with two or more orders: dates, spending and favourite item."""
    return customers.repeat_customers(_rows(spark, data_dir), read_table(spark, data_dir, "order_customers"))


def order_item_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three menu items for each customer that go with what they order and that they never had."""
    return customers.item_suggestions(_rows(spark, data_dir), read_table(spark, data_dir, "order_customers"))


def order_types_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed order file without declared types, store its rows in the types that all their values
    allow, and report type and fill of each column. Columns are named by position."""
    folder = run_folder(spark, "order-types")
    texts = exports.read_csv_texts(spark, path, ORDER_NAMES)
    report = stored(column_types(texts), folder, "types")
    stored(with_types(texts, {row["name"]: row["type"] for row in report.collect()}), folder, "orders")
    return report


def publish_orders(rows: DataFrame, topic: Topic) -> DataFrame:
    """Publish every order row as a keyed JSON message, the row number carried in a header."""
    messages = msg.encode(rows, keep=("row_no",)).select(
        "key", "value",
        F.array(F.struct(F.lit("row_no").alias("key"),
                         F.col("row_no").cast("string").cast("binary").alias("value"))).alias("headers"))
    topic.publish(messages)
    return messages


def order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order file to a new topic, record deliveries per partition (message count and
    offset range, written beside the topic), and return what the topic holds, per row."""
    folder = run_folder(spark, "order-publish")
    topic = Topic(TOPIC, path=os.path.join(folder, "topic"), schema=FILE_TOPIC_SCHEMA)
    publish_orders(_rows(spark, data_dir), topic)
    msg.delivery_audit(topic.read(spark)).write.parquet(os.path.join(folder, "deliveries"))
    sent = topic.read_with_headers(spark)
    return sent.select(F.col("headers")[0]["value"].cast("string").cast("bigint").alias("row_no"),
                       F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def order_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order file -> topic -> exporter (from the earliest offset) -> CSV read back."""
    folder = run_folder(spark, "order-e2e")
    topic = Topic(TOPIC, path=os.path.join(folder, "topic"), schema=FILE_TOPIC_SCHEMA)
    publish_orders(_rows(spark, data_dir), topic)
    return consumers.run_exporter(spark, topic, os.path.join(folder, "exporter"))


# --- order topic ----------------------------------------------------------------------------

def order_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL message of the topic with its six decoded fields."""
    return msg.decode(_messages(spark, data_dir)).select("topic", "partition", "offset", "key", *ORDER_NAMES)


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records go to a table, rejected messages with their raw value to a quarantine table;
    returns the status of every non-NULL message."""
    folder = run_folder(spark, "order-quarantine")
    classified = msg.classify(_messages(spark, data_dir)).cache()
    try:
        (classified.where(F.col("status") == "valid")
         .select("topic", "partition", "offset", "key", *ORDER_NAMES)
         .write.parquet(os.path.join(folder, "valid")))
        (classified.where(F.col("status") == "rejected")
         .select("topic", "partition", "offset", "key", F.col("value").cast("string").alias("raw_value"))
         .write.parquet(os.path.join(folder, "quarantine")))
    finally:
        classified.unpersist()
    valid = spark.read.parquet(os.path.join(folder, "valid")).select(
        "topic", "partition", "offset", F.lit("valid").alias("status"))
    rejected = spark.read.parquet(os.path.join(folder, "quarantine")).select(
        "topic", "partition", "offset", F.lit("rejected").alias("status"))
    return valid.unionByName(rejected)


def order_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of every distinct (key, value) message."""
    return msg.first_deliveries(_messages(spark, data_dir))


def order_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped earlier than a message at a smaller offset of their partition."""
    return msg.late_messages(_messages(spark, data_dir))


def order_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and offset range per topic partition."""
    return msg.delivery_audit(_messages(spark, data_dir))


def order_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printer consumer: every non-NULL message rendered as a line."""
    return consumers.run_printer(spark, order_topic(data_dir), run_folder(spark, "order-printer"))


def order_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter consumer: running count of non-NULL messages."""
    return consumers.run_counter(spark, order_topic(data_dir), run_folder(spark, "order-counter"))


def order_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exporter consumer: valid orders appended to headerless CSV and read back."""
    return consumers.run_exporter(spark, order_topic(data_dir), run_folder(spark, "order-exporter"))


def order_item_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming lines, quantity and revenue per item over valid, de-duplicated orders."""
    return consumers.run_item_totals(spark, order_topic(data_dir), run_folder(spark, "order-items"))


def order_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly orders, lines and revenue over valid, de-duplicated orders."""
    return consumers.run_hourly_windows(spark, order_topic(data_dir), run_folder(spark, "order-hourly"))


def order_assembly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole orders put together from their streamed line messages, incomplete ones marked."""
    return consumers.run_order_assembly(spark, order_topic(data_dir), run_folder(spark, "order-assembly"))


def order_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printer, counter and exporter each consume the whole topic with their own checkpoint."""
    topic, folder = order_topic(data_dir), run_folder(spark, "order-fan-out")
    printed = consumers.run_printer(spark, topic, os.path.join(folder, "printer"))
    counted = consumers.run_counter(spark, topic, os.path.join(folder, "counter"))
    exported = consumers.run_exporter(spark, topic, os.path.join(folder, "exporter"))
    return (printed.agg(F.count(F.lit(1)).alias("messages")).select(F.lit("printer").alias("consumer"), "messages")
            .unionByName(counted.select(F.lit("counter").alias("consumer"), "messages"))
            .unionByName(exported.agg(F.count(F.lit(1)).alias("messages"))
                         .select(F.lit("exporter").alias("consumer"), "messages")))


# --- DuckDB statements stating what the jobs return ---------------------------------------

_VALUE = "j"


def _duck_field(name: str, kind: str) -> str:
    t = f"json_type({_VALUE}, '$.{name}')"
    x = f"json_extract({_VALUE}, '$.{name}')"
    if kind == "integer":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN try_cast({x} AS BIGINT) END"
    if kind == "number":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast({x} AS DOUBLE) END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({_VALUE}, '$.{name}') END"


_KINDS = {"OrderNumber": "integer", "OrderDate": "string", "ItemName": "string",
          "Quantity": "integer", "ProductPrice": "number", "Totalproducts": "integer"}
_DECODED_COLUMNS = ",\n  ".join(
    f"CASE WHEN json_type(j) = 'OBJECT' THEN {_duck_field(n, k)} END AS {n}"
    for n, k in _KINDS.items())

DECODED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", decode(key) AS key, "timestamp", value AS raw,
  {_DECODED_COLUMNS}
FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
      FROM order_messages WHERE value IS NOT NULL)
"""
_ALL_SIX = " AND ".join(f"{n} IS NOT NULL" for n in ORDER_NAMES)
VALID_ORDERS_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE {_ALL_SIX}"

ORDER_TOPIC_DECODE_SQL = (f"SELECT topic, \"partition\", \"offset\", key, {', '.join(ORDER_NAMES)} "
                          f"FROM ({DECODED_MESSAGES_SQL})")
ORDER_QUARANTINE_SQL = (f"SELECT topic, \"partition\", \"offset\", CASE WHEN {_ALL_SIX} THEN 'valid' "
                        f"ELSE 'rejected' END AS status FROM ({DECODED_MESSAGES_SQL})")
ORDER_CSV_EXPORT_SQL = f"SELECT {', '.join(ORDER_NAMES)} FROM ({VALID_ORDERS_SQL})"
ORDER_RUNNING_COUNT_SQL = "SELECT count(*) AS messages FROM order_messages WHERE value IS NOT NULL"
ORDER_DELIVERY_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset
FROM order_messages GROUP BY 1, 2
"""
ORDER_REDELIVERY_DEDUP_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS n
  FROM order_messages WHERE value IS NOT NULL)
WHERE n = 1
"""
ORDER_LATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", CAST(date_diff('microsecond', "timestamp", prior) AS BIGINT) AS lag_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM order_messages)
WHERE "timestamp" < prior
"""
_DEDUPED_VALID_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, raw ORDER BY "timestamp", "partition", "offset") AS n
               FROM ({VALID_ORDERS_SQL}))
WHERE n = 1
"""
ORDER_ITEM_TOTALS_SQL = f"""
SELECT ItemName, count(*) AS lines, sum(Quantity) AS quantity,
  CAST(sum(CAST(Quantity * ProductPrice AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
FROM ({_DEDUPED_VALID_SQL}) GROUP BY 1
"""
ORDER_HOURLY_WINDOWS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
  count(DISTINCT OrderNumber) AS orders, count(*) AS lines,
  CAST(sum(CAST(Quantity * ProductPrice AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
FROM ({_DEDUPED_VALID_SQL}) GROUP BY 1, 2
"""
ORDER_ASSEMBLY_SQL = f"""
SELECT OrderNumber, count(*) AS lines, max(Totalproducts) AS stated, count(*) >= max(Totalproducts) AS complete,
  CAST(sum(CAST(Quantity * ProductPrice AS DECIMAL(38, 6))) AS DOUBLE) AS revenue, min("timestamp") AS first_seen
FROM ({_DEDUPED_VALID_SQL}) GROUP BY 1
"""
_ORDER_TIME_SQL = ("CASE WHEN regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') "
                   "THEN try_strptime(OrderDate, '%d/%m/%Y %H:%M') END")
_CUSTOMER_ORDERS_SQL = f"""
SELECT CustomerNumber, o.* FROM order_customers JOIN (
  SELECT OrderNumber, min({_ORDER_TIME_SQL}) AS t, count(*) AS lines,
    sum(CAST(Quantity * ProductPrice AS DECIMAL(38, 6))) AS revenue
  FROM order_csv_rows WHERE OrderNumber IS NOT NULL GROUP BY 1) o USING (OrderNumber)
WHERE CustomerNumber IS NOT NULL
"""
ORDER_CUSTOMER_SESSIONS_SQL = f"""
SELECT CustomerNumber, min(t) AS session_start, max(t) AS session_end, count(*) AS orders, sum(lines) AS lines FROM (
  SELECT *, sum(opens) OVER (PARTITION BY CustomerNumber ORDER BY t, OrderNumber) AS session FROM (
    SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY CustomerNumber ORDER BY t, OrderNumber) + INTERVAL 60 MINUTE
                   THEN 0 ELSE 1 END AS opens
    FROM ({_CUSTOMER_ORDERS_SQL}) WHERE t IS NOT NULL))
GROUP BY CustomerNumber, session
"""
ORDER_REPEAT_CUSTOMERS_SQL = f"""
WITH o AS ({_CUSTOMER_ORDERS_SQL}),
items AS (SELECT CustomerNumber, ItemName, count(DISTINCT OrderNumber) AS n FROM o JOIN order_csv_rows USING (OrderNumber)
          WHERE ItemName IS NOT NULL GROUP BY 1, 2),
best AS (SELECT CustomerNumber, ItemName AS favourite_item FROM items
         QUALIFY row_number() OVER (PARTITION BY CustomerNumber ORDER BY n DESC, ItemName) = 1)
SELECT CustomerNumber, count(*) AS orders, min(t) AS first_order, max(t) AS last_order,
  CAST(sum(revenue) AS DOUBLE) AS revenue, any_value(favourite_item) AS favourite_item
FROM o LEFT JOIN best USING (CustomerNumber) GROUP BY 1 HAVING count(*) >= 2
"""
ORDER_FAN_OUT_SQL = f"""
SELECT 'printer' AS consumer, count(*) AS messages FROM order_messages WHERE value IS NOT NULL
UNION ALL SELECT 'counter', count(*) FROM order_messages WHERE value IS NOT NULL
UNION ALL SELECT 'exporter', count(*) FROM ({VALID_ORDERS_SQL})
"""
ORDER_DAILY_ITEM_COUNTS_SQL = """
SELECT substring(OrderDate, 1, 10) AS day, ItemName, count(*) AS lines, sum(Quantity) AS quantity
FROM order_csv_rows GROUP BY 1, 2
"""
ORDER_TOTALS_CHECK_SQL = """
SELECT OrderNumber, max(Totalproducts) AS stated, count(*) AS line_count FROM order_csv_rows
WHERE OrderNumber IS NOT NULL GROUP BY 1
HAVING max(Totalproducts) IS NOT NULL AND (min(Totalproducts) <> count(*) OR max(Totalproducts) <> count(*))
"""
ORDER_SKIP_ROWS_SQL = """
SELECT * FROM order_csv_rows WHERE row_no > (SELECT min(row_no) FROM order_csv_rows)
"""
ORDER_BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT OrderNumber, ItemName FROM order_csv_rows
           WHERE OrderNumber IS NOT NULL AND ItemName IS NOT NULL)
SELECT x.ItemName AS item_a, y.ItemName AS item_b, count(*) AS orders
FROM b x JOIN b y ON x.OrderNumber = y.OrderNumber AND x.ItemName < y.ItemName
GROUP BY 1, 2 ORDER BY orders DESC, item_a, item_b LIMIT 50
"""
ORDER_END_TO_END_SQL = f"SELECT {', '.join(ORDER_NAMES)} FROM order_csv_rows WHERE {_ALL_SIX}"
ORDER_ITEM_HOUR_PROFILE_SQL = """
SELECT ItemName, CAST(substring(OrderDate, 12, 2) AS INTEGER) AS hour, count(*) AS lines, sum(Quantity) AS quantity
FROM order_csv_rows WHERE regexp_full_match(substring(OrderDate, 12, 2), '([01][0-9]|2[0-3])') GROUP BY 1, 2
"""
ORDER_FILE_TYPES_SQL = " UNION ALL ".join(f"""
SELECT CAST({position} AS INTEGER) AS position, '{field.name}' AS name, CASE WHEN count({field.name}) = 0 THEN 'string'
  ELSE '{field.dataType.simpleString()}' END AS type,
  count(nullif(CAST({field.name} AS VARCHAR), '')) AS filled, count(DISTINCT nullif(CAST({field.name} AS VARCHAR), '')) AS distinct_values
FROM order_csv_rows""" for position, field in enumerate(ORDER_SCHEMA.fields, 1))

ORDER_ITEM_SUGGESTIONS_SQL = """
WITH has AS (SELECT DISTINCT CustomerNumber, lower(trim(ItemName)) AS item FROM order_csv_rows JOIN order_customers USING (OrderNumber)
             WHERE CustomerNumber IS NOT NULL AND trim(ItemName) <> ''),
n AS (SELECT item, count(*) AS n FROM has GROUP BY 1),
alike AS (SELECT a, b, 1000000 * both_have // (x.n + y.n - both_have) AS likeness
          FROM (SELECT p.item AS a, q.item AS b, count(*) AS both_have FROM has p JOIN has q USING (CustomerNumber) WHERE p.item <> q.item GROUP BY 1, 2)
          JOIN n x ON x.item = a JOIN n y ON y.item = b),
scores AS (SELECT CustomerNumber, b AS item, CAST(sum(likeness) AS BIGINT) AS score FROM has JOIN alike ON a = has.item GROUP BY 1, 2)
SELECT CustomerNumber, CAST(row_number() OVER (PARTITION BY CustomerNumber ORDER BY score DESC, item) AS INTEGER) AS place, item, score
FROM scores ANTI JOIN has USING (CustomerNumber, item) WHERE score > 0 QUALIFY place <= 3
"""
