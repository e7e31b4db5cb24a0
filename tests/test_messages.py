"""Decoding and validation of order messages on hand-made values."""

import os

import duckdb
from pyspark.sql import functions as F

from kestrel.operators import messages as msg
from kestrel.operators import nested
from kestrel.plans import orders as plans
from kestrel.schemas import MESSAGE_SCHEMA
from tests.oracle import normalise, spark_rows

GOOD = '{"OrderNumber": 7, "OrderDate": "01/08/2019 10:00", "ItemName": "Naan", "Quantity": 2, "ProductPrice": 3.5, "Totalproducts": 1}'
# Made-up message values covering each way a value can be malformed.
VALUES = [
    GOOD,
    GOOD.replace('"Quantity": 2', '"Quantity": "2"'),
    GOOD.replace('"Quantity": 2', '"Quantity": 2.0'),
    GOOD.replace('"Quantity": 2', '"Quantity": two'),
    GOOD.replace('"ProductPrice": 3.5', '"ProductPrice": 4'),
    GOOD.replace('"ProductPrice": 3.5', '"ProductPrice": null'),
    GOOD.replace(', "ItemName": "Naan"', ''),
    GOOD.replace('"Naan"', '"Na\\u00efve \\"special\\""'),
    GOOD[:-1] + ', "Extra": true}',
    GOOD.replace('"OrderNumber": 7', '"OrderNumber": 99999999999999999999'),
    GOOD[:40],
    "not json at all",
    "{}",
    "[1, 2]",
    '"just a string"',
    None,
]


def messages(spark):
    rows = [("takeaway_orders", i % 3, i, f"k{i}".encode(), None if v is None else v.encode(), None)
            for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.localtimestamp())


def test_decode_checks_json_types(spark):
    got = {r["offset"]: r for r in msg.decode(messages(spark)).collect()}
    assert len(got) == len(VALUES) - 1
    assert got[0]["Quantity"] == 2 and got[0]["ProductPrice"] == 3.5 and got[0]["ItemName"] == "Naan"
    assert got[1]["Quantity"] is None and got[2]["Quantity"] is None
    assert all(got[3][n] is None for n in ("OrderNumber", "Quantity"))
    assert got[4]["ProductPrice"] == 4.0 and got[5]["ProductPrice"] is None
    assert got[6]["ItemName"] is None and got[6]["OrderNumber"] == 7
    assert got[7]["ItemName"] == 'Naïve "special"'
    assert got[8]["Totalproducts"] == 1
    assert got[9]["OrderNumber"] is None
    for offset in (10, 11, 12, 13, 14):
        assert all(got[offset][n] is None for n in ("OrderNumber", "OrderDate", "ItemName"))


def test_only_complete_typed_records_are_valid(spark):
    status = {r["offset"]: r["status"] for r in msg.classify(messages(spark)).collect()}
    assert [o for o, s in sorted(status.items()) if s == "valid"] == [0, 4, 7, 8]


def test_decode_matches_statement_on_made_up_values(spark, scratch):
    path = os.path.join(scratch, "order_messages.parquet")
    messages(spark).coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_messages AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want = normalise(con.execute(plans.ORDER_TOPIC_DECODE_SQL).fetchall())
    got = spark_rows(msg.decode(spark.read.parquet(path)).select(
        "topic", "partition", "offset", "key", "OrderNumber", "OrderDate", "ItemName", "Quantity",
        "ProductPrice", "Totalproducts"))
    assert got == want


def test_first_delivery_wins_and_late_messages_are_found(spark):
    rows = [("t", 0, 1, b"a", b"v", "2026-03-01 10:00:00"), ("t", 0, 2, b"b", b"w", "2026-03-01 09:00:00"),
            ("t", 0, 3, b"a", b"v", "2026-03-01 08:00:00"), ("t", 1, 1, b"a", b"v", "2026-03-01 08:00:00"),
            ("t", 0, 4, b"c", b"x", "2026-03-01 11:00:00")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, ts string") \
        .select("topic", "partition", "offset", "key", "value", F.to_timestamp_ntz("ts").alias("timestamp"))
    kept = {(r["key"], r["partition"], r["offset"]) for r in msg.first_deliveries(df).collect()}
    assert kept == {("a", 0, 3), ("b", 0, 2), ("c", 0, 4)}
    late = {(r["partition"], r["offset"]): r["lag_us"] for r in msg.late_messages(df, chunk=2).collect()}
    assert late == {(0, 2): 3_600_000_000, (0, 3): 7_200_000_000}


def test_text_after_the_object_and_broken_bytes_are_rejected(spark):
    # Made-up values: each holds a complete order, then something that makes it invalid.
    values = [GOOD, f" {GOOD}\n", f"{GOOD} trailing", f"{GOOD}]", f"{GOOD}, 1", f"{GOOD}{GOOD}"]
    encoded = [value.encode() for value in values] + [GOOD.encode().replace(b"Naan", b"Na\xffn")]
    rows = [("t", 0, i, b"k", value, None) for i, value in enumerate(encoded)]
    status = {r["offset"]: r["status"] for r in msg.classify(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert status == {0: "valid", 1: "valid"} | {i: "rejected" for i in range(2, 7)}


def test_the_last_of_repeated_members_counts(spark):
    # A made-up message that states its quantity and another member twice.
    value = GOOD[:-1] + ', "Quantity": 5, "Note": "a", "Note": "b"}'
    rows = spark.createDataFrame([(value,)], "value string")
    assert msg.with_decoded(rows).first()["Quantity"] == 5
    props = rows.select(F.lit(1).alias("event_id"), F.col("value").alias("props"))
    keys, note = nested.json_keys_and_value(props, "event_id", "props", "$.Note").select("keys", "value").first()
    assert sorted(keys) == ["ItemName", "Note", "OrderDate", "OrderNumber", "ProductPrice", "Quantity", "Totalproducts"] and note == "a"
    assert {r.prop: r.value for r in nested.integer_members(props, "event_id", "props").collect()}["Quantity"] == 5


def test_choosing_valid_orders_parses_each_message_once(spark, sf001):
    messages = plans.order_topic(sf001).read(spark)
    parses = [df._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "").count("parsejson")
              for df in (msg.decode(messages), msg.valid_orders(messages))]
    assert parses[0] > 0 and parses[1] == parses[0]
