"""Readers, writers and catalog handling on small tables the tests build or copy."""

import os

from pyspark.sql import functions as F

from kestrel.operators import keyed
from kestrel.operators.nested import even_elements, sum_field
from kestrel.schemas import CELL_LOG_SCHEMA, LINES_SCHEMA, TICKET_SCHEMA
from kestrel.sources.delimited import parse_file_lines, read_delimited_files
from kestrel.sources.orc_store import catalog_lifecycle, file_inventory
from kestrel.plans import tickets
from tests.oracle import spark_rows


def test_delimited_files_read_like_parsed_lines(spark, sf001, scratch):
    lines = spark.read.schema(LINES_SCHEMA).parquet(os.path.join(sf001, "ticket_csv_lines.parquet"))
    folder = os.path.join(scratch, "files")
    for name in [r[0] for r in lines.select("file_name").distinct().collect()]:
        ordered = lines.where(F.col("file_name") == name).orderBy("line_no").select("line")
        path = os.path.join(folder, name)
        os.makedirs(folder, exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(r[0] for r in ordered.collect()) + "\n")
    from_files = read_delimited_files(spark, folder, TICKET_SCHEMA)
    from_lines = parse_file_lines(lines, TICKET_SCHEMA).drop("line_no")
    assert spark_rows(from_files) == spark_rows(from_lines)


def test_a_table_created_again_over_its_files_holds_its_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "201701"), (2, "201702"), (3, "201702")], "id int, month string")
    first = [tuple(r) for r in catalog_lifecycle(rows, "shelf_one", "tickets", os.path.join(scratch, "one")).collect()]
    assert first == [(1, "create database", 0, None), (2, "create table", 1, 0), (3, "load table", 1, 3),
                     (4, "drop table", 0, None), (5, "create table", 1, 3)]
    again = catalog_lifecycle(rows, "shelf_one", "tickets", os.path.join(scratch, "two")).collect()
    assert [tuple(r) for r in again] == first
    assert spark.read.orc(os.path.join(scratch, "one")).count() == 3


def test_file_inventory_counts_every_stored_row(spark, sf001):
    stored = tickets.load_tickets(spark, sf001)
    inventory = file_inventory(stored).agg(F.sum("rows")).first()[0]
    assert inventory == stored.count()
    assert stored.schema["month"].dataType.simpleString() == "string"


def test_upsert_then_delete_then_put_keeps_only_new_cells(spark):
    # Made-up mutations of two rows.
    log = spark.createDataFrame([
        (1, "r1", "time", "year", "2020", "put", None), (2, "r1", "flight", "dest", "AAA", "put", None),
        (3, "r2", "time", "year", "2021", "put", None)], CELL_LOG_SCHEMA)
    log = keyed.upsert_cells(log, spark.createDataFrame([(4, "r1", "time", "year", "2022")],
                                                        "seq bigint, row_key string, family string, qualifier string, value string"))
    log = keyed.delete_rows(log, ["r1"])
    log = keyed.upsert_cells(log, spark.createDataFrame([(10, "r1", "flight", "origin", "BBB")],
                                                        "seq bigint, row_key string, family string, qualifier string, value string"))
    got = sorted((r["row_key"], r["family"], r["qualifier"], r["value"]) for r in keyed.live_cells(log).collect())
    assert got == [("r1", "flight", "origin", "BBB"), ("r2", "time", "year", "2021")]


def test_array_helpers(spark):
    df = spark.createDataFrame([([1, 2, None, 4, -6, 7],), ([],), (None,)], "a array<int>")
    assert [r[0] for r in df.select(even_elements("a")).collect()] == [[2, 4, -6], [], None]
    recs = spark.createDataFrame([([{"p": 1.5}, None, {"p": None}, {"p": 2.0}],), ([],)], "r array<struct<p:double>>")
    assert [r[0] for r in recs.select(sum_field("r", "p")).collect()] == [3.5, None]


def test_sliding_windows_and_sorted_sets(spark):
    from kestrel.operators.nested import sliding
    from kestrel.operators.relational import sorted_set
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],), ([5.0],), ([],), (None,)], "a array<double>")
    got = [r[0] for r in df.select(sliding("a", 2)).collect()]
    assert got == [[[1.0, 2.0], [2.0, 3.0], [3.0, 4.0]], [], [], None]
    words = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, None), (2, "Z"), (2, "a")], "k int, w string")
    assert {r["k"]: r["values"] for r in sorted_set(words, "k", "w").collect()} == {1: ["a", "b"], 2: ["Z", "a"]}


def test_matching_values_sort_last(spark):
    from kestrel.operators.relational import values_last
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x"), (4, None), (5, "z")], "id int, v string")
    out = values_last(df, "v", "x", [F.asc("id")]).orderBy("pos").collect()
    assert [r["id"] for r in out] == [2, 4, 5, 1, 3]
    assert [r["pos"] for r in out] == [1, 2, 3, 4, 5]


def test_second_publish_continues_above_stored_offsets(spark, sf001, scratch):
    from kestrel.operators.messages import encode
    from kestrel.sources.topic import FILE_TOPIC_SCHEMA, Topic
    rows = spark.read.parquet(os.path.join(sf001, "order_csv_rows.parquet"))
    topic = Topic("takeaway_orders", path=os.path.join(scratch, "topic"), schema=FILE_TOPIC_SCHEMA)
    topic.publish(encode(rows))
    first_top = topic.read(spark).agg(F.max("offset")).first()[0]
    topic.publish(encode(rows))
    sent = topic.read(spark)
    assert sent.count() == 2 * rows.count()
    assert sent.select("partition", "offset").distinct().count() == sent.count()
    assert sent.where(F.col("offset") > first_top).count() == rows.count()
