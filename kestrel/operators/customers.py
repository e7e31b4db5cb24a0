"""Reports on customers: orders of the order file joined with who placed them.

Every step is an aggregation that merges within tasks, so a customer with very many orders costs no
task more than a row per item or per stretch of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"
ORDER_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"


def order_time(text: str) -> Column:
    """A real date and time written exactly ``dd/MM/yyyy HH:mm``, else NULL."""
    day, month, year, hour, minute = (F.substring(text, start, length).try_cast("int")
                                      for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2)))
    made = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0).cast("decimal(16,6)"))
    return F.when(F.col(text).rlike(ORDER_TIME), made)


def _known_customers(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("CustomerNumber").isNotNull()).select("OrderNumber", "CustomerNumber")


def customer_sessions(rows: DataFrame, customers: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Sessions of each customer: orders no more than ``gap_minutes`` apart from the one before.

    Orders within one stretch of that length always share a session, so they are added up first, in any
    order. Only these sums, at most one per stretch, are sorted to find where sessions begin.
    """
    gap = gap_minutes * 60
    orders = (rows.where(F.col("OrderNumber").isNotNull()).groupBy("OrderNumber")
              .agg(F.min(order_time("OrderDate")).alias("time"), F.count(F.lit(1)).alias("lines"))
              .where(F.col("time").isNotNull()).join(_known_customers(customers), "OrderNumber"))
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("time"))
    stretches = orders.groupBy("CustomerNumber", F.floor(second / max(gap, 1)).alias("_stretch")).agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"))
    in_time = Window.partitionBy("CustomerNumber").orderBy("start")
    apart = F.timestamp_diff("SECOND", F.lag("end").over(in_time), F.col("start")) > gap
    numbered = (stretches.withColumn("_opens", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("_session", F.sum("_opens").over(in_time)))
    return numbered.groupBy("CustomerNumber", "_session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("orders").alias("orders"),
        F.sum("lines").alias("lines")).drop("_session")


def repeat_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with at least two orders: number of orders, first and last order time, revenue, and the
    item found in most of their orders (ties to the smaller text)."""
    amount = (F.col("Quantity") * F.col("ProductPrice")).cast(MONEY)
    items = (rows.where(F.col("OrderNumber").isNotNull()).groupBy("OrderNumber", "ItemName")
             .agg(F.min(order_time("OrderDate")).alias("_time"), F.sum(amount).alias("revenue")))
    order = Window.partitionBy("OrderNumber")
    items = items.select("OrderNumber", "ItemName", "revenue", F.min("_time").over(order).alias("time"),
                         (F.row_number().over(order.orderBy("ItemName")) == 1).alias("_first"))
    per_item = items.join(_known_customers(customers), "OrderNumber").groupBy("CustomerNumber", "ItemName").agg(
        F.count(F.lit(1)).alias("_in_orders"), F.count_if("_first").alias("orders"), F.min("time").alias("first_order"),
        F.max("time").alias("last_order"), F.sum("revenue").alias("revenue"))
    best = F.min(F.when(F.col("ItemName").isNotNull(), F.struct(-F.col("_in_orders"), "ItemName")))
    return (per_item.groupBy("CustomerNumber")
            .agg(F.sum("orders").alias("orders"), F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
                 F.sum("revenue").cast("double").alias("revenue"), best["ItemName"].alias("favourite_item"))
            .where(F.col("orders") >= 2))


def item_suggestions(rows: DataFrame, customers: DataFrame, places: int = 3) -> DataFrame:
    """The ``places`` items that go best with what a customer orders, among those never ordered.

    Two items are alike by the customers who have both over those who have either, in whole millionths;
    an item scores the sum over the customer's items. Customers with the same items get the same answer, so
    pairs and scores are computed once per different set of items. A set is no longer than the menu.
    """
    name = F.lower(F.trim("ItemName"))
    bought = (rows.where("OrderNumber is not null").select("OrderNumber", name.alias("item")).where("item <> ''").distinct()
              .join(_known_customers(customers), "OrderNumber").select("CustomerNumber", "item"))
    sets = bought.groupBy("CustomerNumber").agg(F.array_sort(F.collect_set("item")).alias("items"))
    shared = sets.groupBy("items").agg(F.min("CustomerNumber").alias("_set"), F.count(F.lit(1)).alias("_customers"))
    pairs = (shared.select("items", "_customers", F.explode("items").alias("a")).select("a", F.explode("items").alias("b"), "_customers")
             .groupBy("a", "b").agg(F.sum("_customers").alias("_both")))
    single = pairs.where("a = b")
    alike = (pairs.where("a <> b").join(single.select("a", F.col("_both").alias("_a")), "a")
             .join(single.select("b", F.col("_both").alias("_b")), "b")
             .select("a", F.col("b").alias("item"), F.expr("1000000 * _both div (_a + _b - _both)").alias("_likeness")))
    scores = (shared.select("_set", "items", F.explode("items").alias("a")).join(alike, "a")
              .where(~F.array_contains("items", F.col("item"))).groupBy("_set", "item").agg(F.sum("_likeness").alias("score")))
    best_first = Window.partitionBy("_set").orderBy(F.desc("score"), "item")
    best = scores.where("score > 0").withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= places)
    return (sets.join(shared.select("items", "_set"), "items").select("CustomerNumber", "_set").join(best, "_set")
            .select("CustomerNumber", "place", "item", "score"))
