"""Jobs over the take-away order file (one row per order line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_item_counts(rows: DataFrame) -> DataFrame:
    """Lines and quantity per order day (first ten characters of ``OrderDate``) and item."""
    return (rows.groupBy(F.substring("OrderDate", 1, 10).alias("day"), "ItemName")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity")))


def totals_mismatch(rows: DataFrame) -> DataFrame:
    """Orders where some stated product total differs from the order's line count."""
    per_order = (rows.where(F.col("OrderNumber").isNotNull()).groupBy("OrderNumber")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.max("Totalproducts").alias("stated"),
                      F.min("Totalproducts").alias("_low")))
    differs = (F.col("_low") != F.col("line_count")) | (F.col("stated") != F.col("line_count"))
    return per_order.where(F.col("stated").isNotNull() & differs).select("OrderNumber", "stated", "line_count")


def skip_first_rows(rows: DataFrame, n: int = 1, order_col: str = "row_no") -> DataFrame:
    """All rows but the ``n`` with the smallest ``order_col`` (unique).

    The cut is found with a bounded top-n (each task keeps only its n smallest values) and
    applied as a filter, so the rows themselves are never sorted or moved.
    """
    if n <= 0:
        return rows
    cut = rows.select(order_col).orderBy(order_col).limit(n).agg(F.max(order_col)).first()[0]
    if cut is None:
        return rows.limit(0)
    return rows.where(F.col(order_col) > F.lit(cut))


def basket_pairs(rows: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` item pairs found together in most orders.

    Each order is first reduced to its sorted set of distinct items, and identical baskets are
    counted once with a weight, so pairs are generated per distinct basket rather than per
    order. A basket can never hold more items than the menu, however many rows its order has.
    """
    baskets = (rows.where(F.col("OrderNumber").isNotNull() & F.col("ItemName").isNotNull())
               .groupBy("OrderNumber").agg(F.array_sort(F.collect_set("ItemName")).alias("basket"))
               .where(F.size("basket") >= 2)
               .groupBy("basket").agg(F.count(F.lit(1)).alias("weight")))
    pairs = baskets.select("weight", F.explode(F.expr(
        "flatten(transform(sequence(0, size(basket) - 2), "
        "i -> transform(slice(basket, i + 2, size(basket)), "
        "y -> named_struct('item_a', basket[i], 'item_b', y))))")).alias("p"))
    counts = pairs.groupBy("p.item_a", "p.item_b").agg(F.sum("weight").alias("orders"))
    return counts.orderBy(F.desc("orders"), "item_a", "item_b").limit(k)


def item_hour_profile(rows: DataFrame) -> DataFrame:
    """Lines and quantity per item and hour of day (characters 12-13 of ``dd/MM/yyyy HH:mm``),
    for rows whose hour is two digits 00-23."""
    hour = F.substring("OrderDate", 12, 2)
    valid = hour.rlike(r"^([01][0-9]|2[0-3])\z")
    return (rows.where(valid).groupBy("ItemName", hour.cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("quantity")))
