"""Frequency ranking helpers.

``top_by_frequency`` keeps ``orderBy`` next to ``limit`` so Spark plans a TakeOrderedAndProject:
each task keeps its own k best groups and only those reach the final merge, with no global sort.
``dense_rank_within`` compares the rank with a literal, which lets Spark insert a per-group
limit before the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, count_name: str = "cnt") -> DataFrame:
    """``count(column)`` per value of ``column``; the NULL group counts 0."""
    return df.groupBy(column).agg(F.count(column).alias(count_name))


def top_by_frequency(df: DataFrame, column: str, k: int = 5, count_name: str = "cnt") -> DataFrame:
    """The k most frequent values, ties to the smaller value and NULL last."""
    return (value_counts(df, column, count_name)
            .orderBy(F.desc(count_name), F.asc_nulls_last(column))
            .limit(k))


def dense_rank_within(counts: DataFrame, group: str | list[str], count_col: str, k: int | None,
                      rank_name: str = "rank", ascending: bool = False) -> DataFrame:
    """Dense rank of ``count_col`` within ``group`` (descending unless ``ascending``); keep rank <= k."""
    order: Column = F.asc(count_col) if ascending else F.desc(count_col)
    w = Window.partitionBy(*([group] if isinstance(group, str) else group)).orderBy(order)
    ranked = counts.withColumn(rank_name, F.dense_rank().over(w))
    return ranked if k is None else ranked.where(F.col(rank_name) <= k)
