"""Types and fill of text columns, found from all their values in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def column_types(texts: DataFrame) -> DataFrame:
    """One row per column of ``texts``: ``position`` (from 1), ``name``, ``type``, ``filled``, ``distinct_values``.

    The type is ``bigint`` when all non-empty values are whole numbers in range, else ``double`` when all
    are numbers, else ``string``. Equal values of a column are counted together in each task and looked
    at once, so neither the order of rows nor a value that fills most of a column matters.
    """
    values = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("name"), F.nullif(F.col(f"`{name}`"), F.lit("")).alias("value"))
                       for i, name in enumerate(texts.columns, 1)])
    distinct = texts.select(F.inline(values)).groupBy("position", "name", "value").agg(F.count(F.lit(1)).alias("_n"))
    value = F.col("value")
    whole = F.when(value.isNotNull(), value.rlike(WHOLE) & value.try_cast("bigint").isNotNull())
    kind = (F.when(F.count("value") == 0, "string").when(F.every(whole), "bigint")
            .when(F.every(value.rlike(NUMBER)), "double").otherwise("string"))
    return distinct.groupBy("position", "name").agg(
        kind.alias("type"), F.coalesce(F.sum(F.when(value.isNotNull(), F.col("_n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"))


def with_types(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    """``texts`` with each column in its type; empty values are NULL."""
    return texts.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).cast(types.get(name, "string")).alias(name) for name in texts.columns])
