"""Arrays, maps and JSON inside rows.

Element-wise work uses Spark's higher-order functions (``transform``, ``filter``, ``aggregate``,
``zip_with``) so it runs in the JVM next to the scan. Per-user maps are built from per-(user,
key) counts, so a map never holds more entries than the user's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import with_json


def sum_field(records: str | Column, field: str) -> Column:
    """Sum of ``field`` over an array of structs, NULL elements and values skipped; NULL if none."""
    arr = F.col(records) if isinstance(records, str) else records
    vals = F.filter(F.transform(arr, lambda r: r[field]), lambda v: v.isNotNull())
    return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v))


def even_elements(arr: str | Column) -> Column:
    """Elements that are even integers, order kept; NULLs dropped."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.filter(a, lambda x: x.isNotNull() & (F.pmod(x, F.lit(2)) == 0))


def reshape(arr: str | Column, k: int = 1) -> list[Column]:
    """Rotation left by ``k`` (mod length), first, middle and last elements of an array."""
    a = F.col(arr) if isinstance(arr, str) else arr
    n = F.size(a)
    shift = F.when(n > 0, F.pmod(F.lit(k), n)).otherwise(F.lit(0))
    rotated = F.when(n > 0, F.concat(F.slice(a, shift + 1, n), F.slice(a, F.lit(1), shift))).otherwise(a)
    middle = F.when(n >= 3, F.slice(a, F.lit(2), n - 2)).otherwise(F.slice(a, F.lit(1), F.lit(0)))
    return [rotated.alias("rotated"), F.try_element_at(a, F.lit(1)).alias("first"),
            F.when(a.isNotNull(), middle).alias("middle"), F.try_element_at(a, F.lit(-1)).alias("last")]


def sliding(arr: str | Column, size: int = 2) -> Column:
    """Every run of ``size`` neighbouring elements, sliding by one; empty when the array is
    shorter than ``size``."""
    a = F.col(arr) if isinstance(arr, str) else arr
    count = F.size(a) - size + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.when(a.isNotNull(), F.transform(starts, lambda i: F.slice(a, i, size)))


def cells(vectors: DataFrame, id_col: str, arr_col: str) -> DataFrame:
    """Matrix cells ``(id, j, v)`` from one array per row (``j`` from 0)."""
    return vectors.select(id_col, F.posexplode(arr_col).alias("j", "v"))


def transpose(vectors: DataFrame, id_col: str, arr_col: str) -> DataFrame:
    c = cells(vectors, id_col, arr_col)
    return c.select(F.col("j").cast("long").alias("row_idx"), F.col(id_col).alias("col_idx"),
                    F.col("v").cast("double").alias("v"))


def elementwise_with_next(vectors: DataFrame, id_col: str, arr_col: str) -> DataFrame:
    """Cell-wise sum and product of matrix A (row i = vector i) and B (row i = vector i + 1).

    The two matrices meet once per row, not once per cell: vector i joins vector i + 1, the
    arrays are cut to their common length and combined with ``zip_with``.
    """
    a = vectors.select(F.col(id_col).alias("i"), F.col(arr_col).alias("_a"))
    b = vectors.select((F.col(id_col) - 1).alias("i"), F.col(arr_col).alias("_b"))
    both = a.join(b, "i")
    common = F.least(F.size("_a"), F.size("_b"))
    pairs = F.zip_with(F.slice("_a", F.lit(1), common), F.slice("_b", F.lit(1), common),
                       lambda x, y: F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))
    out = both.select("i", F.posexplode(pairs).alias("j", "p"))
    return out.select("i", F.col("j").cast("int").alias("j"),
                      (F.col("p.x") + F.col("p.y")).alias("sum"), (F.col("p.x") * F.col("p.y")).alias("product"))


def count_map(counts: DataFrame, key: str, map_key: str, value: str, name: str) -> DataFrame:
    """Per ``key``, a map from ``map_key`` to ``value`` (rows with a NULL map key are left out;
    a key whose rows are all left out gets an empty map)."""
    entry = F.when(F.col(map_key).isNotNull(), F.struct(F.col(map_key).alias("k"), F.col(value).alias("v")))
    return counts.groupBy(key).agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(name))


def merge_right_wins(a: str, b: str) -> Column:
    """All entries of both maps, in key order; on a shared key the right map's value."""
    merged = F.map_concat(F.map_filter(a, lambda k, v: ~F.array_contains(F.map_keys(b), k)), F.col(b))
    return F.map_from_entries(F.array_sort(F.map_entries(merged)))


def invert(counts: DataFrame, key: str, map_key: str, value: str, name: str,
           keep=None) -> DataFrame:
    """Per ``key``, a map from each value to its map key; the greatest key wins a collision.
    Rows failing ``keep`` contribute no entry, and a key left with none gets an empty map."""
    cond = F.col(map_key).isNotNull() if keep is None else (F.col(map_key).isNotNull() & keep)
    winners = counts.groupBy(key, value).agg(F.max(F.when(cond, F.col(map_key))).alias("_k"))
    entry = F.when(F.col("_k").isNotNull(), F.struct(F.col(value).alias("k"), F.col("_k").alias("v")))
    return winners.groupBy(key).agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(name))


def flatten_sorted(maps: DataFrame, key: str, map_col: str) -> DataFrame:
    """One row per entry in ascending key order: pos (from 1), key, value and ``key_value``."""
    exploded = maps.select(key, F.posexplode(F.array_sort(F.map_entries(map_col))).alias("_p", "_e"))
    return exploded.select(key, (F.col("_p") + 1).cast("int").alias("pos"), F.col("_e.key").alias("key"),
                           F.col("_e.value").alias("value"),
                           F.concat_ws("_", F.col("_e.key"), F.col("_e.value").cast("string")).alias("label"))


def summarize(maps: DataFrame, key: str, map_col: str) -> DataFrame:
    values = F.map_values(map_col)
    return maps.select(key, F.array_sort(F.map_keys(map_col)).alias("keys"),
                       F.array_sort(F.array_distinct(values)).alias("distinct_values"),
                       F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v).alias("total"))


def json_keys_and_value(df: DataFrame, id_col: str, json_col: str, path: str) -> DataFrame:
    """Sorted top-level member names (NULL unless a JSON object) and the text at ``path``, which is
    ``null`` for a JSON null and NULL where there is no such member or the text is not JSON. A repeated
    member is listed once, with the text of its first value."""
    docs = with_json(df.select(id_col, json_col), json_col, "_json")
    is_null = F.schema_of_variant(F.try_variant_get("_json", path, "variant")) == "VOID"
    text = F.when(is_null, "null").otherwise(F.get_json_object(json_col, path))
    return docs.select(id_col, F.when(F.col("_json").isNotNull(), F.array_sort(F.array_distinct(F.json_object_keys(json_col)))).alias("keys"),
                       F.when(F.col("_json").isNotNull(), text).alias("value"))


def integer_members(df: DataFrame, id_col: str, json_col: str) -> DataFrame:
    """Top-level members of JSON objects whose value is a JSON integer (not a string, boolean,
    float, null, array or object), one row each."""
    objects = with_json(df.select(id_col, json_col), json_col, "_doc").where(F.schema_of_variant("_doc").startswith("OBJECT"))
    members = objects.select(id_col, F.explode(F.try_variant_get("_doc", "$", "map<string,variant>")))
    return (members.where(F.schema_of_variant("value") == "BIGINT")
            .select(id_col, F.col("key").alias("prop"), F.try_variant_get("value", "$", "bigint").alias("value")))
