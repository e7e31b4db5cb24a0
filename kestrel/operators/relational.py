"""General relational jobs: bands, lookups, per-group statistics, ranks, sequences, positions.

Per-group work that needs an order (n-th value, neighbours in a sequence) is written so a hot
group does not end up sorted in one task:

* ``nth_per_group`` compares ``row_number`` with a literal, so Spark plans a partial
  ``WindowGroupLimit`` before the shuffle and each map task forwards at most n rows per group.
* ``adjacent_pairs`` cuts groups into chunks that follow the order: neighbours inside a chunk
  are paired with a window, chunk boundaries through a window over each chunk's first and last
  rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kestrel.session import cut_lineage


def band(value: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the lower-inclusive band holding ``value``; NULL stays NULL."""
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must be one more than edges")
    v = F.col(value) if isinstance(value, str) else value
    out = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        out = out.when(v < F.lit(edge), label)
    return out.otherwise(labels[-1])


def band_counts(df: DataFrame, column: str, edges: list[float], labels: list[str],
                count_name: str = "customers") -> DataFrame:
    return (df.groupBy(band(column, edges, labels).alias("band"))
            .agg(F.count(F.lit(1)).alias(count_name)))


def lookup(df: DataFrame, dim: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join to a dimension; a miss gives NULL. Spark broadcasts the dimension if its bytes allow."""
    return df.join(dim, df[left_key] == dim[right_key], "left")


def combinations(base: DataFrame, base_col: str, others: list[tuple[DataFrame, str]],
                 sep: str = "_") -> DataFrame:
    """Every combination of the distinct non-NULL values of ``base_col`` and of the other columns."""
    sets = [df.where(F.col(col).isNotNull()).select(col).distinct() for df, col in [(base, base_col), *others]]
    out, names = sets[0], [base_col, *(col for _, col in others)]
    for values in sets[1:]:
        out = out.crossJoin(values)
    return out.select(*names, F.concat_ws(sep, *names).alias("label"))


def missing_in_range(df: DataFrame, key: str, value: str, lo: int, hi: int,
                     out_name: str = "missing") -> DataFrame:
    """Integers of ``lo..hi`` absent from each key's values. Only in-range values are collected,
    so a group never carries more than ``hi - lo + 1`` values."""
    if lo > hi:
        return df.sparkSession.createDataFrame([], f"{key} bigint, {out_name} int")
    in_range = F.when(F.col(value).between(lo, hi), F.col(value))
    present = (df.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.collect_set(in_range).alias("_present")))
    return present.select(key, F.explode(F.array_except(F.sequence(F.lit(lo), F.lit(hi)),
                                                        F.col("_present"))).alias(out_name))


def group_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum (added as a decimal, so the order of rows does not matter), minimum and maximum."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("decimal(38,6)")).cast("double").alias("sum_qty"),
                               F.min(value).alias("min_qty"), F.max(value).alias("max_qty"))


def group_product(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.groupBy(key).agg(F.product(value).alias("product"))


def ordered_list(df: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """Each key's values in the given order (NULL last for every order column); NULL values
    stay as elements. The list is the requested output, so it is built per key."""
    sort_key = []
    for c in order:
        sort_key += [F.col(c).isNull(), F.col(c)]
    entries = F.collect_list(F.struct(F.struct(*sort_key).alias("k"), F.col(value).alias("v")))
    return df.groupBy(key).agg(F.transform(F.array_sort(entries), lambda e: e["v"]).alias("texts"))


def sorted_concat(df: DataFrame, key: str, value: str, sep: str = ", ") -> DataFrame:
    """Each key's non-NULL values in ascending order joined with ``sep``, and their initials."""
    sorted_values = F.array_sort(F.collect_list(value))
    return (df.groupBy(key).agg(sorted_values.alias("_v"))
            .select(key,
                    F.when(F.size("_v") > 0, F.array_join("_v", sep)).alias("names"),
                    F.when(F.size("_v") > 0, F.array_join(F.transform("_v", lambda x: F.substring(x, 1, 1)), ""))
                    .alias("initials")))


def sorted_set(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Each key's distinct non-NULL values in ascending order. Sets merge per task before the
    shuffle, so a key costs its number of distinct values, not its rows."""
    return df.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias(name))


def occurrences(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per combination of non-NULL ``keys``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))


def nth_per_group(df: DataFrame, key: str, order: list[Column], n: int, select: list[str]) -> DataFrame:
    """The n-th row of each group in ``order`` (equal values take separate places)."""
    w = Window.partitionBy(key).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.where(F.col("_rn") == n).select(*select)


def adjacent_pairs(df: DataFrame, key: str, order: list[str], values: list[str], chunk_of: Column) -> DataFrame:
    """Every pair of neighbouring rows of each group in ``order`` (NULLs last):
    ``key``, ``prev_<v>`` and ``<v>`` for each of ``values``. A NULL key is a group like any other.

    Groups are cut by ``chunk_of``, which must never decrease along ``order``: neighbours inside a
    chunk are paired by a window over that chunk, and each chunk's first row is paired with the
    previous chunk's last row through a window over the chunks' end rows.
    """
    sort_key = []
    for c in order:
        sort_key += [F.col(c).isNull(), F.col(c)]
    rows = df.select(key, F.struct(*sort_key).alias("_o"), chunk_of.alias("_chunk"), *values)

    def with_previous(ordered: DataFrame, window: WindowSpec, place: str) -> DataFrame:
        return ordered.select("*", *[F.lag(v).over(window).alias(f"prev_{v}") for v in values],
                              F.row_number().over(window).alias(place))

    inner = Window.partitionBy(key, "_chunk").orderBy("_o")
    placed = with_previous(rows.withColumn("_last", F.lead("_o").over(inner).isNull()), inner, "_rn")
    ends = placed.where("_rn = 1 or _last").select(key, "_o", "_rn", *values)
    across = with_previous(ends, Window.partitionBy(key).orderBy("_o", "_rn"), "_place")
    columns = [key, *[f"prev_{v}" for v in values], *values]
    return placed.where("_rn > 1").select(*columns).unionByName(
        across.where("_rn = 1 and _place > 1").select(*columns))


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Adds 1-based consecutive positions in ``order`` without moving all rows to one task.

    Rows are range-partitioned and sorted, then saved in the shared checkpoint folder so both
    passes see the same partitions; per-partition row counts (one small row per partition)
    give each partition its starting offset, and the row's index inside its partition comes
    from the partition-local part of ``monotonically_increasing_id``.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = cut_lineage(sorted_rows.select("*", F.spark_partition_id().alias("_pid"),
                                             F.monotonically_increasing_id().alias("_mid")))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (indexed.join(F.broadcast(offsets), "_pid")
            .select((F.col("_offset") + local + 1).alias(name), *df.columns))


def values_last(df: DataFrame, column: str, value, order: list[Column], name: str = "pos") -> DataFrame:
    """Positions with rows whose ``column`` equals ``value`` moved after all others, each part in
    ``order`` (a stable partition of the listing)."""
    matches = F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    return with_position(df, [F.asc(matches), *order], name)
