"""A two-family keyed table kept as a change log ``(seq, row_key, family, qualifier, value, op)``.

A ``put`` writes one cell; a ``delete`` removes the whole row. The live table is derived, never
stored: per cell the put with the greatest ``seq``, kept when it is newer than the row's latest
delete. Both steps are maximum aggregations, which merge partially inside each task, do not
care in which order or partitioning the log arrives, and are unchanged by replayed rows. A hot
row key costs no more than its number of distinct cells once the first aggregation has run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.relational import adjacent_pairs

FAMILIES = ("time", "flight")
CELL_KEY = ["row_key", "family", "qualifier"]


def latest_puts(log: DataFrame) -> DataFrame:
    """Per cell, the value and ``seq`` of its newest put."""
    return (log.where(F.col("op") == "put").groupBy(*CELL_KEY)
            .agg(F.max(F.struct("seq", "value")).alias("_last"))
            .select(*CELL_KEY, F.col("_last.value").alias("value"), F.col("_last.seq").alias("seq")))


def row_tombstones(log: DataFrame) -> DataFrame:
    """Per row key, the ``seq`` of its newest delete."""
    return (log.where(F.col("op") == "delete").groupBy("row_key")
            .agg(F.max("seq").alias("deleted_at")))


def create_keyed_table(spark, database: str, table: str, location: str,
                       families: tuple[str, ...] = FAMILIES) -> str:
    """Create a keyed table stored as its mutation log, one partition per column family (so a
    scan of one family reads only its files), with a partition for each declared family."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} (seq BIGINT, row_key STRING, qualifier STRING, "
              f"value STRING, op STRING, ts TIMESTAMP_NTZ, family STRING) USING parquet "
              f"PARTITIONED BY (family) LOCATION '{location}'")
    for family in families:
        spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS PARTITION (family = '{family}')")
    return qualified


def put_cells(cells: DataFrame, qualified: str, families: tuple[str, ...] = FAMILIES) -> None:
    """Append cells (``seq, row_key, family, qualifier, value``) of the table's ``families`` to a
    keyed table as puts."""
    rows = cells.where(F.col("family").isin(*families)).select(
        "seq", "row_key", "qualifier", "value", F.lit("put").alias("op"), F.localtimestamp().alias("ts"), "family")
    rows.write.insertInto(qualified)


def upsert_cells(log: DataFrame, puts: DataFrame) -> DataFrame:
    """Append ``puts`` (``seq, row_key, family, qualifier, value``) to the log as put mutations;
    the newest put of a cell wins when the live table is derived, other cells stay."""
    extra = puts.select("seq", "row_key", "family", "qualifier", "value", F.lit("put").alias("op"),
                        F.localtimestamp().alias("ts"))
    return log.unionByName(extra.select(*log.columns))


def live_from_parts(puts: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Cells whose newest put is newer than their row's newest delete."""
    return (puts.join(tombstones, "row_key", "left")
            .where(F.col("deleted_at").isNull() | (F.col("seq") > F.col("deleted_at")))
            .select(*CELL_KEY, "value", "seq"))


def live_cells(log: DataFrame) -> DataFrame:
    """The live table: one row per live cell with its value and ``seq``."""
    return live_from_parts(latest_puts(log), row_tombstones(log))


def as_of(log: DataFrame, s: int) -> DataFrame:
    """Live cells after applying only the mutations with ``seq <= s``."""
    return live_cells(log.where(F.col("seq") <= F.lit(s)))


def changes_between(log: DataFrame, a: int, b: int) -> DataFrame:
    """Cells whose live value after ``seq`` ``a`` differs from that after ``b`` (``a <= b``): ``change``
    ('added', 'removed' or 'changed'), ``old_value`` and ``new_value``.

    The log is read once. Each cell keeps its newest put at both positions; a row's deletes reach its
    cells through a window over the row's distinct cells.
    """
    newest, earlier = F.struct("seq", "value"), F.col("seq") <= F.lit(a)
    cells = log.where(F.col("seq") <= F.lit(b)).groupBy(*CELL_KEY, "op").agg(
        F.max(F.when(earlier, newest)).alias("old"), F.max(newest).alias("new"))
    row = Window.partitionBy("row_key")

    def live(side: str) -> Column:
        deleted = F.max(F.when(F.col("op") == "delete", F.col(side)["seq"])).over(row)
        return F.col(side).isNotNull() & (F.col(side)["seq"] > F.coalesce(deleted, F.lit(-(1 << 63))))

    states = cells.select(*CELL_KEY, "op", "old", "new", live("old").alias("_was"), live("new").alias("_is"))
    was, now, old, new = F.col("_was"), F.col("_is"), F.col("old.value"), F.col("new.value")
    change = (F.when(now & ~was, "added").when(was & ~now, "removed").when(was & now & ~old.eqNullSafe(new), "changed"))
    return states.where(F.col("op") == "put").select(
        *CELL_KEY, change.alias("change"), F.when(was, old).alias("old_value"), F.when(now, new).alias("new_value")
    ).where(F.col("change").isNotNull())


def scan_rows(cells: DataFrame, families: tuple[str, ...] = FAMILIES) -> DataFrame:
    """One row per key with a live cell in ``families``: a qualifier-to-value map per family
    (entries in qualifier order), rows in ascending key order. A row's maps hold its distinct cells only, so they stay small
    however many mutations the key received. A cell without a qualifier has no place in a map, but its row is listed."""
    kept = cells.where(F.col("family").isin(*families))
    maps = [F.map_from_entries(F.array_sort(F.collect_list(
        F.when((F.col("family") == fam) & F.col("qualifier").isNotNull(), F.struct("qualifier", "value"))))).alias(fam) for fam in families]
    return kept.groupBy("row_key").agg(*maps).orderBy("row_key")


def _keys(keys: Iterable[str]) -> list[str]:
    if isinstance(keys, (str, bytes)):
        raise TypeError("keys must be a list of row keys, not a single string")
    return list(dict.fromkeys(keys))


def get_row(log: DataFrame, key: str) -> DataFrame:
    """The scanned row of one key (no row when it has no live cell). The key filter runs on the
    log before any aggregation, so it reaches the file scan."""
    return scan_rows(live_cells(log.where(F.col("row_key") == F.lit(key))))


def get_row_cells(log: DataFrame, key: str) -> DataFrame:
    cells = live_cells(log.where(F.col("row_key") == F.lit(key)))
    return cells.select(F.concat_ws(":", "family", "qualifier").alias("column"), "value")


def get_rows(log: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Scanned rows of several keys; a key listed twice gives one row. A bare string is refused."""
    wanted = _keys(keys)
    return scan_rows(live_cells(log.where(F.col("row_key").isin(*wanted))))


def delete_rows(log: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Append one delete marker per key after every logged mutation; returns the new log."""
    wanted = _keys(keys)
    spark = log.sparkSession
    top = log.agg(F.max("seq")).first()[0] or 0
    markers = spark.createDataFrame(
        [(top + 1 + i, k) for i, k in enumerate(wanted)], "seq bigint, row_key string").select(
        "seq", "row_key", F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("string").alias("qualifier"), F.lit(None).cast("string").alias("value"),
        F.lit("delete").alias("op"), F.localtimestamp().alias("ts"))
    return log.unionByName(markers.select(*log.columns))


def family_profile(cells: DataFrame) -> DataFrame:
    return cells.groupBy("family").agg(F.count_distinct("qualifier").alias("qualifiers"),
                                       F.count(F.lit(1)).alias("live_cells"))


def key_range_profile(cells: DataFrame, splits: list[str]) -> DataFrame:
    """Live rows, cells and key bounds per key range cut at ``splits`` (ascending, byte order)."""
    index = F.lit(0)
    for s in splits:
        index = index + F.when(F.col("row_key") >= F.lit(s), 1).otherwise(0)
    return (cells.withColumn("range_index", index.cast("int")).groupBy("range_index")
            .agg(F.min("row_key").alias("min_key"), F.max("row_key").alias("max_key"),
                 F.count_distinct("row_key").alias("rows"), F.count(F.lit(1)).alias("cells")))


def rows_to_cells(rows: DataFrame, key: str, layout: list[tuple[str, str, str]],
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Lay each row out as cells: ``layout`` lists (family, qualifier, source column)."""
    cells = F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                               F.col(c).cast("string").alias("value")) for fam, q, c in layout])
    return rows.select(*keep, F.col(key).alias("row_key"), F.inline(cells))


def cell_versions(log: DataFrame) -> DataFrame:
    """Per cell: how many puts it received, how many distinct values they wrote, and the first
    and last put's ``seq`` and value, for auditing corrections. Puts are first summed up per value
    written, so a hot cell merges per task like any other. ``seq`` identifies a put."""
    values = log.where(F.col("op") == "put").groupBy(*CELL_KEY, "value").agg(
        F.count_distinct("seq").alias("_puts"), F.min("seq").alias("_first"), F.max("seq").alias("_last"))
    return values.groupBy(*CELL_KEY).agg(
        F.sum("_puts").alias("puts"), F.count("value").alias("distinct_values"),
        F.min("_first").alias("first_seq"), F.min_by("value", "_first").alias("first_value"),
        F.max("_last").alias("last_seq"), F.max_by("value", "_last").alias("last_value"))


def cell_history(log: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Every put of every cell with ``replaced_by``, the ``seq`` of the cell's next put (NULL for
    the current version). Neighbouring puts are paired per cell and ``chunk`` of ``seq``, and
    replayed copies count once."""
    puts = (log.where(F.col("op") == "put").select("seq", *CELL_KEY, "value").dropDuplicates(["seq"])
            .withColumn("_cell", F.struct(*CELL_KEY)))
    pairs = adjacent_pairs(puts, "_cell", ["seq"], ["seq", "value"], F.floor(F.col("seq") / chunk))
    replaced = pairs.select("_cell", F.col("prev_seq").alias("seq"), F.col("prev_value").alias("value"),
                            F.col("seq").alias("replaced_by"))
    current = (puts.groupBy("_cell").agg(F.max(F.struct("seq", "value")).alias("_last"))
               .select("_cell", "_last.seq", "_last.value", F.lit(None).cast("long").alias("replaced_by")))
    return (replaced.unionByName(current)
            .select("_cell.row_key", "_cell.family", "_cell.qualifier", "seq", "value", "replaced_by"))
