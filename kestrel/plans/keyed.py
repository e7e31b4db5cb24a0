"""Keyed-table jobs over the mutation log (``cell_mutations``), the airline load (``flight_lines``)
and the hash commands (``hash_ops``).

Jobs that need a row key pick it from the data with Spark (the most-mutated keys, so the hot
key is exercised); jobs that need a log position take the middle of the ``seq`` range.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import EDGE_SPACE_CLASS
from kestrel.operators import flights as fl
from kestrel.operators import hashes, keyed
from kestrel.schemas import CELL_LOG_SCHEMA, HASH_OPS_SCHEMA
from kestrel.session import run_folder
from kestrel.sources.tables import read_table, read_table_stream
from kestrel.streaming.keyed import run_cell_snapshot, run_hash_counters

# Key-range split points of the keyed table (byte order).
KEY_SPLITS = ["K", "R", "W"]
# A key that no row holds, used to show that unknown keys give no row.
ABSENT_KEY = "no-such-row"
# The hash key that receives the largest share of commands.
GLOBAL_COUNTER = "counter:global"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_mutations", CELL_LOG_SCHEMA)


def _ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hash_ops", HASH_OPS_SCHEMA)


def busiest_keys(log: DataFrame, n: int) -> list[str]:
    """The ``n`` row keys with most mutations (ties to the smaller key)."""
    top = log.groupBy("row_key").count().orderBy(F.desc("count"), "row_key").limit(n)
    return [r[0] for r in top.collect()]


def middle_seq(log: DataFrame) -> int:
    """The middle of the log's ``seq`` range."""
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    return (lo + hi) // 2


# --- keyed table ------------------------------------------------------------------------------

def cell_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live cells of the keyed table after applying the whole mutation log."""
    return keyed.live_cells(_log(spark, data_dir))


def keyed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All live rows with a qualifier-to-value map per family, in key order."""
    return keyed.scan_rows(keyed.live_cells(_log(spark, data_dir)))


def keyed_get_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scanned row of the most-mutated key."""
    log = _log(spark, data_dir)
    return keyed.get_row(log, busiest_keys(log, 1)[0])


def keyed_get_row_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-mutated key's live cells as ``family:qualifier`` and value pairs."""
    log = _log(spark, data_dir)
    return keyed.get_row_cells(log, busiest_keys(log, 1)[0])


def keyed_get_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned rows of the three most-mutated keys (an unknown key and a repeat are asked too)."""
    log = _log(spark, data_dir)
    top = busiest_keys(log, 3)
    return keyed.get_rows(log, top + [ABSENT_KEY, top[0]])


def keyed_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live cells after deleting the two most-mutated rows behind every logged mutation."""
    log = _log(spark, data_dir)
    return keyed.live_cells(keyed.delete_rows(log, busiest_keys(log, 2)))


def keyed_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live cells as of the middle of the log's ``seq`` range."""
    log = _log(spark, data_dir)
    return keyed.as_of(log, middle_seq(log))


def family_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct qualifiers and live cells per column family."""
    return keyed.family_profile(keyed.live_cells(_log(spark, data_dir)))


def key_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows, cells and key bounds per key range cut at ``KEY_SPLITS``."""
    return keyed.key_range_profile(keyed.live_cells(_log(spark, data_dir)), KEY_SPLITS)


def keyed_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts, distinct values and first and last versions of every cell."""
    return keyed.cell_versions(_log(spark, data_dir))


def keyed_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every cell with the seq of the put that replaced it."""
    return keyed.cell_history(_log(spark, data_dir))


def cell_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mutation log read as a file stream, folded into a maintained table of live cells."""
    stream = read_table_stream(spark, data_dir, "cell_mutations", CELL_LOG_SCHEMA)
    return run_cell_snapshot(stream, run_folder(spark, "cell-snapshot-stream"))


# --- airline load -------------------------------------------------------------------------------

def _flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def flight_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airline line stripped of edge white space and split into fields."""
    return fl.line_fields(_flight_lines(spark, data_dir))


def flight_filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-cancelled flights on day 12, projected to the seven loaded fields."""
    return fl.kept_flights(_flight_lines(spark, data_dir))


def flight_rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept flights laid out as six ``family:qualifier`` cells each."""
    return fl.flight_cells(fl.kept_flights(_flight_lines(spark, data_dir)))


def flight_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers of every route ranked by mean arrival delay."""
    return fl.carrier_ranking(_flight_lines(spark, data_dir))


def flight_connections(spark: SparkSession, data_dir: str, min_wait: int = 45, max_wait: int = 360) -> DataFrame:
    """Journeys with one change that the flights allow: their number and shortest travel time."""
    return fl.connections(fl.timed_flights(_flight_lines(spark, data_dir)), min_wait, max_wait)


def flight_key_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the airline load that were written with two or more values."""
    return fl.key_corrections(fl.flight_cells(fl.kept_flights(_flight_lines(spark, data_dir))))


def keyed_changes_between(spark: SparkSession, data_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Cells that differ between two log positions; by default from the middle of the log to its end."""
    log = _log(spark, data_dir)
    low, high = log.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return keyed.changes_between(log, 0, 0)
    return keyed.changes_between(log, (low + high) // 2 if a is None else a, high if b is None else b)


def flight_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a keyed table with families time and flight, put one row per kept line (six cells,
    in line order as ``seq``), and scan the table back: the newest value of every cell."""
    folder = run_folder(spark, "flight-table")
    qualified = keyed.create_keyed_table(spark, "airline", f"flights_{os.path.basename(folder)[-12:]}",
                                         os.path.join(folder, "flights"))
    cells = fl.flight_cells(fl.kept_flights(_flight_lines(spark, data_dir)))
    keyed.put_cells(cells.withColumnRenamed("line_no", "seq"), qualified)
    return keyed.live_cells(spark.table(qualified)).select("row_key", "family", "qualifier", "value")


# --- hash counters ------------------------------------------------------------------------------

def hash_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value and rejected-command count of every hash field."""
    return hashes.apply_commands(_ops(spark, data_dir))


def hash_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fields and values of the global counter key."""
    return hashes.get_hash(hashes.apply_commands(
        _ops(spark, data_dir).where(F.col("hkey") == GLOBAL_COUNTER)), GLOBAL_COUNTER)


def hash_counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increments from the middle of the ``seq`` range on, applied to the state left before it."""
    ops = _ops(spark, data_dir)
    lo, hi = ops.agg(F.min("seq"), F.max("seq")).first()
    return hashes.increment_batch(ops, (lo + hi) // 2)


def hash_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash commands read as a file stream and folded into per-field state."""
    stream = read_table_stream(spark, data_dir, "hash_ops", HASH_OPS_SCHEMA)
    return run_hash_counters(stream, run_folder(spark, "hash-stream"))


# --- DuckDB statements stating what the jobs return ---------------------------------------

def _live_cells_sql(where: str = "TRUE") -> str:
    return f"""
WITH log AS (SELECT * FROM cell_mutations WHERE {where}),
puts AS (SELECT row_key, family, qualifier, arg_max_null(value, seq) AS value, max(seq) AS seq
         FROM log WHERE op = 'put' GROUP BY row_key, family, qualifier),
dels AS (SELECT row_key, max(seq) AS deleted_at FROM log WHERE op = 'delete' GROUP BY row_key)
SELECT p.row_key, p.family, p.qualifier, p.value, p.seq
FROM puts p LEFT JOIN dels d ON p.row_key = d.row_key
WHERE d.deleted_at IS NULL OR p.seq > d.deleted_at
"""


def _scan_sql(live: str) -> str:
    def fam(name: str) -> str:
        return (f"coalesce(map_from_entries(list(struct_pack(k := qualifier, v := value) ORDER BY qualifier) "
                f"FILTER (WHERE family = '{name}' AND qualifier IS NOT NULL)), MAP {{}}) AS \"{name}\"")
    return (f"SELECT row_key, {fam('time')}, {fam('flight')} FROM ({live}) "
            f"WHERE family IN ('time', 'flight') GROUP BY row_key")


_BUSIEST = "SELECT row_key FROM cell_mutations GROUP BY row_key ORDER BY count(*) DESC, row_key LIMIT {n}"
_MIDDLE_SEQ = "(SELECT (min(seq) + max(seq)) // 2 FROM cell_mutations)"

CELL_SNAPSHOT_SQL = _live_cells_sql()
KEYED_SCAN_SQL = _scan_sql(CELL_SNAPSHOT_SQL)
KEYED_GET_ROW_SQL = f"SELECT * FROM ({KEYED_SCAN_SQL}) WHERE row_key IN ({_BUSIEST.format(n=1)})"
KEYED_GET_ROW_CELLS_SQL = (f"SELECT concat_ws(':', family, qualifier) AS \"column\", value FROM ({CELL_SNAPSHOT_SQL}) "
                           f"WHERE row_key IN ({_BUSIEST.format(n=1)})")
KEYED_GET_ROWS_SQL = f"SELECT * FROM ({KEYED_SCAN_SQL}) WHERE row_key IN ({_BUSIEST.format(n=3)})"
KEYED_DELETE_ROWS_SQL = f"SELECT * FROM ({CELL_SNAPSHOT_SQL}) WHERE row_key NOT IN ({_BUSIEST.format(n=2)})"
KEYED_SNAPSHOT_AS_OF_SQL = _live_cells_sql(f"seq <= {_MIDDLE_SEQ}")
CELL_SNAPSHOT_STREAM_SQL = CELL_SNAPSHOT_SQL
FAMILY_PROFILE_SQL = (f"SELECT family, count(DISTINCT qualifier) AS qualifiers, count(*) AS live_cells "
                      f"FROM ({CELL_SNAPSHOT_SQL}) GROUP BY family")
_RANGE_INDEX = " + ".join(f"CASE WHEN row_key >= '{s}' THEN 1 ELSE 0 END" for s in KEY_SPLITS)
KEY_RANGE_PROFILE_SQL = f"""
SELECT CAST({_RANGE_INDEX} AS INTEGER) AS range_index, min(row_key) AS min_key, max(row_key) AS max_key,
  count(DISTINCT row_key) AS rows, count(*) AS cells
FROM ({CELL_SNAPSHOT_SQL}) GROUP BY 1
"""

_FIELDS_SQL = (f"SELECT line_no, string_split(regexp_replace(line, '^[{EDGE_SPACE_CLASS}]+|[{EDGE_SPACE_CLASS}]+$', "
               f"'', 'g'), ',') AS fields FROM flight_lines")
FLIGHT_LINE_FIELDS_SQL = _FIELDS_SQL
FLIGHT_FILTER_PROJECT_SQL = f"""
SELECT line_no, fields[1] AS row_key, fields[2] AS year, fields[3] AS month, fields[4] AS dayOfMonth,
  fields[12] AS tailNum, fields[18] AS origin, fields[19] AS dest
FROM ({_FIELDS_SQL}) WHERE len(fields) >= 23 AND fields[23] = '0' AND fields[4] = '12'
"""
FLIGHT_ROWS_TO_CELLS_SQL = " UNION ALL ".join(
    f"SELECT line_no, row_key, '{fam}' AS family, '{q}' AS qualifier, {c} AS value FROM ({FLIGHT_FILTER_PROJECT_SQL})"
    for fam, q, c in fl.CELL_LAYOUT)
FLIGHT_TABLE_LOAD_SQL = (f"SELECT row_key, family, qualifier, arg_max_null(value, line_no) AS value "
                         f"FROM ({FLIGHT_ROWS_TO_CELLS_SQL}) GROUP BY 1, 2, 3")
FLIGHT_KEY_CORRECTIONS_SQL = f"""
SELECT row_key, family, qualifier, count(DISTINCT value) AS versions,
  arg_min_null(value, line_no) AS first_value, arg_max_null(value, line_no) AS last_value
FROM ({FLIGHT_ROWS_TO_CELLS_SQL}) GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2
"""
KEYED_CELL_VERSIONS_SQL = """
SELECT row_key, family, qualifier, count(DISTINCT seq) AS puts, count(DISTINCT value) AS distinct_values,
  min(seq) AS first_seq, arg_min_null(value, seq) AS first_value, max(seq) AS last_seq,
  arg_max_null(value, seq) AS last_value
FROM cell_mutations WHERE op = 'put' GROUP BY 1, 2, 3
"""
KEYED_CELL_HISTORY_SQL = """
SELECT row_key, family, qualifier, seq, value,
  lead(seq) OVER (PARTITION BY row_key, family, qualifier ORDER BY seq) AS replaced_by
FROM (SELECT DISTINCT seq, row_key, family, qualifier, value FROM cell_mutations WHERE op = 'put')
"""
KEYED_CHANGES_BETWEEN_SQL = f"""
WITH a AS (SELECT *, true AS live FROM ({KEYED_SNAPSHOT_AS_OF_SQL})), b AS (SELECT *, true AS live FROM ({CELL_SNAPSHOT_SQL}))
SELECT CASE WHEN a.live THEN a.row_key ELSE b.row_key END AS row_key, CASE WHEN a.live THEN a.family ELSE b.family END AS family,
  CASE WHEN a.live THEN a.qualifier ELSE b.qualifier END AS qualifier,
  CASE WHEN a.live IS NULL THEN 'added' WHEN b.live IS NULL THEN 'removed' ELSE 'changed' END AS change,
  a.value AS old_value, b.value AS new_value
FROM a FULL JOIN b ON a.row_key = b.row_key AND a.family IS NOT DISTINCT FROM b.family AND a.qualifier IS NOT DISTINCT FROM b.qualifier
WHERE a.live IS NULL OR b.live IS NULL OR a.value IS DISTINCT FROM b.value
"""
_LATEST_FLIGHTS_SQL = f"""
SELECT upper(trim(fields[18])) AS origin, upper(trim(fields[19])) AS dest, upper(trim(fields[10])) AS carrier,
  trim(fields[23]) = '1' AS is_cancelled,
  CASE WHEN regexp_full_match(fields[16], '-?[0-9]+') AND trim(fields[23]) <> '1' THEN CAST(fields[16] AS BIGINT) END AS delay
FROM ({_FIELDS_SQL}) WHERE len(fields) >= 23 AND fields[1] <> 'RowKey'
QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_no DESC) = 1
"""
FLIGHT_CARRIER_RANKING_SQL = f"""
SELECT *, CASE WHEN mean_delay IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY origin, dest
    ORDER BY mean_delay NULLS LAST) AS INTEGER) END AS place
FROM (SELECT origin, dest, carrier, count(*) AS flights, count(*) FILTER (WHERE is_cancelled) AS cancelled,
        sum(delay) / count(delay) AS mean_delay FROM ({_LATEST_FLIGHTS_SQL}) GROUP BY 1, 2, 3)
"""

_TIMED_FLIGHTS_SQL = f"""
SELECT origin, dest, day + dep AS leaves, day + arr + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS lands FROM (
  SELECT origin, dest, date_diff('day', DATE '1970-01-01', try_cast(y || '-' || m || '-' || d AS DATE)) * 1440 AS day,
    CASE WHEN dep < 2400 AND dep % 100 < 60 THEN dep // 100 * 60 + dep % 100 END AS dep,
    CASE WHEN arr < 2400 AND arr % 100 < 60 THEN arr // 100 * 60 + arr % 100 END AS arr
  FROM (SELECT upper(trim(fields[18])) AS origin, upper(trim(fields[19])) AS dest, trim(fields[23]) = '1' AS is_cancelled,
          {', '.join(f"CASE WHEN regexp_full_match(fields[{i}], '[0-9]+') THEN try_cast(fields[{i}] AS INTEGER) END AS {c}"
                     for i, c in ((2, 'y'), (3, 'm'), (4, 'd'), (7, 'dep'), (9, 'arr')))}
        FROM ({_FIELDS_SQL}) WHERE len(fields) >= 23 AND fields[1] <> 'RowKey'
        QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_no DESC) = 1)
  WHERE NOT is_cancelled AND origin <> '' AND dest <> '')
WHERE day + dep + arr IS NOT NULL
"""
FLIGHT_CONNECTIONS_SQL = f"""
WITH f AS ({_TIMED_FLIGHTS_SQL})
SELECT a.origin, a.dest AS via, b.dest, count(*) AS connections, min(b.lands - a.leaves) AS fastest
FROM f a JOIN f b ON a.dest = b.origin AND b.leaves BETWEEN a.lands + 45 AND a.lands + 360
WHERE a.origin <> a.dest AND b.origin <> b.dest AND a.origin <> b.dest GROUP BY 1, 2, 3
"""
