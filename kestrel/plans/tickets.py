"""Parking-ticket jobs: load, store, export and report.

The reports read ``parking_tickets``; the file jobs read ``ticket_csv_lines``, the raw lines of
later ticket files. The stored table is ORC with Snappy compression, partitioned by ``month``
(``yyyyMM`` text) and kept apart from the raw data.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import tickets as ops
from kestrel.operators.year_reports import year_reports
from kestrel.schemas import LINES_SCHEMA, TICKET_NAMES, TICKET_SCHEMA
from kestrel.session import run_folder
from kestrel.sources import exports, orc_store
from kestrel.sources.delimited import line_rejection, parse_file_lines, read_delimited_files
from kestrel.sources.orc_store import (create_partitioned_table, overwrite_partitions,
                                       partition_inventory, read_partitioned)
from kestrel.sources.tables import read_table, read_table_stream
from kestrel.streaming.tickets import run_month_counts

YEAR = "2017"
DATABASE = "parking"
STORED_SCHEMA = TICKET_SCHEMA


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tickets_of_year(read_table(spark, data_dir, "parking_tickets"), YEAR)


def _parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "ticket_csv_lines", LINES_SCHEMA)
    return parse_file_lines(lines, TICKET_SCHEMA)


def store_month_table(tickets: DataFrame, folder: str, table: str | None = None) -> DataFrame:
    """Write ``tickets`` (43 columns plus ``month``) into the month table at ``folder``/table and
    return the table read back from storage."""
    spark = tickets.sparkSession
    location = os.path.join(folder, "tickets_orc")
    name = table or f"tickets_{uuid.uuid4().hex[:8]}"
    qualified = create_partitioned_table(spark, DATABASE, name, STORED_SCHEMA, location)
    overwrite_partitions(tickets.select(*TICKET_NAMES, "month"), qualified)
    return read_partitioned(spark, location, STORED_SCHEMA)


def load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's tickets stored in the month table and read back."""
    folder = run_folder(spark, "ticket-load")
    return store_month_table(ops.with_month(_tickets(spark, data_dir)), folder)


# --- reports over the year's tickets ------------------------------------------------------

def ticket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of the year's tickets (non-NULL summons numbers, copies included)."""
    return ops.count_tickets(_tickets(spark, data_dir))


def ticket_state_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct registration states among the year's tickets."""
    return ops.count_distinct_states(_tickets(spark, data_dir))


def ticket_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct registration states among the year's tickets."""
    return ops.distinct_states(_tickets(spark, data_dir))


def tickets_missing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summons numbers of the year's tickets lacking a street code."""
    return ops.missing_address(_tickets(spark, data_dir))


def ticket_column_frequencies(spark: SparkSession, data_dir: str,
                              column: str = "VehicleColor") -> DataFrame:
    """Frequency of each value of one ticket column (default VehicleColor)."""
    return ops.column_frequencies(_tickets(spark, data_dir), column)


def top_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent violation codes."""
    return ops.top_values(_tickets(spark, data_dir), "ViolationCode")


def top_body_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent vehicle body types."""
    return ops.top_values(_tickets(spark, data_dir), "VehicleBodyType")


def top_vehicle_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent vehicle makes."""
    return ops.top_values(_tickets(spark, data_dir), "VehicleMake")


def top_violation_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five precincts with most violations."""
    return ops.top_values(_tickets(spark, data_dir), "ViolationPrecinct")


def top_issuer_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five precincts that issued most tickets."""
    return ops.top_values(_tickets(spark, data_dir), "IssuerPrecinct")


def tickets_by_am_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per raw two-character hour among times marked A."""
    return ops.hourly_counts(_tickets(spark, data_dir), "A", "violationsCountINAM")


def tickets_by_pm_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per raw two-character hour among times marked P."""
    return ops.hourly_counts(_tickets(spark, data_dir), "P", "violationcountINPM")


def ticket_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket's violation time as a 24-hour hour and minute."""
    return ops.time_parse(_tickets(spark, data_dir))


def tickets_by_time_bin_and_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per time-of-day bin and violation code."""
    return ops.counts_by_time_bin_and_code(_tickets(spark, data_dir))


def top_codes_per_time_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent codes of each time bin, ties kept."""
    return ops.top_codes_per_time_bin(_tickets(spark, data_dir))


def tickets_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per season."""
    return ops.counts_by_season(_tickets(spark, data_dir))


def top_codes_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent codes of each season, ties kept."""
    return ops.top_codes_per_season(_tickets(spark, data_dir))


def codes_in_top_issuer_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code frequencies inside the three precincts that issued most tickets."""
    return ops.codes_in_top_issuer_precincts(_tickets(spark, data_dir))


def exceptional_codes_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes at least twice as frequent in a busy precinct as in the whole year."""
    return ops.exceptional_codes(_tickets(spark, data_dir))


def peak_bins_for_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the three most frequent codes, their time bins ranked by frequency."""
    return ops.peak_bins_for_top_codes(_tickets(spark, data_dir))


def ticket_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: tickets, distinct states, tickets without address, distinct codes."""
    return ops.monthly_summary(_tickets(spark, data_dir))


def repeat_offender_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 plates with most distinct tickets, placeholder plates excluded."""
    return ops.repeat_offender_plates(_tickets(spark, data_dir))


def approx_distinct_plates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct plates per month."""
    return ops.approx_distinct_plates_by_month(_tickets(spark, data_dir))


def approx_vehicle_year_median_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median vehicle year per make."""
    return ops.approx_vehicle_year_median_by_make(_tickets(spark, data_dir))


def ticket_state_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per registration state and month."""
    return ops.state_month_counts(_tickets(spark, data_dir))


def ticket_weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per weekday and 24-hour violation hour."""
    return ops.weekday_hour_counts(_tickets(spark, data_dir))


# --- storage and file jobs ------------------------------------------------------------------

def ticket_orc_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's tickets stored in the month-partitioned ORC table and read back."""
    return load_tickets(spark, data_dir)


def ticket_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored per month partition of the loaded table."""
    return partition_inventory(load_tickets(spark, data_dir))


def ticket_month_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the year's tickets, then a newer batch parsed from raw files over the same table:
    months in the newer batch are replaced, all other months keep their rows."""
    folder = run_folder(spark, "ticket-overwrite")
    name = f"tickets_{uuid.uuid4().hex[:8]}"
    store_month_table(ops.with_month(_tickets(spark, data_dir)), folder, name)
    newer = ops.with_month(ops.tickets_of_year(_parsed_lines(spark, data_dir), YEAR))
    return store_month_table(newer, folder, name)


def catalog_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month table created, loaded, dropped and created again over its files, in a new database."""
    folder = run_folder(spark, "ticket-lifecycle")
    rows = ops.with_month(_tickets(spark, data_dir)).select(*TICKET_NAMES, "month")
    return orc_store.catalog_lifecycle(rows, f"parking_{os.path.basename(folder)[-12:]}", "tickets", os.path.join(folder, "tickets_orc"))


def year_reports_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Store the year's tickets of all CSV files below ``path`` in the month table and report from it."""
    tickets = ops.tickets_of_year(read_delimited_files(spark, path, TICKET_SCHEMA), YEAR)
    return year_reports(store_month_table(ops.with_month(tickets), run_folder(spark, "ticket-year")))


def ticket_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's tickets written as headed CSV and read back with the declared types."""
    folder = run_folder(spark, "ticket-csv")
    tickets = _tickets(spark, data_dir).select(*TICKET_NAMES)
    return exports.csv_roundtrip(tickets, os.path.join(folder, "csv"), TICKET_SCHEMA)


def ticket_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticket lines parsed into typed rows under the declared schema."""
    return _parsed_lines(spark, data_dir)


def ticket_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines into accepted rows (stored as a table) and rejected lines (quarantine table);
    returns the quarantine read back."""
    folder = run_folder(spark, "ticket-quarantine")
    lines = read_table(spark, data_dir, "ticket_csv_lines", LINES_SCHEMA)
    checked = line_rejection(lines.where((F.col("line_no") != 1) & (F.col("line") != "")),
                             TICKET_SCHEMA).cache()
    try:
        rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
        rejected.write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
        accepted = parse_file_lines(checked.where(F.col("reason").isNull()).drop("reason"), TICKET_SCHEMA)
        accepted.write.mode("overwrite").parquet(os.path.join(folder, "accepted"))
    finally:
        checked.unpersist()
    return spark.read.parquet(os.path.join(folder, "quarantine"))


def ticket_flagship_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticket files -> the year's rows -> month table -> top three codes per time bin."""
    folder = run_folder(spark, "ticket-flagship")
    year_rows = ops.with_month(ops.tickets_of_year(_parsed_lines(spark, data_dir), YEAR))
    stored = store_month_table(year_rows, folder)
    return ops.top_codes_per_time_bin(stored)


def ticket_month_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets read as a file stream, counted per month with state in a checkpoint."""
    folder = run_folder(spark, "ticket-month-stream")
    stream = read_table_stream(spark, data_dir, "parking_tickets", TICKET_SCHEMA)
    return run_month_counts(stream, folder, YEAR)


# --- DuckDB statements stating what the jobs return ---------------------------------------

def _duck_typed_columns(fields: str) -> str:
    cols = []
    for i, f in enumerate(TICKET_SCHEMA.fields):
        text = f"nullif({fields}[{i + 1}], '')"
        typ = f.dataType.simpleString()
        if typ in ("int", "bigint"):
            duck = "INTEGER" if typ == "int" else "BIGINT"
            text = f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS {duck}) END"
        cols.append(f"{text} AS {f.name}")
    return ",\n  ".join(cols)


PARSED_LINES_SQL = f"""
SELECT file_name, line_no,
  {_duck_typed_columns('f')}
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM ticket_csv_lines
      WHERE line_no <> 1 AND line <> '')
"""

YEAR_TICKETS_SQL = "SELECT * FROM parking_tickets WHERE suffix(IssueDate, '2017')"
MONTH_SQL = "substring(IssueDate, 7, 4) || substring(IssueDate, 1, 2)"
TIME_BIN_SQL = """CASE
  WHEN upper(right(ViolationTime, 1)) = 'A' AND left(ViolationTime, 2) IN ('00','12','01','02','03') THEN 'MidNight_12AM_3AM'
  WHEN upper(right(ViolationTime, 1)) = 'A' AND left(ViolationTime, 2) IN ('04','05','06','07') THEN 'EarlyMorning_4AM_7AM'
  WHEN upper(right(ViolationTime, 1)) = 'A' AND left(ViolationTime, 2) IN ('08','09','10','11') THEN 'Morning_8AM_11AM'
  WHEN upper(right(ViolationTime, 1)) = 'P' AND left(ViolationTime, 2) IN ('12','01','02','03') THEN 'AfterNoon_12PM_3PM'
  WHEN upper(right(ViolationTime, 1)) = 'P' AND left(ViolationTime, 2) IN ('04','05','06','07') THEN 'Evening_4PM_7PM'
  WHEN upper(right(ViolationTime, 1)) = 'P' AND left(ViolationTime, 2) IN ('08','09','10','11') THEN 'Night_8PM_11PM'
END"""
SEASON_SQL = f"""CASE
  WHEN substring({MONTH_SQL}, 5, 2) IN ('03','04','05') THEN 'spring'
  WHEN substring({MONTH_SQL}, 5, 2) IN ('06','07','08') THEN 'Summer'
  WHEN substring({MONTH_SQL}, 5, 2) IN ('09','10','11') THEN 'Fall'
  WHEN substring({MONTH_SQL}, 5, 2) IN ('12','01','02') THEN 'Winter'
END"""

TICKET_COUNT_SQL = f"SELECT count(SummonsNumber) AS No_Of_Tickets FROM ({YEAR_TICKETS_SQL})"
TICKET_STATE_COUNT_SQL = f"SELECT count(DISTINCT RegistrationState) AS state_count FROM ({YEAR_TICKETS_SQL})"
TICKET_STATES_SQL = f"SELECT DISTINCT RegistrationState FROM ({YEAR_TICKETS_SQL})"
TICKETS_MISSING_ADDRESS_SQL = (f"SELECT SummonsNumber FROM ({YEAR_TICKETS_SQL}) WHERE StreetCode1 IS NULL "
                               "OR StreetCode2 IS NULL OR StreetCode3 IS NULL")
VEHICLE_COLOR_FREQUENCIES_SQL = (f"SELECT CAST(VehicleColor AS VARCHAR) AS value, count(VehicleColor) AS cnt "
                                 f"FROM ({YEAR_TICKETS_SQL}) GROUP BY VehicleColor")


def _top_five_sql(column: str) -> str:
    return (f"SELECT {column}, count({column}) AS cnt FROM ({YEAR_TICKETS_SQL}) GROUP BY {column} "
            f"ORDER BY cnt DESC, {column} ASC NULLS LAST LIMIT 5")


TOP_VIOLATION_CODES_SQL = _top_five_sql("ViolationCode")
TOP_BODY_TYPES_SQL = _top_five_sql("VehicleBodyType")
TOP_VEHICLE_MAKES_SQL = _top_five_sql("VehicleMake")
TOP_VIOLATION_PRECINCTS_SQL = _top_five_sql("ViolationPrecinct")
TOP_ISSUER_PRECINCTS_SQL = _top_five_sql("IssuerPrecinct")

TICKETS_BY_AM_HOUR_SQL = (f"SELECT left(ViolationTime, 2) AS hour, count(*) AS violationsCountINAM "
                          f"FROM ({YEAR_TICKETS_SQL}) WHERE upper(right(ViolationTime, 1)) = 'A' GROUP BY 1")
TICKETS_BY_PM_HOUR_SQL = (f"SELECT left(ViolationTime, 2) AS hour, count(*) AS violationcountINPM "
                          f"FROM ({YEAR_TICKETS_SQL}) WHERE upper(right(ViolationTime, 1)) = 'P' GROUP BY 1")

TICKET_TIME_PARSE_SQL = f"""
SELECT SummonsNumber, ViolationTime,
  CASE WHEN ok THEN CAST(try_cast(left(ViolationTime, 2) AS INTEGER) % 12
                         + CASE WHEN upper(right(ViolationTime, 1)) = 'P' THEN 12 ELSE 0 END AS INTEGER) END AS hour24,
  CASE WHEN ok THEN CAST(substring(ViolationTime, 3, 2) AS INTEGER) END AS minute
FROM (SELECT *, ({TIME_BIN_SQL}) IS NOT NULL
                AND regexp_full_match(substring(ViolationTime, 3, 2), '[0-5][0-9]') AS ok
      FROM ({YEAR_TICKETS_SQL}))
"""

TICKETS_BY_TIME_BIN_AND_CODE_SQL = f"""
SELECT violationbin, ViolationCode, count(*) AS ViolationCount
FROM (SELECT ViolationCode, {TIME_BIN_SQL} AS violationbin FROM ({YEAR_TICKETS_SQL}))
WHERE violationbin IS NOT NULL GROUP BY 1, 2
"""


def _top_codes_per_bin_sql(year_rows: str) -> str:
    return f"""
SELECT violationbin, ViolationCode AS violationcode, ViolationCount, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY violationbin ORDER BY ViolationCount DESC) AS rnk FROM (
    SELECT violationbin, ViolationCode, count(*) AS ViolationCount
    FROM (SELECT ViolationCode, {TIME_BIN_SQL} AS violationbin FROM ({year_rows}))
    WHERE violationbin IS NOT NULL GROUP BY 1, 2))
WHERE rnk <= 3
"""


TOP_CODES_PER_TIME_BIN_SQL = _top_codes_per_bin_sql(YEAR_TICKETS_SQL)
TICKET_FLAGSHIP_REPORT_SQL = _top_codes_per_bin_sql(
    f"SELECT * FROM ({PARSED_LINES_SQL}) WHERE suffix(IssueDate, '2017')")

TICKETS_BY_SEASON_SQL = (f"SELECT {SEASON_SQL} AS season, count(SummonsNumber) AS cnt "
                         f"FROM ({YEAR_TICKETS_SQL}) GROUP BY 1")

TOP_CODES_PER_SEASON_SQL = f"""
SELECT season, ViolationCode, CAST(ranks AS INTEGER) AS ranks FROM (
  SELECT *, dense_rank() OVER (PARTITION BY season ORDER BY cnt DESC) AS ranks FROM (
    SELECT {SEASON_SQL} AS season, ViolationCode, count(SummonsNumber) AS cnt
    FROM ({YEAR_TICKETS_SQL}) GROUP BY 1, 2))
WHERE ranks <= 3
"""

CODES_IN_TOP_ISSUER_PRECINCTS_SQL = f"""
WITH t AS ({YEAR_TICKETS_SQL}),
top AS (SELECT IssuerPrecinct FROM t WHERE IssuerPrecinct IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, IssuerPrecinct LIMIT 3)
SELECT IssuerPrecinct, ViolationCode, count(*) AS cnt FROM t
WHERE IssuerPrecinct IN (SELECT IssuerPrecinct FROM top) GROUP BY 1, 2
"""

EXCEPTIONAL_CODES_BY_PRECINCT_SQL = f"""
WITH t AS ({YEAR_TICKETS_SQL}),
top AS (SELECT IssuerPrecinct, count(*) AS n FROM t WHERE IssuerPrecinct IS NOT NULL GROUP BY 1
        ORDER BY n DESC, IssuerPrecinct LIMIT 3),
codes AS (SELECT ViolationCode, count(*) AS n FROM t WHERE ViolationCode IS NOT NULL GROUP BY 1),
found AS (SELECT IssuerPrecinct, ViolationCode, count(*) AS cnt FROM t GROUP BY 1, 2)
SELECT found.IssuerPrecinct, found.ViolationCode, cnt, cnt / top.n AS share, codes.n / (SELECT count(*) FROM t) AS year_share
FROM found JOIN top USING (IssuerPrecinct) JOIN codes USING (ViolationCode)
WHERE cnt * (SELECT count(*) FROM t) >= 2 * codes.n * top.n
"""

PEAK_BINS_FOR_TOP_CODES_SQL = f"""
WITH t AS (SELECT ViolationCode, {TIME_BIN_SQL} AS violationbin FROM ({YEAR_TICKETS_SQL})),
top AS (SELECT ViolationCode FROM t WHERE ViolationCode IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, ViolationCode LIMIT 3),
c AS (SELECT ViolationCode, violationbin, count(*) AS ViolationCount FROM t
      WHERE violationbin IS NOT NULL AND ViolationCode IN (SELECT ViolationCode FROM top) GROUP BY 1, 2)
SELECT ViolationCode, violationbin, ViolationCount,
  CAST(dense_rank() OVER (PARTITION BY ViolationCode ORDER BY ViolationCount DESC) AS INTEGER) AS rank
FROM c
"""

TICKET_MONTHLY_SUMMARY_SQL = f"""
SELECT {MONTH_SQL} AS month, count(*) AS tickets, count(DISTINCT RegistrationState) AS distinct_states,
  count(*) FILTER (WHERE StreetCode1 IS NULL OR StreetCode2 IS NULL OR StreetCode3 IS NULL) AS missing_address,
  count(DISTINCT ViolationCode) AS distinct_codes
FROM ({YEAR_TICKETS_SQL}) GROUP BY 1
"""

REPEAT_OFFENDER_PLATES_SQL = f"""
SELECT PlateID, count(DISTINCT SummonsNumber) AS tickets, count(DISTINCT RegistrationState) AS states
FROM ({YEAR_TICKETS_SQL}) WHERE PlateID IS NOT NULL AND PlateID <> 'BLANKPLATE'
GROUP BY 1 ORDER BY tickets DESC, PlateID LIMIT 20
"""

TICKET_ORC_LOAD_SQL = f"SELECT *, {MONTH_SQL} AS month FROM ({YEAR_TICKETS_SQL})"
TICKET_PARTITION_INVENTORY_SQL = f"SELECT {MONTH_SQL} AS month, count(*) AS row_count FROM ({YEAR_TICKETS_SQL}) GROUP BY 1"
TICKET_MONTH_COUNTS_SQL = f"SELECT {MONTH_SQL} AS month, count(*) AS tickets FROM ({YEAR_TICKETS_SQL}) GROUP BY 1"
CATALOG_LIFECYCLE_SQL = f"""
SELECT step, action, tables, CASE WHEN loaded THEN (SELECT count(*) FROM ({YEAR_TICKETS_SQL})) WHEN tables = 1 THEN 0 END AS row_count
FROM (VALUES (1::INTEGER, 'create database', 0::BIGINT, false), (2, 'create table', 1, false), (3, 'load table', 1, true),
             (4, 'drop table', 0, false), (5, 'create table', 1, true)) AS s(step, action, tables, loaded)
"""
TICKET_CSV_EXPORT_SQL = f"SELECT {', '.join(TICKET_NAMES)} FROM ({YEAR_TICKETS_SQL})"
TICKET_FILE_INGEST_SQL = PARSED_LINES_SQL
TICKET_MONTH_OVERWRITE_SQL = f"""
WITH first AS (SELECT {', '.join(TICKET_NAMES)}, {MONTH_SQL} AS month FROM ({YEAR_TICKETS_SQL})),
newer AS (SELECT {', '.join(TICKET_NAMES)}, {MONTH_SQL} AS month FROM ({PARSED_LINES_SQL})
          WHERE suffix(IssueDate, '2017'))
SELECT * FROM newer
UNION ALL
SELECT * FROM first WHERE month NOT IN (SELECT month FROM newer)
"""


def _duck_bad_integer() -> str:
    checks = []
    for i, f in enumerate(TICKET_SCHEMA.fields):
        typ = f.dataType.simpleString()
        if typ in ("int", "bigint"):
            duck = "INTEGER" if typ == "int" else "BIGINT"
            x = f"f[{i + 1}]"
            checks.append(f"({x} <> '' AND (NOT regexp_full_match({x}, '-?[0-9]+') "
                          f"OR try_cast({x} AS {duck}) IS NULL))")
    return "\n    OR ".join(checks)


TICKET_FILE_QUARANTINE_SQL = f"""
SELECT file_name, line_no, reason, line FROM (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) <> {len(TICKET_NAMES)} THEN 'field_count'
         WHEN {_duck_bad_integer()} THEN 'bad_integer' END AS reason
  FROM (SELECT *, string_split(line, ',') AS f FROM ticket_csv_lines WHERE line_no <> 1 AND line <> ''))
WHERE reason IS NOT NULL
"""

TICKET_STATE_MONTH_MATRIX_SQL = (f"SELECT RegistrationState, {MONTH_SQL} AS month, count(*) AS tickets "
                                 f"FROM ({YEAR_TICKETS_SQL}) GROUP BY 1, 2")
TICKET_WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT weekday, hour24, count(*) AS tickets FROM (
  SELECT CASE WHEN regexp_full_match(IssueDate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN dayname(try_strptime(IssueDate, '%m/%d/%Y')) END AS weekday,
    CASE WHEN ok THEN CAST(try_cast(left(ViolationTime, 2) AS INTEGER) % 12
                           + CASE WHEN upper(right(ViolationTime, 1)) = 'P' THEN 12 ELSE 0 END AS INTEGER) END AS hour24
  FROM (SELECT *, ({TIME_BIN_SQL}) IS NOT NULL
                  AND regexp_full_match(substring(ViolationTime, 3, 2), '[0-5][0-9]') AS ok
        FROM ({YEAR_TICKETS_SQL})))
WHERE weekday IS NOT NULL AND hour24 IS NOT NULL GROUP BY 1, 2
"""


def year_reports_sql(tickets: str) -> str:
    """The fourteen reports over a statement that gives the year's tickets."""
    def report(name: str, statement: str, value: str = "NULL", cnt: str = "NULL", section: str = "NULL") -> str:
        rows = statement.replace(YEAR_TICKETS_SQL, tickets)
        return (f"SELECT '{name}' AS report, CAST({section} AS VARCHAR) AS section, CAST({value} AS VARCHAR) AS value, "
                f"CAST({cnt} AS BIGINT) AS cnt FROM ({rows})")

    season_counts = TOP_CODES_PER_SEASON_SQL.replace("CAST(ranks AS INTEGER) AS ranks", "cnt")
    return " UNION ALL ".join([
        report("ticket_count", TICKET_COUNT_SQL, cnt="No_Of_Tickets"),
        report("ticket_state_count", TICKET_STATE_COUNT_SQL, cnt="state_count"),
        report("ticket_states", TICKET_STATES_SQL, "RegistrationState"),
        report("tickets_missing_address", f"SELECT count(*) AS n FROM ({TICKETS_MISSING_ADDRESS_SQL})", cnt="n"),
        report("top_violation_codes", TOP_VIOLATION_CODES_SQL, "ViolationCode", "cnt"),
        report("top_body_types", TOP_BODY_TYPES_SQL, "VehicleBodyType", "cnt"),
        report("top_vehicle_makes", TOP_VEHICLE_MAKES_SQL, "VehicleMake", "cnt"),
        report("top_violation_precincts", TOP_VIOLATION_PRECINCTS_SQL, "ViolationPrecinct", "cnt"),
        report("top_issuer_precincts", TOP_ISSUER_PRECINCTS_SQL, "IssuerPrecinct", "cnt"),
        report("tickets_by_am_hour", TICKETS_BY_AM_HOUR_SQL, "hour", "violationsCountINAM"),
        report("tickets_by_pm_hour", TICKETS_BY_PM_HOUR_SQL, "hour", "violationcountINPM"),
        report("tickets_by_season", TICKETS_BY_SEASON_SQL, "season", "cnt"),
        report("top_codes_per_time_bin", TOP_CODES_PER_TIME_BIN_SQL, "violationcode", "ViolationCount", "violationbin"),
        report("top_codes_per_season", season_counts, "ViolationCode", "cnt", "season")])
