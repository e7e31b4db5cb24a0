"""Jobs that keep the stored tickets right, each with a DuckDB statement of the same result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ticket_quality as ops
from kestrel.operators.tickets import tickets_of_year, with_month
from kestrel.plans.tickets import (MONTH_SQL, PARSED_LINES_SQL, TICKET_FILE_QUARANTINE_SQL, TICKET_TIME_PARSE_SQL,
                                   YEAR_TICKETS_SQL, load_tickets, store_month_table)
from kestrel.schemas import LINES_SCHEMA, TICKET_NAMES, TICKET_SCHEMA
from kestrel.session import run_folder, stored
from kestrel.sources.delimited import line_rejection, parse_file_lines
from kestrel.sources.tables import read_table


def ticket_double_charges(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Tickets for the same offence within ``hours`` of the one before, as candidates for cancellation."""
    return ops.double_charges(read_table(spark, data_dir, "parking_tickets"), hours)


def ticket_standard_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the year's tickets with one spelling per value; returns all spellings and their standard."""
    folder = run_folder(spark, "ticket-spellings")
    tickets = tickets_of_year(read_table(spark, data_dir, "parking_tickets"))
    standards = stored(ops.standard_values(tickets), folder, "standards")
    store_month_table(with_month(ops.with_standard_values(tickets, standards)), folder)
    return standards


def ticket_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, how well new ticket files are filled and which of their values no stored ticket has."""
    names = list(TICKET_NAMES)
    new = parse_file_lines(read_table(spark, data_dir, "ticket_csv_lines", LINES_SCHEMA), TICKET_SCHEMA)
    old = read_table(spark, data_dir, "parking_tickets")
    report = ops.column_fill(new, names, "new_filled").join(
        ops.column_fill(old, names, "stored_filled").drop("name"), "position").join(
        ops.unseen_values(new, old, names), "position", "left")
    return report.select("position", "name", "new_filled", "stored_filled", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("unseen_values", "unseen_rows")])


def merge_corrections(before: DataFrame, delivered: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Merge delivered tickets into a stored month table: the new table below ``folder`` and a report by month.

    The merged table is a new version beside the old one, so readers of the old one are not disturbed and a
    failed merge leaves it whole.
    """
    merged = stored(ops.merged_tickets(before, delivered, list(TICKET_NAMES)), folder, "merged")
    return store_month_table(merged, folder), ops.merge_report(before, merged)


def ticket_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new ticket files into the year's month table; rows, additions and corrections per month."""
    lines = read_table(spark, data_dir, "ticket_csv_lines", LINES_SCHEMA).where((F.col("line_no") != 1) & (F.col("line") != ""))
    accepted = line_rejection(lines, TICKET_SCHEMA).where(F.col("reason").isNull()).drop("reason")
    _, report = merge_corrections(load_tickets(spark, data_dir), parse_file_lines(accepted, TICKET_SCHEMA),
                                  run_folder(spark, "ticket-merge"))
    return report


TICKET_DOUBLE_CHARGES_SQL = f"""
WITH parsed AS (SELECT DISTINCT SummonsNumber, hour24, minute FROM ({TICKET_TIME_PARSE_SQL.replace(YEAR_TICKETS_SQL, 'SELECT * FROM parking_tickets')})
                WHERE hour24 IS NOT NULL AND minute IS NOT NULL),
single AS (SELECT DISTINCT SummonsNumber, PlateID, RegistrationState, ViolationCode,
             date_diff('day', DATE '1970-01-01', CAST(try_strptime(IssueDate, '%m/%d/%Y') AS DATE)) * 1440 + hour24 * 60 + minute AS t
           FROM parking_tickets JOIN parsed USING (SummonsNumber)
           WHERE regexp_full_match(IssueDate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND trim(PlateID) <> '' AND PlateID <> 'BLANKPLATE'
             AND RegistrationState IS NOT NULL AND ViolationCode IS NOT NULL)
SELECT SummonsNumber, previous, PlateID, RegistrationState, ViolationCode, minutes FROM (
  SELECT *, lag(SummonsNumber) OVER w AS previous, t - lag(t) OVER w AS minutes FROM single WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY PlateID, RegistrationState, ViolationCode ORDER BY t, SummonsNumber))
WHERE minutes <= 1440
"""

_SPELLINGS_SQL = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS spelling FROM ({YEAR_TICKETS_SQL})" for c in ops.SPELLED_COLUMNS)
TICKET_STANDARD_VALUES_SQL = rf"""
SELECT column_name, spelling, cnt, first_value(spelling) OVER (
  PARTITION BY column_name, regexp_replace(lower(spelling),
    '[\x{{09}}-\x{{0D}}\x{{20}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]', '', 'g')
  ORDER BY cnt DESC, spelling) AS standard
FROM (SELECT column_name, spelling, count(*) AS cnt FROM ({_SPELLINGS_SQL}) WHERE spelling IS NOT NULL GROUP BY 1, 2)
"""

TICKET_BATCH_CHECK_SQL = f"WITH new AS ({PARSED_LINES_SQL})" + " UNION ALL ".join(f"""
SELECT {i}::INTEGER AS position, '{c}' AS name, (SELECT count({c}) / nullif(count(*), 0) FROM new) AS new_filled,
  (SELECT count({c}) / nullif(count(*), 0) FROM parking_tickets) AS stored_filled,
  count(DISTINCT {c}) AS unseen_values, count({c}) AS unseen_rows
FROM new WHERE {c} NOT IN (SELECT {c} FROM parking_tickets WHERE {c} IS NOT NULL)""" for i, c in enumerate(TICKET_NAMES, 1))

TICKET_CORRECTION_MERGE_SQL = f"""
WITH held AS (SELECT SummonsNumber, IssueDate, {MONTH_SQL} AS month FROM ({YEAR_TICKETS_SQL})),
delivered AS (SELECT SummonsNumber, IssueDate FROM ({PARSED_LINES_SQL}) AS p
  WHERE SummonsNumber IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ({TICKET_FILE_QUARANTINE_SQL}) AS q WHERE q.file_name = p.file_name AND q.line_no = p.line_no)
  QUALIFY row_number() OVER (PARTITION BY SummonsNumber ORDER BY file_name DESC, line_no DESC) = 1),
later AS (
  SELECT {MONTH_SQL} AS month, SummonsNumber IN (SELECT SummonsNumber FROM held) AS known, true AS sent
  FROM delivered WHERE suffix(IssueDate, '2017')
  UNION ALL
  SELECT month, true, false FROM (SELECT DISTINCT SummonsNumber, month FROM held)
  WHERE SummonsNumber NOT IN (SELECT SummonsNumber FROM delivered))
SELECT month, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after,
  CAST(sum(n) AS BIGINT) AS added, CAST(sum(c) AS BIGINT) AS corrected
FROM (SELECT month, 1 AS b, 0 AS a, 0 AS n, 0 AS c FROM held
      UNION ALL SELECT month, 0, 1, CAST(NOT known AS INTEGER), CAST(known AND sent AS INTEGER) FROM later)
GROUP BY month
"""
