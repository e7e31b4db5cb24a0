"""Fourteen reports about a year's tickets from one pass over them.

Each ticket adds one entry to every report it belongs to, and equal entries are counted together in
each task. All reports are then drawn from these counts, which hold one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import month_key, season, time_bin, time_hour_text, time_marker
from kestrel.operators.tickets import STREET_CODES

TOP_FIVE = {"top_violation_codes": "ViolationCode", "top_body_types": "VehicleBodyType", "top_vehicle_makes": "VehicleMake",
            "top_violation_precincts": "ViolationPrecinct", "top_issuer_precincts": "IssuerPrecinct"}
TOP_THREE = ["top_codes_per_time_bin", "top_codes_per_season"]
FIGURES = ["ticket_count", "ticket_state_count", "tickets_missing_address"]


def _entry(report: str, value: Column | None = None, section: Column | None = None, counted: Column | None = None,
           belongs: Column | None = None) -> Column:
    """What a ticket adds to ``report``: its value and whether it is ``counted``; nothing unless it ``belongs``.
    Numbers are kept beside their text, so that ties go to the smaller number."""
    text, counted = F.lit(None) if value is None else value, F.lit(True) if counted is None else counted
    entry = F.struct(F.lit(report).alias("report"), (F.lit(None) if section is None else section).cast("string").alias("section"),
                     text.cast("string").alias("value"), text.try_cast("bigint").alias("number"),
                     counted.cast("long").alias("counted"))
    return entry if belongs is None else F.when(belongs, entry)


def entry_counts(tickets: DataFrame) -> DataFrame:
    """``report``, ``section``, ``value``, ``number`` and ``cnt`` of every distinct entry."""
    known, code = F.col("SummonsNumber").isNotNull(), F.col("ViolationCode")
    missing = F.lit(False)
    for name in STREET_CODES:
        missing = missing | F.col(name).isNull()
    hour, marker, bins = time_hour_text("ViolationTime"), time_marker("ViolationTime"), time_bin("ViolationTime")
    quarter = season(month_key("IssueDate"))
    entries = F.array(
        _entry("ticket_count", counted=known), _entry("tickets_missing_address", belongs=missing),
        _entry("ticket_states", F.col("RegistrationState")),
        *[_entry(report, F.col(name), counted=F.col(name).isNotNull()) for report, name in TOP_FIVE.items()],
        _entry("tickets_by_am_hour", hour, belongs=marker == "A"), _entry("tickets_by_pm_hour", hour, belongs=marker == "P"),
        _entry("tickets_by_season", quarter, counted=known),
        _entry("top_codes_per_time_bin", code, bins, belongs=bins.isNotNull()),
        _entry("top_codes_per_season", code, quarter, known))
    return (tickets.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull())
            .groupBy("e.report", "e.section", "e.value", "e.number").agg(F.sum("e.counted").alias("cnt")))


def year_reports(tickets: DataFrame) -> DataFrame:
    """All reports in one table: ``report``, ``section`` (time bin or season, else NULL), ``value`` and ``cnt``.

    Top fives take ties to the smaller value, NULL last; top threes keep ties. The states are listed without
    counts, and the three single figures have no value.
    """
    counts = entry_counts(tickets)
    best_first = Window.partitionBy("report", "section").orderBy(F.desc("cnt"))
    placed = counts.where(~F.col("report").isin("ticket_count", "tickets_missing_address")).select(
        "*", F.dense_rank().over(best_first).alias("_rank"),
        F.row_number().over(best_first.orderBy(F.desc("cnt"), F.asc_nulls_last("number"), F.asc_nulls_last("value"))).alias("_place"))
    listed = placed.where(F.when(F.col("report").isin(*TOP_FIVE), F.col("_place") <= 5)
                          .when(F.col("report").isin(*TOP_THREE), F.col("_rank") <= 3).otherwise(True))
    of = {name: F.col("report") == name for name in ("ticket_count", "ticket_states", "tickets_missing_address")}
    figures = counts.agg(
        F.sum(F.when(of["ticket_count"], F.col("cnt"))).alias(FIGURES[0]),
        F.count_if(of["ticket_states"] & F.col("value").isNotNull()).alias(FIGURES[1]),
        F.sum(F.when(of["tickets_missing_address"], F.col("cnt"))).alias(FIGURES[2]))
    figures = figures.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("report"), F.lit(None).cast("string").alias("section"), F.lit(None).cast("string").alias("value"),
                 F.coalesce(name, F.lit(0)).alias("cnt")) for name in FIGURES])))
    return listed.select("report", "section", "value", F.when(~of["ticket_states"], F.col("cnt")).alias("cnt")).unionByName(figures)
