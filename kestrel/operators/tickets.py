"""Parking-ticket reports.

Every report starts from the tickets of one issue year (``IssueDate`` text ending in the year, as
stored, re-sent copies included) and is a single scan with partial aggregation, so the shuffle
carries one row per group and task, however skewed the codes, states or plates are. Reports that
first pick the top groups and then look inside them aggregate once at the finer grain and derive
both steps from that small result instead of scanning the tickets twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import (ends_with_year, hour24, minute, month_key, season, time_bin,
                               time_hour_text, time_marker)
from kestrel.operators.ranking import dense_rank_within, top_by_frequency, value_counts

STREET_CODES = ("StreetCode1", "StreetCode2", "StreetCode3")


def tickets_of_year(tickets: DataFrame, year: str = "2017") -> DataFrame:
    """Tickets whose ``IssueDate`` text ends with ``year``; NULL dates are excluded."""
    return tickets.where(ends_with_year("IssueDate", year))


def with_month(tickets: DataFrame) -> DataFrame:
    """Adds the ``yyyyMM`` text key ``month`` taken by position from ``IssueDate``."""
    return tickets.withColumn("month", month_key("IssueDate"))


def count_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.agg(F.count("SummonsNumber").alias("No_Of_Tickets"))


def count_distinct_states(tickets: DataFrame) -> DataFrame:
    return tickets.agg(F.count_distinct("RegistrationState").alias("state_count"))


def distinct_states(tickets: DataFrame) -> DataFrame:
    return tickets.select("RegistrationState").distinct()


def missing_address(tickets: DataFrame) -> DataFrame:
    """Summons numbers of tickets with any street code NULL (0 is a value)."""
    cond = F.col(STREET_CODES[0]).isNull()
    for c in STREET_CODES[1:]:
        cond = cond | F.col(c).isNull()
    return tickets.where(cond).select("SummonsNumber")


def column_frequencies(tickets: DataFrame, column: str = "VehicleColor") -> DataFrame:
    """``count(column)`` per value of any ticket column, the value rendered as text."""
    return (value_counts(tickets, column)
            .select(F.col(column).cast("string").alias("value"), "cnt"))


def top_values(tickets: DataFrame, column: str, k: int = 5) -> DataFrame:
    return top_by_frequency(tickets, column, k)


def hourly_counts(tickets: DataFrame, marker: str, count_name: str) -> DataFrame:
    """Rows per raw two-character hour among times whose upper-cased last character is ``marker``."""
    return (tickets.where(time_marker("ViolationTime") == marker)
            .groupBy(time_hour_text("ViolationTime").alias("hour"))
            .agg(F.count(F.lit(1)).alias(count_name)))


def with_time_bin(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("violationbin", time_bin("ViolationTime"))


def counts_by_time_bin_and_code(tickets: DataFrame) -> DataFrame:
    return (with_time_bin(tickets).where(F.col("violationbin").isNotNull())
            .groupBy("violationbin", "ViolationCode")
            .agg(F.count(F.lit(1)).alias("ViolationCount")))


def top_codes_per_time_bin(tickets: DataFrame, k: int = 3) -> DataFrame:
    """Per time bin, the codes whose dense rank by count is at most k (ties kept)."""
    ranked = dense_rank_within(counts_by_time_bin_and_code(tickets), "violationbin",
                               "ViolationCount", k)
    return ranked.select("violationbin", F.col("ViolationCode").alias("violationcode"),
                         "ViolationCount", F.col("rank").cast("int").alias("rank"))


def with_season(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("season", season(month_key("IssueDate")))


def counts_by_season(tickets: DataFrame) -> DataFrame:
    return with_season(tickets).groupBy("season").agg(F.count("SummonsNumber").alias("cnt"))


def top_codes_per_season(tickets: DataFrame, k: int = 3, ascending: bool = False) -> DataFrame:
    """Per season, codes with dense rank at most k by count (descending, or rarest first)."""
    counts = (with_season(tickets).groupBy("season", "ViolationCode")
              .agg(F.count("SummonsNumber").alias("cnt")))
    ranked = dense_rank_within(counts, "season", "cnt", k, rank_name="ranks", ascending=ascending)
    return ranked.select("season", "ViolationCode", F.col("ranks").cast("int").alias("ranks"))


def _counts_of_top_keys(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """The rows of ``counts`` of the k non-NULL keys with the largest summed count, ties to the
    smaller key. A key's counts (one per code or time bin) travel with its total, so the tickets
    are scanned once."""
    others = [c for c in counts.columns if c != key]
    totals = (counts.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.sum(count_col).alias("_total"), F.collect_list(F.struct(*others)).alias("_counts")))
    return totals.orderBy(F.desc("_total"), F.asc(key)).limit(k).select(key, F.inline("_counts"))


def codes_in_top_issuer_precincts(tickets: DataFrame, k: int = 3) -> DataFrame:
    """Code frequencies inside the k precincts that issued most tickets."""
    counts = (tickets.groupBy("IssuerPrecinct", "ViolationCode")
              .agg(F.count(F.lit(1)).alias("cnt")))
    return _counts_of_top_keys(counts, "IssuerPrecinct", "cnt", k)


def exceptional_codes(tickets: DataFrame, k: int = 3, times: int = 2) -> DataFrame:
    """In the k precincts that issued most tickets, the codes with at least ``times`` the share they
    have among all tickets. Shares are compared as products of whole numbers, without rounding.

    The tickets are counted once, per precinct and code; everything else comes from these counts.
    """
    counts = tickets.groupBy("IssuerPrecinct", "ViolationCode").agg(F.count(F.lit(1)).alias("cnt"))
    per_code = counts.groupBy("ViolationCode").agg(F.sum("cnt").alias("_code"))
    whole = counts.agg(F.sum("cnt").alias("_all"))
    top = _counts_of_top_keys(counts, "IssuerPrecinct", "cnt", k)
    per_precinct = top.withColumn("_precinct", F.sum("cnt").over(Window.partitionBy("IssuerPrecinct")))
    found = per_precinct.join(per_code, "ViolationCode").crossJoin(F.broadcast(whole))
    wide = {name: F.col(name).cast("decimal(19,0)") for name in ("cnt", "_all", "_code", "_precinct")}
    return found.where(wide["cnt"] * wide["_all"] >= times * (wide["_code"] * wide["_precinct"])).select(
        "IssuerPrecinct", "ViolationCode", "cnt", (F.col("cnt") / F.col("_precinct")).alias("share"),
        (F.col("_code") / F.col("_all")).alias("year_share"))


def peak_bins_for_top_codes(tickets: DataFrame, k: int = 3) -> DataFrame:
    """For the k commonest codes, their time bins ranked by count within each code."""
    counts = (with_time_bin(tickets).groupBy("ViolationCode", "violationbin")
              .agg(F.count(F.lit(1)).alias("ViolationCount")))
    top = _counts_of_top_keys(counts, "ViolationCode", "ViolationCount", k)
    binned = top.where(F.col("violationbin").isNotNull())
    ranked = dense_rank_within(binned, "ViolationCode", "ViolationCount", None)
    return ranked.select("ViolationCode", "violationbin", "ViolationCount",
                         F.col("rank").cast("int").alias("rank"))


def time_parse(tickets: DataFrame) -> DataFrame:
    return tickets.select("SummonsNumber", "ViolationTime",
                          hour24("ViolationTime").alias("hour24"),
                          minute("ViolationTime").alias("minute"))


def monthly_summary(tickets: DataFrame) -> DataFrame:
    """Tickets, states, codes and missing addresses per month, from counts per month, state and code."""
    missing = F.col(STREET_CODES[0]).isNull()
    for c in STREET_CODES[1:]:
        missing = missing | F.col(c).isNull()
    counts = (with_month(tickets).groupBy("month", "RegistrationState", "ViolationCode")
              .agg(F.count(F.lit(1)).alias("_tickets"), F.count_if(missing).alias("_missing")))
    return counts.groupBy("month").agg(
        F.sum("_tickets").alias("tickets"), F.count_distinct("RegistrationState").alias("distinct_states"),
        F.sum("_missing").alias("missing_address"), F.count_distinct("ViolationCode").alias("distinct_codes"))


def repeat_offender_plates(tickets: DataFrame, k: int = 20,
                           placeholder: str = "BLANKPLATE") -> DataFrame:
    """Plates with the most distinct summons numbers; distinct counts merge partially per task,
    so a heavily repeated plate does not pin its rows to one task. The few states of a plate are
    kept as a set, since a second distinct count would copy every row."""
    plates = tickets.where(F.col("PlateID").isNotNull() & (F.col("PlateID") != placeholder))
    counts = plates.groupBy("PlateID").agg(
        F.count_distinct("SummonsNumber").alias("tickets"),
        F.size(F.collect_set("RegistrationState")).cast("long").alias("states"))
    return counts.orderBy(F.desc("tickets"), F.asc("PlateID")).limit(k)


def approx_distinct_plates_by_month(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct plates per month (relative standard deviation ``rsd``)."""
    return (with_month(tickets).groupBy("month")
            .agg(F.approx_count_distinct("PlateID", rsd).cast("double").alias("approx_plates")))


def approx_vehicle_year_median_by_make(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median vehicle year per make from mergeable quantile sketches."""
    kept = tickets.where((F.col("VehicleYear") > 0) & F.col("VehicleMake").isNotNull())
    return kept.groupBy("VehicleMake").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("VehicleYear", 0.5, accuracy).cast("int").alias("median_year"))


def state_month_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per registration state (exact text) and month: a long-form state-by-month matrix."""
    return (with_month(tickets).groupBy("RegistrationState", "month")
            .agg(F.count(F.lit(1)).alias("tickets")))


def weekday_hour_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per weekday of the issue date and 24-hour clock hour of the violation time, for
    rows whose date is exactly ``MM/dd/yyyy`` (two, two and four digits, a real calendar date)
    and whose time has a valid hour and minute."""
    date_text = F.col("IssueDate")
    day = F.when(date_text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(date_text, "MM/dd/yyyy"))
    rows = tickets.select(F.date_format(day, "EEEE").alias("weekday"), hour24("ViolationTime").alias("hour24"))
    return (rows.where(F.col("weekday").isNotNull() & F.col("hour24").isNotNull())
            .groupBy("weekday", "hour24").agg(F.count(F.lit(1)).alias("tickets")))
