"""Keeping stored tickets right: corrections, spellings, double charges and checks of new files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import hour24, minute
from kestrel.operators.tickets import tickets_of_year, with_month

SPELLED_COLUMNS = ("RegistrationState", "VehicleBodyType", "VehicleMake", "VehicleColor", "StreetName")


def issue_minute() -> Column:
    """Minutes since 1970 of a ticket with a real ``MM/dd/yyyy`` date and a valid time, else NULL."""
    written = F.when(F.col("IssueDate").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.col("IssueDate"))
    day = F.unix_date(F.try_to_date(written, "MM/dd/yyyy")).cast("long")
    return day * 1440 + hour24("ViolationTime") * 60 + minute("ViolationTime")


def double_charges(tickets: DataFrame, hours: int = 24) -> DataFrame:
    """Tickets of a vehicle for one offence at most ``hours`` after the one before.

    Time is cut into stretches of that length, so the ticket before lies in the same stretch or in the
    one before it. Each ticket is also shown to the next stretch; no vehicle has to be sorted as a whole.
    """
    vehicle, longest = ["PlateID", "RegistrationState", "ViolationCode"], hours * 60
    usable = (F.col("time").isNotNull() & F.col("RegistrationState").isNotNull() & F.col("ViolationCode").isNotNull()
              & (F.trim("PlateID") != "") & (F.col("PlateID") != "BLANKPLATE"))
    single = tickets.select("SummonsNumber", *vehicle, issue_minute().alias("time")).where(usable).dropDuplicates(["SummonsNumber"])
    shown = single.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1))))
    shown = shown.withColumn("_stretch", F.floor(F.col("time") / max(longest, 1)) + F.col("_later"))
    in_time = Window.partitionBy(*vehicle, "_stretch").orderBy("time", "SummonsNumber")
    followed = shown.withColumn("previous", F.lag("SummonsNumber").over(in_time)).withColumn(
        "minutes", F.col("time") - F.lag("time").over(in_time))
    return followed.where((F.col("_later") == 0) & (F.col("minutes") <= longest)).select(
        "SummonsNumber", "previous", *vehicle, "minutes")


def standard_values(tickets: DataFrame) -> DataFrame:
    """Every spelling in SPELLED_COLUMNS with its rows and the commonest spelling of the same value.

    Spellings agree when they are equal without white space and in lower case.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in SPELLED_COLUMNS]))
    counts = (tickets.select(values.alias("v")).select("v.*").where(F.col("spelling").isNotNull())
              .groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("cnt")))
    same = Window.partitionBy("column_name", F.regexp_replace(F.lower("spelling"), r"\p{IsWhite_Space}", ""))
    return counts.withColumn("standard", F.min(F.struct(-F.col("cnt"), "spelling")).over(same)["spelling"])


def with_standard_values(tickets: DataFrame, standards: DataFrame) -> DataFrame:
    """``tickets`` with each spelling replaced by its standard; all other values stay."""
    changed = standards.where("spelling <> standard")
    out = tickets
    for name in SPELLED_COLUMNS:
        own = changed.where(F.col("column_name") == name).select(F.col("spelling").alias(name), F.col("standard").alias("_standard"))
        out = out.join(own, name, "left").withColumn(name, F.coalesce("_standard", name)).drop("_standard")
    return out.select(*tickets.columns)


def column_values(rows: DataFrame, names: list[str]) -> DataFrame:
    """``position`` (from 1) and ``value`` as text of every filled cell."""
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value"))
                                for i, c in enumerate(names, 1)]))
    return rows.select(cells.alias("cell")).select("cell.*").where(F.col("value").isNotNull())


def column_fill(rows: DataFrame, names: list[str], share: str) -> DataFrame:
    """``position``, ``name`` and the share of rows in which the column is filled, NULL without rows."""
    filled = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("name"), F.try_divide(
        F.count(c), F.count(F.lit(1))).alias(share)) for i, c in enumerate(names, 1)]
    return rows.agg(F.array(*filled).alias("columns")).select(F.inline("columns"))


def unseen_values(new: DataFrame, stored: DataFrame, names: list[str]) -> DataFrame:
    """Per ``position``, how many values of ``new`` rows ``stored`` never has, and how many new rows hold them.

    New and stored cells are counted together by value. Each task first merges the equal values of its
    own rows, so a column with few values sends few rows to the shuffle however long the tables are.
    """
    cells = column_values(new, names).withColumn("_new", F.lit(True)).unionByName(
        column_values(stored, names).withColumn("_new", F.lit(False)))
    values = cells.groupBy("position", "value").agg(F.count_if("_new").alias("cnt"), F.bool_and("_new").alias("unseen"))
    return values.where("unseen").groupBy("position").agg(
        F.count(F.lit(1)).alias("unseen_values"), F.sum("cnt").alias("unseen_rows"))


def merged_tickets(stored: DataFrame, delivered: DataFrame, names: list[str], year: str = "2017") -> DataFrame:
    """Each ticket once, as last delivered or else as stored, with its ``month``; tickets of other years leave.

    ``delivered`` also has ``file_name`` and ``line_no``, which order the deliveries. ``_held`` and
    ``_delivered`` say where a ticket was found.
    """
    where = [F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no")]
    both = stored.select(*names, *where, F.lit(False).alias("_new")).unionByName(
        delivered.where(F.col("SummonsNumber").isNotNull()).select(
            *names, "file_name", F.col("line_no").cast("long").alias("line_no"), F.lit(True).alias("_new")))
    latest = both.groupBy(F.col("SummonsNumber").alias("_ticket")).agg(
        F.max_by(F.struct(*names), F.struct("_new", "file_name", "line_no")).alias("row"),
        F.bool_or(~F.col("_new")).alias("_held"), F.bool_or("_new").alias("_delivered"))
    return with_month(tickets_of_year(latest.select("row.*", "_held", "_delivered"), year))


def merge_report(before: DataFrame, merged: DataFrame) -> DataFrame:
    """Per month the rows before and after a merge, and how many tickets it added and corrected."""
    zero = F.lit(0).cast("long")
    old = before.groupBy("month").agg(F.count(F.lit(1)).alias("rows_before")).select(
        "month", "rows_before", zero.alias("rows_after"), zero.alias("added"), zero.alias("corrected"))
    new = merged.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows_after"), F.count_if(~F.col("_held")).alias("added"),
        F.count_if(F.col("_held") & F.col("_delivered")).alias("corrected")).withColumn("rows_before", zero)
    counts = ("rows_before", "rows_after", "added", "corrected")
    return old.unionByName(new).groupBy("month").agg(*[F.sum(c).alias(c) for c in counts])
