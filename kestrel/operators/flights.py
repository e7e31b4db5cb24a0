"""Airline file lines: split into fields, filter, lay out as keyed-table cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import strict_int, strip_edges
from kestrel.operators.keyed import rows_to_cells

# Projected fields: (output name, position in the line, counting from 0).
PROJECTED = [("row_key", 0), ("year", 1), ("month", 2), ("dayOfMonth", 3), ("tailNum", 11),
             ("origin", 17), ("dest", 18)]
# Cells written per kept flight: (family, qualifier, projected field).
CELL_LAYOUT = [("time", "year", "year"), ("time", "month", "month"), ("time", "dayOfMonth", "dayOfMonth"),
               ("flight", "tailNum", "tailNum"), ("flight", "origin", "origin"), ("flight", "dest", "dest")]


def line_fields(lines: DataFrame) -> DataFrame:
    """Each line stripped of edge white space and split at every comma (fields not trimmed)."""
    return lines.select("line_no", F.split(strip_edges("line"), ",", -1).alias("fields"))


def kept_flights(lines: DataFrame, min_fields: int = 23) -> DataFrame:
    """Lines with at least ``min_fields`` fields, field 22 exactly '0' (not cancelled) and field 3
    exactly '12', projected to the seven loaded fields."""
    f = F.col("fields")
    kept = line_fields(lines).where((F.size(f) >= min_fields) & (F.get(f, 22) == "0") & (F.get(f, 3) == "12"))
    return kept.select("line_no", *[F.get(f, i).alias(name) for name, i in PROJECTED])


def flight_cells(flights: DataFrame) -> DataFrame:
    """Six cells per kept flight under its row key."""
    return rows_to_cells(flights, "row_key", CELL_LAYOUT, keep=("line_no",))


def key_corrections(cells: DataFrame) -> DataFrame:
    """Cells written with two or more different values: first and last by line number."""
    return (cells.groupBy("row_key", "family", "qualifier")
            .agg(F.count_distinct("value").alias("versions"),
                 F.min_by("value", "line_no").alias("first_value"),
                 F.max_by("value", "line_no").alias("last_value"))
            .where(F.col("versions") >= 2))


def carrier_ranking(lines: DataFrame) -> DataFrame:
    """Carriers of each route by mean arrival delay, with corrected flights counted as last sent.

    Of the lines with one row key only the latest counts; per task one line of a key goes on. Means are
    whole sums over whole counts, so equal means are equal numbers and share a place.
    """
    f = F.col("fields")
    flights = line_fields(lines).where((F.size(f) >= 23) & (F.get(f, 0) != "RowKey"))
    route = [F.upper(strip_edges(F.get(f, i))).alias(name) for name, i in (("origin", 17), ("dest", 18), ("carrier", 9))]
    latest = flights.groupBy(F.get(f, 0).alias("row_key")).agg(F.max_by(F.struct(
        *route, (strip_edges(F.get(f, 22)) == "1").alias("is_cancelled"), strict_int(F.get(f, 15), "bigint").alias("delay")),
        "line_no").alias("flight")).select("flight.*")
    flown = F.when(~F.col("is_cancelled"), F.col("delay"))
    carriers = latest.groupBy("origin", "dest", "carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("is_cancelled").alias("cancelled"),
        (F.sum(flown) / F.count(flown)).alias("mean_delay"))
    place = F.dense_rank().over(Window.partitionBy("origin", "dest").orderBy(F.asc_nulls_last("mean_delay")))
    return carriers.withColumn("place", F.when(F.col("mean_delay").isNotNull(), place))


def clock_minutes(text: Column) -> Column:
    """Minutes since midnight of ``HHMM`` digits, leading zeros optional; NULL for anything else."""
    value = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))
    return F.when((value < 2400) & (value % 100 < 60), F.floor(value / 100) * 60 + value % 100)


def timed_flights(lines: DataFrame) -> DataFrame:
    """Flown flights as last sent: ``origin``, ``dest`` and the minutes ``leaves`` and ``lands`` since 1970.

    An arrival earlier in the day than the departure is on the next day.
    """
    f = F.col("fields")
    airports = [F.upper(strip_edges(F.get(f, i))).alias(name) for name, i in (("origin", 17), ("dest", 18))]
    date = [F.when(F.get(f, i).rlike(r"^[0-9]+\z"), F.get(f, i).try_cast("int")) for i in (1, 2, 3)]
    midnight = F.try_make_timestamp_ntz(*date, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    day = F.unix_date(midnight.cast("date")).cast("long") * 1440
    latest = line_fields(lines).where((F.size(f) >= 23) & (F.get(f, 0) != "RowKey")).groupBy(F.get(f, 0).alias("row_key")).agg(
        F.max_by(F.struct(*airports, (strip_edges(F.get(f, 22)) == "1").alias("is_cancelled"), day.alias("day"),
                          clock_minutes(F.get(f, 6)).alias("out"), clock_minutes(F.get(f, 8)).alias("in")), "line_no").alias("flight"))
    flown = latest.select("flight.*").where("not is_cancelled and origin <> '' and dest <> ''")
    lands = F.col("day") + F.col("in") + F.when(F.col("in") < F.col("out"), 1440).otherwise(0)
    return flown.select("origin", "dest", (F.col("day") + F.col("out")).alias("leaves"), lands.alias("lands")).dropna()


def connections(flights: DataFrame, min_wait: int = 45, max_wait: int = 360) -> DataFrame:
    """Journeys over three airports with one change of ``min_wait`` to ``max_wait`` minutes: how many there
    are and the fewest minutes one takes.

    Flights of one route that land, or leave, in the same minute are one row with their number. Both sides
    meet by airport and stretch of time, so a busy airport is spread over many tasks.
    """
    stretch = max_wait - min_wait + 1
    first = flights.groupBy("origin", F.col("dest").alias("via"), "lands").agg(
        F.count(F.lit(1)).alias("_firsts"), F.max("leaves").alias("_start"))
    second = flights.groupBy(F.col("origin").alias("via"), "dest", "leaves").agg(
        F.count(F.lit(1)).alias("_seconds"), F.min("lands").alias("_end"))
    first = first.withColumn("_stretch", F.explode(F.sequence(
        F.floor((F.col("lands") + min_wait) / stretch), F.floor((F.col("lands") + max_wait) / stretch))))
    second = second.withColumn("_stretch", F.floor(F.col("leaves") / stretch))
    wait = F.col("leaves") - F.col("lands")
    changed = first.join(second, ["via", "_stretch"]).where(
        wait.between(min_wait, max_wait) & (F.col("origin") != F.col("via")) & (F.col("dest") != F.col("via"))
        & (F.col("origin") != F.col("dest")))
    return changed.groupBy("origin", "via", "dest").agg(
        F.sum(F.col("_firsts") * F.col("_seconds")).alias("connections"), F.min(F.col("_end") - F.col("_start")).alias("fastest"))
