"""Column functions on small hand-built rows, odd values included."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.functions import hour24, minute, month_key, season, strict_int, time_bin, tokens
from kestrel.operators.relational import with_position
from kestrel.plans import tickets


def test_strict_int_rejects_blanks_signs_and_overflow(spark):
    df = spark.createDataFrame([(v,) for v in ["12", "-7", " 14", "+4", "21A", "", "99999999999", "12\n", None]], "v string")
    got = [r[0] for r in df.select(strict_int("v", "int")).collect()]
    assert got == [12, -7, None, None, None, None, None, None, None]


def test_time_bins_and_24_hour_clock(spark):
    cases = [("1210A", "MidNight_12AM_3AM", 0, 10), ("0030A", "MidNight_12AM_3AM", 0, 30),
             ("0145p", "AfterNoon_12PM_3PM", 13, 45), ("0000P", None, None, None),
             ("1300A", None, None, None), ("0761A", "EarlyMorning_4AM_7AM", None, None),
             ("1159P", "Night_8PM_11PM", 23, 59), ("0715", None, None, None), ("", None, None, None),
             (None, None, None, None), ("A", None, None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(time_bin("t"), hour24("t"), minute("t")).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]


def test_month_key_and_season_follow_positions(spark):
    df = spark.createDataFrame([("03/05/2017",), ("12/31/2016",), ("3/5/2017",), ("2017-03-05",)], "d string")
    got = [tuple(r) for r in df.select(month_key("d").alias("m")).select("m", season("m")).collect()]
    assert got == [("201703", "spring"), ("201612", "Winter"), ("173/", None), ("3-0520", None)]


def test_tokens_split_on_unicode_white_space(spark):
    # Made-up text mixing ordinary, no-break and ideographic spaces with tabs and line breaks.
    text = "a b　c\td\ne  f g,h"
    got = spark.createDataFrame([(text,), (None,), ("",)], "t string").select(tokens("t")).collect()
    assert got[0][0] == ["a", "b", "c", "d", "e", "f", "g,h"]
    assert got[1][0] is None and got[2][0] == []


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    out = with_position(df, [F.asc("v")]).toPandas().sort_values("pos")
    assert list(out["pos"]) == list(range(1, 5001))
    assert list(out["v"]) == sorted(out["v"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_stay_within_their_bounds(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    data = pd.read_parquet(os.path.join(sf001, "parking_tickets.parquet"))
    year = data[data["IssueDate"].str.endswith("2017", na=False)].copy()
    year["month"] = year["IssueDate"].str[6:10] + year["IssueDate"].str[0:2]
    exact = year.groupby("month")["PlateID"].nunique()
    for r in tickets.approx_distinct_plates_by_month(spark, sf001).collect():
        assert abs(r["approx_plates"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]
    kept = year[(year["VehicleYear"] > 0) & year["VehicleMake"].notna()]
    for r in tickets.approx_vehicle_year_median_by_make(spark, sf001).collect():
        years = sorted(kept[kept["VehicleMake"] == r["VehicleMake"]]["VehicleYear"])
        assert r["n"] == len(years)
        target = math.ceil(len(years) / 2)
        slack = max(1, math.ceil(0.01 * len(years)))
        ranks = [i + 1 for i, y in enumerate(years) if y == r["median_year"]]
        assert any(abs(rank - target) <= slack for rank in ranks)


def test_adjacent_pairs_do_not_depend_on_chunks(spark, sf001):
    from kestrel.operators.relational import adjacent_pairs
    lines = spark.read.parquet(os.path.join(sf001, "lineitem.parquet"))
    chunk = F.struct(F.col("l_linenumber").isNull(), F.col("l_linenumber"))
    by_order = (lines, "l_orderkey", ["l_linenumber", "l_partkey", "l_suppkey"], ["l_tax", "l_discount"])
    orders = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    day = F.struct(F.col("o_orderdate").isNull(), F.to_date("o_orderdate"))
    by_customer = (orders, "o_custkey", ["o_orderdate", "o_orderkey"], ["o_totalprice", "o_orderkey"])
    for args, cut in ((by_order, chunk), (by_customer, day)):
        whole = sorted(map(tuple, adjacent_pairs(*args, F.lit(0)).collect()), key=repr)
        parts = sorted(map(tuple, adjacent_pairs(*args, cut).collect()), key=repr)
        assert whole == parts


def test_adjacent_pairs_of_rows_without_a_key(spark):
    from kestrel.operators.relational import adjacent_pairs
    rows = spark.createDataFrame([(None, 1, 5), (None, 2, None), (None, 7, 3), (None, 8, 4), ("a", 1, 9), ("a", None, 8)],
                                 "k string, at int, v int")
    found = adjacent_pairs(rows, "k", ["at"], ["v"], F.struct(F.col("at").isNull(), F.floor(F.col("at") / 5))).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(None, 5, None), (None, None, 3), (None, 3, 4), ("a", 9, 8)], key=repr)
