"""Sessions, repeat customers, column types and log differences on small made-up rows."""

from datetime import datetime

import pytest

from kestrel.operators import keyed
from kestrel.operators.column_types import column_types, with_types
from kestrel.operators.customers import customer_sessions, item_suggestions
from kestrel.operators.flights import carrier_ranking, connections, timed_flights
from kestrel.plans import keyed as keyed_jobs
from kestrel.plans import orders
from tests.oracle import assert_same


@pytest.mark.parametrize("gap,starts", [(60, ["09:00", "12:01"]), (59, ["09:00", "10:00", "11:00", "12:01"]), (61, ["09:00"]),
                                        (0, ["09:00", "10:00", "11:00", "12:01"])])
def test_exactly_the_gap_continues_a_session(spark, gap, starts):
    times = ["09:00", "10:00", "11:00", "12:01", "12:01", "25:00"]
    rows = spark.createDataFrame([(i, f"01/08/2019 {t}") for i, t in enumerate(times)] + [(0, None), (None, "01/08/2019 09:30")],
                                 "OrderNumber long, OrderDate string")
    customers = spark.createDataFrame([(i, 7) for i in range(6)], "OrderNumber long, CustomerNumber long")
    found = customer_sessions(rows, customers, gap).orderBy("session_start").collect()
    assert [r.session_start for r in found] == [datetime.strptime(f"2019-08-01 {t}", "%Y-%m-%d %H:%M") for t in starts]
    assert sum(r.orders for r in found) == 5 and sum(r.lines for r in found) == 6


def test_types_follow_from_all_values(spark):
    rows = [("1", "1.5", "", "7", "99999999999999999999", "NaN"), ("-2", "2", None, " 7", "1", "1"), (None, "", "", "7", "1", "1d")]
    texts = spark.createDataFrame(rows, "whole string, price string, none string, padded string, huge string, words string")
    found = {r.name: (r.position, r.type, r.filled, r.distinct_values) for r in column_types(texts).collect()}
    assert found == {"whole": (1, "bigint", 2, 2), "price": (2, "double", 2, 2), "none": (3, "string", 0, 0),
                     "padded": (4, "string", 3, 2), "huge": (5, "double", 3, 2), "words": (6, "string", 3, 3)}
    typed = with_types(texts, {name: values[1] for name, values in found.items()})
    assert [tuple(r)[:3] for r in typed.collect()] == [(1, 1.5, None), (-2, 2.0, None), (None, None, None)]


def test_changes_bring_a_copy_up_to_date(spark):
    log = spark.createDataFrame([
        (1, "r", "f", "same", "v", "put"), (2, "r", "f", "null", None, "put"), (3, "r", None, None, "x", "put"), (4, "s", "f", "gone", "v", "put"),
        (5, "r", "f", "same", "v", "put"), (6, "r", "f", "null", "", "put"), (7, "r", None, None, "y", "put"), (8, "s", None, None, None, "delete"),
        (9, "t", "f", "new", None, "put"), (10, "u", "f", "brief", "v", "put"), (11, "u", None, None, None, "delete")],
        "seq long, row_key string, family string, qualifier string, value string, op string")
    found = {tuple(r) for r in keyed.changes_between(log, 4, 11).collect()}
    assert found == {("r", "f", "null", "changed", None, ""), ("r", None, None, "changed", "x", "y"),
                     ("s", "f", "gone", "removed", "v", None), ("t", "f", "new", "added", None, None)}
    assert keyed.changes_between(log, 11, 11).isEmpty()


def test_a_row_of_cells_without_qualifier_is_listed(spark):
    log = spark.createDataFrame([(1, "r", "time", None, "v", "put"), (2, "s", "flight", "q", "v", "put")],
                                "seq long, row_key string, family string, qualifier string, value string, op string")
    assert [tuple(r) for r in keyed.scan_rows(keyed.live_cells(log)).collect()] == [("r", {}, {}), ("s", {}, {"q": "v"})]


def test_a_correction_replaces_the_whole_flight(spark):
    def line(key, carrier, delay, cancelled="0"):
        fields = [key] + ["0"] * 22
        fields[9], fields[15], fields[17], fields[18], fields[22] = carrier, delay, " abc", "DEF", cancelled
        return ",".join(fields)

    lines = [line("RowKey", "x", "1"), line("k1", "aa", "10"), line("k1", "BB", "4"), line("k2", "AA", "NA"), line("k3", "CC", "4"),
             line("k4", "CC", "100", " 1"), line("k5", "DD", "5"), "short,line"]
    rows = carrier_ranking(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")).collect()
    assert {tuple(r) for r in rows} == {("ABC", "DEF", "BB", 1, 0, 4.0, 1), ("ABC", "DEF", "AA", 1, 0, None, None),
                                       ("ABC", "DEF", "CC", 2, 1, 4.0, 1), ("ABC", "DEF", "DD", 1, 0, 5.0, 2)}


@pytest.mark.parametrize("job,sql", [(orders.order_item_suggestions, orders.ORDER_ITEM_SUGGESTIONS_SQL),
                                     (keyed_jobs.flight_connections, keyed_jobs.FLIGHT_CONNECTIONS_SQL)])
def test_suggestions_and_connections_match_duckdb(spark, sf001, odd, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), data_dir, sql)


def test_suggestions_leave_out_what_a_customer_has(spark):
    bought = {1: ["Rice", "naan "], 2: ["rice", "NAAN", "tea"], 3: ["tea"], 4: ["soup"], 5: [" ", None]}
    rows = spark.createDataFrame([(c, i) for c, items in bought.items() for i in items + items], "OrderNumber long, ItemName string")
    customers = spark.createDataFrame([(c, c * 10) for c in bought], "OrderNumber long, CustomerNumber long")
    found = {tuple(r) for r in item_suggestions(rows, customers).collect()}
    assert found == {(10, 1, "tea", 666666), (30, 1, "naan", 333333), (30, 2, "rice", 333333)}


def test_connections_keep_to_the_waiting_times(spark):
    def line(key, origin, dest, out, back, day="1", cancelled="0"):
        fields = [key, "2008", "1", day] + [""] * 19
        fields[6], fields[8], fields[17], fields[18], fields[22] = out, back, origin, dest, cancelled
        return ",".join(fields)
    lines = [line("a", "AAA", "BBB", "2300", "5"), line("b", "BBB", "CCC", "50", "200", "2"), line("c", "BBB", "CCC", "49", "100", "2"),
             line("d", "BBB", "CCC", "605", "700", "2"), line("e", "BBB", "CCC", "606", "610", "2"), line("f", "BBB", "AAA", "100", "200", "2"),
             line("g", "BBB", "CCC", "100", "1075", "2"), line("h", "BBB", "CCC", "100", "200", "2"), line("h", "BBB", "CCC", "100", "200", "2", "1")]
    flights = timed_flights(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    assert [tuple(r) for r in connections(flights).collect()] == [("AAA", "BBB", "CCC", 2, 180)]
