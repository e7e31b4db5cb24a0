"""Loading real ticket files: by position of the header, as a stream, with stops in between."""

import os

import pytest

from kestrel.plans import tickets as tickets_plans
from kestrel.schemas import TICKET_COLUMNS, TICKET_NAMES
from kestrel.sources.delimited import read_file_lines
from kestrel.streaming import tickets
from tests.oracle import spark_rows

HEADER = ",".join(TICKET_NAMES)


def ticket_line(number, date="03/05/2017", code="21", fields=43):
    """A made-up ticket line with the fields that the tests look at."""
    values = [str(number), "P1", "NY", "PAS", date, code] + [""] * 37
    return ",".join(values[:fields])


def write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write("\n".join(lines))


def test_only_the_first_line_of_a_file_is_its_header(spark, scratch):
    write_file(scratch, "a.csv", ["first", "second", "first", "", "  "])
    write_file(scratch, "b.csv", ["", "b2\r"])
    write_file(scratch, "c.csv", ["header", *(f"c{i}" for i in range(5000))])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        lines = [(r.file_name, r.line) for r in read_file_lines(spark.read, scratch).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("a.csv", "second"), ("a.csv", "first"), ("a.csv", ""), ("a.csv", "  "), ("b.csv", "b2\r")]
    assert sorted(lines) == sorted(expected + [("c.csv", f"c{i}") for i in range(5000)])


@pytest.mark.parametrize("stop_at", ["tickets_orc", "quarantine", "account", None])
def test_a_stop_between_the_tables_loads_nothing_twice(spark, scratch, monkeypatch, stop_at):
    incoming, folder = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_file(incoming, "a.csv", [HEADER, ticket_line(1), ticket_line(1), ticket_line(2, "03/05/2016"), "", ticket_line(3, code="x")])
    assert [tuple(r) for r in tickets.run_intake(spark, incoming, folder).collect()] == [("a.csv", 4, 2, 1, 1)]
    write_file(incoming, "b.csv", [HEADER, ticket_line(4, "04/05/2017"), ticket_line(5, ""), ticket_line(6, fields=6)])
    write_file(incoming, "c.csv", [HEADER, HEADER])
    write_file(incoming, "d.csv", [HEADER])
    write = tickets.write_batch

    def stopping(rows, to, table, number):
        write(rows, to, table, number)
        if table[0] == stop_at:
            raise RuntimeError("stopped on purpose")

    if stop_at:
        monkeypatch.setattr(tickets, "write_batch", stopping)
        with pytest.raises(Exception, match="stopped on purpose"):
            tickets.run_intake(spark, incoming, folder)
        monkeypatch.setattr(tickets, "write_batch", write)
    for _ in range(2):
        account = tickets.run_intake(spark, incoming, folder)
    assert sorted(tuple(r) for r in account.collect()) == [("a.csv", 4, 2, 1, 1), ("b.csv", 3, 1, 1, 1), ("c.csv", 1, 0, 0, 1)]
    stored = tickets.intake_table(spark, folder, tickets.MONTH_TABLE, f"{TICKET_COLUMNS}, month string")
    assert sorted((r.SummonsNumber, r.month) for r in stored.collect()) == [(1, "201703"), (1, "201703"), (4, "201704")]
    quarantine = tickets.intake_table(spark, folder, tickets.QUARANTINE, "file_name string, reason string, line string")
    assert spark_rows(quarantine) == spark_rows(spark.createDataFrame([
        ("a.csv", "bad_integer", ticket_line(3, code="x")), ("b.csv", "field_count", ticket_line(6, fields=6)),
        ("c.csv", "bad_integer", HEADER)], quarantine.schema))


def test_no_files_give_an_empty_account(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    assert tickets.run_intake(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).isEmpty()


def test_reports_of_a_folder_of_files(spark, scratch):
    write_file(scratch, "a.csv", [HEADER, ticket_line(1), ticket_line(2, "12/05/2017", "9"), ticket_line(3, "03/05/2016")])
    write_file(scratch, "b.csv", [HEADER, ticket_line(4, "12/06/2017", "21"), HEADER])
    found = {(r.report, r.section, r.value): r.cnt for r in tickets_plans.year_reports_from_files(spark, scratch).collect()}
    assert found["ticket_count", None, None] == 3 and found["ticket_state_count", None, None] == 1
    assert found["tickets_missing_address", None, None] == 3 and found["ticket_states", None, "NY"] is None
    assert [key for key in found if key[0] == "top_violation_codes"] == [("top_violation_codes", None, "21"), ("top_violation_codes", None, "9")]
    assert found["top_codes_per_season", "Winter", "9"] == found["top_codes_per_season", "Winter", "21"] == 1
    assert found["tickets_by_season", None, "spring"] == 1


def test_reports_without_tickets_keep_their_single_figures(spark, scratch):
    write_file(scratch, "a.csv", [HEADER])
    found = sorted(tuple(r) for r in tickets_plans.year_reports_from_files(spark, scratch).collect())
    assert found == [(name, None, None, 0) for name in ("ticket_count", "ticket_state_count", "tickets_missing_address")]
