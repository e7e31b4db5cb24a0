"""Corrections, spellings, double charges and checks of new files."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import ticket_quality as ops
from kestrel.plans import ticket_quality as plans
from kestrel.schemas import TICKET_SCHEMA
from tests.oracle import assert_same

CASES = [
    ("ticket_double_charges", plans.ticket_double_charges, plans.TICKET_DOUBLE_CHARGES_SQL),
    ("ticket_standard_values", plans.ticket_standard_values, plans.TICKET_STANDARD_VALUES_SQL),
    ("ticket_batch_check", plans.ticket_batch_check, plans.TICKET_BATCH_CHECK_SQL),
    ("ticket_correction_merge", plans.ticket_correction_merge, plans.TICKET_CORRECTION_MERGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, sf001, odd, name, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), data_dir, sql)


def tickets(spark, rows, more=""):
    """Made-up tickets: the named values, NULL in all other columns."""
    names = ["SummonsNumber", "IssueDate", "ViolationTime", "PlateID", "RegistrationState", "ViolationCode"]
    short = spark.createDataFrame(rows, "SummonsNumber long, IssueDate string, ViolationTime string, PlateID string, "
                                        "RegistrationState string, ViolationCode int" + more)
    extra = [c for c in short.columns if c not in names]
    return short.select(*[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in TICKET_SCHEMA.fields], *extra)


def test_a_charge_is_double_up_to_the_last_minute(spark):
    rows = [(1, "02/28/2017", "1159P", "P", "NY", 7), (2, "03/01/2017", "1159P", "P", "NY", 7), (3, "03/03/2017", "1200A", "P", "NY", 7),
            (4, "03/03/2017", "1200A", "P", "NY", 7), (4, "03/03/2017", "1200A", "P", "NY", 7), (5, "03/03/2017", "0100A", "P", "NJ", 7),
            (6, "02/30/2017", "0100A", "P", "NY", 7), (7, "03/03/2017", "0100A", " ", "NY", 7), (8, "03/03/2017", "0100A", " ", "NY", 7)]
    found = ops.double_charges(tickets(spark, rows)).select("SummonsNumber", "previous", "minutes").orderBy("SummonsNumber").collect()
    assert [tuple(r) for r in found] == [(2, 1, 1440), (4, 3, 0)]


def test_merging_again_changes_nothing(spark, tmp_path):
    held = tickets(spark, [(1, "01/05/2017", None, "a", None, 1), (1, "01/05/2017", None, "a", None, 1), (2, "01/06/2017", None, "b", None, 1),
                           (3, "01/07/2017", None, "c", None, 1)]).withColumn("month", F.lit("201701"))
    sent = tickets(spark, [(2, "01/06/2017", None, "old", None, 1, "f1", 9), (2, "02/06/2017", None, "new", None, 1, "f2", 2),
                           (3, "01/07/2016", None, "c", None, 1, "f1", 3), (4, "02/01/2017", None, "d", None, 1, "f1", 4)],
                   ", file_name string, line_no long")
    once, report = plans.merge_corrections(held, sent, f"file://{tmp_path}/once")
    assert {tuple(r) for r in report.collect()} == {("201701", 4, 1, 0, 0), ("201702", 0, 2, 1, 1)}
    twice, _ = plans.merge_corrections(once, sent, f"file://{tmp_path}/twice")
    for table in (once, twice):
        assert {(r.SummonsNumber, r.PlateID, r.month) for r in table.collect()} == {(1, "a", "201701"), (2, "new", "201702"), (4, "d", "201702")}
        assert table.count() == 3


def test_stored_tickets_take_the_standard_spelling(spark):
    rows = tickets(spark, [(i, "01/05/2017", None, "p", s, 1) for i, s in enumerate(["NY", "ny", "NY", "n y", None, "", " "])])
    standards = ops.standard_values(rows)
    fixed = ops.with_standard_values(rows, standards)
    assert [r.RegistrationState for r in fixed.orderBy("SummonsNumber").collect()] == ["NY"] * 4 + [None, "", ""]
    assert fixed.columns == rows.columns


def test_unseen_values_are_counted_per_column(spark):
    stored = tickets(spark, [(1, "a", None, "P", "NY", 7), (1, "a", None, "P", "NY", 7), (2, "b", None, None, "NY", 8)])
    new = tickets(spark, [(2, "a", None, "p", "NY", 9), (3, "a", None, "p", None, 9), (3, "c", None, "q", "NY", 7)])
    names = ["SummonsNumber", "IssueDate", "ViolationTime", "PlateID", "RegistrationState", "ViolationCode"]
    found = {tuple(r) for r in ops.unseen_values(new, stored, names).collect()}
    assert found == {(1, 1, 2), (2, 1, 1), (4, 2, 3), (6, 1, 2)}


def test_equal_values_are_merged_before_they_are_shuffled(spark, sf001):
    """Stored tickets have 43 cells each; most columns hold few different values."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plans.ticket_batch_check(spark, sf001)._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sent_to = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(position#" in line and ", value#" in line]
    assert sent_to and all("HashAggregate" in below for below in sent_to)
