import os
import weakref

import pandas as pd
import pyarrow as pa
import pytest

from kestrel.operators import hashes
from kestrel.operators import keyed as keyed_ops
from kestrel.plans import keyed as plans
from kestrel.schemas import CELL_LOG_SCHEMA, HASH_OPS_SCHEMA
from kestrel.streaming.keyed import run_hash_counters
from tests.oracle import assert_same, normalise, spark_rows

CASES = [
    ("cell_snapshot", plans.cell_snapshot, plans.CELL_SNAPSHOT_SQL),
    ("keyed_scan", plans.keyed_scan, plans.KEYED_SCAN_SQL),
    ("keyed_get_row", plans.keyed_get_row, plans.KEYED_GET_ROW_SQL),
    ("keyed_get_row_cells", plans.keyed_get_row_cells, plans.KEYED_GET_ROW_CELLS_SQL),
    ("keyed_get_rows", plans.keyed_get_rows, plans.KEYED_GET_ROWS_SQL),
    ("keyed_delete_rows", plans.keyed_delete_rows, plans.KEYED_DELETE_ROWS_SQL),
    ("keyed_snapshot_as_of", plans.keyed_snapshot_as_of, plans.KEYED_SNAPSHOT_AS_OF_SQL),
    ("keyed_cell_versions", plans.keyed_cell_versions, plans.KEYED_CELL_VERSIONS_SQL),
    ("keyed_cell_history", plans.keyed_cell_history, plans.KEYED_CELL_HISTORY_SQL),
    ("keyed_changes_between", plans.keyed_changes_between, plans.KEYED_CHANGES_BETWEEN_SQL),
    ("flight_carrier_ranking", plans.flight_carrier_ranking, plans.FLIGHT_CARRIER_RANKING_SQL),
    ("family_profile", plans.family_profile, plans.FAMILY_PROFILE_SQL),
    ("key_range_profile", plans.key_range_profile, plans.KEY_RANGE_PROFILE_SQL),
    ("cell_snapshot_stream", plans.cell_snapshot_stream, plans.CELL_SNAPSHOT_STREAM_SQL),
    ("flight_line_fields", plans.flight_line_fields, plans.FLIGHT_LINE_FIELDS_SQL),
    ("flight_filter_project", plans.flight_filter_project, plans.FLIGHT_FILTER_PROJECT_SQL),
    ("flight_rows_to_cells", plans.flight_rows_to_cells, plans.FLIGHT_ROWS_TO_CELLS_SQL),
    ("flight_table_load", plans.flight_table_load, plans.FLIGHT_TABLE_LOAD_SQL),
    ("flight_key_corrections", plans.flight_key_corrections, plans.FLIGHT_KEY_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, sf001, odd, name, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), data_dir, sql)


def brute_force_counters(ops: pd.DataFrame) -> list:
    out = []
    for (hkey, field), g in ops.groupby(["hkey", "field"], dropna=False):
        value, rejected = hashes.fold_commands(zip(g["seq"], g["op"], g["value"]))
        out.append((hkey, field, value, rejected))
    return normalise(out)


@pytest.mark.parametrize("chunk", [1 << 20, 16, 1])
def test_hash_counters_match_sequential_fold(spark, sf001, odd, chunk):
    for data_dir in (sf001, odd):
        ops = spark.read.schema(HASH_OPS_SCHEMA).parquet(os.path.join(data_dir, "hash_ops.parquet"))
        want = brute_force_counters(pd.read_parquet(os.path.join(data_dir, "hash_ops.parquet")))
        assert spark_rows(hashes.apply_commands(ops, chunk)) == want


def test_hash_counters_overflow_and_text(spark):
    # Made-up commands covering overflow, non-integer stored text and bad deltas.
    rows = [(1, "h", "c", "set", "9223372036854775800"), (2, "h", "c", "incr", "5"),
            (3, "h", "c", "incr", "5"), (4, "h", "c", "incr", "-3"), (5, "h", "c", "incr", "+4"),
            (6, "h", "t", "set", "n/a"), (7, "h", "t", "incr", "1"), (8, "h", "t", "set", "007"),
            (9, "h", "u", "incr", " 3"), (10, "h", "u", "incr", "abc"), (11, "h", "v", "set", "007"),
            (12, "h", "w", "incr", "0"), (13, "h", "t", "incr", "1")]
    ops = spark.createDataFrame(rows, HASH_OPS_SCHEMA)
    want = brute_force_counters(pd.DataFrame(rows, columns=["seq", "hkey", "field", "op", "value"]))
    for chunk in (1 << 20, 2, 1):
        assert spark_rows(hashes.apply_commands(ops, chunk)) == want


def test_overflowing_fields_are_folded_as_a_stream(spark):
    # Made-up commands: every field overflows, one has no name, and each runs over several batches.
    commands = [(0, "set", "9223372036854775800"), *((seq, "incr", str(seq % 7 - 2)) for seq in range(1, 100))]
    fields = ("a", "b", None)
    ops = spark.createDataFrame([(seq, "h", field, op, value) for field in fields for seq, op, value in commands], HASH_OPS_SCHEMA)
    want = normalise([("h", field, *hashes.fold_commands(commands)) for field in fields])
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert spark_rows(hashes.apply_commands(ops, 16)) == want
    finally:
        spark.conf.set(size, before)


def test_fold_holds_no_earlier_batches():
    held, most = [], 0

    def batches():
        nonlocal most
        for _ in range(50):
            batch = pa.RecordBatch.from_pydict({"hkey": ["h"] * 4, "field": ["f"] * 4, "op": ["incr"] * 4, "value": ["1"] * 4})
            held.append(weakref.ref(batch))
            most = max(most, sum(ref() is not None for ref in held))
            yield batch
            del batch

    result, = hashes.fold_sorted(batches())
    assert result.to_pylist() == [{"hkey": "h", "field": "f", "value": "200", "rejected": 0}]
    assert most <= 2


def test_hash_get_and_increments(spark, sf001):
    path = os.path.join(sf001, "hash_ops.parquet")
    pdf = pd.read_parquet(path)
    state = {(h, f): (v, r) for h, f, v, r in brute_force_counters(pdf)}
    want = normalise([(f, v) for (h, f), (v, r) in state.items() if h == plans.GLOBAL_COUNTER and v is not None])
    assert spark_rows(plans.hash_get(spark, sf001)) == want

    cut = (pdf["seq"].min() + pdf["seq"].max()) // 2
    base = {(h, f): v for h, f, v, r in brute_force_counters(pdf[pdf["seq"] < cut])}
    deltas = pdf[(pdf["seq"] >= cut) & (pdf["op"] == "incr")]
    expected = {}
    for key in set(base) | set(zip(deltas["hkey"], deltas["field"])):
        d = deltas[(deltas["hkey"] == key[0]) & (deltas["field"] == key[1])]
        seed = [(cut - 1, "set", base[key])] if base.get(key) is not None else []
        value, rejected = hashes.fold_commands(seed + list(zip(d["seq"], d["op"], d["value"])))
        expected[key] = (value, rejected)
    want = normalise([(h, f, v, r) for (h, f), (v, r) in expected.items()])
    assert spark_rows(plans.hash_counter_increments(spark, sf001)) == want


def test_hash_counters_stream_equals_batch_across_batches_and_restart(spark, sf001, scratch):
    ops = pd.read_parquet(os.path.join(sf001, "hash_ops.parquet")).sort_values("seq")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    folder = os.path.join(scratch, "job")
    thirds = [ops.iloc[: len(ops) // 3], ops.iloc[len(ops) // 3: 2 * len(ops) // 3], ops.iloc[2 * len(ops) // 3:]]
    result = None
    for i, part in enumerate(thirds):
        part.to_parquet(os.path.join(landing, f"part-{i}.parquet"), index=False)
        stream = spark.readStream.schema(HASH_OPS_SCHEMA).parquet(landing)
        result = run_hash_counters(stream, folder)
    assert spark_rows(result) == brute_force_counters(ops)


def test_cell_history_does_not_depend_on_chunks(spark, odd):
    log = spark.read.schema(CELL_LOG_SCHEMA).parquet(os.path.join(odd, "cell_mutations.parquet"))
    assert spark_rows(keyed_ops.cell_history(log)) == spark_rows(keyed_ops.cell_history(log, chunk=3))


def test_hash_counters_stream_any_arrival_order(spark, sf001, scratch):
    # Commands arrive newest first, in four files, and one file lands twice.
    ops = pd.read_parquet(os.path.join(sf001, "hash_ops.parquet")).sort_values("seq", ascending=False)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    folder = os.path.join(scratch, "job")
    size = -(-len(ops) // 4)
    result = None
    for i in range(4):
        ops.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(landing, f"part-{i}.parquet"), index=False)
        stream = spark.readStream.schema(HASH_OPS_SCHEMA).parquet(landing)
        result = run_hash_counters(stream, folder, chunk=64)
    ops.iloc[:size].to_parquet(os.path.join(landing, "part-again.parquet"), index=False)
    result = run_hash_counters(spark.readStream.schema(HASH_OPS_SCHEMA).parquet(landing), folder, chunk=64)
    assert spark_rows(result) == brute_force_counters(ops)
