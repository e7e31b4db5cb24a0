"""Relational jobs over the customer, orders, lineitem, part, nation, region and events tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import relational as rel
from kestrel.operators.ranking import top_by_frequency
from kestrel.sources.tables import read_table

# Balance bands: lower-inclusive edges and one more label than edges.
BALANCE_EDGES = [0, 2500, 5000]
BALANCE_LABELS = ["negative", "low", "mid", "high"]
# Compound growth: yearly rate, compounding periods per year, years.
GROWTH_RATE, PERIODS, YEARS = 0.06, 12, 10


def band_by_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per account-balance band."""
    return rel.band_counts(read_table(spark, data_dir, "customer"), "c_acctbal", BALANCE_EDGES, BALANCE_LABELS)


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's nation name."""
    joined = rel.lookup(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "nation"),
                        "c_nationkey", "n_nationkey")
    return joined.select("c_custkey", "n_name")


def cross_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of region, market segment and order priority."""
    return rel.combinations(read_table(spark, data_dir, "region"), "r_name",
                            [(read_table(spark, data_dir, "customer"), "c_mktsegment"),
                             (read_table(spark, data_dir, "orders"), "o_orderpriority")])


def missing_line_numbers(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 7) -> DataFrame:
    """Line numbers 1-7 absent from each order."""
    return rel.missing_in_range(read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_linenumber", lo, hi)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, minimum and maximum quantity per order."""
    return rel.group_stats(read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_quantity")


def group_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of the line quantities per order."""
    return rel.group_product(read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_quantity")


def group_to_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's texts in turn order."""
    return rel.ordered_list(read_table(spark, data_dir, "conversations"), "conv_id", "text", ["turn", "role", "text"])


def group_concat_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted nation names and their initials per region."""
    return rel.sorted_concat(read_table(spark, data_dir, "nation"), "n_regionkey", "n_name")


def duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts occurring more than once in an order."""
    counts = rel.occurrences(read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_partkey"])
    return counts.where(F.col("occurrences") >= 2)


def singleton_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers occurring exactly once in an order."""
    counts = rel.occurrences(read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_suppkey"])
    return counts.where(F.col("occurrences") == 1).select("l_orderkey", "l_suppkey")


def nth_largest(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n``-th largest order value per customer."""
    orders = read_table(spark, data_dir, "orders").where(F.col("o_totalprice").isNotNull())
    nth = rel.nth_per_group(orders, "o_custkey", [F.desc("o_totalprice")], n, ["o_custkey", "o_totalprice"])
    return nth.withColumnRenamed("o_totalprice", "value")


def nth_in_sequence(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n``-th event of each user in time order."""
    order = [F.asc_nulls_last(c) for c in ("ts", "event_id", "event_type", "value", "props")]
    return rel.nth_per_group(read_table(spark, data_dir, "events"), "user_id", order, n,
                             ["user_id", "event_id", "event_type"])


def monotonic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each customer's order values never fall or never rise over time."""
    orders = read_table(spark, data_dir, "orders").where(F.col("o_totalprice").isNotNull())
    day = F.struct(F.col("o_orderdate").isNull(), F.to_date("o_orderdate"))
    pairs = rel.adjacent_pairs(orders, "o_custkey", ["o_orderdate", "o_orderkey"], ["o_totalprice"], day)
    steps = pairs.select("o_custkey", (F.col("o_totalprice") >= F.col("prev_o_totalprice")).alias("_up"),
                         (F.col("o_totalprice") <= F.col("prev_o_totalprice")).alias("_down"))
    every_customer = orders.select("o_custkey", F.lit(None).cast("boolean").alias("_up"),
                                   F.lit(None).cast("boolean").alias("_down"))
    out = steps.unionByName(every_customer).groupBy("o_custkey").agg(
        F.coalesce(F.bool_and("_up"), F.lit(True)).alias("non_decreasing"),
        F.coalesce(F.bool_and("_down"), F.lit(True)).alias("non_increasing"))
    return out.withColumn("monotonic", F.col("non_decreasing") | F.col("non_increasing"))


def lagged_series_match(spark: SparkSession, data_dir: str, part_chunk: int = 1 << 16) -> DataFrame:
    """Whether each order's tax series equals its discount series delayed by one line."""
    lines = read_table(spark, data_dir, "lineitem")
    chunk = F.struct(F.col("l_linenumber").isNull(), F.col("l_linenumber"),
                     F.col("l_partkey").isNull(), F.floor(F.col("l_partkey") / part_chunk))
    pairs = rel.adjacent_pairs(lines, "l_orderkey", ["l_linenumber", "l_partkey", "l_suppkey"],
                               ["l_tax", "l_discount"], chunk)
    return pairs.groupBy("l_orderkey").agg(
        F.bool_and(F.coalesce(F.col("l_tax") == F.col("prev_l_discount"), F.lit(False))).alias("matches"))


def sorted_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts ordered by name length, with positions."""
    parts = read_table(spark, data_dir, "part").select("p_partkey", "p_name")
    return rel.with_position(parts, [F.asc_nulls_last(F.length("p_name")), F.asc("p_partkey")])


def expand_ranges(spark: SparkSession, data_dir: str, divisor: int = 3, lo: int = 1) -> DataFrame:
    """Multiples of ``divisor`` in ``lo..p_size``; an empty or NULL range gives no rows."""
    parts = read_table(spark, data_dir, "part")
    first = ((lo + divisor - 1) // divisor) * divisor
    seq = F.when(F.col("p_size") >= first, F.sequence(F.lit(first), F.col("p_size"), F.lit(divisor)))
    return parts.select("p_partkey", F.explode(seq).alias("n")).select("p_partkey", F.col("n").cast("int"))


def top_k_by_frequency(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent event types."""
    return top_by_frequency(read_table(spark, data_dir, "events"), "event_type", k)


def enrich_dates(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each order's date, weekday name and due date ``days`` later."""
    d = F.to_date("o_orderdate")
    return read_table(spark, data_dir, "orders").select(
        "o_orderkey", d.alias("order_date"), F.date_format(d, "EEEE").alias("weekday"),
        F.date_add(d, days).alias("due_date"))


def project_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every balance under monthly compound growth, to the cent."""
    factor = (1 + GROWTH_RATE / PERIODS) ** (PERIODS * YEARS)
    return read_table(spark, data_dir, "customer").select(
        "c_custkey", F.bround(F.col("c_acctbal") * F.lit(factor), 2).alias("projected"))


# --- DuckDB statements stating what the jobs return ---------------------------------------

BAND_BY_THRESHOLDS_SQL = """
SELECT CASE WHEN c_acctbal IS NULL THEN NULL WHEN c_acctbal < 0 THEN 'negative' WHEN c_acctbal < 2500 THEN 'low'
            WHEN c_acctbal < 5000 THEN 'mid' ELSE 'high' END AS band, count(*) AS customers
FROM customer GROUP BY 1
"""
LOOKUP_JOIN_SQL = "SELECT c_custkey, n_name FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey"
CROSS_COMBINATIONS_SQL = """
SELECT r_name, c_mktsegment, o_orderpriority, concat_ws('_', r_name, c_mktsegment, o_orderpriority) AS label
FROM (SELECT DISTINCT r_name FROM region WHERE r_name IS NOT NULL)
CROSS JOIN (SELECT DISTINCT c_mktsegment FROM customer WHERE c_mktsegment IS NOT NULL)
CROSS JOIN (SELECT DISTINCT o_orderpriority FROM orders WHERE o_orderpriority IS NOT NULL)
"""
MISSING_LINE_NUMBERS_SQL = """
WITH k AS (SELECT DISTINCT l_orderkey FROM lineitem WHERE l_orderkey IS NOT NULL),
r AS (SELECT unnest(range(1, 8)) AS missing),
have AS (SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem)
SELECT k.l_orderkey, CAST(r.missing AS INTEGER) AS missing FROM k CROSS JOIN r
LEFT JOIN have h ON h.l_orderkey = k.l_orderkey AND h.l_linenumber = r.missing
WHERE h.l_orderkey IS NULL
"""
GROUP_STATS_SQL = ("SELECT l_orderkey, CAST(sum(CAST(l_quantity AS DECIMAL(38, 6))) AS DOUBLE) AS sum_qty, "
                   "min(l_quantity) AS min_qty, "
                   "max(l_quantity) AS max_qty FROM lineitem GROUP BY 1")
GROUP_PRODUCT_SQL = "SELECT l_orderkey, product(l_quantity) AS product FROM lineitem GROUP BY 1"
GROUP_TO_LISTS_SQL = ("SELECT conv_id, list(text ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS texts "
                      "FROM conversations GROUP BY 1")
GROUP_CONCAT_SORTED_SQL = ("SELECT n_regionkey, string_agg(n_name, ', ' ORDER BY n_name) AS names, "
                           "string_agg(left(n_name, 1), '' ORDER BY n_name) AS initials FROM nation GROUP BY 1")
DUPLICATE_VALUES_SQL = """
SELECT l_orderkey, l_partkey, count(*) AS occurrences FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""
SINGLETON_VALUES_SQL = """
SELECT l_orderkey, l_suppkey FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1
"""
NTH_LARGEST_SQL = """
SELECT o_custkey, o_totalprice AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC) AS rn
  FROM orders WHERE o_totalprice IS NOT NULL)
WHERE rn = 2
"""
NTH_IN_SEQUENCE_SQL = """
SELECT user_id, event_id, event_type FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id NULLS LAST,
                               event_type NULLS LAST, value NULLS LAST, props NULLS LAST) AS rn
  FROM events)
WHERE rn = 3
"""
MONOTONIC_SERIES_SQL = """
WITH s AS (SELECT o_custkey, o_totalprice AS p,
             lag(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey NULLS LAST) AS prev
           FROM orders WHERE o_totalprice IS NOT NULL),
g AS (SELECT o_custkey, coalesce(bool_and(p >= prev) FILTER (WHERE prev IS NOT NULL), true) AS nd,
             coalesce(bool_and(p <= prev) FILTER (WHERE prev IS NOT NULL), true) AS ni
      FROM s GROUP BY 1)
SELECT o_custkey, nd AS non_decreasing, ni AS non_increasing, nd OR ni AS monotonic FROM g
"""
LAGGED_SERIES_MATCH_SQL = """
SELECT l_orderkey, bool_and(coalesce(l_tax = prev, false)) AS matches FROM (
  SELECT l_orderkey, l_tax, lag(l_discount) OVER w AS prev, row_number() OVER w AS rn FROM lineitem
  WINDOW w AS (PARTITION BY l_orderkey ORDER BY l_linenumber NULLS LAST, l_partkey NULLS LAST, l_suppkey NULLS LAST))
WHERE rn > 1 GROUP BY 1
"""
SORTED_BY_EXPRESSION_SQL = ("SELECT row_number() OVER (ORDER BY length(p_name) NULLS LAST, p_partkey) AS pos, "
                            "p_partkey, p_name FROM part")
EXPAND_RANGES_SQL = """
SELECT p_partkey, CAST(n AS INTEGER) AS n FROM (
  SELECT p_partkey, unnest(range(3, p_size + 1, 3)) AS n FROM part WHERE p_size IS NOT NULL)
"""
TOP_K_BY_FREQUENCY_SQL = ("SELECT event_type, count(event_type) AS cnt FROM events GROUP BY 1 "
                          "ORDER BY cnt DESC, event_type ASC NULLS LAST LIMIT 5")
ENRICH_DATES_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_date, dayname(o_orderdate) AS weekday,
  CAST(o_orderdate AS DATE) + 30 AS due_date FROM orders
"""
PROJECT_BALANCES_SQL = "SELECT c_custkey, round_even(c_acctbal * pow(1 + 0.06 / 12, 120), 2) AS projected FROM customer"
