"""Array, map and JSON jobs over ``lineitem``, ``embeddings`` and ``events``.

Per-user maps: ``a`` counts a user's events by type on days 1-15 of their month, ``b`` on later
days; both come from one aggregation at (user, type) grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import nested
from kestrel.sources.tables import read_table


def sum_nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ``l_extendedprice`` per order. Nesting the lines into one array per order and
    summing the array gives the same total as summing the lines per order; the flat sum
    merges partially per task, so a very large order is never gathered into one array.
    ``nested.sum_field`` serves inputs that already arrive nested."""
    lines = read_table(spark, data_dir, "lineitem")
    return lines.groupBy("l_orderkey").agg(
        F.sum(F.col("l_extendedprice").cast("decimal(38,6)")).cast("double").alias("total"))


def filter_array_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even line numbers per order, ascending; only even values are gathered per order."""
    lines = read_table(spark, data_dir, "lineitem")
    even = F.when(F.pmod(F.col("l_linenumber"), F.lit(2)) == 0, F.col("l_linenumber"))
    return lines.groupBy("l_orderkey").agg(F.array_sort(F.collect_list(even)).alias("evens"))


def reshape_sequences(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Each embedding rotated left by one and split into first, middle and last elements."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vectors.select("vec_id", *nested.reshape("embedding", k))


def transpose_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the embedding matrix with rows and columns swapped."""
    return nested.transpose(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def matrix_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-wise sum and product of the embedding matrix and the same matrix shifted by one row."""
    return nested.elementwise_with_next(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def _type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events")
    day = F.dayofmonth("ts")
    return events.groupBy("user_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(day <= 15).alias("na"), F.count_if(day > 15).alias("nb"))


def _entries(counts: DataFrame, value: str) -> F.Column:
    present = F.col("event_type").isNotNull() & (F.col(value) > 0)
    return F.map_from_entries(F.array_sort(F.collect_list(F.when(present, F.struct(F.col("event_type"), F.col(value))))))


def user_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, maps ``a`` (days 1-15) and ``b`` (later days) from event type to count."""
    counts = _type_counts(spark, data_dir)
    return counts.groupBy("user_id").agg(_entries(counts, "na").alias("a"), _entries(counts, "nb").alias("b"))


def build_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a map from event type to number of events."""
    counts = _type_counts(spark, data_dir)
    return nested.count_map(counts, "user_id", "event_type", "n", "counts")


def merge_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, maps ``a`` and ``b`` merged with ``b`` winning shared keys."""
    return user_maps(spark, data_dir).select("user_id", nested.merge_right_wins("a", "b").alias("merged"))


def invert_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, map ``a`` inverted; the greatest event type wins a shared count."""
    counts = _type_counts(spark, data_dir)
    return nested.invert(counts, "user_id", "event_type", "na", "inverted", keep=F.col("na") > 0)


def flatten_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of each user's map ``a`` in key order with positions and labels."""
    return nested.flatten_sorted(user_maps(spark, data_dir), "user_id", "a")


def summarize_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted keys, sorted distinct values and total of each user's map ``a``."""
    return nested.summarize(user_maps(spark, data_dir), "user_id", "a")


def extract_nested_paths(spark: SparkSession, data_dir: str, path: str = "$.k") -> DataFrame:
    """Sorted top-level keys of each event's JSON properties and the text at ``path``."""
    return nested.json_keys_and_value(read_table(spark, data_dir, "events"), "event_id", "props", path)


def filter_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON-integer members of each event's properties, one row each."""
    return nested.integer_members(read_table(spark, data_dir, "events"), "event_id", "props")


# --- DuckDB statements stating what the jobs return ---------------------------------------

SUM_NESTED_FIELD_SQL = ("SELECT l_orderkey, CAST(sum(CAST(l_extendedprice AS DECIMAL(38, 6))) AS DOUBLE) AS total "
                        "FROM lineitem GROUP BY 1")
FILTER_ARRAY_ELEMENTS_SQL = """
SELECT l_orderkey, coalesce(list(l_linenumber ORDER BY l_linenumber) FILTER (WHERE l_linenumber % 2 = 0), []::INTEGER[]) AS evens
FROM lineitem GROUP BY 1
"""
RESHAPE_SEQUENCES_SQL = """
SELECT vec_id,
  CASE WHEN len(embedding) > 0 THEN list_concat(embedding[(1 % len(embedding)) + 1:], embedding[:(1 % len(embedding))])
       ELSE embedding END AS rotated,
  embedding[1] AS first,
  CASE WHEN embedding IS NULL THEN NULL WHEN len(embedding) >= 3 THEN embedding[2:len(embedding) - 1]
       ELSE []::FLOAT[] END AS middle,
  embedding[-1] AS last
FROM embeddings
"""
_CELLS = "SELECT vec_id, unnest(range(len(embedding))) AS j, unnest(embedding) AS v FROM embeddings"
TRANSPOSE_MATRIX_SQL = f"SELECT CAST(j AS BIGINT) AS row_idx, vec_id AS col_idx, CAST(v AS DOUBLE) AS v FROM ({_CELLS})"
MATRIX_ELEMENTWISE_SQL = f"""
SELECT a.vec_id AS i, CAST(a.j AS INTEGER) AS j, CAST(a.v AS DOUBLE) + CAST(b.v AS DOUBLE) AS sum,
  CAST(a.v AS DOUBLE) * CAST(b.v AS DOUBLE) AS product
FROM ({_CELLS}) a JOIN ({_CELLS}) b ON b.vec_id = a.vec_id + 1 AND b.j = a.j
"""
_COUNTS = """
SELECT user_id, event_type, count(*) AS n, count(*) FILTER (WHERE day(ts) <= 15) AS na,
  count(*) FILTER (WHERE day(ts) > 15) AS nb FROM events GROUP BY ALL
"""
BUILD_MAPS_SQL = f"""
SELECT user_id, coalesce(map_from_entries(list(struct_pack(k := event_type, v := n) ORDER BY event_type) FILTER (WHERE event_type IS NOT NULL)),
                         MAP {{}}) AS counts
FROM ({_COUNTS}) GROUP BY 1
"""
MERGE_MAPS_SQL = f"""
SELECT user_id, coalesce(map_from_entries(list(struct_pack(k := event_type, v := CASE WHEN nb > 0 THEN nb ELSE na END) ORDER BY event_type)
                         FILTER (WHERE event_type IS NOT NULL AND (na > 0 OR nb > 0))), MAP {{}}) AS merged
FROM ({_COUNTS}) GROUP BY 1
"""
INVERT_MAPS_SQL = f"""
WITH c AS ({_COUNTS}),
w AS (SELECT user_id, na, max(event_type) AS k FROM c WHERE event_type IS NOT NULL AND na > 0 GROUP BY 1, 2)
SELECT u.user_id, coalesce((SELECT map_from_entries(list(struct_pack(k := w.na, v := w.k) ORDER BY w.na)) FROM w WHERE w.user_id IS NOT DISTINCT FROM u.user_id), MAP {{}}) AS inverted
FROM (SELECT DISTINCT user_id FROM c) u
"""
FLATTEN_MAPS_SQL = f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_type) AS INTEGER) AS pos,
  event_type AS key, na AS value, event_type || '_' || CAST(na AS VARCHAR) AS label
FROM ({_COUNTS}) WHERE event_type IS NOT NULL AND na > 0
"""
SUMMARIZE_MAPS_SQL = f"""
SELECT user_id,
  coalesce(list_sort(list(event_type) FILTER (WHERE event_type IS NOT NULL AND na > 0)), []::VARCHAR[]) AS keys,
  coalesce(list_sort(list(DISTINCT na) FILTER (WHERE event_type IS NOT NULL AND na > 0)), []::BIGINT[]) AS distinct_values,
  coalesce(sum(na) FILTER (WHERE event_type IS NOT NULL AND na > 0), 0) AS total
FROM ({_COUNTS}) GROUP BY 1
"""
EXTRACT_NESTED_PATHS_SQL = """
SELECT event_id, CASE WHEN json_type(j) = 'OBJECT' THEN list_sort(json_keys(j)) END AS keys,
  json_extract_string(j, '$.k') AS value
FROM (SELECT event_id, CASE WHEN json_valid(props) THEN props END AS j FROM events)
"""
FILTER_TYPED_VALUES_SQL = """
SELECT event_id, je.key AS prop, CAST(je.value AS BIGINT) AS value
FROM (SELECT event_id, j FROM (SELECT event_id, CASE WHEN json_valid(props) THEN props END AS j FROM events)
      WHERE json_type(j) = 'OBJECT') o, json_each(o.j) je
WHERE je.type IN ('BIGINT', 'UBIGINT') AND try_cast(je.value AS BIGINT) IS NOT NULL
"""
