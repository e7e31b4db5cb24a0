"""A catalog table stored as Snappy ORC and partitioned by a text key such as ``month``.

Writes use dynamic partition overwrite: a write replaces exactly the partitions present in the
written rows and leaves every other partition as it was. Rows are rebalanced on the partition
key before writing, so adaptive execution can split a large month into several tasks and files
instead of sending a whole month to one writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from kestrel.session import path_exists


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_partitioned_table(spark: SparkSession, database: str, table: str, schema: StructType,
                             location: str, partition_col: str = "month",
                             compression: str = "snappy") -> str:
    """Create the database and an external ORC table at ``location``; returns the qualified name.

    A new table takes in the partitions that an earlier one left there."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        return qualified
    spark.sql(
        f"CREATE TABLE {qualified} ({_ddl_columns(schema)}, `{partition_col}` string) USING orc "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{location}' "
        f"OPTIONS ('compression' '{compression}', 'partitionOverwriteMode' 'dynamic')")
    if path_exists(spark, location) and spark.conf.get("spark.sql.hive.manageFilesourcePartitions", "true") == "true":
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return qualified


def overwrite_partitions(df: DataFrame, qualified: str, partition_col: str = "month",
                         rebalance: bool = True) -> None:
    """Insert ``df`` replacing only the partitions it contains (columns in table order)."""
    spark = df.sparkSession
    table_cols = spark.table(qualified).columns
    out = df.select(*table_cols)
    if rebalance:
        out = out.hint("rebalance", partition_col)
    out.write.insertInto(qualified, overwrite=True)


def read_partitioned(spark: SparkSession, location: str, schema: StructType,
                     partition_col: str = "month") -> DataFrame:
    """Read the stored table by path with the partition key kept as text."""
    full = StructType(list(schema.fields) + [StructField(partition_col, StringType(), True)])
    return spark.read.schema(full).orc(location)


def partition_inventory(stored: DataFrame, partition_col: str = "month") -> DataFrame:
    """Rows stored per partition. Counting by the partition column lets the ORC reader answer
    from file metadata without decoding data columns."""
    return stored.groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))


def file_inventory(stored: DataFrame) -> DataFrame:
    """Rows and bytes per stored data file, from the scan's hidden metadata columns."""
    return (stored.select(F.col("_metadata.file_name").alias("file_name"),
                          F.col("_metadata.file_size").alias("file_size"))
            .groupBy("file_name", "file_size").agg(F.count(F.lit(1)).alias("rows")))


def catalog_lifecycle(rows: DataFrame, database: str, table: str, location: str,
                      partition_col: str = "month") -> DataFrame:
    """Create a database and an external table at ``location``, load ``rows``, drop the table and create it again.

    Returns a row per step: ``step``, ``action``, the number of ``tables`` the database lists afterwards and the
    ``row_count`` found under the table's name (NULL without the table). Dropping leaves the files, so the new
    table holds the rows again. ``database`` must be new; it is dropped at the end, the files stay.
    """
    spark = rows.sparkSession
    schema = StructType([f for f in rows.schema.fields if f.name != partition_col])
    qualified = f"`{database}`.`{table}`"

    def create() -> None:
        create_partitioned_table(spark, database, table, schema, location, partition_col)

    actions = [("create database", lambda: spark.sql(f"CREATE DATABASE `{database}`")), ("create table", create),
               ("load table", lambda: overwrite_partitions(rows, qualified, partition_col)),
               ("drop table", lambda: spark.sql(f"DROP TABLE {qualified}")), ("create table", create)]
    steps = []
    for number, (action, run) in enumerate(actions, 1):
        run()
        tables = spark.sql(f"SHOW TABLES IN `{database}`").where("not isTemporary").count()
        exists = spark.catalog.tableExists(f"{database}.{table}")
        steps.append((number, action, tables, spark.table(qualified).count() if exists else None))
    spark.sql(f"DROP DATABASE `{database}` CASCADE")
    return spark.createDataFrame(steps, "step int, action string, tables bigint, row_count bigint")
