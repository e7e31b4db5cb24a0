"""Named parquet tables of a data folder (``<data_dir>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch read of one table; an explicit schema skips footer inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's files as a file stream: every file that lands under the name is a new input.

    A glob on the table path lets one file, or a folder of arriving part files, feed the same job.
    """
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name) + "*")
