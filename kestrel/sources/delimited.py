"""Comma-delimited text under a declared schema, with no quote character.

A comma always splits a field, quotes stay in the text, missing trailing fields are NULL and
extra fields are dropped. Integer fields accept only an optional minus and digits within range;
anything else becomes NULL (ingest) or sends the line to quarantine (validation).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, LongType, StructType

from kestrel.functions import strict_int

_INTEGRAL = {IntegerType(): "int", LongType(): "bigint"}


def split_fields(line: str | Column, sep: str = ",") -> Column:
    """Every separator splits; empty fields are kept (limit -1)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, sep, -1)


def typed_fields(fields: Column, schema: StructType) -> list[Column]:
    """Columns of ``schema`` taken by position from an array of field texts."""
    out = []
    for i, field in enumerate(schema.fields):
        text = F.nullif(F.get(fields, i), F.lit(""))
        if field.dataType in _INTEGRAL:
            text = strict_int(text, _INTEGRAL[field.dataType])
        out.append(text.alias(field.name))
    return out


def parse_lines(lines: DataFrame, schema: StructType, line_col: str = "line",
                keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed rows of ``schema`` from delimited lines, keeping the ``keep`` columns in front."""
    split = lines.select(*keep, split_fields(line_col).alias("_fields"))
    return split.select(*keep, *typed_fields(F.col("_fields"), schema))


def data_lines(lines: DataFrame, header_line_no: int = 1) -> DataFrame:
    """Drop each file's header line and empty lines."""
    return lines.where((F.col("line_no") != header_line_no) & (F.col("line") != ""))


def parse_file_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Rows of ``(file_name, line_no, line)`` to typed rows; one header line per file."""
    return parse_lines(data_lines(lines), schema)


def line_rejection(lines: DataFrame, schema: StructType, line_col: str = "line") -> DataFrame:
    """Adds ``reason``: 'field_count', 'bad_integer' or NULL for a line that fits the schema."""
    fields = F.col("_fields")
    bad_int = F.lit(False)
    for i, field in enumerate(schema.fields):
        if field.dataType in _INTEGRAL:
            text = F.get(fields, i)
            bad_int = bad_int | ((text != "") & strict_int(text, _INTEGRAL[field.dataType]).isNull())
    reason = (F.when(F.size(fields) != len(schema.fields), "field_count")
              .when(bad_int, "bad_integer"))
    return (lines.withColumn("_fields", split_fields(line_col))
            .withColumn("reason", reason).drop("_fields"))


def _without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the line that starts each file. Lines come in file order, and a large file in several blocks."""
    before = None
    for batch in batches:
        blocks = list(zip(batch["_path"].to_pylist(), batch["_start"].to_pylist())) if batch.num_rows else []
        first = [block[1] == 0 and block != earlier for block, earlier in zip(blocks, [before, *blocks])]
        before = blocks[-1] if blocks else before
        yield batch.select(["file_name", "line"]).filter(pc.invert(pa.array(first, pa.bool_())))


def read_file_lines(reader: DataFrameReader | DataStreamReader, path: str, header: bool = True) -> DataFrame:
    """``file_name`` and ``line`` of every line of the text files under ``path``, without the first line
    of each file when they have a ``header``.

    Works for a batch (``spark.read``) and for arriving files (``spark.readStream``). The first line is
    known by its place, so no line is mistaken for a header, and large files still split over tasks.
    """
    lines = reader.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"))
    if header:
        lines = lines.mapInArrow(_without_first_lines, "file_name string, line string")
    return lines.select("file_name", "line")


def read_delimited_files(spark: SparkSession, path: str, schema: StructType,
                         header: bool = True) -> DataFrame:
    """Delimited files under ``path``: ``file_name`` plus the typed columns of ``schema``.

    Lines are read as text so the no-quote and strict-integer rules hold exactly. Empty lines are skipped.
    """
    lines = read_file_lines(spark.read, path, header).where(F.col("line") != "")
    return parse_lines(lines, schema, keep=("file_name",))
