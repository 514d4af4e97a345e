"""File sources and sinks.

Readers always take a declared schema (no inference).  Writers produce
Spark part-file folders; ``shards=1`` asks for exactly one file, which funnels
the output through one task and is only for small outputs.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tributary.operators.rows import conform
from tributary.session import ship_package

# Spark's built-in Avro file format class; the short name "avro" needs the
# separate connector package, the class name does not.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_lines(spark: SparkSession, path, with_source: bool = False) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``line``).

    With ``with_source`` the row also carries ``file_path`` from the scan's
    file metadata.
    """
    df = spark.read.text(path)
    if with_source:
        return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    return df.select(F.col("value").alias("line"))


def _lines_of(path: str, batch_lines: int) -> Iterator[list[str]]:
    """The lines of one file, some at a time; a missing file is an error."""
    from pyarrow import fs

    system, inside = fs.FileSystem.from_uri(path)
    with system.open_input_stream(inside) as stream:
        # Universal newlines: a line ends at a line feed, a carriage return or both together.
        text = io.TextIOWrapper(io.BufferedReader(stream), encoding="utf-8", errors="replace", newline=None)
        while lines := list(itertools.islice(text, batch_lines)):
            yield [line.removesuffix("\n") for line in lines]


def read_listed_files(paths: DataFrame, path_col: str = "path", batch_lines: int = 10_000) -> DataFrame:
    """Every line of the files named in a table, with its number in the file.

    Output: the columns of ``paths``, ``line_no`` (from 1) and ``line``; a path
    that is listed twice is read twice.  The table is spread over the tasks, and each
    task reads its files line by line, so neither the list nor a file has to fit
    in memory.  Paths are absolute or URIs (``file:///``, ``s3://``, ``hdfs://``).  The
    job fails if a file does not exist.  One task reads a file from start to end: for
    a few very large files use ``read_numbered_lines``, which splits them.
    """
    ship_package(paths.sparkSession)
    listed = paths.select(*(c for c in paths.columns if c not in ("line_no", "line")))
    schema = StructType([*listed.schema.fields, StructField("line_no", LongType()), StructField("line", StringType())])
    at = listed.columns.index(path_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number = 1
                for lines in _lines_of(batch.column(at)[row].as_py(), batch_lines):
                    same = pa.array([row] * len(lines))
                    numbers = pa.array(range(number, number + len(lines)), pa.int64())
                    columns = [*(column.take(same) for column in batch.columns), numbers, pa.array(lines, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)
                    number += len(lines)

    spread = listed.repartition(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, schema)


def read_csv(spark: SparkSession, path, schema: StructType, header: bool = True) -> DataFrame:
    """Quote-aware CSV with a declared schema; the header line is skipped."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_records(spark: SparkSession, path, schema: StructType, fmt: str = AVRO) -> DataFrame:
    """Record files read with a declared schema, failing on a null required field.

    ``fmt`` is the Avro file format by default; Parquet record files work the
    same way.  Fields declared ``nullable=False`` are checked row by row.
    """
    reader = spark.read.format(fmt)
    if fmt == AVRO:
        from tributary.schemas import avro_schema_json

        reader = reader.option("avroSchema", avro_schema_json(schema))
    df = reader.load(path)
    return conform(df, schema)


def write_lines(df: DataFrame, path: str, col: str = "line", shards: int | None = None, header: str | None = None, suffix: str = "", mode: str = "errorifexists") -> None:
    """Write one text line per row, exactly as given.

    An optional ``header`` is written as the first line of every shard, and
    ``suffix`` becomes the file extension (``.txt`` by default).  Both take the CSV
    writer, with quoting and trimming off.  It skips empty lines, so use them only for
    outputs whose lines are never empty.
    """
    out = df.select(F.col(col).alias(header or "line"))
    if shards:
        out = out.repartition(shards) if shards > 1 else out.coalesce(1)
    if header is None and not suffix:
        out.write.mode(mode).text(path)
        return
    options = {
        "header": header is not None, "extension": suffix.lstrip(".") or "txt", "sep": "\u0001", "quote": "", "escape": "",
        "quoteAll": False, "escapeQuotes": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "emptyValue": "", "nullValue": "",
    }
    out.write.mode(mode).options(**options).csv(path)


def write_csv(df: DataFrame, path: str, shards: int | None = None, mode: str = "errorifexists") -> None:
    """Write a CSV folder with a header line; values are written untrimmed
    and quoted only where CSV needs it."""
    out = df.coalesce(1) if shards == 1 else (df.repartition(shards) if shards else df)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, schema: StructType | None = None, mode: str = "errorifexists") -> None:
    """Write Parquet, converting rows to ``schema`` first when given."""
    (conform(df, schema) if schema is not None else df).write.mode(mode).parquet(path)


def write_records(df: DataFrame, path: str, schema: StructType, fmt: str = AVRO, mode: str = "errorifexists") -> None:
    """Write record files (Avro by default) with a declared schema."""
    out = conform(df, schema)
    writer = out.write.mode(mode).format(fmt)
    if fmt == AVRO:
        from tributary.schemas import avro_schema_json

        writer = writer.option("avroSchema", avro_schema_json(schema))
    writer.save(path)


def literal_table(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small literal table, e.g. a lookup or a parameter row."""
    return spark.createDataFrame(rows, schema)


def sequence_source(spark: SparkSession, start: int, end: int, rows_per_second: int | None = None) -> DataFrame:
    """Integers in ``[start, end)`` as column ``value``.

    Without a rate this is a bounded range; with one it is a paced stream
    (Spark's rate source) cut off at ``end``.
    """
    if rows_per_second is None:
        return spark.range(start, end).withColumnRenamed("id", "value")
    stream = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return stream.select((F.col("value") + start).alias("value"), "timestamp").filter(F.col("value") < end)


def read_numbered_lines(spark: SparkSession, path) -> DataFrame:
    """Lines of text files as ``file_path, line_no, line`` (1-based per file).

    Spark reads each file in byte-range splits, and every line belongs to
    exactly one split, in file order.  A line's position inside its scan
    partition comes from ``monotonically_increasing_id`` (stable for a file
    scan); a table with one row per split (first id, line count) gives each
    split's starting line number by a prefix sum in (file, split start)
    order.  No file is ever held in one row or one task beyond its splits.
    """
    scan = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = scan.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn("_start", F.coalesce(before, F.lit(0)) + 1).drop("_n")
    numbered = scan.join(blocks, ["file_path", "_block"])
    line_no = (F.col("_start") + F.col("_id") - F.col("_first")).cast("long")
    return numbered.select("file_path", line_no.alias("line_no"), "line")
