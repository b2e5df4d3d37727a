"""Table readers: Parquet or CSV with declared schemas, batch or stream.

A table is named by a folder and a table name; ``<folder>/<name>.parquet``
may be a single file or a directory of part files.  Streams read the same
layout through Spark's file source, which needs a directory, so a single file
is read as its folder filtered to that file name.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference), as stored."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """A Parquet table, or None when its folder does not exist; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def input_fingerprint(table: DataFrame) -> str:
    """Digest of the files a table reads: their paths, lengths and modification times.

    Only file metadata is read, and one row reaches the driver however many files there are.
    """
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns)), F.sum("file_size")).first()
    return ":".join(map(str, row))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with a header row.

    Quotes inside quoted text are doubled.  With a schema, a header that names other
    columns or another order is an error, and no pass is spent inferring types; without one, types are
    inferred, which costs an extra full scan of the input.
    """
    # Text is kept exactly as stored: leading and trailing spaces are data, and quoted
    # empty text is no null.
    reader = (spark.read.option("header", "true").option("escape", '"').option("nullValue", "\0")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("enforceSchema", "false"))
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def from_records(spark: SparkSession, records: Iterable, schema: T.StructType) -> DataFrame:
    """Turn a small batch of in-memory records into a table for scoring."""
    return spark.createDataFrame(list(records), schema)


# Files per micro-batch of a file stream: a backlog is drained in bounded
# batches (``availableNow`` still processes all of it, batch by batch).
MAX_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Read a table as a stream of the files that appear under it."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name],
                          max_files_per_trigger)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, file_name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a single file."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(hadoop_path)
