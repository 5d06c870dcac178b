"""Tables of Parquet files as feeds: new files by Structured Streaming, rewritten ones apart.

A table is one file or a folder of files, nested or not. Spark's file source knows a
file by its path, so a file that was read once is not read again when more rows are
written to it. Jobs therefore keep each row's file and that file's modification time,
by which later runs find the files that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_COLUMNS = ("source_file", "source_modified")
FILE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("source_modified", T.TimestampType())]
)


def _with_file(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("source_modified"),
    )


def new_files(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of every file under ``path``, with :data:`FILE_COLUMNS`.

    Raises when there is no Parquet file yet, rather than streaming nothing.
    """
    files = {"recursiveFileLookup": "true"}
    spark.read.options(**files).parquet(path)
    if max_files_per_trigger:
        files["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return _with_file(spark.readStream.schema(schema).options(**files).parquet(path))


def rewritten_files(spark: SparkSession, path: str, schema: T.StructType, done: DataFrame) -> DataFrame:
    """The rows of files that changed since ``done`` (:data:`FILE_COLUMNS`) was recorded.

    Only names and times are read of the other files.
    """
    rows = _with_file(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path))
    last = done.groupBy("source_file").agg(F.max("source_modified").alias("read_at"))
    changed = rows.select(*FILE_COLUMNS).distinct().join(last, "source_file").where("source_modified > read_at")
    return rows.join(changed.select("source_file"), "source_file", "left_semi").select(*schema.names, *FILE_COLUMNS)
