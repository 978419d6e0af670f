"""Streaming sources of ad-log records, each as
(log_partition, log_offset, ingest_ts, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.sources.tables import table_path

RECORD_COLUMNS = ["log_partition", "log_offset", "ingest_ts", "line"]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single
    file as a glob that matches exactly that file (the source lists folders
    or globs, not plain files)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def record_table_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stored record table (``ad_log_records.parquet`` in ``data_dir``,
    a file or a folder of files) read as a stream; new files are picked up
    as they arrive, oldest first."""
    reader = spark.readStream.schema(schemas.AD_LOG_RECORDS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = stream_path(spark, table_path(data_dir, "ad_log_records"))
    return reader.parquet(path).select(*RECORD_COLUMNS)


def record_folder_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet record files read as a stream."""
    reader = spark.readStream.schema(schemas.AD_LOG_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of text files in a folder, one file per trigger by default.

    Lines split on ``\\n`` only, so a carriage return inside a record stays
    part of its last field. Text carries no log position or ingest time.
    """
    lines = (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", str(max_files_per_trigger)).text(folder)
    )
    return lines.select(
        F.lit(None).cast("int").alias("log_partition"),
        F.lit(None).cast("bigint").alias("log_offset"),
        F.lit(None).cast("timestamp").alias("ingest_ts"),
        F.col("value").alias("line"),
    )


def kafka_record_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
    options: dict | None = None,
) -> DataFrame:
    """A message-log topic as records. With no stored progress the stream
    starts at ``starting_offsets``; afterwards the query checkpoint decides.
    Needs the Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic).option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("line"),
    )
