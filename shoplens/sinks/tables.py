"""Table and file sinks: managed catalog tables, per-batch partitions, text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_managed_table(
    df: DataFrame, name: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> None:
    """Replace a managed table, optionally partitioned.

    The new rows are written under a second name and take the old table's place
    once they are complete, so a load that fails leaves the old table as it was.
    Rows of one partition are brought together first, so that it gets few
    files; large partitions are split over several tasks.
    """
    spark = df.sparkSession
    new, old = f"{name}__new", f"{name}__old"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # A catalog that keeps the place of each partition would go on looking for them under the second name.
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        writer.saveAsTable(new)
    finally:
        spark.conf.set(setting, before)
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE IF EXISTS {old}")
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {old}")


def preview(spark: SparkSession, name: str, rows: int = 100) -> None:
    """Print up to ``rows`` rows of a freshly written table."""
    spark.table(name).show(rows, truncate=False)


def write_lines(lines: DataFrame, folder: str, column: str = "line", mode: str = "append") -> None:
    """Publish one text line per row into a folder."""
    lines.select(column).write.mode(mode).text(folder)


def write_to_topic(lines: DataFrame, servers: str, topic: str, column: str = "line") -> None:
    """Publish unkeyed lines to a message-log topic; needs the Kafka connector
    on the classpath."""
    (lines.selectExpr(f"CAST({column} AS STRING) AS value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing any existing one."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing any existing one."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True)
    out.write(text.encode())
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if there is none."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    source = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    text = jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return text
