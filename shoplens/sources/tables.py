"""Reading the input tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas


class SchemaMismatch(ValueError):
    """An input lacks a column its declared schema requires."""


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types.

    A missing column is an error rather than a column of nulls; extra columns
    are dropped. The cast is a projection, so it fuses into the scan's
    whole-stage code and lets column pruning reach the file reader.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"missing columns: {', '.join(missing)}")
    return df.select(*[
        F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` files, bound to its schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.TABLES.get(name)
    return bind_schema(df, schema) if schema is not None else df


def read_catalog_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a managed catalog table (``db.table`` or ``table``), bound to its schema if known."""
    df = spark.table(qualified_name)
    schema = schemas.TABLES.get(qualified_name.split(".")[-1])
    return bind_schema(df, schema) if schema is not None else df


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_visit_action")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_info")


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_info")


def ad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_log_records")


def task_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_conditions")
