"""Readers for the recording tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelog import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet`` with the declared schema of that table."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_bag_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bag_files")


def read_bag_infos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bag_infos")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def read_example_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "example_records")
