"""Materialized stages: intermediate tables written under the shared checkpoint folder.

Long operator chains reuse their intermediate results in several branches; writing such a
result once, as Parquet in the folder named by ``spark.checkpoint.dir``, cuts the lineage and
keeps plans small. A lost executor then recomputes nothing upstream of the stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from drivelog.session import checkpoint_root

_WRITTEN: dict[str, list[str]] = {}


def new_stage(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint folder for a table that ``release_stages`` may delete."""
    path = f"{checkpoint_root(spark)}/drivelog-stage/{name}"
    _WRITTEN.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def stage(df: DataFrame, label: str = "stage", *partition_by: str) -> DataFrame:
    """Writes ``df`` as Parquet under the checkpoint folder and returns it read back."""
    spark = df.sparkSession
    path = new_stage(spark, f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_stages(spark: SparkSession) -> int:
    """Deletes the stages that this application has written, and returns their number.

    Results that read them must have been written or collected before.
    """
    paths = _WRITTEN.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        delete_folder(spark, path)
    return len(paths)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    return file_system(spark, path).exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this session has written."""
    file_system(spark, path).delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path), True)
