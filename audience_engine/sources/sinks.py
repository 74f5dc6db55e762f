"""Writing job outputs: whole tables, single day partitions, reports and text exports.

A day (or a day and a second key) is replaced by overwriting its own partition
folder ``<table>/dt=<day>[/<key>=<value>]``.  That leaves every other day alone,
and an empty replacement leaves the day empty, which neither a static overwrite of
the whole table (deletes all other days) nor a dynamic overwrite (keeps the old day
when the replacement is empty) would do.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when the folder does not exist."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _partition_dir(table_path: str, partition: Mapping[str, str]) -> str:
    return os.path.join(table_path, *[f"{k}={v}" for k, v in partition.items()])


def overwrite_partition(df: DataFrame, table_path: str, partition: Mapping[str, str]) -> str:
    """Replace exactly one partition (one or more levels) of a partitioned table.

    ``df`` may still carry the partition columns; they are dropped because the folder
    names hold them.  Returns the partition folder.
    """
    data = df.drop(*[c for c in partition if c in df.columns])
    target = _partition_dir(table_path, partition)
    data.write.mode("overwrite").parquet(target)
    return target


def read_partitioned(spark: SparkSession, table_path: str, data_schema: T.StructType,
                     partition_cols: list[str]) -> DataFrame:
    """Read a partitioned table back with text partition columns.

    Partition discovery would otherwise type ``dt`` as a date or an integer.
    """
    schema = T.StructType(list(data_schema.fields) + [T.StructField(c, T.StringType()) for c in partition_cols])
    return spark.read.schema(schema).option("basePath", table_path).parquet(table_path)


def write_report(spark: SparkSession, path: str, values: Mapping[str, object]) -> None:
    """Write a one-row report (counts, metrics) as JSON text next to a job's tables."""
    line = json.dumps(dict(values), sort_keys=True, default=str)
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_report(spark: SparkSession, path: str) -> dict:
    row = spark.read.text(path).first()
    return json.loads(row[0]) if row else {}


def export_vectors(df: DataFrame, key: str, vector: str, path: str) -> None:
    """One text line per key: the key, a tab, then the comma-joined vector components."""
    lines = df.select(
        F.concat(F.col(key).cast("string"), F.lit("\t"),
                 F.array_join(F.transform(F.col(vector), lambda x: x.cast("string")), ",")).alias("value")
    )
    lines.write.mode("overwrite").text(path)
