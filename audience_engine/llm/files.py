"""Small model and vocabulary files that every task needs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def read_shared_bytes(spark: SparkSession, path: str) -> bytes:
    """A whole file of a few MB: a plain path is read here, an address with a scheme by Spark."""
    if "://" not in path:
        return Path(path).read_bytes()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
