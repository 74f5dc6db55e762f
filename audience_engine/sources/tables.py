"""Reading the daily snapshot tables.

Tables are Parquet folders or files named ``<name>.parquet`` under one input folder.
Day filters are expressed on the bare ``dt`` column so that partition pruning and
Parquet predicate pushdown both apply.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of an input folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def day_filter(dt: str | Column = "dt", dates: Iterable[str] | None = None,
               start: str | None = None, end: str | None = None) -> Column:
    """Predicate for one list of days and/or an inclusive day range on a text ``dt`` column."""
    col = F.col(dt) if isinstance(dt, str) else dt
    cond = F.lit(True)
    if dates is not None:
        cond = cond & col.isin([str(d) for d in dates])
    if start is not None:
        cond = cond & (col >= F.lit(start))
    if end is not None:
        cond = cond & (col <= F.lit(end))
    return cond


def scan_partitions(df: DataFrame, dates: Iterable[str] | None = None, start: str | None = None,
                    end: str | None = None, dt: str = "dt") -> DataFrame:
    """Rows of one day, a list of days or an inclusive range of days."""
    return df.where(day_filter(dt, dates, start, end))
