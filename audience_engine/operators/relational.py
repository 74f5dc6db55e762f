"""Relational building blocks shared by the jobs: completeness filters, defaults,
enrichment joins, one-row-per-key selection, top-k and dense id dictionaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.session import materialize

INT_MAX = 2147483647


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-null (NaN is kept, unlike ``na.drop``)."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Per-column null defaults, keeping the column's type."""
    out = df
    for c, v in defaults.items():
        dtype = df.schema[c].dataType
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(dtype)))
    return out


def best_row_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by a total order, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at
    most k rows per partition, so no partition ever holds more than k rows.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Semi join: rows whose key occurs in ``keys`` (each row once however many matches)."""
    return df.join(keys, on, "left_semi")


def exclude_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Anti join that also drops null keys."""
    return df.where(F.col(on).isNotNull()).join(keys.where(F.col(on).isNotNull()), on, "left_anti")


def bucket_top_categories(df: DataFrame, col: str, ranks: DataFrame, k: int = 30,
                          rank_col: str = "rank", other: str = "other") -> DataFrame:
    """Replace a category by the ranked spelling of the top-k entry equal to it ignoring case, else ``other``.

    The ranked list is a dimension of at most k rows after the filter, so it is
    broadcast; when several entries match, the smallest rank wins.
    """
    top = (ranks.where(F.col(rank_col) <= k)
           .select(F.lower(F.col(col)).alias("_low"), F.col(col).alias("_spelling"), F.col(rank_col).alias("_r"))
           .groupBy("_low").agg(F.min(F.struct("_r", "_spelling")).alias("_best")))
    joined = df.join(F.broadcast(top), F.lower(df[col]) == top["_low"], "left")
    return joined.withColumn(col, F.coalesce(F.col("_best._spelling"), F.lit(other))).drop("_low", "_best")


def with_positions(df: DataFrame, order: Sequence[Column], position: str) -> tuple[DataFrame, int]:
    """Number all rows 0..n-1 in a total order, and return how many there are.

    The rows are range partitioned and sorted, each partition is counted, and a
    partition's numbers start after the counts of the partitions before it.  Only one
    count per partition reaches the driver.
    """
    spark = df.sparkSession
    sorted_rows = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                              .withColumn("_mono", F.monotonically_increasing_id()))
    counts = sorted(sorted_rows.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for row in counts:
        offsets.append((int(row["_pid"]), running))
        running += int(row["count"])
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    local_index = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_rows.join(F.broadcast(offset_df), "_pid").withColumn(position, F.col("_offset") + local_index)
            .drop("_pid", "_mono", "_offset"), running)


def equal_groups(df: DataFrame, order: Sequence[Column], groups: int, name: str) -> DataFrame:
    """Cut rows in a total order into groups 1..k whose sizes differ by at most one, larger ones first."""
    numbered, rows = with_positions(df, order, "_position")
    size, larger = divmod(rows, groups)
    end = larger * (size + 1)  # of the groups with one row more
    place = F.when(F.col("_position") < end, F.floor(F.col("_position") / (size + 1))).otherwise(
        larger + F.floor((F.col("_position") - end) / max(size, 1)))
    return numbered.withColumn(name, (place + 1).cast("int")).drop("_position")


def build_id_index(keys: DataFrame, key: str, id_col: str = "id", check_int: bool = True) -> DataFrame:
    """Dense ids 0..n-1 in ascending order of the distinct keys."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ids, count = with_positions(distinct, [F.col(key)], id_col)
    if check_int and count > INT_MAX + 1:
        raise ValueError(f"{count} distinct keys exceed the int id range")
    return ids.withColumn(id_col, F.col(id_col).cast("int")) if check_int else ids


def lookup_ids(df: DataFrame, col: str, index: DataFrame, index_key: str, index_id: str,
               out: str, default: int = -1) -> DataFrame:
    """Dictionary lookup with a default for misses, as a join."""
    dim = index.select(F.col(index_key).alias("_k"), F.col(index_id).alias(out))
    joined = df.join(dim, df[col] == dim["_k"], "left").drop("_k")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(default)))


def class_counts(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, positives and negatives (optionally per group) with the positive-to-negative ratio."""
    agg = (df.groupBy(*by) if by else df.groupBy()).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"))
    return agg.withColumn("ratio", F.try_divide(F.col("positives").cast("double"), F.col("negatives")))
