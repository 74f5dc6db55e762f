"""Reproducible sampling and splitting.

Every decision uses :func:`keyed_uniform` of the row's own values, an occurrence
number among identical rows, and a seed.  The result therefore does not depend on
partitioning or row order, reruns give the same rows, and exact repeats are still
kept or dropped independently of each other.  Use a different seed for each
sampling step of a job, or the steps are correlated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.columns import keyed_uniform


def with_uniform(df: DataFrame, seed: int, key_cols: Sequence[str] | None = None, out: str = "_u") -> DataFrame:
    """Add a reproducible uniform number per row.

    With ``key_cols`` the number depends on those columns only (rows with equal keys
    get equal numbers).  Without, it depends on all columns plus the row's occurrence
    number among identical rows: repeats are counted and unfolded, so nothing is sorted.
    """
    if key_cols is not None:
        return df.withColumn(out, keyed_uniform(list(key_cols), seed))
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count("*").cast("int").alias("_repeats"))
    numbered = counted.withColumn("_occ", F.explode(F.sequence(F.lit(1), "_repeats"))).drop("_repeats")
    return numbered.withColumn(out, keyed_uniform(cols + ["_occ"], seed)).drop("_occ")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return with_uniform(df, seed, key_cols).where(F.col("_u") < fraction).drop("_u")


def train_test_split(df: DataFrame, train_weight: float = 0.7, seed: int = 11,
                     key_cols: Sequence[str] | None = None, out: str = "split") -> DataFrame:
    """Mark every row 'train' or 'test'; the parts are disjoint and cover the input."""
    return (with_uniform(df, seed, key_cols)
            .withColumn(out, F.when(F.col("_u") < train_weight, "train").otherwise("test")).drop("_u"))


def stratified_sample(df: DataFrame, strata: Sequence[str], rates: Mapping[tuple, float], seed: int,
                      key_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row at its stratum's rate; strata without a rate (nulls included) are dropped."""
    rate = None
    for values, r in rates.items():
        cond = F.lit(True)
        for c, v in zip(strata, values):
            cond = cond & (F.col(c) == F.lit(v))
        rate = F.when(cond, F.lit(float(r))) if rate is None else rate.when(cond, F.lit(float(r)))
    sampled = with_uniform(df, seed, key_cols).withColumn("_rate", rate)
    return sampled.where(F.col("_rate").isNotNull() & (F.col("_u") < F.col("_rate"))).drop("_u", "_rate")


def negative_fraction(df: DataFrame, label: str, multiple: float) -> float:
    """``min(1, multiple * positives / negatives)``.

    With no negatives there is nothing to thin out, and with no positives thinning
    would leave nothing to learn from, so both cases keep every negative (rate 1).
    """
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    pos, neg = int(row["p"] or 0), int(row["n"] or 0)
    if neg == 0 or pos == 0:
        return 1.0
    return min(1.0, multiple * pos / neg)


def downsample_negatives(df: DataFrame, label: str, multiple: float, seed: int,
                         key_cols: Sequence[str] | None = None) -> tuple[DataFrame, float]:
    """All positives plus negatives kept at ``min(1, multiple * positives / negatives)``.

    Returns the sample and the negative keep rate; one aggregate computes the rate.
    """
    frac = negative_fraction(df, label, multiple)
    kept = with_uniform(df, seed, key_cols).where((F.col(label) == 1) | ((F.col(label) == 0) & (F.col("_u") < frac)))
    return kept.drop("_u"), frac
