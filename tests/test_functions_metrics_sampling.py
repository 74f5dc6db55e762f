"""Column functions, classifier metrics and reproducible sampling."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from audience_engine.functions.columns import (days_since, reformat_date, safe_ratio, shift_date, split_tokens,
                                               valid_numeric_id)
from audience_engine.operators.metrics import confusion_report, roc_auc, threshold_sweep
from audience_engine.operators.relational import build_id_index
from audience_engine.operators.sampling import bernoulli_sample, stratified_sample, train_test_split
from audience_engine.plans import churn, treatment
from conftest import data_root

CASE_F = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.7), (0, 0.4), (0, 0.1)]


def test_threshold_sweep_and_auc_case_f(spark):
    df = spark.createDataFrame(CASE_F, "label int, score double")
    got = {r["threshold"]: (r["tp"], r["fp"], r["tn"], r["fn"]) for r in
           threshold_sweep(df, "label", "score", [0.7, 0.8, 0.9]).collect()}
    assert got == {0.7: (3, 1, 2, 0), 0.8: (2, 1, 2, 1), 0.9: (1, 0, 3, 2)}
    assert roc_auc(df, "label", "score") == pytest.approx(5 / 6)


def test_confusion_ratios_are_null_on_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    row = confusion_report(df).first()
    assert row["precision"] is None and row["recall"] is None and row["accuracy"] == 1.0
    assert roc_auc(df, "label", "prediction") is None


def test_dates_case_h(spark):
    df = spark.createDataFrame([("20210912", "20210508", "2021-09-01 10:00:00", "bad")], "a string, b string, t string, u string")
    row = df.select(shift_date("a", -1, "yyyyMMdd", "yyyy-MM-dd").alias("x"),
                    shift_date("a", -1, "yyyyMMdd").alias("y"),
                    reformat_date("b").alias("z"),
                    days_since("t", "2021-09-12").alias("d"),
                    days_since("u", "2021-09-12").alias("n")).first()
    assert (row["x"], row["y"], row["z"], row["d"], row["n"]) == ("2021-09-11", "20210911", "2021-05-08", 11, None)


def test_ratio_ids_and_tokens(spark):
    df = spark.createDataFrame([("12", 3.0, 0.0), (" 7", None, 2.0), ("0", 1.0, 2.0), ("12.5", 1.0, 4.0),
                                ("9223372036854775808", 1.0, 1.0), ("abc", 1.0, 1.0)], "uid string, a double, b double")
    out = df.select(valid_numeric_id("uid").alias("ok"), safe_ratio("a", "b").alias("r")).collect()
    assert [r["ok"] for r in out] == [True, True, False, False, False, False]
    assert [r["r"] for r in out] == [0.0, 0.0, 0.5, 0.25, 1.0, 1.0]
    toks = spark.createDataFrame([("A,,b|C",), (None,)], "s string").select(
        split_tokens("s", "[,|]", lower=True).alias("t")).collect()
    assert [r["t"] for r in toks] == [["a", "b", "c"], []]


def test_dense_index_is_ordered_and_gapless(spark):
    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(500)] + [("k0001",), (None,)], "key string")
    rows = build_id_index(keys.repartition(7), "key").collect()
    got = sorted((r["id"], r["key"]) for r in rows)
    assert got == [(i, f"k{i:04d}") for i in range(500)]


def test_sampling_is_reproducible_and_layout_independent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    rows = spark.read.parquet(os.path.join(tables, "churn_features.parquet")).select("hdid", "label", "dt")
    a = sorted(map(tuple, bernoulli_sample(rows, 0.5, 3).collect()))
    b = sorted(map(tuple, bernoulli_sample(rows.repartition(11), 0.5, 3).collect()))
    assert a == b
    n = rows.count()
    assert abs(len(a) - n / 2) <= 4 * math.sqrt(n * 0.25)
    split = train_test_split(rows, 0.7, 11)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.7 * n) <= 4 * math.sqrt(n * 0.21)


def test_exact_repeats_are_sampled_independently(spark):
    rows = spark.createDataFrame([("same", 1)] * 400, "k string, v int")
    kept = bernoulli_sample(rows, 0.5, 9).count()
    assert 0 < kept < 400


def test_stratified_sample_rates(spark, mid_dir):
    rows = treatment.inactive_once(spark.read.parquet(os.path.join(mid_dir, "exposure_features.parquet")),
                                   treatment.DEFAULT_START, treatment.DEFAULT_END)
    base = {(r["is_exposure_v2"], r["label"]): r["count"] for r in
            rows.groupBy("is_exposure_v2", "label").count().collect()}
    sample = stratified_sample(rows, ["is_exposure_v2", "label"], treatment.STRATUM_RATES, 41)
    kept = {(r["is_exposure_v2"], r["label"]): r["count"] for r in
            sample.groupBy("is_exposure_v2", "label").count().collect()}
    for stratum, rate in treatment.STRATUM_RATES.items():
        n = base.get(stratum, 0)
        k = kept.get(stratum, 0)
        if rate == 1.0:
            assert k == n
        else:
            assert abs(k - n * rate) <= 4 * math.sqrt(n * rate * (1 - rate)) + 1e-9
    assert set(kept) <= set(treatment.STRATUM_RATES)


def test_multi_hot_ignores_unknown_tags(spark):
    rows = spark.createDataFrame([("d1", "a,b, c"), ("d2", None), ("d3", ""), ("d1", "a,b, c"), ("d4", "z,a,")],
                                 "hdid string, biz_watch_d30_top5 string")
    vocab = spark.createDataFrame([(" c", 0), ("a", 1), ("b", 2)], "tag string, index int")
    got = sorted((r["hdid"], tuple(r["tag_slots"])) for r in churn.multi_hot_slots(rows, vocab).collect())
    assert got == [("d1", (0, 1, 2)), ("d1", (0, 1, 2)), ("d2", ()), ("d3", ()), ("d4", (1,))]
