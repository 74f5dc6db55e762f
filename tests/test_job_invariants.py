"""Invariants of the model and embedding jobs, whose exact values depend on a fit."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from audience_engine.plans import churn, ctr, lookalike, treatment
from audience_engine.plans.training import model_store, with_p1
from audience_engine.operators.models import complete_rows
from audience_engine.session import output_path


def test_ctr_scores_equal_reloaded_model(spark, mid_dir):
    scored = ctr.run_ctr_score(spark, mid_dir)
    got = sorted((r["hdid"], r["doc_id"], round(r["probability"], 9)) for r in scored.collect())
    assert all(0.0 <= p <= 1.0 for *_, p in got)
    model = model_store(spark, mid_dir).load(PipelineModel, "ctr_model", ctr.DEFAULT_DAY)
    rows, _ = complete_rows(spark.read.parquet(f"{mid_dir}/push_features.parquet")
                            .where(F.col("dt") == ctr.DEFAULT_DAY), ctr.NUMERICS)
    again = sorted((r["hdid"], r["doc_id"], round(r["p1"], 9)) for r in with_p1(model, rows).collect())
    assert got == again
    metrics = {r["split"]: r for r in spark.read.parquet(
        output_path(spark, mid_dir, "ctr_model", f"dt={ctr.DEFAULT_DAY}", "metrics")).collect()}
    for r in metrics.values():
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["rows"]


def test_churn_importances_sum_to_one(spark, mid_dir):
    imp = churn.run_churn_feature_importance(spark, mid_dir).collect()
    assert len(imp) == 50
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in imp)


def test_treatment_uplift_is_the_difference(spark, mid_dir):
    out = treatment.run_treatment_score(spark, mid_dir).collect()
    assert out
    for r in out:
        assert 0 <= r["p_treated"] <= 1 and 0 <= r["p_control"] <= 1
        assert r["uplift"] == r["p_treated"] - r["p_control"]


def test_lsh_pairs_are_true_pairs(spark, mid_dir):
    exact_all = {(r["idA"], r["idB"]): r["dist"] for r in
                 lookalike.run_lookalike_exact_matches(spark, mid_dir, limit=1e9).collect()}
    lsh = lookalike.run_lookalike_lsh_matches(spark, mid_dir).collect()
    assert len({(r["idA"], r["idB"]) for r in lsh}) == len(lsh)
    for r in lsh:
        assert r["dist"] == pytest.approx(exact_all[(r["idA"], r["idB"])], rel=1e-9)
    for pair, d in exact_all.items():
        if d == 0:
            assert pair in {(r["idA"], r["idB"]) for r in lsh}
