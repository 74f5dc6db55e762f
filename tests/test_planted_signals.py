"""Whole training jobs learn a signal that was put into made-up tables, and nothing from shuffled labels."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from audience_engine.operators.relational import equal_groups
from audience_engine.plans import churn, treatment
from audience_engine.session import output_path


def churn_table(spark, path, shuffled):
    """Devices that were active on few days leave; with ``shuffled`` labels, nothing tells who does."""
    rng = random.Random(11)
    rows = []
    for offset in (0, -2, -6, -8, 30):
        day = str(datetime.date.fromisoformat(churn.DEFAULT_TRAIN_DAY) + datetime.timedelta(days=offset))
        for device in range(400 if offset < 30 else 500):
            active = rng.randrange(30)
            numbers = [active if "active_days" in name else rng.randrange(20) for name in churn.NUMERICS]
            label = rng.randrange(2) if shuffled else int(active < 12)
            rows.append((f"{day}-{device}", label, day, *[rng.choice("abc") for _ in churn.CATEGORICALS], *numbers))
    columns = ["hdid string", "label int", "dt string", *[f"{c} string" for c in churn.CATEGORICALS], *[f"{c} int" for c in churn.NUMERICS]]
    spark.createDataFrame(rows, ", ".join(columns)).repartition(4).write.parquet(f"{path}/churn_features.parquet")


@pytest.mark.parametrize("shuffled", [False, True])
def test_churn_models(spark, tmp_path, shuffled):
    churn_table(spark, tmp_path, shuffled)
    for job, scores in ((churn.run_churn_train, "churn_test_scores"), (churn.run_churn_mlp_train, "churn_mlp_test_scores")):
        metrics = {r.split: r for r in job(spark, str(tmp_path)).collect()}
        test = metrics["test"]
        assert test.rows == test.tp + test.fp + test.tn + test.fn == 500
        assert (0.4 < test.auc < 0.6) if shuffled else test.auc > 0.75
        written = spark.read.parquet(output_path(spark, str(tmp_path), scores))
        assert written.count() == 500 and written.where("prediction = 1").count() == test.predicted_positives


def test_equal_groups(spark):
    for rows in (0, 3, 10, 27):
        grouped = equal_groups(spark.range(rows).repartition(3), [F.col("id") % 2, F.desc("id")], 10, "place").collect()
        order = sorted(range(rows), key=lambda i: (i % 2, -i))
        sizes = [rows // 10 + (i < rows % 10) for i in range(10)]
        places = [place for place, size in enumerate(sizes, 1) for _ in range(size)]
        assert {r.id: r.place for r in grouped} == dict(zip(order, places))


def test_uplift_report(spark):
    # two groups; the larger predictions come first, and equal ones by device
    rows = [("a", 1, 1, 0.4), ("b", 0, 0, 0.4), ("c", 1, 0, 0.3), ("e", 0, 1, 0.1), ("d", 0, 1, 0.1)]
    df = spark.createDataFrame(rows, "hdid string, treated int, label int, uplift double")
    found = {r.decile: tuple(r)[1:] for r in treatment.uplift_report(df, 2).collect()}
    assert found[1] == pytest.approx((3, 2, 1, 1.1 / 3, 0.5, 0.0, 0.5))
    assert found[2] == (2, 0, 2, 0.1, None, 1.0, None)


def test_uplift_of_the_tables(spark, mid_dir):
    rows = sorted(treatment.run_treatment_uplift_report(spark, mid_dir).collect())
    assert [r.decile for r in rows] == list(range(1, 11))
    assert all(r.devices == r.treated + r.control for r in rows) and rows[0].devices - rows[-1].devices in (0, 1)
    assert all(a.mean_uplift >= b.mean_uplift for a, b in zip(rows, rows[1:]))
