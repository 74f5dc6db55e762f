"""Feature selection and formulas as stages of a fitted model."""

from __future__ import annotations

import random

import pytest

from audience_engine.operators.models import ClassifierSpec, build_pipeline, score_positive


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(9)
    made = []
    for i in range(400):
        label = i % 2
        leaning = lambda strength: "yes" if (rng.random() < strength) == bool(label) else "no"
        made.append((i, label, leaning(0.5), leaning(0.9), leaning(0.5), leaning(0.8), leaning(0.95), rng.choice("xyz"), rng.randrange(9)))
    return spark.createDataFrame(made, "id long, label int, c0 string, c1 string, c2 string, c3 string, c4 string, c5 string, n int")


def test_the_columns_that_depend_on_the_label_stay(spark, rows, tmp_path):
    spec = ClassifierSpec(label="label", categoricals=[f"c{i}" for i in range(6)], best_categoricals=3, max_iter=5)
    model = build_pipeline(spec).fit(rows)
    selector = next(s for s in model.stages if "Selector" in type(s).__name__)
    assert sorted(selector.selectedFeatures) == [1, 3, 4]
    path = str(tmp_path / "model")
    model.save(path)
    new = rows.withColumns({"c0": rows["c5"], "label": rows["label"]})  # a value never seen in a column that was dropped
    scores = score_positive(type(model).load(path), new, ["id", "label"]).collect()
    assert len(scores) == 400 and sum(r.prediction == r.label for r in scores) > 350


def test_formula_features(rows):
    spec = ClassifierSpec(label="label", formula="label ~ c5 + n", model="logistic")
    out = build_pipeline(spec).fit(rows).transform(rows.where("n > 0").limit(50)).select("c5", "n", "raw_features").collect()
    dummies = {}
    for r in out:
        *dummy, n = r.raw_features.toArray()
        assert n == r.n
        dummies.setdefault(r.c5, set()).add(tuple(dummy))
    # one column for each letter but the reference one, and one for letters never seen
    assert all(len(d) == 1 for d in dummies.values()) and len({next(iter(d)) for d in dummies.values()}) == 3


def test_rows_to_fit_lie_in_as_few_partitions_as_they_need(spark):
    from audience_engine.plans.training import compact_rows
    rows = spark.range(1000).repartition(50)
    for rows_per_task, partitions in ((2000, 1), (300, 4)):
        compact, n = compact_rows(rows, rows_per_task)
        assert (n, compact.count(), compact.rdd.getNumPartitions()) == (1000, 1000, partitions)
        compact.unpersist()
