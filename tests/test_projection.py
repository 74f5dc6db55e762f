"""Principal components against MLlib's own, and on features too wide for a covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA
from pyspark.ml.linalg import Vectors

from audience_engine.operators.projection import WidePCA, principal_components


def test_components_equal_those_of_a_covariance_matrix(spark, tmp_path):
    rng = np.random.default_rng(3)
    numbers = rng.standard_normal((300, 60)) * np.geomspace(1000, 0.1, 60) + 50
    numbers[:, 40:] *= rng.random((300, 20)) < 0.2  # mostly zeros
    rows = [(Vectors.dense(r) if i % 3 else Vectors.sparse(60, [(j, x) for j, x in enumerate(r) if x]),) for i, r in enumerate(numbers)]
    df = spark.createDataFrame(rows, ["v"]).repartition(5)
    exact = PCA(k=8, inputCol="v", outputCol="p").fit(df)
    model = Pipeline(stages=[WidePCA(k=8, inputCol="v", outputCol="p")]).fit(df)
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model")).stages[0]
    assert np.allclose(np.abs(loaded.pc.toArray()), np.abs(exact.pc.toArray()), atol=1e-6)
    assert np.allclose(loaded.explainedVariance.toArray(), exact.explainedVariance.toArray(), atol=1e-9)
    projected = np.array([r.p.toArray() for r in loaded.transform(df).sort("v").collect()])
    assert np.allclose(np.abs(projected), np.abs([r.p.toArray() for r in exact.transform(df).sort("v").collect()]), atol=1e-3)


def test_fifty_thousand_columns(spark):
    # each row has one of 50,000 categories, and two columns that vary far more
    rng = np.random.default_rng(4)
    rows = [(Vectors.sparse(50_002, [(int(rng.integers(50_000)), 1.0), (50_000, float(a)), (50_001, float(b))]),)
            for a, b in rng.standard_normal((2000, 2)) * [30, 10]]
    components, explained = principal_components(spark.createDataFrame(rows, ["v"]), "v", 2)
    assert np.abs(components[50_000, 0]) > 0.99 and np.abs(components[50_001, 1]) > 0.99
    assert 0.85 < explained[0] < 0.95 and 0.99 < explained.sum() < 1


def test_repeated_rows_have_no_variance(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0, 3.0]),)] * 3, ["v"])
    components, explained = principal_components(df, "v", 2)
    assert np.allclose(components.T @ components, np.eye(2)) and not explained.any()
    with pytest.raises(ValueError, match="cannot take 4 components"):
        principal_components(df, "v", 4)
