"""The train-evaluate-save sequence shared by the classifier jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators.metrics import METRICS_SCHEMA, metrics_rows
from audience_engine.operators.models import ClassifierSpec, build_pipeline, complete_rows
from audience_engine.session import output_path, store
from audience_engine.sources.models import ModelStore
from audience_engine.sources.sinks import write_report, write_table


#: Fitting takes hundreds of short jobs over the same rows, and each task reports to the driver.
FIT_ROWS_PER_TASK = 20_000


def model_store(spark: SparkSession, tables_dir: str) -> ModelStore:
    return ModelStore(spark, output_path(spark, tables_dir, "models"))


def with_p1(model: PipelineModel, df: DataFrame) -> DataFrame:
    """The model's output with the class-1 probability as column ``p1``."""
    return model.transform(df).withColumn("p1", vector_to_array(F.col("probability"))[1])


@dataclass
class TrainResult:
    model: PipelineModel
    metrics: DataFrame
    report: dict
    test_scores: DataFrame


def compact_rows(rows: DataFrame, rows_per_task: int = FIT_ROWS_PER_TASK) -> tuple[DataFrame, int]:
    """The rows, kept in as few partitions as their number needs, and that number."""
    found = rows.persist(StorageLevel.MEMORY_AND_DISK)
    n = found.count()
    compact = found.coalesce(max(1, math.ceil(n / rows_per_task))).persist(StorageLevel.MEMORY_AND_DISK)
    compact.count()
    found.unpersist()
    return compact, n


def train_evaluate(spark: SparkSession, tables_dir: str, job: str, dt: str, spec: ClassifierSpec,
                   train_rows: DataFrame, test_rows: DataFrame,
                   rebalance: Callable[[DataFrame], tuple[DataFrame, dict]] | None = None,
                   metric_label: str | None = None, keys: Sequence[str] = ()) -> TrainResult:
    """Drop rows with null numerics, rebalance, fit, save the model under ``dt``, and
    write train and test metrics plus a report of the dropped and kept rows.

    Every row is scored once; the test scores are returned with their ``keys``."""
    label = metric_label or spec.label
    train_ok, train_bad = complete_rows(train_rows, spec.numerics)
    test_ok, test_bad = complete_rows(test_rows, spec.numerics)
    report = {"train_rows_dropped_null_numeric": train_bad.count(),
              "test_rows_dropped_null_numeric": test_bad.count()}
    fit_rows = train_ok
    if rebalance is not None:
        fit_rows, info = rebalance(train_ok)
        report.update(info)
    fit_rows, report["fit_rows"] = compact_rows(fit_rows)
    if report["fit_rows"] < 2:
        raise ValueError(f"{job}: {report['fit_rows']} training rows for {dt}; at least 2 are needed to fit")
    model = build_pipeline(spec).fit(fit_rows)
    model_store(spark, tables_dir).save(model, job, dt)
    test_scores = store(with_p1(model, test_ok).select(*keys, label, "p1"))
    rows = [metrics_rows(store(with_p1(model, fit_rows).select(label, "p1")), "train", label),
            metrics_rows(test_scores, "test", label)]
    fit_rows.unpersist()
    cols = [c.split()[0] for c in METRICS_SCHEMA.split(", ")]
    metrics = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], METRICS_SCHEMA)
    base = output_path(spark, tables_dir, job, f"dt={dt}")
    write_table(metrics, f"{base}/metrics")
    write_report(spark, f"{base}/report", report)
    return TrainResult(model, spark.read.parquet(f"{base}/metrics"), report, test_scores)


def load_or_train(spark: SparkSession, tables_dir: str, job: str, dt: str,
                  train: Callable[[], object]) -> PipelineModel:
    """The saved model of ``dt``; trains it first when that day has none."""
    models = model_store(spark, tables_dir)
    if not models.exists(job, dt):
        train()
    return models.load(PipelineModel, job, dt)
