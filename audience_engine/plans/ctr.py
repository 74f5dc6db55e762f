"""Push click-through jobs over the daily CTR feature snapshots.

One row of the CTR features describes a (device, pushed document, day) with the
device's categorical profile, trailing-window activity counts and the document's
show/click history.  The jobs select training snapshots, profile the labels and
categories, train and apply the click model (optionally with the document's ALS
factor appended), train a retention model on the same columns, and project the
assembled features onto principal components.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audience_engine.operators.metrics import roc_auc
from audience_engine.operators.models import ClassifierSpec, build_pipeline, complete_rows, score_positive
from audience_engine.operators.projection import WidePCA
from audience_engine.operators.relational import class_counts
from audience_engine.operators.sampling import bernoulli_sample, downsample_negatives
from audience_engine.plans.training import load_or_train, model_store, train_evaluate
from audience_engine.session import output_path
from audience_engine.sources.models import shift_day
from audience_engine.sources.sinks import (overwrite_partition, read_partitioned, write_report, write_table)
from audience_engine.sources.tables import read_table

DEFAULT_DAY = "2024-04-29"
TRAIN_OFFSETS = (0, -6, -13, -20, -27)
TEST_OFFSET = -10
RETENTION_TRAIN_DAYS = ("2024-04-02", "2024-04-09", "2024-04-16", "2024-04-23")
RETENTION_TEST_DAY = "2024-04-29"

CATEGORICALS = ["sex", "bd_consum", "bd_marriage", "bd_subconsum", "sys", "start_period_d7", "start_period_d14",
                "start_period_d30", "city_level", "sjp", "tag_type"]
_FAMILIES = ["start_cnt", "active_days", "total_watch_dr", "avg_watch_dr", "consume_cnt", "exposure_cnt",
             "click_cnt", "push_click_cnt", "push_click_day"]
_WINDOWS = ["d1", "d3", "d7", "d14", "d30"]
NUMERICS = ([f"{f}_{w}" for f in _FAMILIES for w in _WINDOWS] + ["title_length", "content_length"]
            + [f"show_{n}" for n in (1, 3, 7, 14, 30, 90)] + [f"click_{n}" for n in (1, 3, 7, 14, 30, 90)]
            + [f"wilson_ctr_{n}" for n in (1, 3, 7, 14, 30)])


def ctr_spec(pca_k: int = 60, vectors=(), label: str = "label", max_depth: int = 6) -> ClassifierSpec:
    return ClassifierSpec(label=label, categoricals=CATEGORICALS, numerics=NUMERICS, vectors=list(vectors),
                          pca_k=pca_k, model="gbt", max_depth=max_depth, max_iter=20)


# ---------------------------------------------------------------- operators on DataFrames

def snapshot_days(day: str, offsets) -> list[str]:
    return [shift_day(day, o) for o in offsets]


def click_rates(features: DataFrame) -> DataFrame:
    """Shows, clicks and Wilson click rates of every document on the days before each of its days.

    A labelled row is a show and label 1 a click.  The day itself is left out, so no row sees
    its own label.  Rows are added up by day first, so a hot document is a few rows long.
    """
    days = features.groupBy("doc_id", "dt").agg(F.count("label").alias("shows"), F.count_if(F.col("label") == 1).alias("clicks"))
    days = days.withColumn("day", F.unix_date(F.to_date("dt")))

    def before(column: str, n: int) -> Column:
        trailing = Window.partitionBy("doc_id").orderBy("day").rangeBetween(-n, -1)
        return F.coalesce(F.sum(column).over(trailing), F.lit(0))

    def wilson(n: int, z: float = 1.96) -> Column:
        shows, clicks = F.col(f"show_{n}"), F.col(f"click_{n}")
        p = clicks / shows
        bound = (p + z * z / (2 * shows) - z * F.sqrt(p * (1 - p) / shows + z * z / (4 * shows * shows))) / (1 + z * z / shows)
        return F.when(shows == 0, None).when(clicks == 0, 0.0).otherwise(bound)

    counts = days.select("doc_id", "dt", *[before("shows", n).alias(f"show_{n}") for n in (1, 3, 7, 14, 30, 90)],
                         *[before("clicks", n).alias(f"click_{n}") for n in (1, 3, 7, 14, 30, 90)])
    return counts.select("*", *[wilson(n).alias(f"wilson_ctr_{n}") for n in (1, 3, 7, 14, 30)])


def training_rows(features: DataFrame, day: str) -> DataFrame:
    """Rows of the five weekly training snapshots and the test day, with titles and labels."""
    train_days, test_day = snapshot_days(day, TRAIN_OFFSETS), shift_day(day, TEST_OFFSET)
    rows = features.where(F.col("dt").isin(train_days + [test_day])
                          & F.col("title_length").isNotNull() & F.col("label").isNotNull())
    return rows.withColumn("split", F.when(F.col("dt") == test_day, "test").otherwise("train"))


def label_balance(features: DataFrame) -> DataFrame:
    """Rows, positives, negatives and their ratio per day."""
    return class_counts(features, "label", ["dt"])


def category_index(features: DataFrame, columns=CATEGORICALS) -> DataFrame:
    """Per categorical column, each non-null value's row count and frequency rank (ties by value)."""
    stacked = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("cv"))
    counts = (stacked.where(F.col("cv.value").isNotNull())
              .groupBy(F.col("cv.column").alias("column"), F.col("cv.value").alias("value"))
              .agg(F.count("*").alias("rows")))
    w = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value"))
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def wilson_auc(features: DataFrame, score: str = "wilson_ctr_7") -> DataFrame:
    rows = features.where(F.col("label").isin(0, 1) & F.col(score).isNotNull()).select("label", score)
    counts = rows.agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives")).first()
    auc = roc_auc(rows, "label", score)
    return rows.sparkSession.createDataFrame([(counts["rows"], counts["positives"], auc)],
                                             "rows bigint, positives bigint, auc double")


# ---------------------------------------------------------------- jobs over an input folder

def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "push_features")


def run_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_balance(_features(spark, tables_dir).select("dt", "label"))


def run_document_click_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the click rates of all documents, partitioned by day."""
    rates = click_rates(_features(spark, tables_dir).select("doc_id", "dt", "label"))
    path = output_path(spark, tables_dir, "document_click_rates")
    write_table(rates, path, partition_by=["dt"])
    stored = read_partitioned(spark, path, StructType([f for f in rates.schema if f.name != "dt"]), ["dt"])
    return stored.select(rates.columns)


def run_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_index(_features(spark, tables_dir).select(*CATEGORICALS))


def run_ctr_wilson_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wilson_auc(_features(spark, tables_dir).select("label", "wilson_ctr_7"))


def run_ctr_training_rows(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return training_rows(_features(spark, tables_dir), day).select("hdid", "doc_id", "dt", "label", "split")


def run_day_partition_overwrite(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Write the label table partitioned by day, then replace one day with its clicked rows only."""
    table = output_path(spark, tables_dir, "push_labels")
    rows = _features(spark, tables_dir).select("hdid", "doc_id", "label", "dt")
    write_table(rows, table, partition_by=["dt"])
    replacement = rows.where((F.col("dt") == day) & (F.col("label") == 1))
    overwrite_partition(replacement, table, {"dt": day})
    schema = rows.drop("dt").schema
    return read_partitioned(spark, table, schema, ["dt"])


def _rebalance_ctr(seed: int = 21):
    def rebalance(df: DataFrame):
        kept, frac = downsample_negatives(df, "label", 20.0, seed)
        return kept, {"negative_fraction": frac}
    return rebalance


def run_ctr_train(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Fit the click model on five weekly snapshots, save it under the day, report metrics."""
    rows = training_rows(_features(spark, tables_dir), day)
    result = train_evaluate(spark, tables_dir, "ctr_model", day, ctr_spec(),
                            rows.where("split = 'train'"), rows.where("split = 'test'"), _rebalance_ctr())
    return result.metrics


def score_day(spark: SparkSession, tables_dir: str, model, rows: DataFrame, keys, table: str, day: str,
              numerics=NUMERICS) -> DataFrame:
    """Score a day's complete rows, count the skipped ones, overwrite the day's partition."""
    ok, bad = complete_rows(rows, numerics)
    scored = score_positive(model, ok, keys)
    target = overwrite_partition(scored, output_path(spark, tables_dir, table), {"dt": day})
    write_report(spark, output_path(spark, tables_dir, table + "_reports", f"dt={day}"),
                 {"rows_skipped_null_numeric": bad.count()})
    return spark.read.parquet(target).withColumn("dt", F.lit(day))


def run_ctr_score(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    model = load_or_train(spark, tables_dir, "ctr_model", day, lambda: run_ctr_train(spark, tables_dir, day))
    rows = _features(spark, tables_dir).where(F.col("dt") == day)
    return score_day(spark, tables_dir, model, rows, ["hdid", "doc_id"], "ctr_scores", day)


def run_retention_train(spark: SparkSession, tables_dir: str, train_days=RETENTION_TRAIN_DAYS,
                        test_day: str = RETENTION_TEST_DAY, seed: int = 5) -> DataFrame:
    """Retention model on the CTR columns against ``r_label``, trained on a half sample."""
    feats = _features(spark, tables_dir).where(F.col("r_label").isNotNull())
    train = feats.where(F.col("dt").isin(list(train_days)))
    test = feats.where(F.col("dt") == test_day)

    def rebalance(df: DataFrame):
        return bernoulli_sample(df, 0.5, seed), {"sample_fraction": 0.5}

    spec = ctr_spec(pca_k=70, label="r_label", max_depth=5)
    return train_evaluate(spark, tables_dir, "retention_model", test_day, spec, train, test, rebalance).metrics


def with_item_factor(rows: DataFrame, factors: DataFrame, dim: int = 10) -> DataFrame:
    """Attach each row's document factor as vector ``item_vec``; unknown documents get zeros."""
    joined = rows.join(factors.select("doc_id", F.col("factor").alias("_f")), "doc_id", "left")
    zeros = F.array_repeat(F.lit(0.0), dim)
    return joined.withColumn("item_vec", array_to_vector(
        F.coalesce(F.col("_f").cast("array<double>"), zeros))).drop("_f")


def _item_factors(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    from audience_engine.plans.recommend import item_factor_table, load_als
    model, _, items = load_als(spark, tables_dir, day)
    return item_factor_table(model, items)


def run_ctr_embedding_train(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The click model with the document's ALS factor appended, projected to 70 components."""
    rows = with_item_factor(training_rows(_features(spark, tables_dir), day), _item_factors(spark, tables_dir, day))
    spec = ctr_spec(pca_k=70, vectors=["item_vec"])
    return train_evaluate(spark, tables_dir, "ctr_embedding_model", day, spec, rows.where("split = 'train'"),
                          rows.where("split = 'test'"), _rebalance_ctr()).metrics


def run_ctr_embedding_score(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    model = load_or_train(spark, tables_dir, "ctr_embedding_model", day,
                          lambda: run_ctr_embedding_train(spark, tables_dir, day))
    rows = with_item_factor(_features(spark, tables_dir).where(F.col("dt") == day),
                            _item_factors(spark, tables_dir, day))
    return score_day(spark, tables_dir, model, rows, ["hdid", "doc_id"], "ctr_embedding_scores", day)


def run_feature_pca(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, k: int = 60) -> DataFrame:
    """Project the assembled CTR features of the training snapshots onto their first k components."""
    rows, _ = complete_rows(training_rows(_features(spark, tables_dir), day), NUMERICS)
    spec = ctr_spec(pca_k=k)
    stages = build_pipeline(spec).getStages()
    pca_end = next(i for i, s in enumerate(stages) if isinstance(s, WidePCA))
    model = Pipeline(stages=stages[:pca_end + 1]).fit(rows)
    model_store(spark, tables_dir).save(model, "ctr_pca", day)
    out = model.transform(rows)
    return out.select("hdid", "doc_id", "dt", vector_to_array("pca_features").alias("components"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LABEL_BALANCE_SQL = """
SELECT dt, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE label = 0) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 0) END AS ratio
FROM push_features GROUP BY dt
"""

DOCUMENT_CLICK_RATES_SQL = """
WITH d AS (SELECT doc_id, dt, CAST(dt AS DATE) AS day, count(label) AS shows, count_if(label = 1) AS clicks FROM push_features GROUP BY ALL),
c AS (SELECT doc_id, dt""" + "".join(f""",
       coalesce(sum({name}s) OVER (PARTITION BY doc_id ORDER BY day RANGE BETWEEN INTERVAL {n} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS {name}_{n}"""
    for name in ("show", "click") for n in (1, 3, 7, 14, 30, 90)) + """
FROM d)
SELECT *""" + "".join(f""",
       CASE WHEN show_{n} = 0 THEN NULL WHEN click_{n} = 0 THEN 0 ELSE
         (click_{n} / show_{n} + 3.8416 / (2 * show_{n})
          - 1.96 * sqrt(click_{n} / show_{n} * (1 - click_{n} / show_{n}) / show_{n} + 3.8416 / (4 * show_{n} * show_{n}))) / (1 + 3.8416 / show_{n})
       END AS wilson_ctr_{n}""" for n in (1, 3, 7, 14, 30)) + """
FROM c
"""

CATEGORY_INDEX_SQL = """
WITH stacked AS (
  UNPIVOT (SELECT sex, bd_consum, bd_marriage, bd_subconsum, sys, start_period_d7, start_period_d14,
                  start_period_d30, city_level, sjp, tag_type FROM push_features)
  ON COLUMNS(*) INTO NAME "column" VALUE "value"
),
counts AS (SELECT "column", "value", count(*) AS rows FROM stacked WHERE "value" IS NOT NULL GROUP BY ALL)
SELECT "column", "value", rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, "value") - 1 AS INTEGER) AS index
FROM counts
"""

CTR_WILSON_AUC_SQL = """
WITH r AS (SELECT label, wilson_ctr_7 AS s FROM push_features WHERE label IN (0, 1) AND wilson_ctr_7 IS NOT NULL),
g AS (SELECT s, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM r GROUP BY s),
c AS (SELECT s, p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g),
t AS (SELECT sum(p) AS pos, sum(n) AS neg, sum(p * below + 0.5 * p * n) AS wins FROM c)
SELECT (SELECT count(*) FROM r) AS rows, (SELECT count(*) FROM r WHERE label = 1) AS positives,
       CASE WHEN pos = 0 OR neg = 0 THEN NULL ELSE wins / (pos * neg) END AS auc
FROM t
"""

CTR_TRAINING_ROWS_SQL = """
SELECT hdid, doc_id, dt, label, CASE WHEN dt = '2024-04-19' THEN 'test' ELSE 'train' END AS split
FROM push_features
WHERE title_length IS NOT NULL AND label IS NOT NULL
  AND dt IN ('2024-04-29', '2024-04-23', '2024-04-16', '2024-04-09', '2024-04-02', '2024-04-19')
"""

DAY_PARTITION_OVERWRITE_SQL = """
SELECT hdid, doc_id, label, dt FROM push_features WHERE dt <> '2024-04-29' OR label = 1
"""
