"""Device churn jobs over the daily churn feature snapshots.

The churn model learns from four snapshots of one month, is tested on the snapshot
thirty days later, and is applied 46 days after its training day.  The watched
categories of a device (a comma list) can be encoded against a per-day tag
vocabulary.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.columns import split_tokens
from audience_engine.operators.models import ClassifierSpec, feature_importances
from audience_engine.operators.relational import build_id_index
from audience_engine.operators.sampling import bernoulli_sample, downsample_negatives
from audience_engine.plans.ctr import score_day
from audience_engine.plans.training import TrainResult, load_or_train, train_evaluate
from audience_engine.session import materialize, output_path
from audience_engine.sources.models import shift_day
from audience_engine.sources.sinks import overwrite_partition, write_table
from audience_engine.sources.tables import read_table

DEFAULT_TRAIN_DAY = "2024-03-14"
DEFAULT_SCORE_DAY = "2024-04-29"
MODEL_LAG_DAYS = 46
TRAIN_OFFSETS = (0, -2, -6, -8)
TEST_OFFSET = 30
SAMPLE_SEED = 31
NEGATIVE_SEED = 32

CATEGORICALS = ["sex", "bd_consum", "bd_marriage", "bd_subconsum", "sys", "start_period_d7", "start_period_d14",
                "start_period_d30", "city_level", "sjp"]
_FAMILIES = ["start_cnt", "active_days", "total_watch_dr", "avg_watch_dr", "search_cnt", "consume_cnt",
             "channel_msg_cnt", "consume_money", "cancel_cnt", "subscribe_cnt", "exposure_cnt", "click_cnt",
             "push_click_cnt", "push_click_day"]
NUMERICS = [f"{f}_{w}" for f in _FAMILIES for w in ("d1", "d3", "d7", "d14", "d30")] + ["live_cnt"]


def churn_spec() -> ClassifierSpec:
    return ClassifierSpec(label="label", categoricals=CATEGORICALS, numerics=NUMERICS, pca_k=50, model="gbt",
                          max_depth=5, max_iter=20)


# ---------------------------------------------------------------- operators on DataFrames

def training_rows(features: DataFrame, day: str) -> DataFrame:
    """The four training snapshots (split 'train') and the day thirty days later ('test')."""
    train_days = [shift_day(day, o) for o in TRAIN_OFFSETS]
    test_day = shift_day(day, TEST_OFFSET)
    rows = features.where(F.col("dt").isin(train_days + [test_day]))
    return rows.withColumn("split", F.when(F.col("dt") == test_day, "test").otherwise("train"))


def tag_tokens(col: str = "biz_watch_d30_top5"):
    """Verbatim comma-separated tags, empty ones dropped; null gives no tags."""
    return split_tokens(col, ",")


def tag_vocabulary(features: DataFrame, day: str) -> DataFrame:
    """Distinct tags of one day, indexed 0..n-1 in code-point order: ``(tag, index)``."""
    tags = (features.where((F.col("dt") == day) & F.col("biz_watch_d30_top5").isNotNull())
            .select(F.explode(tag_tokens()).alias("tag")))
    return build_id_index(tags, "tag", "index")


def multi_hot_slots(rows: DataFrame, vocabulary: DataFrame, keep=("hdid",)) -> DataFrame:
    """Sorted distinct vocabulary slots of each row's tags; unknown tags are ignored.

    Every row keeps its identity (repeats stay separate) through a row number taken
    once on the checkpointed input.
    """
    numbered = materialize(rows.select(*keep, "biz_watch_d30_top5").withColumn("_row", F.monotonically_increasing_id()))
    tokens = numbered.select("_row", F.explode(tag_tokens()).alias("tag"))
    slots = (tokens.join(vocabulary, "tag").groupBy("_row")
             .agg(F.sort_array(F.collect_set(F.col("index").cast("int"))).alias("tag_slots")))
    return (numbered.join(slots, "_row", "left")
            .select(*keep, F.coalesce("tag_slots", F.array().cast("array<int>")).alias("tag_slots")))


# ---------------------------------------------------------------- jobs over an input folder

def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "churn_features")


def run_churn_training_rows(spark: SparkSession, tables_dir: str, day: str = DEFAULT_TRAIN_DAY) -> DataFrame:
    return training_rows(_features(spark, tables_dir), day).select("hdid", "dt", "label", "split")


def run_tag_vocabulary(spark: SparkSession, tables_dir: str, day: str = DEFAULT_TRAIN_DAY) -> DataFrame:
    return tag_vocabulary(_features(spark, tables_dir), day)


def run_churn_tag_multi_hot(spark: SparkSession, tables_dir: str, day: str = DEFAULT_TRAIN_DAY) -> DataFrame:
    feats = _features(spark, tables_dir)
    vocab = tag_vocabulary(feats, day)
    return multi_hot_slots(feats.where(F.col("dt") == day), vocab)


def run_bernoulli_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.5,
                         seed: int = SAMPLE_SEED) -> DataFrame:
    return bernoulli_sample(_features(spark, tables_dir), fraction, seed).select("hdid", "label", "dt")


def _train(spark: SparkSession, tables_dir: str, day: str, job: str, spec: ClassifierSpec, scores_table: str) -> TrainResult:
    """Fit on four snapshots (half sample, negatives at 0.8x positives), test thirty days later.

    Writes the test-day scores into that day's partition.
    """
    rows = training_rows(_features(spark, tables_dir), day)

    def rebalance(df: DataFrame):
        half = bernoulli_sample(df, 0.5, SAMPLE_SEED)
        kept, frac = downsample_negatives(half, "label", 0.8, NEGATIVE_SEED)
        return kept, {"sample_fraction": 0.5, "negative_fraction": frac}

    result = train_evaluate(spark, tables_dir, job, day, spec, rows.where("split = 'train'"), rows.where("split = 'test'"),
                            rebalance, keys=["hdid"])
    scores = result.test_scores.select("hdid", "label", F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                                       F.col("p1").alias("probability"))
    overwrite_partition(scores, output_path(spark, tables_dir, scores_table), {"dt": shift_day(day, TEST_OFFSET)})
    return result


def run_churn_train(spark: SparkSession, tables_dir: str, day: str = DEFAULT_TRAIN_DAY) -> DataFrame:
    """Fit and test boosted trees; also writes the importance of every input slot of the model."""
    result = _train(spark, tables_dir, day, "churn_model", churn_spec(), "churn_test_scores")
    importances = spark.createDataFrame(feature_importances(result.model), "slot int, importance double")
    write_table(importances, output_path(spark, tables_dir, "churn_model", f"dt={day}", "importances"))
    return result.metrics


def run_churn_mlp_train(spark: SparkSession, tables_dir: str, day: str = DEFAULT_TRAIN_DAY) -> DataFrame:
    """Fit and test a neural network on the rows and components that the boosted trees see."""
    spec = replace(churn_spec(), model="mlp", hidden_layers=(280, 140), max_iter=50)
    return _train(spark, tables_dir, day, "churn_mlp_model", spec, "churn_mlp_test_scores").metrics


def _churn_model(spark: SparkSession, tables_dir: str, day: str) -> PipelineModel:
    return load_or_train(spark, tables_dir, "churn_model", day, lambda: run_churn_train(spark, tables_dir, day))


def run_churn_score(spark: SparkSession, tables_dir: str, day: str = DEFAULT_SCORE_DAY,
                    lag_days: int = MODEL_LAG_DAYS) -> DataFrame:
    """Score a day with the model trained ``lag_days`` earlier; overwrite the day's scores."""
    model = _churn_model(spark, tables_dir, shift_day(day, -lag_days))
    rows = _features(spark, tables_dir).where(F.col("dt") == day)
    return score_day(spark, tables_dir, model, rows, ["hdid"], "churn_scores", day, NUMERICS)


def run_churn_feature_importance(spark: SparkSession, tables_dir: str, day: str = DEFAULT_TRAIN_DAY) -> DataFrame:
    model = _churn_model(spark, tables_dir, day)
    return spark.createDataFrame(feature_importances(model), "slot int, importance double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHURN_TRAINING_ROWS_SQL = """
SELECT hdid, dt, label, CASE WHEN dt = '2024-04-13' THEN 'test' ELSE 'train' END AS split
FROM churn_features WHERE dt IN ('2024-03-14', '2024-03-12', '2024-03-08', '2024-03-06', '2024-04-13')
"""

TAG_VOCABULARY_SQL = """
WITH tags AS (
  SELECT DISTINCT unnest(string_split(biz_watch_d30_top5, ',')) AS tag
  FROM churn_features WHERE dt = '2024-03-14' AND biz_watch_d30_top5 IS NOT NULL
)
SELECT tag, CAST(row_number() OVER (ORDER BY tag) - 1 AS INTEGER) AS index FROM tags WHERE tag <> ''
"""

CHURN_TAG_MULTI_HOT_SQL = """
WITH vocab AS (""" + TAG_VOCABULARY_SQL + """),
rows AS (SELECT row_number() OVER () AS rid, hdid, biz_watch_d30_top5 AS l FROM churn_features WHERE dt = '2024-03-14'),
toks AS (SELECT rid, unnest(string_split(coalesce(l, ''), ',')) AS tag FROM rows),
slots AS (SELECT rid, list_sort(list_distinct(list(index))) AS s FROM toks JOIN vocab USING (tag) GROUP BY rid)
SELECT hdid, coalesce(s, CAST([] AS INTEGER[])) AS tag_slots FROM rows LEFT JOIN slots USING (rid)
"""
