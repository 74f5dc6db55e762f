"""Treatment-response jobs over the exposure snapshots.

Inactive devices (last active at least three days before the snapshot) are kept
once each, treated rows first and then the earliest day.  The model sees the
device profile, its installed apps and activity reduced to a few components, with
the treatment flag appended after the reduction so that scoring can switch the flag
and read the uplift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators.models import ClassifierSpec, TokenListFeature, complete_rows
from audience_engine.operators.relational import best_row_per_key, equal_groups
from audience_engine.operators.sampling import stratified_sample
from audience_engine.plans.training import load_or_train, train_evaluate, with_p1
from audience_engine.session import materialize, output_path
from audience_engine.sources.sinks import overwrite_partition, write_report
from audience_engine.sources.tables import read_table

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-04-22"
DEFAULT_TEST_DAY = "2024-04-29"
SAMPLE_SEED = 41
STRATUM_RATES = {(1, 1): 1.0, (0, 1): 0.0339, (1, 0): 0.3, (0, 0): 0.00415}
CATEGORICALS = ["bd_consum", "bd_marriage", "bd_subconsum", "bd_age", "sex", "city_level", "sjp", "sys", "age"]
NUMERICS = [f"{f}_{w}" for f in ("start_cnt", "active_days", "total_watch_dr", "consume_cnt", "push_click_cnt")
            for w in ("d7", "d14", "d30")]
LIST_COLUMNS = {"applist": "applists", "event_act_list_d4_d7": "act_d4_d7",
                "event_act_list_d8_d14": "act_d8_d14", "event_act_list_d15_d30": "act_d15_d30"}


def treatment_spec() -> ClassifierSpec:
    return ClassifierSpec(label="label", categoricals=CATEGORICALS, numerics=NUMERICS,
                          token_lists=[TokenListFeature("applists", r"\|", 14)], pca_k=20,
                          post_pca_categoricals=["is_exposure_v2"], model="gbt", max_depth=3, max_iter=20)


# ---------------------------------------------------------------- operators on DataFrames

def prepared(rows: DataFrame) -> DataFrame:
    """Integer treatment flag and list columns with null turned into ''."""
    out = rows.withColumn("is_exposure_v2", F.col("is_exposure_v2").try_cast("int"))
    for src, dst in LIST_COLUMNS.items():
        out = out.withColumn(dst, F.coalesce(F.col(src), F.lit("")))
    return out


def inactive_once(features: DataFrame, start: str, end: str, days: int = 3) -> DataFrame:
    """One row per inactive device: largest treatment flag first (null lowest), then the earliest day.

    Rows still tied are told apart by a hash of all columns, whatever their order in the input.
    """
    rows = features.where((F.col("dt") >= start) & (F.col("dt") <= end)
                          & (F.try_to_date("last_active_dt", "yyyy-MM-dd")
                             <= F.date_sub(F.try_to_date("dt", "yyyy-MM-dd"), days)))
    candidates = prepared(rows)
    return best_row_per_key(candidates, "hdid", [F.col("is_exposure_v2").desc_nulls_last(), F.col("dt").asc(),
                                                 F.xxhash64(*candidates.columns)])


def scored_both_ways(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every row twice, with the treatment flag forced to 1 and to 0: ``(_row, *keep, is_exposure_v2, p1)``.

    Rows are numbered once and scored by one transform, so repeated rows stay apart.
    """
    numbered = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    doubled = numbered.withColumn("is_exposure_v2", F.explode(F.array(F.lit(1), F.lit(0))))
    return materialize(with_p1(model, doubled).select("_row", *keep, "is_exposure_v2", "p1"))


def uplifts(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The two probabilities of each row and their difference: ``(*keep, p_treated, p_control, uplift)``."""
    of_flag = lambda flag: F.max(F.when(F.col("is_exposure_v2") == flag, F.col("p1")))
    paired = scored.groupBy("_row", *keep).agg(of_flag(1).alias("p_treated"), of_flag(0).alias("p_control"))
    return paired.select(*keep, "p_treated", "p_control", (F.col("p_treated") - F.col("p_control")).alias("uplift"))


def uplift_report(rows: DataFrame, groups: int = 10) -> DataFrame:
    """Compare predicted with observed uplift in equal groups of devices, the largest prediction first.

    ``rows`` is ``(hdid, treated, label, uplift)`` with flags 0 and 1.
    """
    ranked = equal_groups(rows, [F.desc("uplift"), F.asc("hdid")], groups, "decile")
    rate = lambda flag: F.avg(F.when(F.col("treated") == flag, F.col("label")))
    # decimals add up exactly, so that equal predictions have equal means
    mean = F.avg(F.col("uplift").cast("decimal(20,18)")).cast("double")
    report = ranked.groupBy("decile").agg(
        F.count("*").alias("devices"), F.count_if(F.col("treated") == 1).alias("treated"), F.count_if(F.col("treated") == 0).alias("control"),
        mean.alias("mean_uplift"), rate(1).alias("treated_rate"), rate(0).alias("control_rate"))
    return report.withColumn("observed_uplift", F.col("treated_rate") - F.col("control_rate"))


# ---------------------------------------------------------------- jobs over an input folder

def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exposure_features")


def run_treatment_training_rows(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                                end: str = DEFAULT_END) -> DataFrame:
    return inactive_once(_features(spark, tables_dir), start, end).select(
        "hdid", "dt", "is_exposure_v2", "label", *LIST_COLUMNS.values())


def run_stratified_sample(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, seed: int = SAMPLE_SEED) -> DataFrame:
    rows = inactive_once(_features(spark, tables_dir), start, end).select("hdid", "dt", "is_exposure_v2", "label")
    return stratified_sample(rows, ["is_exposure_v2", "label"], STRATUM_RATES, seed)


def run_treatment_train(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                        test_day: str = DEFAULT_TEST_DAY) -> DataFrame:
    feats = _features(spark, tables_dir)
    train = inactive_once(feats, start, end).where(F.col("label").isNotNull())
    test = inactive_once(feats, test_day, test_day).where(F.col("label").isNotNull())

    def rebalance(df: DataFrame):
        return stratified_sample(df, ["is_exposure_v2", "label"], STRATUM_RATES, SAMPLE_SEED), {
            "stratum_rates": {f"{k[0]},{k[1]}": v for k, v in STRATUM_RATES.items()}}

    return train_evaluate(spark, tables_dir, "treatment_model", test_day, treatment_spec(), train, test,
                          rebalance).metrics


def _treatment_model(spark: SparkSession, tables_dir: str, day: str) -> PipelineModel:
    return load_or_train(spark, tables_dir, "treatment_model", day, lambda: run_treatment_train(spark, tables_dir, test_day=day))


def run_treatment_score(spark: SparkSession, tables_dir: str, day: str = DEFAULT_TEST_DAY,
                        model_day: str = DEFAULT_TEST_DAY) -> DataFrame:
    """Score every device of the day with the flag forced to 1 and to 0, and store the scores of each flag."""
    model = _treatment_model(spark, tables_dir, model_day)
    rows = prepared(_features(spark, tables_dir).where(F.col("dt") == day))
    ok, bad = complete_rows(rows, NUMERICS)
    scored = scored_both_ways(model, ok, ["hdid"])
    base = output_path(spark, tables_dir, "treatment_scores")
    for flag in (1, 0):
        overwrite_partition(scored.where(F.col("is_exposure_v2") == flag).select("hdid", F.col("p1").alias("probability")),
                            base, {"dt": day, "flag": str(flag)})
    write_report(spark, output_path(spark, tables_dir, "treatment_scores_reports", f"dt={day}"),
                 {"rows_skipped_null_numeric": bad.count()})
    return uplifts(scored, ["hdid"]).withColumn("dt", F.lit(day))


def run_treatment_uplift_report(spark: SparkSession, tables_dir: str, first_day: str = "2024-04-23", last_day: str = DEFAULT_TEST_DAY,
                                model_day: str = DEFAULT_TEST_DAY) -> DataFrame:
    """Do devices with a high predicted uplift respond more to treatment on days after the model's own?"""
    model = _treatment_model(spark, tables_dir, model_day)
    rows = inactive_once(_features(spark, tables_dir), first_day, last_day).where("label IS NOT NULL AND is_exposure_v2 IN (0, 1)")
    ok, bad = complete_rows(rows.withColumn("treated", F.col("is_exposure_v2")), NUMERICS)
    write_report(spark, output_path(spark, tables_dir, "treatment_uplift_reports", f"dt={last_day}"),
                 {"rows_skipped_null_numeric": bad.count()})
    keep = ["hdid", "treated", "label"]
    return uplift_report(uplifts(scored_both_ways(model, ok, keep), keep))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TREATMENT_TRAINING_ROWS_SQL = """
WITH r AS (
  SELECT *, TRY_CAST(is_exposure_v2 AS INTEGER) AS flag FROM exposure_features
  WHERE dt BETWEEN '2024-01-01' AND '2024-04-22'
    AND TRY_CAST(last_active_dt AS DATE) <= CAST(dt AS DATE) - INTERVAL 3 DAY
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hdid ORDER BY flag DESC NULLS LAST, dt) AS rn FROM r)
SELECT hdid, dt, flag AS is_exposure_v2, label, coalesce(applist, '') AS applists,
       coalesce(event_act_list_d4_d7, '') AS act_d4_d7, coalesce(event_act_list_d8_d14, '') AS act_d8_d14,
       coalesce(event_act_list_d15_d30, '') AS act_d15_d30
FROM ranked WHERE rn = 1
"""
