"""Account fraud jobs over the daily risk feature snapshots and payment orders.

Training uses the day's labelled rows plus the fraud positives of 90 days earlier,
keeps only accounts whose id is a positive 64-bit integer, derives three ratios and
removes duplicate rows.  Scoring covers the valid accounts that placed a payment
order on the day.  A simple failure-rate rule and the status-code TF-IDF weights
are reported alongside.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.columns import days_since, safe_ratio, split_tokens, strip_ws, valid_numeric_id
from audience_engine.operators.metrics import roc_auc, threshold_sweep
from audience_engine.operators.models import ClassifierSpec, TokenListFeature, build_pipeline, feature_importances
from audience_engine.operators.relational import restrict_to_keys
from audience_engine.operators.sampling import downsample_negatives, train_test_split
from audience_engine.plans.training import model_store, with_p1
from audience_engine.session import materialize, output_path
from audience_engine.sources.models import shift_day
from audience_engine.sources.sinks import overwrite_partition, write_report, write_table
from audience_engine.sources.tables import read_table

DEFAULT_DAY = "2024-04-29"
BACKFILL_DAYS = 90
SPLIT_SEED = 11
NEGATIVE_SEED = 12
THRESHOLDS = (0.7, 0.8, 0.9)

STORED_NUMERICS = ["cnt_90", "day_90", "sid_90", "sid_all_90", "avg_sid_cnt_90", "avg_sid_90", "sub_cnt",
                   "cont_d_90", "cont_all_90", "avg_cont_90", "gift_cnt_90", "sum_90", "stddev_90", "avg_90",
                   "alldt_90", "amount_90", "avg_amount_90", "stddev_amount_90", "chid_90", "paymethod_90",
                   "userip_90", "max_cnt_90", "avg_cnt_90", "no_active_90", "no_active_pay_90", "max_cnt", "avg_cnt",
                   "avg_delta_time", "avg_all_90", "stddev_all_90", "max_device_cnt", "avg_device_cnt",
                   "stdev_device_cnt", "appid_cnt", "buyerid_cnt", "hdid_cnt", "apporderid_cnt", "fail_rate"]
RENAMED = {"max_ip_cnt": "max_ip_cnts", "avg_ip_cnt": "avg_ip_cnts", "stdev_ip_cnt": "stdev_ip_cnts"}
RATIOS = ["avg_chid_times_90", "avg_method_times_90", "buyer_pay_ratio"]
MODEL_NUMERICS = STORED_NUMERICS + list(RENAMED.values()) + ["reg_day"] + RATIOS
TEXT_COLUMNS = ["uid", "label", "statuscode_list", "appid_list", "is_nick_modify", "has_idnumber"]


def fraud_spec() -> ClassifierSpec:
    return ClassifierSpec(
        label="label", categoricals=["is_nick_modify", "has_idnumber"], numerics=MODEL_NUMERICS,
        token_lists=[TokenListFeature("statuscode_list", ",", 10), TokenListFeature("appid_list", ",", 10)],
        model="gbt", max_depth=5, max_iter=20, fill_numeric_nulls=True)


# ---------------------------------------------------------------- operators on DataFrames

def with_ratios(df: DataFrame) -> DataFrame:
    """The three activity ratios; 0 when an operand is null or the day count is 0."""
    return (df.withColumn("avg_chid_times_90", safe_ratio("chid_90", "alldt_90"))
            .withColumn("avg_method_times_90", safe_ratio("paymethod_90", "alldt_90"))
            .withColumn("buyer_pay_ratio", safe_ratio("buyerid_cnt", "alldt_90")))


def training_rows(features: DataFrame, day: str, backfill_days: int = BACKFILL_DAYS) -> DataFrame:
    """Today's labelled valid accounts plus the positives of ``backfill_days`` earlier, de-duplicated."""
    back = shift_day(day, -backfill_days)
    rows = features.where(((F.col("dt") == day) & F.col("label").isNotNull())
                          | ((F.col("dt") == back) & (F.col("label") == 1)))
    rows = rows.where(valid_numeric_id("uid"))
    projected = rows.select(*TEXT_COLUMNS, *STORED_NUMERICS,
                            *[F.col(a).alias(b) for a, b in RENAMED.items()], "reg_day")
    return with_ratios(projected).distinct()


def scoring_rows(features: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """The day's rows of valid accounts with a payment order that day, with account age and ratios."""
    payers = orders.where(F.col("dt") == day.replace("-", "")).select(F.col("userid").alias("uid"))
    rows = restrict_to_keys(features.where((F.col("dt") == day) & valid_numeric_id("uid")), payers, "uid")
    rows = rows.withColumn("reg_day", days_since("regtime", day))
    for a, b in RENAMED.items():
        rows = rows.withColumnRenamed(a, b)
    return with_ratios(rows)


def status_code_tf_idf(features: DataFrame, day: str) -> DataFrame:
    """Per (row, distinct status code): term count and tf * ln((N + 1) / (df + 1))."""
    rows = materialize(features.where(F.col("dt") == day).select("uid", "statuscode_list")
                       .withColumn("_row", F.monotonically_increasing_id()))
    n_docs = rows.count()
    tokens = rows.select("_row", "uid", F.explode(split_tokens("statuscode_list", "[,|]", lower=True)).alias("token"))
    tf = tokens.groupBy("_row", "uid", "token").agg(F.count("*").alias("tf"))
    df_ = tf.groupBy("token").agg(F.count("*").alias("df"))
    weight = F.col("tf") * F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))
    return tf.join(df_, "token").select("uid", "token", "tf", weight.alias("weight"))


def payment_features(orders: DataFrame, day: str, days: int = 90) -> DataFrame:
    """What each valid account paid, and how often it failed to, over the ``days`` up to ``day``."""
    first, last = (shift_day(day, -back, out_fmt="%Y%m%d") for back in (days - 1, 0))
    rows = (orders.where((F.col("dt") >= first) & (F.col("dt") <= last) & valid_numeric_id("userid"))
            .withColumn("uid", strip_ws("userid")).withColumn("amount", F.when(F.col("status") == "paid", F.col("amount"))))
    # Orders of a day come first, so that a hot account's orders are added up before they meet.
    busiest = rows.groupBy("uid", "dt").count().groupBy("uid").agg(
        F.count("*").alias("days"), F.max("count").alias("max_day_orders"), F.max("dt").alias("latest"))
    methods = rows.select("uid", "pay_method").distinct().groupBy("uid").agg(F.count("pay_method").alias("methods"))
    totals = rows.groupBy("uid").agg(
        F.count("*").alias("orders"), F.count_if(F.col("status") == "failed").alias("failed"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid"),
        F.avg("amount").alias("mean_paid"), F.stddev_samp("amount").alias("stddev_paid"))
    return totals.join(busiest, "uid").join(methods, "uid").select(
        "uid", "orders", "days", "max_day_orders", "methods", "failed", (F.col("failed") / F.col("orders")).alias("fail_rate"),
        "paid", "mean_paid", "stddev_paid", F.datediff(F.lit(day).cast("date"), F.to_date("latest", "yyyyMMdd")).alias("idle_days"),
        F.lit(day).alias("dt"))


def rule_sweep(features: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    rows = features.where(F.col("label").isNotNull() & F.col("fail_rate").isNotNull())
    return threshold_sweep(rows, "label", "fail_rate", thresholds)


# ---------------------------------------------------------------- jobs over an input folder

def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "risk_features")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pay_orders").select("userid", "dt")


def run_fraud_training_rows(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return training_rows(_features(spark, tables_dir), day)


def run_fraud_scoring_rows(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    rows = scoring_rows(_features(spark, tables_dir), _orders(spark, tables_dir), day)
    return rows.select("uid", "dt", "reg_day", *RATIOS)


def run_account_payment_features(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Payment behaviour of every account over 90 days; replaces the day's features."""
    features = payment_features(read_table(spark, tables_dir, "pay_orders"), day)
    target = overwrite_partition(features, output_path(spark, tables_dir, "account_payment_features"), {"dt": day})
    return spark.read.parquet(target).withColumn("dt", F.lit(day))


def run_status_code_tf_idf(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return status_code_tf_idf(_features(spark, tables_dir), day)


def run_fraud_rule_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_sweep(_features(spark, tables_dir).select("label", "fail_rate")).select(
        "threshold", "rows", "actual_positives", "predicted_positives", "tp", "fp", "tn", "fn",
        "accuracy", "precision", "recall")


def run_train_test_split(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    rows = training_rows(_features(spark, tables_dir), day)
    return train_test_split(rows, 0.7, SPLIT_SEED).select("uid", "label", "split")


def run_fraud_train(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Fit on a 70% split (negatives at up to 200x positives), sweep thresholds on the 30%
    holdout, save the model, score every input row into the day's partition."""
    rows = materialize(train_test_split(training_rows(_features(spark, tables_dir), day), 0.7, SPLIT_SEED))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    fit_rows, frac = downsample_negatives(train, "label", 200.0, NEGATIVE_SEED)
    fit_rows = materialize(fit_rows)
    if fit_rows.isEmpty():
        raise ValueError(f"fraud_model: no training rows for {day}")
    model = build_pipeline(fraud_spec()).fit(fit_rows)
    model_store(spark, tables_dir).save(model, "fraud_model", day)
    base = output_path(spark, tables_dir, "fraud_model", f"dt={day}")
    holdout = with_p1(model, test)
    sweep = threshold_sweep(holdout, "label", "p1", THRESHOLDS)
    auc = roc_auc(holdout, "label", "p1")
    result = sweep.select("threshold", "rows", "tp", "fp", "tn", "fn", "precision", "recall",
                          F.lit(auc).cast("double").alias("auc"))
    write_table(result, f"{base}/holdout_sweep")
    scored = with_p1(model, rows)
    overwrite_partition(scored.select("uid", "label", F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0)
                                      .alias("prediction"), F.col("p1").alias("probability")),
                        output_path(spark, tables_dir, "fraud_train_scores"), {"dt": day})
    total, encoded = rows.count(), scored.count()
    write_table(spark.createDataFrame(feature_importances(model), "slot int, importance double"),
                f"{base}/importances")
    filled = rows.where(" OR ".join(f"{c} IS NULL" for c in MODEL_NUMERICS)).count()
    write_report(spark, f"{base}/report", {"negative_fraction": frac, "input_rows": total,
                                           "rows_with_null_numeric_filled": filled,
                                           "rows_dropped_unencodable": total - encoded,
                                           "holdout_rows_dropped_unencodable": test.count() - holdout.count()})
    return spark.read.parquet(f"{base}/holdout_sweep")


def _latest_model(spark: SparkSession, tables_dir: str, day: str) -> PipelineModel:
    store = model_store(spark, tables_dir)
    dated = store.latest_on_or_before("fraud_model", day)
    if dated is None:
        run_fraud_train(spark, tables_dir, day)
        dated = day
    return store.load(PipelineModel, "fraud_model", dated)


def run_fraud_score(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Score the valid payers of the day with the latest model on or before it; overwrite the day."""
    model = _latest_model(spark, tables_dir, day)
    rows = scoring_rows(_features(spark, tables_dir), _orders(spark, tables_dir), day)
    scored = with_p1(model, rows).select("uid", F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                                         F.col("p1").alias("probability"))
    target = overwrite_partition(scored, output_path(spark, tables_dir, "fraud_scores"), {"dt": day})
    return spark.read.parquet(target).withColumn("dt", F.lit(day))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID_UID = """regexp_full_match(trim(uid, ' \t\n\r'), '[0-9]+')
  AND TRY_CAST(trim(uid, ' \t\n\r') AS DECIMAL(38, 0)) BETWEEN 1 AND 9223372036854775807"""

_RATIOS_SQL = """
  CASE WHEN chid_90 IS NULL OR alldt_90 IS NULL OR alldt_90 = 0 THEN 0.0 ELSE chid_90 / alldt_90 END AS avg_chid_times_90,
  CASE WHEN paymethod_90 IS NULL OR alldt_90 IS NULL OR alldt_90 = 0 THEN 0.0 ELSE paymethod_90 / alldt_90 END
    AS avg_method_times_90,
  CASE WHEN buyerid_cnt IS NULL OR alldt_90 IS NULL OR alldt_90 = 0 THEN 0.0 ELSE buyerid_cnt / alldt_90 END
    AS buyer_pay_ratio"""

FRAUD_TRAINING_ROWS_SQL = """
SELECT DISTINCT uid, label, statuscode_list, appid_list, is_nick_modify, has_idnumber, """ + ", ".join(
    STORED_NUMERICS) + """, max_ip_cnt AS max_ip_cnts, avg_ip_cnt AS avg_ip_cnts, stdev_ip_cnt AS stdev_ip_cnts,
  reg_day,""" + _RATIOS_SQL + """
FROM risk_features
WHERE ((dt = '2024-04-29' AND label IS NOT NULL) OR (dt = '2024-01-30' AND label = 1)) AND """ + _VALID_UID

FRAUD_SCORING_ROWS_SQL = """
SELECT uid, dt,
  CASE WHEN TRY_STRPTIME(regtime, '%Y-%m-%d %H:%M:%S') IS NULL THEN NULL
       ELSE CAST(date_diff('day', CAST(TRY_STRPTIME(regtime, '%Y-%m-%d %H:%M:%S') AS DATE), DATE '2024-04-29')
                 AS INTEGER) END AS reg_day,""" + _RATIOS_SQL + """
FROM risk_features r
WHERE dt = '2024-04-29' AND """ + _VALID_UID + """
  AND EXISTS (SELECT 1 FROM pay_orders p WHERE p.dt = '20240429' AND p.userid = r.uid)
"""

ACCOUNT_PAYMENT_FEATURES_SQL = """
WITH o AS (
  SELECT *, regexp_replace(userid, '^\\s+|\\s+$', '', 'g') AS account, count(*) OVER (PARTITION BY account, dt) AS day_orders
  FROM pay_orders WHERE dt BETWEEN '20240131' AND '20240429' AND """ + _VALID_UID.replace("uid", "userid") + """
)
SELECT account AS uid, count(*) AS orders, count(DISTINCT dt) AS days, max(day_orders) AS max_day_orders, count(DISTINCT pay_method) AS methods,
       count_if(status = 'failed') AS failed, failed / orders AS fail_rate, coalesce(sum(amount) FILTER (status = 'paid'), 0) AS paid,
       avg(amount) FILTER (status = 'paid') AS mean_paid, stddev_samp(amount) FILTER (status = 'paid') AS stddev_paid,
       date_diff('day', CAST(strptime(max(dt), '%Y%m%d') AS DATE), DATE '2024-04-29') AS idle_days, '2024-04-29' AS dt
FROM o GROUP BY account
"""

STATUS_CODE_TF_IDF_SQL = """
WITH rows AS (SELECT row_number() OVER () AS rid, uid, statuscode_list FROM risk_features WHERE dt = '2024-04-29'),
n AS (SELECT count(*) AS n FROM rows),
toks AS (SELECT rid, uid, unnest(regexp_split_to_array(lower(coalesce(statuscode_list, '')), '[,|]')) AS token FROM rows),
tf AS (SELECT rid, uid, token, count(*) AS tf FROM toks WHERE token <> '' GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token)
SELECT uid, token, tf, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (token), n
"""

FRAUD_RULE_THRESHOLD_SWEEP_SQL = """
WITH r AS (SELECT label, fail_rate FROM risk_features WHERE label IS NOT NULL AND fail_rate IS NOT NULL),
t AS (SELECT unnest([0.7, 0.8, 0.9]) AS threshold),
c AS (
  SELECT threshold, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS actual_positives,
         count(*) FILTER (WHERE fail_rate >= threshold) AS predicted_positives,
         count(*) FILTER (WHERE label = 1 AND fail_rate >= threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND fail_rate >= threshold) AS fp,
         count(*) FILTER (WHERE label = 0 AND fail_rate < threshold) AS tn,
         count(*) FILTER (WHERE label = 1 AND fail_rate < threshold) AS fn
  FROM r, t GROUP BY threshold
)
SELECT CAST(threshold AS DOUBLE) AS threshold, rows, actual_positives, predicted_positives, tp, fp, tn, fn,
       CASE WHEN rows = 0 THEN NULL ELSE (tp + tn) / rows END AS accuracy,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
FROM c
"""
