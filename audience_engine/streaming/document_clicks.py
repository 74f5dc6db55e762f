"""Hourly clicks per document, kept up to date as the click log arrives.

Clicks can arrive days late, and the same click can be logged twice far apart, so no
watermark could bound the state of a plain streaming aggregation without losing rows.
Instead every batch adds its clicks to a table by day of click, and recomputes the hours of
the days that it touched.  Both writes replace whole partitions, so a batch that is run
again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.sources.sinks import path_exists


def _replace_partitions(rows: DataFrame, path: str, by: list[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def hourly_clicks(clicks: DataFrame) -> DataFrame:
    """``(hour, doc_id, clicks, push_clicks, devices)``; rows equal in every column count once."""
    return (clicks.distinct().groupBy(F.date_format("click_ts", "yyyy-MM-dd HH").alias("hour"), "doc_id")
            .agg(F.count("*").alias("clicks"), F.count_if(F.col("source") == "push").alias("push_clicks"),
                 F.count_distinct("hdid").alias("devices")))


def add_clicks(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add one batch to the tables of ``folder``; repeating it has no effect."""
    spark = batch.sparkSession
    day = F.date_format("click_ts", "yyyy-MM-dd")
    clicks = batch.where("doc_id IS NOT NULL").distinct().withColumns({"click_day": day, "batch": F.lit(f"b{batch_id}")})
    clicks.persist()
    days = [row["click_day"] for row in clicks.select("click_day").distinct().collect()]  # a few days, whatever the number of clicks
    if days:
        _replace_partitions(clicks, f"{folder}/clicks", ["click_day", "batch"])
        touched = spark.read.schema(clicks.schema).parquet(f"{folder}/clicks").where(F.col("click_day").isin(days))
        hours = hourly_clicks(touched.drop("click_day", "batch"))
        _replace_partitions(hours.withColumn("click_day", F.substring("hour", 1, 10)), f"{folder}/hours", ["click_day"])
    clicks.unpersist()


def follow_click_log(spark: SparkSession, log: str, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Process all files of the click log that have not been seen yet, and return the hourly table.

    ``folder`` keeps the tables and the progress; a later or restarted run goes on from there.
    """
    schema = spark.read.parquet(log).schema
    (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(log)
     .writeStream.foreachBatch(lambda batch, batch_id: add_clicks(batch, batch_id, folder))
     .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination())
    hours = "hour string, doc_id string, clicks bigint, push_clicks bigint, devices bigint"
    if not path_exists(spark, f"{folder}/hours"):  # no click yet
        return spark.createDataFrame([], hours)
    return spark.read.schema(hours).parquet(f"{folder}/hours").drop("click_day")
