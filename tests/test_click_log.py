"""The hourly click table does not depend on how the log arrives."""

from __future__ import annotations

import datetime

from audience_engine.streaming.document_clicks import add_clicks, follow_click_log, hourly_clicks

SCHEMA = "hdid string, doc_id string, click_ts timestamp_ntz, source string, dwell_ms bigint, dt string"


def test_late_and_repeated_clicks(spark, tmp_path):
    at = lambda day, hour: datetime.datetime(2024, 1, day, hour, 30)
    first = [("a", "x", at(1, 5), "push", 1, "2024-01-01"), ("b", "x", at(1, 5), None, None, "2024-01-01"),
             ("a", None, at(1, 5), "push", 1, "2024-01-01"), ("a", "x", at(1, 5), "push", 1, "2024-01-01")]
    later = [("a", "x", at(1, 5), "feed", 1, "2024-01-03"), ("b", "x", at(1, 5), None, None, "2024-01-01"), (None, "y", at(3, 0), "push", 0, "2024-01-03")]
    log, folder = str(tmp_path / "log"), str(tmp_path / "out")
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "empty"))
    assert follow_click_log(spark, str(tmp_path / "empty"), str(tmp_path / "none")).count() == 0
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(log)
    assert [tuple(r) for r in follow_click_log(spark, log, folder, 1).collect()] == [("2024-01-01 05", "x", 2, 1, 2)]
    spark.createDataFrame(later, SCHEMA).coalesce(2).write.mode("append").parquet(log)
    expected = [("2024-01-01 05", "x", 3, 1, 2), ("2024-01-03 00", "y", 1, 1, 0)]
    for _ in range(2):  # the second run finds nothing new
        assert sorted(map(tuple, follow_click_log(spark, log, folder, 1).collect())) == expected
    add_clicks(spark.createDataFrame(first, SCHEMA), 0, folder)  # a batch run again after a failure
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/hours").drop("click_day").collect())) == expected
    assert sorted(map(tuple, hourly_clicks(spark.createDataFrame(first + later, SCHEMA).where("doc_id IS NOT NULL")).collect())) == expected
