"""CSV graphs bring every text back as it was."""

from __future__ import annotations

from audience_engine.sources.graph_csv import read_graph_csv, write_graph_csv

# made up to hold everything that a CSV dialect could change
ODD = ["", " ", " a ", "\tb\n", "a,b", '"', '""', 'a"b', '"a"', "\\", 'a\\"', "a\\,b", "line\nbreak", "line\r\nbreak", "cr\r", "#x", "null", "​", "﻿",
       "\U0001f600|", "é", "\x00", "'", "src", "1.0"]


def test_texts_survive(spark, tmp_path):
    vertices = spark.createDataFrame([("uid:" + t, t) for t in ODD], "vertices string, types string")
    edges = spark.createDataFrame([("uid:" + a, "uid:" + b, a) for a, b in zip(ODD, ODD[1:])] + [("uid:a,b", "absent", "x")],
                                  "src string, dst string, conn string")
    paths = [str(tmp_path / name) for name in ("vertices", "edges")]
    write_graph_csv(vertices, edges, *paths)
    found = read_graph_csv(spark, *paths)
    assert sorted(map(tuple, found.collect())) == sorted(("uid:" + a, a, a, "uid:" + b, b) for a, b in zip(ODD, ODD[1:]))
