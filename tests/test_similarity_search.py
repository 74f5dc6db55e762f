"""Nearest items, near-identical nicknames and word vectors against plain Python."""

from __future__ import annotations

import math
import operator
import random

import numpy as np
import pyarrow as pa

from audience_engine.operators.models import train_word2vec
from audience_engine.plans import lookalike


def cosine(a, b):
    length = math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(x * x for x in b))
    return sum(x * y for x, y in zip(a, b)) / length if length else 0.0


def test_word_vectors_learned_in_several_tasks_keep_neighbours_close(spark):
    rng = random.Random(3)
    topics = [[f"{t}{i}" for i in range(8)] for t in "ab"]
    lists = spark.createDataFrame([(rng.choices(topics[i % 2], k=12),) for i in range(2000)], "items array<string>")
    model = train_word2vec(lists, "items", 5, 1, lists_per_task=500)
    assert model.getOrDefault("numPartitions") == 4 and model.getOrDefault("maxIter") == 3
    v = {r["word"]: list(r["vector"]) for r in model.getVectors().collect()}
    mean = lambda pairs: sum(cosine(v[a], v[b]) for a, b in pairs) / len(pairs)
    together = [(a, b) for t in topics for a in t for b in t if a < b]
    apart = [(a, b) for a in topics[0] for b in topics[1]]
    assert mean(together) > mean(apart) + 0.2


def test_categories_and_apps_place_a_group(spark):
    def centroids(**changed):
        base = dict.fromkeys(lookalike.CATEGORY_DEFAULTS, "x") | {"sjp": "s", "applists": "a|b"} | dict.fromkeys(lookalike.VECTOR_COLUMNS, 1)
        rows = [base | {"mate_id": "g1"} | changed, base | {"mate_id": "g2", "sex": "y", "applists": "c"}, base | {"mate_id": "g3"}]
        vectors = lookalike.profile_vectors(spark.createDataFrame(rows))
        return {r["mate_id"]: r["centroid"] for r in lookalike.group_centroids(vectors).collect()}

    same = centroids()
    assert same["g1"] == same["g3"] != same["g2"]
    for changed in ({"sex": "y"}, {"applists": "c"}):
        other = centroids(**changed)
        assert math.dist(other["g1"], other["g3"]) > 0.5 and math.dist(other["g1"], other["g2"]) < math.dist(same["g1"], same["g2"])


def test_buckets_of_given_planes(spark):
    rng = random.Random(4)
    planes = [[0.6, 0.8, 0.0], [0.0, -1.0, 0.0], [0.36, 0.48, 0.8]]
    points = {f"g{i:02}": [rng.uniform(-1, 1) for _ in range(3)] for i in range(60)} | {"same": [0.0, 0.0, 0.0], "zero": [0.0, -0.0, 0.0]}
    plain = {g: [math.floor(sum(x * y for x, y in zip(v, p)) / 0.2) for p in planes] for g, v in points.items()}
    df = spark.createDataFrame([*points.items(), ("none", None)], "mate_id string, centroid array<double>")
    found = {r.mate_id: r.b for r in df.select("mate_id", lookalike.lsh_buckets("centroid", planes).alias("b")).collect()}
    assert found == plain | {"none": [None] * 3}
    seeds = df.where("mate_id > 'g3'")
    pairs = lookalike.plane_matches(df, seeds, planes, limit=0.9).collect()
    expected = {(a, b) for a in points for b in points if b > "g3" and math.dist(points[a], points[b]) < 0.9
                and any(x == y for x, y in zip(plain[a], plain[b]))}
    assert len(pairs) == len(expected) and {(r.idA, r.idB) for r in pairs} == expected
