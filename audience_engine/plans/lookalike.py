"""Lookalike audience jobs over the user profile snapshots.

Users belong to audience groups (``mate_id``).  Their activity numerics are min-max
scaled and averaged per group.  The 50 largest groups without a known retention
outcome are then compared with the seed groups (groups with retained users) and
with the centroid of all retained users, exactly within a distance limit and
approximately through random-projection hash buckets.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import (IDF, BucketedRandomProjectionLSH, HashingTF, MinMaxScaler, OneHotEncoder, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.operators.relational import bucket_top_categories, exclude_keys, fill_defaults, top_k
from audience_engine.session import materialize, output_path, store
from audience_engine.sources.sinks import write_table
from audience_engine.sources.tables import read_table

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-04-29"
TOP_K = 50
DISTANCE_LIMIT = 0.5
APP_BUCKETS = 10
LSH_BUCKET_LENGTH = 0.2
LSH_TABLES = 3
LSH_SEED = 61
LSH_DISTANCE_LIMIT = 100000.0

CATEGORY_DEFAULTS = ["sex", "age", "ip_city_level", "bd_consum", "bd_marriage", "bd_subconsum"]
VECTOR_COLUMNS = [f"{f}_{w}" for f in ("start_cnt", "active_days", "total_watch_dr", "consume_cnt")
                  for w in ("d1", "d3", "d7")] + ["live_cnt"]
OUTPUT_COLUMNS = ["hdid", "mate_id", "dt", "is_low_cost_retain", "is_profit_retain", *CATEGORY_DEFAULTS, "sys",
                  "sjp", "live_cnt", "applists", *VECTOR_COLUMNS[:-1]]


# ---------------------------------------------------------------- operators on DataFrames

def user_rows(profiles: DataFrame, ranks: DataFrame, start: str, end: str) -> DataFrame:
    """Grouped users of the period with defaults and handset brands bucketed to the top 30."""
    rows = profiles.where((F.col("dt") >= start) & (F.col("dt") <= end) & F.col("mate_id").isNotNull())
    rows = rows.withColumn("stored_low_cost_retain", F.col("is_low_cost_retain"))
    defaults = {"is_low_cost_retain": 2, "is_profit_retain": 2, "sys": 2, "live_cnt": 1}
    defaults.update({c: "other" for c in CATEGORY_DEFAULTS})
    defaults.update({c: 0 for c in VECTOR_COLUMNS[:-1]})
    rows = fill_defaults(rows, defaults).withColumn("applists", F.coalesce("applist", F.lit("")))
    return bucket_top_categories(rows, "sjp", ranks.select("sjp", "rank"), k=30)


def scaled_vectors(rows: DataFrame) -> DataFrame:
    """Rows with ``vec``: the 13 numerics min-max scaled over all rows (a constant dimension gives 0.5)."""
    stats = rows.agg(*[F.min(c).alias(f"min_{i}") for i, c in enumerate(VECTOR_COLUMNS)],
                     *[F.max(c).alias(f"max_{i}") for i, c in enumerate(VECTOR_COLUMNS)]).first()
    scaled = []
    for i, c in enumerate(VECTOR_COLUMNS):
        lo, hi = stats[f"min_{i}"], stats[f"max_{i}"]
        if lo is None or hi == lo:
            scaled.append(F.lit(0.5))
        else:
            scaled.append((F.col(c).cast("double") - float(lo)) / float(hi - lo))
    return rows.withColumn("vec", F.array(*scaled))


def profile_vectors(rows: DataFrame) -> DataFrame:
    """Rows with ``vec``: numerics, one-hot categories and TF-IDF of hashed apps, min-max scaled over all rows."""
    categories = [*CATEGORY_DEFAULTS, "sjp"]
    typed = rows.withColumns({c: F.col(c).cast("string") for c in categories} | {c: F.col(c).cast("double") for c in VECTOR_COLUMNS})
    if typed.isEmpty():
        return rows.withColumn("vec", F.array().cast("array<double>"))
    indexed, coded = [f"{c}_index" for c in categories], [f"{c}_code" for c in categories]
    stages = [
        StringIndexer(inputCols=categories, outputCols=indexed),
        OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=False),
        RegexTokenizer(inputCol="applists", outputCol="apps", pattern="\\|"),
        HashingTF(inputCol="apps", outputCol="app_counts", numFeatures=APP_BUCKETS),
        IDF(inputCol="app_counts", outputCol="app_weights"),
        VectorAssembler(inputCols=[*VECTOR_COLUMNS, *coded, "app_weights"], outputCol="assembled"),
        MinMaxScaler(inputCol="assembled", outputCol="scaled"),
    ]
    scaled = Pipeline(stages=stages).fit(typed).transform(typed)
    return scaled.select(*rows.columns, vector_to_array("scaled").alias("vec"))


def _mean_vector(size: int) -> list[Column]:
    return [F.avg(F.col("vec")[i]).alias(f"d{i}") for i in range(size)]


def _vector_size(vectors: DataFrame) -> int:
    row = vectors.select(F.size("vec")).first()
    return row[0] if row else len(VECTOR_COLUMNS)


def group_centroids(vectors: DataFrame) -> DataFrame:
    """``(mate_id, centroid array<double>)``: element-wise mean per group, repeats counted."""
    size = _vector_size(vectors)
    agg = vectors.groupBy("mate_id").agg(*_mean_vector(size))
    return agg.select("mate_id", F.array(*[F.col(f"d{i}") for i in range(size)]).alias("centroid"))


def retained_centroid(vectors: DataFrame) -> Column:
    """The mean vector of rows whose stored retention flag is 1, as a literal array column.

    It is one aggregate row with a number for each dimension, so it travels to the tasks inside the plan.
    """
    size = _vector_size(vectors)
    row = vectors.where(F.col("stored_low_cost_retain") == 1).agg(*_mean_vector(size)).first()
    return F.array(*[F.lit(row[f"d{i}"]).cast("double") for i in range(size)])


def group_features(rows: DataFrame) -> DataFrame:
    """``(mate_id, feature, value)``: each group's mean of every min-max scaled feature; means of 0 are left out.

    Features are the numerics, ``COLUMN=VALUE`` for categories and ``app=TOKEN`` for how often
    an app is listed.  Only features that a row has are expanded; for the others it counts as 0.
    """
    apps = F.filter(F.split(F.lower("applists"), r"\|"), lambda app: app != "")
    feature = lambda name, value: F.struct(name.alias("feature"), value.cast("double").alias("x"))
    present = F.concat(
        F.array(*[feature(F.lit(c), F.col(c)) for c in VECTOR_COLUMNS],
                *[feature(F.concat(F.lit(f"{c}="), F.col(c)), F.lit(1)) for c in [*CATEGORY_DEFAULTS, "sjp"]]),
        F.transform(F.array_distinct("apps"), lambda app: feature(
            F.concat(F.lit("app="), app), F.size(F.filter("apps", lambda other: other == app)))))
    sizes = rows.groupBy("mate_id").agg(F.count("*").alias("size"))
    sums = store(rows.withColumn("apps", apps).select("mate_id", F.inline(present)).groupBy("mate_id", "feature")
                 .agg(F.sum("x").alias("total"), F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n")))
    everywhere = F.sum("n") == rows.count()
    ranges = sums.groupBy("feature").agg(F.when(everywhere, F.min("low")).otherwise(0.0).alias("lowest"), F.max("high").alias("highest"))
    scaled = (F.col("total") / F.col("size") - F.col("lowest")) / (F.col("highest") - F.col("lowest"))
    return (sums.join(ranges, "feature").join(sizes, "mate_id").where("highest = lowest OR high > lowest")
            .select("mate_id", "feature", F.when(F.col("highest") == F.col("lowest"), 0.5).otherwise(scaled).alias("value")))


def top_groups(profiles: DataFrame, start: str, end: str, k: int = TOP_K) -> DataFrame:
    """The k groups with most distinct users among groups with no known outcome in the period."""
    known = (profiles.where((F.col("dt") >= start) & (F.col("dt") <= end)
                            & (F.col("is_low_cost_retain").isNotNull() | F.col("is_profit_retain").isNotNull()))
             .select("mate_id").distinct())
    candidates = exclude_keys(profiles.select("mate_id", "hdid"), known, "mate_id")
    reach = candidates.groupBy("mate_id").agg(F.count_distinct("hdid").alias("users"))
    return top_k(reach, [F.col("users").desc(), F.col("mate_id").asc()], k).select(
        "mate_id", "users", F.col("rank").cast("int").alias("rank"))


def euclidean(a: str | Column, b: str | Column) -> Column:
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.sqrt(F.aggregate(F.zip_with(ca, cb, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v))


def exact_matches(candidates: DataFrame, seeds: DataFrame, limit: float) -> DataFrame:
    """Every (candidate, seed) pair with centroid distance strictly below ``limit``.

    An exact range join: a pair closer than ``limit`` differs by less than ``limit``
    in every dimension, so seeds are bucketed by ``floor(x / limit)`` on the first two
    dimensions, each candidate is replicated to its 3 x 3 neighbouring buckets, and the
    equi-join on the bucket is filtered by the exact distance.
    """
    dims = (0, 1)

    def cell(col, i):
        return F.floor(F.col(col)[i] / F.lit(limit)).cast("long")

    seeds_b = seeds.select(F.col("mate_id").alias("idB"), F.col("centroid").alias("cB"),
                           *[cell("centroid", i).alias(f"b{i}") for i in dims])
    shifts = F.array(*[F.array(F.lit(dx), F.lit(dy)) for dx, dy in itertools.product((-1, 0, 1), repeat=2)])
    cands_b = (candidates.select(F.col("mate_id").alias("idA"), F.col("centroid").alias("cA"),
                                 *[cell("centroid", i).alias(f"a{i}") for i in dims])
               .withColumn("_s", F.explode(shifts))
               .select("idA", "cA", *[(F.col(f"a{i}") + F.col("_s")[j]).alias(f"b{i}") for j, i in enumerate(dims)]))
    joined = cands_b.join(seeds_b, [f"b{i}" for i in dims])
    return (joined.withColumn("dist", euclidean("cA", "cB")).where(F.col("dist") < limit)
            .select("idA", "idB", "dist").distinct())


def lsh_buckets(vector: str | Column, planes: Sequence[Sequence[float]], bucket_length: float = LSH_BUCKET_LENGTH) -> Column:
    """For each plane, the bucket ``floor(vector . plane / bucket_length)`` of an array column."""
    column = F.col(vector) if isinstance(vector, str) else vector

    def dot(plane: Sequence[float]) -> Column:
        products = F.zip_with(column, F.array(*[F.lit(float(x)) for x in plane]), lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda s, v: s + v)

    return F.array(*[F.floor(dot(p) / bucket_length) for p in planes])


def plane_matches(candidates: DataFrame, seeds: DataFrame, planes: Sequence[Sequence[float]],
                  bucket_length: float = LSH_BUCKET_LENGTH, limit: float = LSH_DISTANCE_LIMIT) -> DataFrame:
    """As ``lsh_matches``, with given planes, so that runs of different days use the same buckets.

    A pair is returned from the first table where it meets, so none has to be removed later.
    """
    def bucketed(groups: DataFrame, side: str) -> DataFrame:
        return (groups.select(F.col("mate_id").alias(f"id{side}"), F.col("centroid").alias(f"c{side}"),
                              lsh_buckets("centroid", planes, bucket_length).alias(f"all{side}"))
                .select("*", F.posexplode(f"all{side}").alias("table", "bucket")))

    first = F.array_position(F.zip_with("allA", "allB", lambda x, y: x == y), True) - 1
    return (bucketed(candidates, "A").join(bucketed(seeds, "B"), ["table", "bucket"]).where(F.col("table") == first)
            .select("idA", "idB", euclidean("cA", "cB").alias("dist")).where(F.col("dist") < limit))


def lsh_matches(candidates: DataFrame, seeds: DataFrame, bucket_length: float = LSH_BUCKET_LENGTH,
                tables: int = LSH_TABLES, seed: int = LSH_SEED, limit: float = LSH_DISTANCE_LIMIT) -> DataFrame:
    """Candidate-seed pairs that share a random-projection bucket in at least one table."""
    a = candidates.select(F.col("mate_id").alias("id"), array_to_vector("centroid").alias("features"))
    b = seeds.select(F.col("mate_id").alias("id"), array_to_vector("centroid").alias("features"))
    lsh = BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes", bucketLength=bucket_length,
                                      numHashTables=tables, seed=seed).fit(a)
    joined = lsh.approxSimilarityJoin(a, b, limit, distCol="lsh_dist")
    pairs = joined.select(F.col("datasetA.id").alias("idA"), F.col("datasetB.id").alias("idB"),
                          vector_to_array("datasetA.features").alias("cA"),
                          vector_to_array("datasetB.features").alias("cB")).dropDuplicates(["idA", "idB"])
    return pairs.select("idA", "idB", euclidean("cA", "cB").alias("dist"))


# ---------------------------------------------------------------- jobs over an input folder

def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_profiles")


def _vectors(spark: SparkSession, tables_dir: str, start: str, end: str, vectorize=scaled_vectors) -> DataFrame:
    rows = user_rows(_profiles(spark, tables_dir), read_table(spark, tables_dir, "category_ranks"), start, end)
    return materialize(vectorize(rows).select("hdid", "mate_id", "stored_low_cost_retain", "vec"))


def _candidates_and_seeds(spark, tables_dir, start, end, vectorize=scaled_vectors):
    vectors = _vectors(spark, tables_dir, start, end, vectorize)
    centroids = materialize(group_centroids(vectors))
    top = top_groups(_profiles(spark, tables_dir), start, end)
    candidates = centroids.join(top.select("mate_id"), "mate_id", "left_semi")
    seeds = centroids.join(vectors.where(F.col("stored_low_cost_retain") == 1).select("mate_id").distinct(),
                           "mate_id", "left_semi")
    return vectors, centroids, top, candidates, seeds


def run_lookalike_user_rows(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    rows = user_rows(_profiles(spark, tables_dir), read_table(spark, tables_dir, "category_ranks"), start, end)
    return rows.select(*OUTPUT_COLUMNS)


def run_top_groups_by_reach(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    return top_groups(_profiles(spark, tables_dir), start, end)


def run_lookalike_group_centroids(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                                  end: str = DEFAULT_END) -> DataFrame:
    centroids = group_centroids(_vectors(spark, tables_dir, start, end))
    path = output_path(spark, tables_dir, "lookalike", "group_centroids")
    write_table(centroids, path)
    return spark.read.parquet(path).select("mate_id", F.posexplode("centroid").alias("dim", "value")).select(
        "mate_id", F.col("dim").cast("int"), "value")


def run_lookalike_group_features(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                                 end: str = DEFAULT_END) -> DataFrame:
    path = output_path(spark, tables_dir, "lookalike", "group_features")
    write_table(group_features(run_lookalike_user_rows(spark, tables_dir, start, end)), path)
    return spark.read.parquet(path)


def run_centroid_distances(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    vectors, _, _, candidates, _ = _candidates_and_seeds(spark, tables_dir, start, end)
    retained = retained_centroid(vectors)
    out = candidates.select("mate_id", euclidean("centroid", retained).alias("dist"))
    path = output_path(spark, tables_dir, "lookalike", "centroid_distances")
    write_table(out, path)
    return spark.read.parquet(path)


def run_lookalike_exact_matches(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                                end: str = DEFAULT_END, limit: float = DISTANCE_LIMIT) -> DataFrame:
    _, _, _, candidates, seeds = _candidates_and_seeds(spark, tables_dir, start, end)
    return exact_matches(candidates, seeds, limit)


def run_lookalike_lsh_matches(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END) -> DataFrame:
    _, _, _, candidates, seeds = _candidates_and_seeds(spark, tables_dir, start, end)
    return lsh_matches(candidates, seeds)


def run_lookalike_groups(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """The whole lookalike job on numerics, categories and apps: writes centroids, distances and both match tables, and
    returns one row per candidate group with its reach, distance to the retained
    centroid, number of seed groups within the limit and the nearest LSH-matched seed."""
    vectors, centroids, top, candidates, seeds = _candidates_and_seeds(spark, tables_dir, start, end, profile_vectors)
    base = output_path(spark, tables_dir, "lookalike_groups")
    write_table(centroids, f"{base}/group_centroids")
    retained = retained_centroid(vectors)
    dist = candidates.select("mate_id", euclidean("centroid", retained).alias("dist_to_retained"))
    write_table(dist, f"{base}/centroid_distances")
    write_table(exact_matches(candidates, seeds, limit), f"{base}/exact_matches")
    write_table(lsh_matches(candidates, seeds), f"{base}/lsh_matches")
    exact = spark.read.parquet(f"{base}/exact_matches").groupBy(F.col("idA").alias("mate_id")).agg(
        F.count("*").alias("seeds_within_limit"))
    nearest = spark.read.parquet(f"{base}/lsh_matches").groupBy(F.col("idA").alias("mate_id")).agg(
        F.min(F.struct("dist", "idB")).alias("n"))
    return (top.join(spark.read.parquet(f"{base}/centroid_distances"), "mate_id", "left")
            .join(exact, "mate_id", "left").join(nearest, "mate_id", "left")
            .select("mate_id", "rank", "users", "dist_to_retained",
                    F.coalesce("seeds_within_limit", F.lit(0)).alias("seeds_within_limit"),
                    F.col("n.idB").alias("nearest_seed"), F.col("n.dist").alias("nearest_seed_dist")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOP_GROUPS_BY_REACH_SQL = """
WITH known AS (
  SELECT DISTINCT mate_id FROM user_profiles WHERE dt BETWEEN '2024-01-01' AND '2024-04-29'
    AND (is_low_cost_retain IS NOT NULL OR is_profit_retain IS NOT NULL) AND mate_id IS NOT NULL
),
reach AS (
  SELECT mate_id, count(DISTINCT hdid) AS users FROM user_profiles
  WHERE mate_id IS NOT NULL AND mate_id NOT IN (SELECT mate_id FROM known) GROUP BY mate_id
)
SELECT mate_id, users, CAST(row_number() OVER (ORDER BY users DESC, mate_id) AS INTEGER) AS rank
FROM reach ORDER BY users DESC, mate_id LIMIT 50
"""

LOOKALIKE_USER_ROWS_SQL = """
WITH top AS (
  SELECT lower(sjp) AS low, arg_min(sjp, rank) AS spelling FROM category_ranks WHERE rank <= 30 GROUP BY lower(sjp)
)
SELECT hdid, mate_id, dt, coalesce(is_low_cost_retain, 2) AS is_low_cost_retain,
       coalesce(is_profit_retain, 2) AS is_profit_retain, """ + ", ".join(
    f"coalesce({c}, 'other') AS {c}" for c in CATEGORY_DEFAULTS) + """,
       coalesce(sys, 2) AS sys, coalesce(top.spelling, 'other') AS sjp, coalesce(live_cnt, 1) AS live_cnt,
       coalesce(applist, '') AS applists, """ + ", ".join(f"coalesce({c}, 0) AS {c}" for c in VECTOR_COLUMNS[:-1]) + """
FROM user_profiles p LEFT JOIN top ON lower(p.sjp) = top.low
WHERE dt BETWEEN '2024-01-01' AND '2024-04-29' AND mate_id IS NOT NULL
"""

_VECTORS_SQL = """
WITH rows AS (""" + LOOKALIKE_USER_ROWS_SQL.replace("SELECT hdid, mate_id, dt,", "SELECT hdid, mate_id, dt, "
                                                    "p.is_low_cost_retain AS stored,", 1) + """),
stats AS (SELECT """ + ", ".join(f"min({c}) AS lo{i}, max({c}) AS hi{i}" for i, c in enumerate(VECTOR_COLUMNS)) + """
          FROM rows),
vecs AS (
  SELECT mate_id, stored, """ + ", ".join(
    f"CASE WHEN hi{i} = lo{i} THEN 0.5 ELSE ({c} - lo{i}) / (hi{i} - lo{i}) END AS v{i}"
    for i, c in enumerate(VECTOR_COLUMNS)) + """ FROM rows, stats
),
centroids AS (SELECT mate_id, """ + ", ".join(f"avg(v{i}) AS c{i}" for i in range(len(VECTOR_COLUMNS))) + """
              FROM vecs GROUP BY mate_id)"""

LOOKALIKE_GROUP_CENTROIDS_SQL = _VECTORS_SQL + """
SELECT mate_id, CAST(dim AS INTEGER) AS dim, value FROM (
  UNPIVOT centroids ON """ + ", ".join(f"c{i} AS '{i}'" for i in range(len(VECTOR_COLUMNS))) + """
  INTO NAME dim VALUE value
)
"""

CENTROID_DISTANCES_SQL = _VECTORS_SQL + """,
retained AS (SELECT """ + ", ".join(f"avg(v{i}) AS r{i}" for i in range(len(VECTOR_COLUMNS))) + """
             FROM vecs WHERE stored = 1),
top AS (""" + TOP_GROUPS_BY_REACH_SQL + """)
SELECT mate_id, sqrt(""" + " + ".join(f"(c{i} - r{i}) * (c{i} - r{i})" for i in range(len(VECTOR_COLUMNS))) + """) AS dist
FROM centroids JOIN top USING (mate_id), retained
"""

LOOKALIKE_EXACT_MATCHES_SQL = _VECTORS_SQL + """,
top AS (""" + TOP_GROUPS_BY_REACH_SQL + """),
seeds AS (SELECT DISTINCT mate_id FROM vecs WHERE stored = 1),
a AS (SELECT * FROM centroids WHERE mate_id IN (SELECT mate_id FROM top)),
b AS (SELECT * FROM centroids WHERE mate_id IN (SELECT mate_id FROM seeds)),
d AS (SELECT a.mate_id AS idA, b.mate_id AS idB, sqrt(""" + " + ".join(
    f"(a.c{i} - b.c{i}) * (a.c{i} - b.c{i})" for i in range(len(VECTOR_COLUMNS))) + """) AS dist FROM a, b)
SELECT idA, idB, dist FROM d WHERE dist < 0.5
"""

LOOKALIKE_GROUP_FEATURES_SQL = """
WITH r AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM (""" + LOOKALIKE_USER_ROWS_SQL + """)),
present AS (
  """ + " UNION ALL ".join(
    [f"SELECT rid, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM r" for c in VECTOR_COLUMNS]
    + [f"SELECT rid, '{c}=' || {c}, 1 FROM r" for c in [*CATEGORY_DEFAULTS, "sjp"]]) + """
  UNION ALL
  SELECT rid, 'app=' || app, count(*) FROM (SELECT rid, unnest(string_split(lower(applists), '|')) AS app FROM r)
  WHERE app <> '' GROUP BY ALL
),
dense AS (
  SELECT r.mate_id, f.feature, coalesce(p.x, 0) AS x
  FROM r CROSS JOIN (SELECT DISTINCT feature FROM present) f LEFT JOIN present p ON p.rid = r.rid AND p.feature = f.feature
),
ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM dense GROUP BY feature)
SELECT mate_id, feature, avg(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END) AS value
FROM dense JOIN ranges USING (feature) GROUP BY ALL HAVING value > 0
"""
