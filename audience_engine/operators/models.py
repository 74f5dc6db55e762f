"""Classifier pipelines: encoders, optional dimension reduction and a classifier fitted
as one MLlib ``PipelineModel`` that scores any table with the same columns.

Categorical columns are indexed by falling frequency (ties alphabetical) and one-hot
coded.  A null category is a category of its own and values first seen at scoring
time go to a reserved slot, so scoring never fails on new values.  A spec may keep only the
categoricals that depend most on the label by a chi-square test, or take its features from a
formula such as ``label ~ a + b``.  Rows with a null
numeric feature are dropped before fitting and skipped when scoring, and the jobs
report how many; a spec may instead fill null numerics with 0 inside the model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import (IDF, HashingTF, OneHotEncoder, RegexTokenizer, RFormula, SQLTransformer,
                                StandardScaler, StringIndexer, UnivariateFeatureSelector, VectorAssembler, Word2Vec, Word2VecModel)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.operators.projection import WidePCA

NULL_CATEGORY = "(null)"


@dataclass
class TokenListFeature:
    """A delimited list column turned into TF-IDF over hashed, lower-cased tokens."""
    column: str
    pattern: str
    num_features: int


@dataclass
class ClassifierSpec:
    label: str
    categoricals: Sequence[str] = ()
    #: Of the categoricals, only this many are kept, as indexes.
    best_categoricals: int | None = None
    formula: str | None = None
    numerics: Sequence[str] = ()
    token_lists: Sequence[TokenListFeature] = ()
    vectors: Sequence[str] = ()
    pca_k: int | None = None
    post_pca_categoricals: Sequence[str] = ()
    model: str = "gbt"
    max_depth: int = 5
    max_iter: int = 20
    step_size: float = 0.1
    reg_param: float = 0.0
    elastic_net: float = 0.0
    hidden_layers: Sequence[int] = ()
    seed: int = 7
    fill_numeric_nulls: bool = False
    extra: dict = field(default_factory=dict)


def _cat_sql(cols: Sequence[str]) -> str:
    exprs = ", ".join(
        f"coalesce(CAST(`{c}` AS STRING), '{NULL_CATEGORY}') AS `{c}__cat`" for c in cols)
    return f"SELECT *, {exprs} FROM __THIS__"


def _encoders(cols: Sequence[str], tag: str) -> tuple[list, list[str]]:
    if not cols:
        return [], []
    stages = [
        SQLTransformer(statement=_cat_sql(cols)),
        StringIndexer(inputCols=[f"{c}__cat" for c in cols], outputCols=[f"{c}__{tag}idx" for c in cols],
                      handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=[f"{c}__{tag}idx" for c in cols], outputCols=[f"{c}__{tag}vec" for c in cols],
                      handleInvalid="keep"),
    ]
    return stages, [f"{c}__{tag}vec" for c in cols]


def _best_categoricals(spec: ClassifierSpec) -> tuple[list, list[str]]:
    """Index the categoricals and keep those with the smallest p-values against the label."""
    indexer = _encoders(spec.categoricals, "")[0][:2]
    selector = UnivariateFeatureSelector(featuresCol="all_categories", outputCol="best_categories", labelCol="__category_label",
                                         selectionMode="numTopFeatures")
    selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(spec.best_categoricals)
    return [*indexer, VectorAssembler(inputCols=indexer[1].getOutputCols(), outputCol="all_categories"),
            SQLTransformer(statement=f"SELECT *, CAST(`{spec.label}` AS DOUBLE) AS `__category_label` FROM __THIS__"), selector], ["best_categories"]


def build_pipeline(spec: ClassifierSpec) -> Pipeline:
    stages, inputs = _best_categoricals(spec) if spec.best_categoricals else _encoders(spec.categoricals, "")
    if spec.formula:
        stages.append(RFormula(formula=spec.formula, featuresCol="formula_features", labelCol="formula_label", handleInvalid="keep"))
        inputs.append("formula_features")
    numerics = list(spec.numerics)
    if spec.fill_numeric_nulls and numerics:
        # a null numeric becomes 0 inside the model, so every row can be encoded
        fills = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0) AS `{c}__filled`" for c in numerics)
        stages.insert(0, SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__"))
        numerics = [f"{c}__filled" for c in numerics]
    for tl in spec.token_lists:
        tokens, tf, tfidf = f"{tl.column}__tok", f"{tl.column}__tf", f"{tl.column}__tfidf"
        stages += [
            SQLTransformer(statement=f"SELECT *, coalesce(`{tl.column}`, '') AS `{tl.column}__txt` FROM __THIS__"),
            RegexTokenizer(inputCol=f"{tl.column}__txt", outputCol=tokens, pattern=tl.pattern, toLowercase=True,
                           minTokenLength=1),
            HashingTF(inputCol=tokens, outputCol=tf, numFeatures=tl.num_features),
            IDF(inputCol=tf, outputCol=tfidf),
        ]
        inputs.append(tfidf)
    inputs += numerics + list(spec.vectors)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="raw_features", handleInvalid="skip"))
    features = "raw_features"
    if spec.pca_k:
        stages.append(WidePCA(k=spec.pca_k, inputCol="raw_features", outputCol="pca_features"))
        features = "pca_features"
    if spec.post_pca_categoricals:
        post, post_cols = _encoders(spec.post_pca_categoricals, "post")
        stages += post
        stages.append(VectorAssembler(inputCols=[features] + post_cols, outputCol="model_features",
                                      handleInvalid="skip"))
        features = "model_features"
    stages.append(SQLTransformer(statement=f"SELECT *, CAST(`{spec.label}` AS DOUBLE) AS `__label` FROM __THIS__"))
    if spec.model == "gbt":
        clf = GBTClassifier(featuresCol=features, labelCol="__label", maxDepth=spec.max_depth,
                            maxIter=spec.max_iter, stepSize=spec.step_size, seed=spec.seed)
    elif spec.model == "logistic":
        clf = LogisticRegression(featuresCol=features, labelCol="__label", regParam=spec.reg_param,
                                 elasticNetParam=spec.elastic_net)
    elif spec.model == "mlp":
        if not spec.pca_k or spec.post_pca_categoricals:
            raise ValueError("a neural network needs pca_k, which sets the number of its inputs")
        # a network learns little from inputs of very different sizes
        stages.append(StandardScaler(inputCol=features, outputCol="scaled_features", withMean=True))
        clf = MultilayerPerceptronClassifier(featuresCol="scaled_features", labelCol="__label", maxIter=spec.max_iter, seed=spec.seed,
                                             layers=[spec.pca_k, *spec.hidden_layers, 2])
    else:
        raise ValueError(f"unknown model {spec.model}")
    stages.append(clf)
    return Pipeline(stages=stages)


def complete_rows(df: DataFrame, numerics: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every numeric present and those with a null numeric."""
    ok = F.lit(True)
    for c in numerics:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def score_positive(model: PipelineModel, df: DataFrame, keep: Sequence[str], cutoff: float = 0.5) -> DataFrame:
    """Keys, ``prediction`` (1.0 when the class-1 probability exceeds the cutoff) and ``probability``."""
    out = model.transform(df)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, F.when(p1 > cutoff, 1.0).otherwise(0.0).alias("prediction"),
                      p1.alias("probability"))


def feature_importances(model: PipelineModel) -> list[tuple[int, float]]:
    """Importance per input slot of the final tree ensemble (sums to 1)."""
    clf = model.stages[-1]
    imp = clf.featureImportances.toArray()
    return [(i, float(v)) for i, v in enumerate(imp)]


def train_word2vec(lists: DataFrame, column: str, size: int, seed: int, lists_per_task: int = 100_000) -> Word2VecModel:
    """Skip-gram vectors of all words in a column of word lists.

    Tasks learn apart from each other and their vectors are merged after each iteration,
    so the number of tasks follows the number of lists, and iterations rise with the tasks.
    """
    tasks = max(1, math.ceil(lists.count() / lists_per_task))
    return Word2Vec(vectorSize=size, minCount=0, seed=seed, inputCol=column, outputCol="v", numPartitions=tasks,
                    maxIter=1 + math.ceil(math.log2(tasks))).fit(lists)
