"""Identifying the language of a text: first its family, then the language within it.

Both levels use linear support vector machines that each tell two classes apart; the
machines of a level vote.  Closely related languages are thus separated by machines
trained on nothing else.  The features are the frequencies of hashed byte trigrams of
the letters of the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 4096
#: Every machine reads the few samples many times, so they do not keep the input's partitions.
SAMPLE_PARTITIONS = 8
CHUNK_BYTES = 500_000
LETTER = regex.compile(r"\p{L}")
#: ASCII characters that are no letters all count as a space.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))

#: Families of languages by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne", "pa", "ur"),
}


def trigram_profile(text: str | None) -> np.ndarray | None:
    """Unit vector of square-rooted trigram frequencies; None for a text without letters."""
    if not text or not LETTER.search(text):
        return None
    counts = np.zeros(BUCKETS)
    data = b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" "
    for at in range(0, len(data) - 2, CHUNK_BYTES):
        b = np.frombuffer(data, "u1", min(CHUNK_BYTES + 2, len(data) - at), at).astype("u4")
        first, second, third = b[:-2], b[1:-1], b[2:]
        kept = (second != 32) | ((first != 32) & (third != 32))
        hashed = ((first * 65_536 + second * 256 + third) * np.uint32(2_654_435_761)) >> np.uint32(20)
        counts += np.bincount(hashed[kept], minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1.0))


def _profile_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            profile = trigram_profile(text.as_py())
            if profile is not None:
                yield pa.RecordBatch.from_pydict({"lang": [label], "profile": [profile]})


class Vote:
    """Machines that each tell two classes apart, and the class that wins most of them."""

    def __init__(self, classes: list[str]):
        self.classes = classes
        self.pairs = list(combinations(range(len(classes)), 2))
        self.weights = np.zeros((len(self.pairs), BUCKETS))
        self.offsets = np.zeros(len(self.pairs))

    def __call__(self, profile: np.ndarray) -> tuple[str, float]:
        """The winner and a confidence from 0 to 1; ties go to the larger sum of margins."""
        margins = self.weights @ profile + self.offsets
        wins, sums = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for (a, b), margin in zip(self.pairs, margins):
            wins[a if margin > 0 else b] += 1
            sums[a] += margin
            sums[b] -= margin
        best = max(range(len(self.classes)), key=lambda c: (wins[c], sums[c]))
        nearest = min((abs(m) for pair, m in zip(self.pairs, margins) if best in pair), default=10.0)
        return self.classes[best], 1 / (1 + math.exp(-4 * min(nearest, 10.0)))


def _fit_vote(samples: DataFrame, label: str, classes: list[str]) -> Vote:
    vote = Vote(classes)
    for at, (a, b) in enumerate(vote.pairs):
        pair = samples.where(F.col(label).isin(classes[a], classes[b]))
        model = LinearSVC(featuresCol="features", labelCol="is_first", maxIter=30, regParam=1e-3, standardization=False).fit(
            pair.withColumn("is_first", (F.col(label) == classes[a]).cast("double")))
        vote.weights[at], vote.offsets[at] = model.coefficients.toArray(), model.intercept
    return vote


def fit_language_model(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = 400):
    """Fit the family vote and the votes within families.

    Learns from about ``per_language`` texts of each language, chosen by a hash of their
    ids, so the sample is bounded and the same on any cluster.  Returns ``(family vote,
    {family: vote})``, or None without a labelled text.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = dict(labelled.where(F.col(lang_col).isNotNull()).groupBy(lang_col).count().collect())
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col(lang_col) == lang, per_language / count).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(1_000_000)) < share * 1_000_000)
    families = {lang: family for family, langs in FAMILIES.items() for lang in langs}
    family = F.col("lang")
    for lang in counts:
        family = F.when(F.col("lang") == lang, families.get(lang, lang)).otherwise(family)
    samples = (chosen.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
               .mapInArrow(_profile_task, "lang string, profile array<double>")
               .select("lang", family.alias("family"), array_to_vector("profile").alias("features"))
               .repartition(SAMPLE_PARTITIONS).persist())
    present = samples.select("family", "lang").distinct().collect()
    members: dict[str, list[str]] = {}
    for row in sorted(present):
        members.setdefault(row["family"], []).append(row["lang"])
    model = (_fit_vote(samples, "family", sorted(members)), {f: _fit_vote(samples, "lang", langs) for f, langs in members.items()})
    samples.unpersist()
    return model if members else None


def _predict_task(batches: Iterator[pa.RecordBatch], text_col: str, model, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, scores = [], []
        for text in batch.column(text_col):
            profile = trigram_profile(text.as_py()) if model.value else None
            if profile is None:
                lang, score = UNDETERMINED, 0.0
            else:
                family_vote, votes = model.value
                family, family_score = family_vote(profile)
                lang, score = votes[family](profile)
                score = min(score, family_score)
            langs.append(lang)
            scores.append(score)
        kept = batch.columns[:len(schema) - 2]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                         schema=schema)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       training: Column | None = None, per_language: int = 400, carried: Sequence[str] = ()) -> DataFrame:
    """Predict the language of every text with machines trained on the rows where ``training`` holds.

    A null text or one without letters is ``und`` with score 0, and so is every text when
    no row has a language to learn from.  Repeated rows are predicted each on its own;
    columns that are not ``carried`` along are ignored.

    Returns ``(doc_id, *carried, lang_pred, score)``.
    """
    labelled = docs if training is None else docs.where(training)
    model = docs.sparkSession.sparkContext.broadcast(  # a few weights per pair of languages
        fit_language_model(labelled, id_col, text_col, lang_col, per_language))
    read = [c for c in (text_col,) if c not in carried]
    source = docs.select(F.col(id_col).alias("doc_id"), *carried, *read)
    return map_batches(source, _predict_task, ["doc_id", *carried], "lang_pred string, score double", text_col=text_col, model=model)


def held_out(id_col: str = "doc_id") -> Column:
    """The third of the documents that models are tested on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents; a third of them is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, training=~held_out()).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
