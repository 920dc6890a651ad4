"""Toxicity scores from boosted trees over dense text features.

A lexicon is learned from labelled texts: words and word beginnings that are far
more common in toxic ones, beside a few plain insults. Texts become densities
of such terms, their nearness to "you", capitals, punctuation and disguised
spelling; boosted trees turn these into a score and isotonic regression into a
probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm.tables import read, sample_by_hash, staged

SAMPLE_PER_LABEL = 6000
LEXICON_SIZE = 4000
MIN_TOXIC_TEXTS = 4
MIN_ODDS = 25.0
STEMS = (4, 5, 6)
CUTOFF = 0.7
MAX_WORDS = 500_000

# Plain insults that count even where no label shows them.
INSULTS = ["idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown"]
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "youre", "u", "du", "dich", "dir", "dein", "deine", "ihr", "tu", "toi", "te", "ton", "vous", "tú", "ti", "usted"]
# Signs that stand in for letters in disguised spelling.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

TERM, YOU, DISGUISED = 1, 2, 4


def plain(word: str) -> tuple[str, bool]:
    """A word in lower-case letters, and whether signs inside it had to be read as letters or dropped."""
    core = word.lower().strip(".,;:!?\"'()[]{}<>*#%&|-_/\\…»«“”")
    if core.isalpha():
        return core, False
    letters = "".join(filter(str.isalpha, core.translate(DISGUISES)))
    return letters, bool(letters) and any(map(str.isalpha, core))


def terms(word: str) -> list[str]:
    """The word and its beginnings of a few lengths."""
    return [word, *[f"{word[:n]}*" for n in STEMS if len(word) >= n]]


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Terms of ``labelled`` (``text, toxic``) found far more often in toxic texts than in others."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                found: Counter[str] = Counter()
                for text in texts:
                    words = {plain(word)[0] for word in set((text or "").split())}
                    found.update({term for word in words if word for term in terms(word)})
                yield pd.DataFrame({"term": list(found), "n": list(found.values())}).assign(toxic=toxic)

    counts = labelled.mapInPandas(count, "term string, n long, toxic int").groupBy("term").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("in_toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("in_clean")
    )
    sizes = labelled.groupBy("toxic").count().collect()
    n = {row["toxic"]: row["count"] for row in sizes}
    odds = (F.col("in_toxic") / n.get(1, 1)) / ((F.col("in_clean") + 0.3) / n.get(0, 1))
    chosen = counts.where(F.col("in_toxic") >= MIN_TOXIC_TEXTS).where(odds >= MIN_ODDS)
    return [row["term"] for row in chosen.orderBy(F.desc("in_toxic"), "term").limit(LEXICON_SIZE).collect()]


class WordFlags(dict):
    """What each word is: a lexicon term, an address of the reader, a disguised term."""

    def __init__(self, lexicon: list[str]):
        super().__init__()
        self.lexicon, self.you = {*lexicon, *INSULTS}, set(SECOND_PERSON)

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        core, disguised = plain(word)
        flag = 0
        if core and any(term in self.lexicon for term in terms(core)):
            flag = TERM | (DISGUISED if disguised else 0)
        elif core in self.you:
            flag = YOU
        self[word] = flag
        return flag


def describe(text: str, flags: WordFlags) -> list[float]:
    """Dense features of one text; all are 0 for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * 9
    flag = np.fromiter(map(flags.__getitem__, words), np.uint8, n)
    hits, you = np.flatnonzero(flag & TERM), np.flatnonzero(flag & YOU)
    near = densest = 0.0
    if len(hits):
        densest = float(np.max(np.searchsorted(hits, hits + 50) - np.arange(len(hits))))
        if len(you):
            at = np.searchsorted(you, hits)
            gap = np.minimum(np.abs(you[np.minimum(at, len(you) - 1)] - hits), np.abs(you[np.maximum(at - 1, 0)] - hits))
            near = float(np.mean(gap <= 4))
    capitals = sum(map(str.isupper, words)) / n
    marks = (text.count("!") + text.count("?")) / n
    distinct = len({words[i] for i in hits})
    return [len(hits) / n, float(len(hits)), float(distinct), densest, near, capitals, marks,
            float(np.count_nonzero(flag & DISGUISED)) / n, float(np.log1p(n))]


def features(text: Column, lexicon: list[str], spark: SparkSession) -> Column:
    """Feature array of a text column; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        flags = WordFlags(shared.value)
        for texts in batches:
            yield pd.Series([describe(text or "", flags) for text in texts])

    return compute(text)


class ToxicityModel:
    """Lexicon, trees and calibration, fitted on separate parts of a bounded labelled sample.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic`` (0 or 1;
    null teaches nothing). At most ``per_label`` texts of each label are used,
    drawn by a hash of the id. With only one kind of label nothing can be
    learned, and every text scores 0.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL):
        usable = staged(
            labels.where("doc_id is not null and toxic in (0, 1)")
            .groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("int")).alias("toxic")),
            "toxicity-labels",
        )
        chosen = sample_by_hash(usable, "toxic", per_label)
        part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))
        sample = staged(
            docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("part", part), "toxicity-sample"
        )
        self.spark = docs.sparkSession
        self.trees = self.calibration = None
        self.lexicon: list[str] = []
        if sample.where("part >= 4").select("toxic").distinct().count() < 2:
            return
        self.lexicon = learn_lexicon(sample.where("part < 4").select("text", "toxic"))
        described = staged(
            sample.where("part >= 4").select(
                "part", F.col("toxic").cast("double").alias("label"), features(F.col("text"), self.lexicon, self.spark).alias("f")
            ).coalesce(4),
            "toxicity-features",
        ).withColumn("features", array_to_vector("f"))
        trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=3, maxBins=64)
        self.trees = trees.fit(described.where("part < 8"))
        held = self._raw(described.where("part >= 8"))
        self.calibration = IsotonicRegression(featuresCol="raw").fit(held.select("raw", "label"))

    def _raw(self, described: DataFrame) -> DataFrame:
        return self.trees.transform(described).withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``row`` (a struct of all columns of the input) and ``score`` from 0 to 1.

        The score is the calibrated probability, with a hundredth of the raw
        one mixed in so that texts on one calibration step keep their order.
        """
        rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(0.0))
        described = rows.withColumn("features", array_to_vector(features(F.col("row")[text_col], self.lexicon, self.spark)))
        scored = self.calibration.transform(self._raw(described).select("row", "raw"))
        return scored.select("row", (0.99 * F.greatest(F.least("prediction", F.lit(1.0)), F.lit(0.0)) + 0.01 * F.col("raw")).alias("score"))


def learnable(doc_id: str = "doc_id") -> Column:
    """True for the two thirds of ids whose labels may be learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = ToxicityModel(docs, read(spark, data_dir, "labels").where(learnable()))
    return model.score(docs.select("doc_id", "text")).select(
        "row.doc_id", (~learnable("row.doc_id")).alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted")
    )
