"""Language identification with hyperdimensional letter profiles.

Every letter owns a random vector of +1 and -1. A trigram is bound from its
letters by multiplying their vectors, each rotated by its place in the trigram;
a text bundles (sums) its trigrams, a language bundles the trigrams of its
labelled texts, and a text gets the language whose profile is nearest by cosine.

Bundling is a sum, so a text's product with a profile is the sum of its
trigrams' products with it. Those are tabulated once per profile, and texts are
scored from their trigram counts without building their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm.tables import read, sample_by_hash, staged

DIMENSIONS = 2048
SYMBOLS = 64
TRIGRAMS = SYMBOLS**3
SAMPLE_PER_LANGUAGE = 900
UNKNOWN = "und"


def _symbol_table() -> np.ndarray:
    """Symbol of each UTF-16 unit: 0 for what is no letter, 1-26 for a-z, 27-63 for other letters."""
    table = np.zeros(1 << 16, np.int64)
    for code in range(1 << 16):
        letter = chr(code).lower()[0]
        if "a" <= letter <= "z":
            table[code] = ord(letter) - 96
        elif letter.isalpha() or 0xD800 <= code < 0xE000:
            table[code] = 27 + ord(letter) % (SYMBOLS - 27)
    return table


def trigram_codes(text: str, table: np.ndarray) -> np.ndarray:
    """Codes of the trigrams of a text, with runs of other characters as one separator.

    A separator stands before the first letter and after the last, so one letter makes a trigram.
    """
    units = np.frombuffer(f" {text} ".encode("utf-16-le", "surrogatepass"), np.uint16)
    symbols = table[units]
    symbols = symbols[(symbols > 0) | (np.roll(symbols, 1) > 0)]
    symbols = np.concatenate([[0], symbols]) if len(symbols) and symbols[0] else symbols
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def letter_vectors(dimensions: int = DIMENSIONS, seed: int = 11) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))


def trigram_vectors(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Bind the letters of each trigram, rotated by their places."""
    first, second, third = codes // SYMBOLS**2, codes // SYMBOLS % SYMBOLS, codes % SYMBOLS
    return np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]


def profile_products(counts: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    """Per language the product of every trigram's vector with the unit profile vector.

    ``counts`` has ``lang, code, n``. Each language's counts are scaled to
    frequencies and the mean profile is taken off, so what all languages share
    does not decide. A vector's length is that of nearly orthogonal parts.
    """
    letters = letter_vectors()
    languages = sorted(counts["lang"].unique())
    codes = np.unique(counts["code"].to_numpy())
    weights = np.zeros((len(languages), len(codes)), np.float32)
    rows = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    weights[rows, np.searchsorted(codes, counts["code"].to_numpy())] = counts["n"].to_numpy()
    weights /= weights.sum(1, keepdims=True)
    blocks = [slice(i, i + 4096) for i in range(0, len(codes), 4096)]
    profiles = sum(weights[:, b] @ trigram_vectors(codes[b], letters).astype(np.float32) for b in blocks)
    if len(languages) > 1:
        profiles = profiles - profiles.mean(0)
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
    products = np.zeros((TRIGRAMS, len(languages)), np.float32)
    for b in blocks:
        products[codes[b]] = trigram_vectors(codes[b], letters).astype(np.float32) @ profiles.T
    return languages, products


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """``lang, code, n`` over rows of ``lang, text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _symbol_table()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(TRIGRAMS, np.int64)
                for text in texts:
                    codes, n = np.unique(trigram_codes(text, table), return_counts=True)
                    total[codes] += n
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "code": seen, "n": total[seen]})

    return labelled.mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def learn_profiles(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Profiles from at most ``per_language`` texts of each language, drawn by a hash of the id.

    ``labelled`` has ``doc_id, text, lang``; rows without a text or language
    teach nothing. The counts that reach the driver are bounded by languages
    times trigrams.
    """
    usable = labelled.where("text is not null and lang is not null")
    chosen = sample_by_hash(staged(usable.select("doc_id", "lang"), "language-labels"), "lang", per_language)
    sample = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("lang", "text")
    counts = count_trigrams(sample).toPandas()
    return profile_products(counts) if len(counts) else ([], np.zeros((TRIGRAMS, 0), np.float32))


def predict_language(text, profiles: tuple[list[str], np.ndarray], spark: SparkSession):
    """Column expression: struct of ``lang`` and ``score`` for a text column.

    A null text, one without a letter, and every text when nothing was learned
    get ``und`` and score 0. The score is the cosine cut to 0..1; equal cosines
    go to the language first in code-point order.
    """
    shared = spark.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, products = shared.value
        table = _symbol_table()
        for texts in batches:
            langs, scores = [], []
            for text in texts:
                codes = trigram_codes(text, table) if text else np.zeros(0, np.int64)
                if not codes.any() or not languages or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                ordered = np.sort(codes)
                edges = np.flatnonzero(np.diff(ordered, prepend=-1, append=-1))
                length = np.sqrt(DIMENSIONS * float(np.sum(np.diff(edges).astype(np.float64) ** 2)))
                cosines = products[codes].sum(0, dtype=np.float64) / length
                best = int(cosines.argmax())
                langs.append(languages[best])
                scores.append(float(min(max(cosines[best], 0.0), 1.0)))
            yield pd.DataFrame({"lang": langs, "score": scores})

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = learn_profiles(docs.where(~held_out).select("doc_id", "text", "lang"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), predict_language(F.col("text"), profiles, spark).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
