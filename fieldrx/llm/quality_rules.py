"""Quality rules whose cutoffs are chosen by risk control.

Each rule rejects texts on the far side of a cutoff. A labelled holdout says how
often a cutoff would reject good texts; the exact binomial upper bound of that
rate must stay under the allowed risk. The bound is corrected for the number of
strata and rules tested, so all chosen cutoffs hold together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.llm.tables import read, staged

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95
STRATA = {"short": 200, "medium": 1000, "long": None}

# Rules: the measured rate, and the cutoffs tried.
RATES = {
    "symbol_rate": [0.02, 0.05, 0.1, 0.2, 0.4, 0.8],
    "repeat_rate": [0.05, 0.1, 0.2, 0.3, 0.4],
    "dup_line_rate": [0.1, 0.2, 0.3, 0.5, 0.7],
    "capital_rate": [0.2, 0.3, 0.5, 0.7, 0.9],
    "end_mark_rate": [0.3, 0.5, 0.7, 0.9],
    "word_length": [10.0, 12.0, 15.0, 20.0, 30.0],
}

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_letters long, n_end_marks long"
)


def measure(text: bytes) -> tuple[int, ...]:
    """Counts of one UTF-8 text in the order of ``MEASURES``.

    Words are runs between ASCII white space. A word is repeated if a window of
    three words around it occurs twice or more. A line is a duplicate if an
    earlier line with a word is equal to it.
    """
    words = text.split()
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        marks = np.fromiter((found[window] > 1 for window in windows), bool, len(windows))
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift : shift + len(marks)] |= marks
        repeated = int(covered.sum())
    lines = [line for line in text.split(b"\n") if line.split()]
    joined = b"".join(words)
    units = np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
    capitals, small = int(units[65:91].sum()), int(units[97:123].sum())
    return (
        n,
        len(joined) - int(units[128:192].sum()),
        int(units[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        capitals,
        capitals + small,
        sum(word.endswith((b"!", b"?")) for word in words),
    )


def measures(text: Column) -> Column:
    """Struct of the counts of a text column; a null text counts as empty."""
    names = [field.split()[0] for field in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(text or b"") for text in texts], columns=names)

    return count(text.cast("binary"))


def rate(name: str) -> Column:
    """The rate a rule looks at; 0 where there is nothing to divide by."""
    parts = {
        "symbol_rate": ("n_symbols", "n_words"),
        "repeat_rate": ("n_repeat_words", "n_words"),
        "dup_line_rate": ("n_dup_lines", "n_lines"),
        "capital_rate": ("n_capitals", "n_letters"),
        "end_mark_rate": ("n_end_marks", "n_words"),
        "word_length": ("word_chars", "n_words"),
    }
    above, below = parts[name]
    return F.coalesce(F.try_divide(F.col(above), F.col(below)), F.lit(0.0))


def stratum() -> Column:
    """Length class of a text: short texts reach high rates by chance more easily."""
    short, medium = STRATA["short"], STRATA["medium"]
    return F.when(F.col("n_words") < short, "short").when(F.col("n_words") < medium, "medium").otherwise("long")


def upper_bound(rejected: int, total: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper confidence bound of a rate, by bisection."""
    if rejected >= total:
        return 1.0
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, total + 1)))])
    k = np.arange(rejected + 1)
    log_ways = log_factorial[total] - log_factorial[k] - log_factorial[total - k]
    low, high = rejected / total, 1.0
    for _ in range(50):
        p = (low + high) / 2
        tail = np.exp(log_ways + k * np.log(p) + (total - k) * np.log1p(-p)).sum() if p < 1 else 0.0
        low, high = (p, high) if tail > error else (low, p)
    return high


def choose_cutoffs(holdout: DataFrame, risk: float = MAX_FALSE_REJECTION, confidence: float = CONFIDENCE) -> dict:
    """The strictest safe cutoff per (stratum, rule); a rule without one is off there.

    ``holdout`` has the measures and ``good`` (boolean; null teaches nothing).
    One aggregate counts good texts beyond every cutoff. The rules of a stratum
    share the allowed risk, and all rules of all strata the allowed error.
    Cutoffs are tested from lenient to strict and the first failure ends the
    series, so trying several costs no further correction.
    """
    tried = [(rule, cutoff) for rule, cutoffs in RATES.items() for cutoff in sorted(cutoffs, reverse=True)]
    counts = (
        holdout.where("good")
        .groupBy(stratum().alias("stratum"))
        .agg(F.count("*").alias("n"), *[F.count_if(rate(r) > c).alias(f"c{i}") for i, (r, c) in enumerate(tried)])
        .collect()
    )
    error = (1 - confidence) / (len(STRATA) * len(RATES))
    chosen: dict[tuple[str, str], float] = {}
    for row in counts:
        failed = set()
        for i, (rule, cutoff) in enumerate(tried):
            if rule not in failed and upper_bound(row[f"c{i}"], row["n"], error) <= risk / len(RATES):
                chosen[row["stratum"], rule] = cutoff
            else:
                failed.add(rule)
    return chosen


def rejected(cutoffs: dict[tuple[str, str], float]) -> Column:
    """True where any rule that is on in the text's stratum rejects it."""
    verdict = F.lit(False)
    for (name, rule), cutoff in sorted(cutoffs.items()):
        verdict = verdict | ((stratum() == name) & (rate(rule) > cutoff))
    return verdict


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document, with cutoffs learned from the quality labels."""
    docs = read(spark, data_dir, "documents")
    measured = staged(
        docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*"), "quality-measures"
    )
    labels = read(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = choose_cutoffs(measured.join(labels, "doc_id"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~rejected(cutoffs)).alias("kept"),
    )
