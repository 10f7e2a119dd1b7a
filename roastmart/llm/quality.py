"""Quality classifier trained without labelled texts, from overlapping heuristics.

Each heuristic looks at one trait of a text and votes good, bad or not at all.  None is
reliable.  Expectation-maximisation finds out from their agreements how often each is
right, and with it the probability that a text with given votes is good.  Those
probabilities train a linear scorer over hashed words and word shapes, which also judges
what no heuristic looks at.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastmart.sources.feeds import read_table

BAD, GOOD, NONE = 0, 1, 2
BUCKET_BITS = 16
SYMBOLS = "#$%&*<=>\\^|~"
#: Words of a single mark, as tables and separators leave them.
BARE = "|-*=+~/"


#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED = re.compile(f"[{SPACELESS}]")
UNIT = re.compile(f"[{SPACELESS}]|[^\\s{SPACELESS}]+")


def words_of(text: str) -> list[str]:
    """Words of a text; in scripts without spaces, its characters."""
    return text.split() if text.isascii() or not UNSPACED.search(text) else UNIT.findall(text)


def votes(words: list[str], text: str) -> tuple[int, ...]:
    """One vote per heuristic: symbols, bare marks, capitals, stacked marks, repeated words, variety, word length."""
    n = len(words)
    if n < 4:
        return (NONE,) * 7

    def judged(value: float, good: float, bad: float) -> int:
        return GOOD if value <= good else BAD if value >= bad else NONE

    sample = set(words)
    letters = sum(map(len, words)) / n
    return (
        judged(sum(map(text.count, SYMBOLS)) / n, 0.05, 0.3),
        judged(sum(text.count(f" {c} ") for c in BARE) / n, 0.02, 0.15),
        judged(sum(map(str.isupper, words)) / n, 0.15, 0.5),
        judged(sum(text.count(2 * c) for c in "!?#$%&*") / n, 0.02, 0.2),
        judged(sum(map(eq, words, words[1:])) / n, 0.05, 0.3),
        judged(n / len(sample) / (1 + math.log(n)), 0.6, 1.0),
        judged(abs(letters - 6), 3.0, 8.0),
    )


def label_model(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability of ``good`` for each pattern of votes, by expectation-maximisation.

    Patterns with their counts hold all that the votes say, so the size of the corpus
    does not matter here: there are at most ``3 ** heuristics`` of them.
    """
    if not patterns:
        return {}
    seen = np.array(list(patterns))
    count = np.array(list(patterns.values()), float)
    # To begin with, a single bad vote makes a text doubtful.
    good = np.where((seen == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        log = np.zeros((2, len(seen)))
        for y, share in enumerate((1 - good, good)):
            weight = count * share
            log[y] = np.log(weight.sum() + 1)
            for k in range(seen.shape[1]):
                each = np.bincount(seen[:, k], weight, minlength=3) + 0.1
                # No vote says nothing about the text.
                log[y] += np.append(np.log(each[:2] / each[:2].sum()), 0.0)[seen[:, k]]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return dict(zip(patterns, good.tolist(), strict=True))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word shapes and repetitions of a text, with their shares.

    A shape is whether a word is in capitals and which marks it ends with.
    """
    counts = Counter(words)
    shapes: Counter = Counter()
    for word, c in counts.items():
        shapes["\t" + ("A" if word.isupper() else "a") + ("" if word[-1].isalnum() else word[-2:])] += c
    shapes["\tagain"] = sum(map(eq, words, words[1:]))
    names = [*counts, *shapes]
    keys = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in names), np.int64, len(names))
    return keys >> (32 - BUCKET_BITS), np.array([*counts.values(), *shapes.values()], float) / len(words)


def fitted(examples: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant."""
    size = 2**BUCKET_BITS
    rows = np.repeat(np.arange(len(examples)), [len(k) for k, _ in examples])
    keys, values = (np.concatenate([e[i] for e in examples]) for i in (0, 1))
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, steps + 1):
        logit = np.bincount(rows, weights[keys] * values, minlength=len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(logit, -50, 50))) - target
        slope = np.append(np.bincount(keys, values * error[rows], minlength=size), error.sum()) / len(target) + 1e-6 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.3 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return weights


def train(docs: DataFrame, sample: int = 4000) -> np.ndarray:
    """Weights of the scorer for this corpus.

    The heuristics vote on every text.  The scorer is fitted on about ``sample`` texts,
    drawn by hash, in one task, whatever the size of the corpus.
    """
    texts = docs.select("text").where(F.length(F.trim("text")) > 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            seen.update(votes(words_of(t), t) for t in batch["text"])
        if seen:
            yield pd.DataFrame({"votes": [list(v) for v in seen], "n": list(seen.values())})

    found = texts.mapInPandas(count, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    good = label_model({tuple(r["votes"]): r["n"] for r in found})
    total = sum(r["n"] for r in found)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        words = [words_of(t) for t in group["text"]]
        kept = [i for i, w in enumerate(words) if w]
        target = np.array([good.get(votes(words[i], group["text"].iloc[i]), 0.5) for i in kept])
        return pd.DataFrame({"weights": [fitted([features(words[i]) for i in kept], target)]})

    draw = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c in ("doc_id", "text")]), F.lit(1 << 30))
    drawn = docs.where(F.length(F.trim("text")) > 0).where(draw < int((1 << 30) * min(1.0, sample / max(total, 1)))).select(F.lit(0).alias("all"), "text")
    row = drawn.groupBy("all").applyInPandas(fit, "weights array<double>").first()
    return np.array(row["weights"]) if row else np.zeros(2**BUCKET_BITS + 1)


def quality_column(spark: SparkSession, weights: np.ndarray):
    """A function from a text column to its quality, 0 to 1; texts without words have 0."""
    shared = spark.sparkContext.broadcast(weights)

    def score(text: str | None) -> float:
        words = words_of(text or "")
        if not words:
            return 0.0
        keys, values = features(words)
        logit = shared.value[keys] @ values + shared.value[-1]
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype=float)

    return of


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a quality of ``least`` or more, unchanged."""
    of = quality_column(docs.sparkSession, train(docs))
    return docs.where(of("text") >= least)


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document of ``documents`` and whether a training corpus should keep it."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    scored = docs.select("doc_id", quality_column(spark, train(docs))("text").alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= 0.5)
