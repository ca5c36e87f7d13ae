"""Text quality from document statistics by gradient-boosted trees on histograms.

The trees are fitted with numpy on a bounded sample of labelled texts and kept as flat arrays: all
texts of a batch step down all trees at once, one comparison per level.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import in_training_part, read

MOST_EXAMPLES = 20_000
TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.2
GOOD_FROM = 0.5

_KINDS = {"upper": r"[^\W\d_a-zß-öø-ÿ]", "digit": r"\d", "mark": r"[.,;:!?'\"()-]", "sign": r"[^\w\s.,;:!?'\"()-]"}
_FIND = {name: re.compile(pattern + "+") for name, pattern in _KINDS.items()}
STATISTICS = (
    "chars", "words", "word_length", "longest_word", "distinct_words", "top_word", "repeated_words",
    "lines", "line_words", "distinct_lines", "ended_lines", *_KINDS,
)


def statistics(text: str | None) -> list[float]:
    """The numbers that quality is judged by, in the order of ``STATISTICS``; zeros for no text."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    if not words:
        return [0.0] * len(STATISTICS)
    counts = Counter(words)
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        sum(map(len, counts)) / len(counts),
        np.log1p(max(map(len, counts))),
        len(counts) / len(words) ** 0.75,  # distinct words grow more slowly than the text
        max(counts.values()) / len(words),
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / len(words),
        np.log1p(len(lines)),
        np.log1p(len(words) / len(lines)),
        len(set(lines)) / len(lines),
        sum(line.rstrip()[-1] in ".!?\"" for line in lines) / len(lines),
        *(sum(map(len, find.findall(text))) / len(text) for find in _FIND.values()),
    ]


@dataclass
class BoostedTrees:
    """Complete binary trees as arrays; the children of node k are 2k + 1 and 2k + 2."""

    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # go right above it
    value: np.ndarray  # trees x leaves
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), int)
        for _ in range(DEPTH):
            over = x[np.arange(len(x))[:, None], self.feature[trees, node]] > self.limit[trees, node]
            node = 2 * node + 1 + over
        total = self.start + self.value[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Boost trees of fixed depth on the logistic loss; splits lie between histogram bins."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    trees = BoostedTrees(np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)), 0.0)
    good = (y.sum() + 0.5) / (len(y) + 1)
    trees.start = float(np.log(good / (1 - good)))
    if not len(y):
        return trees
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
    bins = np.array([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)])
    total = np.full(len(y), trees.start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            cell = (node - first) * BINS + bins  # features x rows
            sums = [
                np.array([np.bincount(c, weights=w, minlength=width * BINS) for c in cell]).reshape(-1, width, BINS).cumsum(axis=2)
                for w in (slope, curve)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            best = gain[:, :, :-1].transpose(1, 0, 2).reshape(width, -1)
            feature, cut = np.divmod(best.argmax(axis=1), BINS - 1)
            split = best.max(axis=1) > 1e-6
            at = slice(first, first + width)
            trees.feature[tree, at] = feature
            trees.limit[tree, at] = np.where(split, cuts[feature, cut], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), trees.feature[tree, node]] > trees.limit[tree, node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + 1)
        trees.value[tree] = value
        total += value[leaf]
    return trees


def score_quality(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1, higher is better) and ``predicted`` (0 or 1).

    ``examples`` holds ids of documents and their labels; at most 20,000 are learned from, chosen by
    a hash of the id. Null and empty texts have statistics of zero and are scored like any other.
    Without examples every score is 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = examples.select(F.col(id_col).alias("id"), F.col(quality_col).cast("int").alias("good"))
    sample = labels.where("id IS NOT NULL AND good IN (0, 1)").orderBy(F.xxhash64("id"), "id", "good").limit(MOST_EXAMPLES)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "x": [statistics(t) for t in batch["text"]]})

    chosen = texts.join(F.broadcast(sample), "id").select("good", "text")  # the sample's bound is the broadcast's
    rows = sorted(chosen.mapInPandas(measure, "good int, x array<double>").collect())
    x = np.array([r["x"] for r in rows]).reshape(-1, len(STATISTICS))
    trees = texts.sparkSession.sparkContext.broadcast(fit_trees(x, np.array([r["good"] for r in rows], float)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = trees.value.probability(np.array([statistics(t) for t in batch["text"]]).reshape(-1, len(STATISTICS)))
            yield pd.DataFrame({"id": batch["id"], "score": p, "predicted": (p >= GOOD_FROM).astype(int)})

    return texts.mapInPandas(score, "id long, score double, predicted int").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents; a third of the labels is held out and only marked."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    scored = score_quality(docs, labels.where(in_training_part("doc_id")))
    return scored.select("doc_id", (~in_training_part("doc_id")).alias("held_out"), "score", "predicted")
