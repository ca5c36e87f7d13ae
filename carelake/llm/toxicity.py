"""Toxicity scores from the nearest labelled texts by TF-IDF cosine, with the texts as evidence.

All words of the labelled examples form an inverted index. Its posting lists are cut into blocks of
examples, each with its highest weight. A text's words and those maxima bound its cosine with all
examples of a block, so blocks that cannot hold a near example are never opened, and the nearest
examples found are exact. The most common words, whose lists hold most examples, are a matrix instead: what
they add to the cosines of many texts is one product. Their votes count by closeness and are turned into a probability on the
examples themselves, each scored without itself.

A word weighs more the rarer it is and the more unevenly it occurs in the two classes of examples.
Without the second factor, chance matches of rare harmless words outweigh the words that matter.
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

from carelake.llm.tables import in_training_part, read, settled, small_batches

MOST_EXAMPLES = 2000  # of each class
NEIGHBOURS = 5
TOXIC_FROM = 0.7

_BLOCK = 64
_OPENED_FIRST = 4
_COMMON = 256  # words that are a matrix
_TOGETHER = 250  # texts scored at once
_WORD = re.compile(r"[^\W\d_]+")
_GAPS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))  # blanks for ASCII other than letters


def _word_list(text: str | None) -> list[str]:
    """All words of the whole text in order, in lower case: its longest runs of letters."""
    text = (text or "").lower()
    parts = text.encode().translate(_GAPS).decode().split()
    if text.isascii():
        return parts
    return [word for part in parts for word in ((part,) if part.isalpha() else _WORD.findall(part))]


def _words(text: str | None) -> Counter[str]:
    """How often each word occurs in the whole text."""
    return Counter(_word_list(text))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges with these starts and sizes, one range after the other."""
    ends = np.cumsum(size)
    return np.arange(size.sum()) + np.repeat(start - ends + size, size)


@dataclass
class ExampleIndex:
    """Posting lists of the examples' unit TF-IDF vectors, and what turns votes into a score."""

    terms: dict[str, int]
    weights: np.ndarray  # of each term
    toxic: np.ndarray
    ids: np.ndarray
    votes: np.ndarray  # share of toxic votes, rising
    score: np.ndarray  # probability at each of these shares

    def vector(self, words: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text's unit vector; both are empty for a text without indexed terms."""
        terms = np.fromiter((self.terms.get(word, -1) for word in words), np.int64, len(words))
        n = np.fromiter(words.values(), np.int64, len(words))[terms >= 0]
        terms = terms[terms >= 0]
        x = (1 + np.log(n)) * self.weights[terms]
        return terms, x / max(np.sqrt(x @ x), 1e-300)

    def post(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Build the posting lists and the matrix of common terms from the examples' vectors."""
        example = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        term, weight = (np.concatenate([v[i] for v in vectors]) for i in (0, 1))
        common = np.argsort(-np.bincount(term, minlength=len(self.terms)), kind="stable")[:_COMMON]
        self.row = np.full(len(self.terms), -1)  # of each common term in the matrix
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), (len(vectors) // _BLOCK + 1) * _BLOCK))
        listed = self.row[term] < 0
        self.matrix[self.row[term[~listed]], example[~listed]] = weight[~listed]
        term, example, weight = term[listed], example[listed], weight[listed]
        order = np.lexsort((example, term))
        term, self.example, self.weight = term[order], example[order], weight[order]
        place = term * (len(vectors) // _BLOCK + 1) + self.example // _BLOCK
        begin = np.flatnonzero(np.diff(place, prepend=-1))
        self.begin = np.append(begin, len(place))  # of each block of a list
        self.block = self.example[begin] // _BLOCK
        self.top = np.maximum.reduceat(self.weight, begin) if len(begin) else self.weight
        self.first = np.searchsorted(term[begin], np.arange(len(self.terms) + 1))  # block of each term

    def common(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the common terms add to the cosine of each text (rows) with each example."""
        x = np.zeros((len(vectors), len(self.matrix)))
        for k, (terms, weights) in enumerate(vectors):
            row = self.row[terms]
            x[k, row[row >= 0]] = weights[row >= 0]
        return x @ self.matrix

    def nearest(
        self, vector: tuple[np.ndarray, np.ndarray], skip: int | None = None, common: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Cosine and position of the nearest examples, leaving out position ``skip``; 0 where there is none.

        ``common`` is the text's row of what ``common`` returns, if known.
        """
        cosines = self.common([vector])[0] if common is None else common.copy()
        listed = self.row[vector[0]] < 0
        terms, x = vector[0][listed], vector[1][listed]
        size = self.first[terms + 1] - self.first[terms]
        lists, x = _ranges(self.first[terms], size), np.repeat(x, size)
        block = self.block[lists]
        blocks = len(self.ids) // _BLOCK + 1
        bounds = np.bincount(block, x * self.top[lists], blocks) + cosines.reshape(blocks, _BLOCK).max(axis=1)
        closed = bounds > 0
        promising = np.zeros(blocks, bool)
        promising[np.argsort(-bounds, kind="stable")[:_OPENED_FIRST]] = True
        for _ in range(2):  # the best blocks, then all that may hold a nearer example
            opened = (closed & promising)[block]
            start = self.begin[lists[opened]]
            size = self.begin[lists[opened] + 1] - start
            posts = _ranges(start, size)
            cosines += np.bincount(self.example[posts], np.repeat(x[opened], size) * self.weight[posts], len(cosines))
            if skip is not None:
                cosines[skip] = 0
            closed &= ~promising
            best = np.sort(cosines.reshape(blocks, _BLOCK).max(axis=1))  # of each block
            least = best[-NEIGHBOURS] if blocks >= NEIGHBOURS else 0
            promising = bounds >= least * (1 - 1e-9)
        at = np.flatnonzero(cosines >= least * (1 - 1e-9)) if least > 0 else np.flatnonzero(cosines)
        found = np.round(cosines[at], 12)  # equal examples stay equal, however their sums were rounded
        order = np.argsort(-found, kind="stable")[:NEIGHBOURS]
        at, near = at[order], np.zeros(NEIGHBOURS)
        near[: len(at)] = found[order]
        return near, np.append(at, np.zeros(NEIGHBOURS - len(at), np.int64))

    def toxic_votes(self, near: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Share of the neighbours' votes that say toxic; each counts by the square of its cosine."""
        votes = near**2
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.toxic[at]).sum(axis=1) / np.maximum(total, 1e-300), 0)


def _unevenness(share: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many standard deviations a term's shares of the two classes (rows) lie apart."""
    sizes = np.maximum(sizes, 1)
    both = np.minimum(sizes @ share / sizes.sum(), 1 - 0.5 / sizes.sum())
    return np.abs(share[1] - share[0]) / np.sqrt(both * (1 - both) * (1 / sizes).sum())


def build_index(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Index examples out of ``docs`` (id, text) by ``labels`` (id, toxic).

    How rare a term is comes from all documents.
    """
    picked = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(MOST_EXAMPLES) for c in (0, 1)]
    chosen = docs.join(F.broadcast(settled(picked[0].union(picked[1]))), "id")  # a few thousand ids

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_words(text) for text in batch["text"]]
            yield batch[["id", "toxic"]].assign(words=[" ".join(f) for f in found], n=[list(f.values()) for f in found])

    with small_batches(docs.sparkSession):
        rows = chosen.mapInPandas(counted, "id long, toxic int, words string, n array<int>").collect()
    examples = sorted(((r["toxic"], r["words"].split(), r["n"], r["id"]) for r in rows), key=lambda r: (r[0], sorted(r[1]), r[3]))
    terms = {word: k for k, word in enumerate(sorted({word for e in examples for word in e[1]}))}
    toxic, ids = np.array([e[0] for e in examples], np.int64), np.array([e[3] for e in examples], np.int64)
    index = ExampleIndex(terms, np.zeros(len(terms)), toxic, ids, np.zeros(1), np.zeros(1))
    if not examples:
        return index

    def frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                total[[terms[w] for w in set(_word_list(text)) if w in terms]] += 1
            rows += len(batch)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"term": np.append(seen, -1), "n": np.append(total[seen], rows)})

    per_term = docs.select("text").mapInPandas(frequency, "term int, n long").groupBy("term").agg(F.sum("n"))
    counts = np.zeros(len(terms) + 1)
    with small_batches(docs.sparkSession):
        for k, n in per_term.toLocalIterator():
            counts[k] = n  # the number of documents comes last
    sizes, share = np.bincount(toxic, minlength=2), np.zeros((2, len(terms)))
    for c, words, _, _ in examples:
        share[c, [terms[w] for w in words]] += 1 / sizes[c]
    index.weights = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1) * _unevenness(share, sizes)

    vectors = [index.vector(dict(zip(words, n, strict=True))) for _, words, n, _ in examples]
    index.post(vectors)
    _calibrate(index, vectors, dict(map(tuple, labels.groupBy("toxic").count().collect())))
    return index


def _calibrate(index: ExampleIndex, vectors: list[tuple[np.ndarray, np.ndarray]], labelled: dict[int, int]) -> None:
    """Fit the share of toxic labels over the share of toxic votes, never falling.

    Examples weigh as much as the labelled texts that they stand for.
    """
    weight = np.zeros(len(index.toxic))
    for toxic, n in labelled.items():
        weight[index.toxic == toxic] = n / max((index.toxic == toxic).sum(), 1)
    votes = index.toxic_votes(*map(np.array, zip(*(index.nearest(v, skip=k) for k, v in enumerate(vectors)), strict=True)))
    pools: list[list[float]] = []  # votes, weight of toxic labels, weight
    for at in np.argsort(votes, kind="stable"):
        pools.append([votes[at] * weight[at], index.toxic[at] * weight[at], weight[at]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    index.votes = np.array([v / w for v, _, w in pools])
    index.score = np.array([t / w for _, t, w in pools])


def score_toxicity(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1), ``predicted`` (0 or 1) and ``evidence``.

    ``examples`` holds ids of documents and their labels; at most 2,000 of each class are indexed,
    chosen by a hash of the id. ``evidence`` lists the ids of the nearest examples that share terms
    with the text. Null and empty texts and texts without any indexed term get the score that such
    texts have among the examples, and no evidence. Without examples every score is 0.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = examples.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic"))
    index = build_index(texts, labels.where("id IS NOT NULL AND toxic IN (0, 1)").distinct())
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the number of examples

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            for start in range(0, len(batch), _TOGETHER):
                part = batch.iloc[start : start + _TOGETHER]
                near, at = np.zeros((len(part), NEIGHBOURS)), np.zeros((len(part), NEIGHBOURS), np.int64)
                scores = np.zeros(len(part))
                if len(index.ids):
                    vectors = [index.vector(_words(text)) for text in part["text"]]
                    for k, common in enumerate(index.common(vectors)):
                        near[k], at[k] = index.nearest(vectors[k], common=common)
                    scores = np.interp(index.toxic_votes(near, at), index.votes, index.score)
                yield pd.DataFrame(
                    {
                        "id": part["id"],
                        "score": scores,
                        "predicted": (scores >= TOXIC_FROM).astype(int),
                        "evidence": [index.ids[a[n > 0]] for a, n in zip(at, near, strict=True)],
                    }
                )

    return texts.mapInPandas(score, "id long, score double, predicted int, evidence array<long>").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of the labels is held out and only marked."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    scored = score_toxicity(docs, labels.where(in_training_part("doc_id")))
    return scored.select("doc_id", (~in_training_part("doc_id")).alias("held_out"), "score", "predicted", "evidence")
