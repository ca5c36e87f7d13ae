"""Mix a corpus to target weights of its domains, with soft membership of every document.

A naive Bayes classifier on letters, learned from labelled documents, gives each document a share in
every domain. Projected gradient steps on a weighted least-squares problem then find a rate of at
least zero for each document, so that the expected tokens of every domain meet their targets. A step
needs one sum per domain over all documents; the rates themselves never leave Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import read, settled

LETTERS = "aeiouhkwyzäöüßéèêçñóí"
EVIDENCE = 60  # letters that count as independent, however long a text is
WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
CLOSE = 1e-3
MOST_STEPS = 100


def letter_counts(text: Column) -> Column:
    """How often each of ``LETTERS`` occurs, as a small letter or a capital."""
    text = F.lower(F.coalesce(text, F.lit("")))
    return F.array(*(F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in LETTERS))


def _dot(values: Column, weights: list[float]) -> Column:
    return sum((values[k] * float(w) for k, w in enumerate(weights)), F.lit(0.0))


@dataclass
class Mix:
    """Letter weights of the domains, and the steps that lead from rate 1 to a document's rate."""

    domains: list[str]
    weights: np.ndarray  # log shares of the letters, per domain
    priors: np.ndarray
    steps: list[list[float]]

    def shares(self, letters: Column) -> Column:
        """Share of a document in each domain, in the order of ``domains``."""
        n = F.aggregate(letters, F.lit(0), lambda a, x: a + x)
        scale = F.lit(float(EVIDENCE)) / F.greatest(n, F.lit(EVIDENCE))
        scores = F.array(*(_dot(letters, w) * scale + float(p) for w, p in zip(self.weights, self.priors, strict=True)))
        # Against the best score, so that the exponentials stay in range.
        powers = F.transform(F.array(F.struct(scores.alias("s"), F.array_max(scores).alias("top"))), lambda x: F.transform(x["s"], lambda s: F.exp(s - x["top"])))[0]
        return F.transform(F.array(powers), lambda p: F.transform(p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))[0]

    def rate(self, shares: Column) -> Column:
        """How often a document with these shares is to occur, on average."""
        if not self.steps:
            return F.lit(1.0)
        steps = F.array(*(F.array(*map(F.lit, step)) for step in self.steps))
        return F.aggregate(
            steps, F.lit(1.0), lambda r, step: F.greatest(F.lit(0.0), r - sum((shares[k] * step[k] for k in range(len(self.domains))), F.lit(0.0)))
        )


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies whose mean over many keys is ``rate``; the same for the same key."""
    chance = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mixed(docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each row as often as its text's rate asks for; all columns stay."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), letter_counts(F.col(text_col)).alias("letters"))
    rows = rows.select("row", mix.shares(F.col("letters")).alias("shares"))
    rows = rows.select("row", copies(mix.rate(F.col("shares")), F.col("row")[id_col]).alias("copies"))
    return rows.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def _classifier(measured: DataFrame, labelled: DataFrame, domains: list[str]) -> Mix:
    marks = labelled.where(F.col("domain").isin(domains) & F.col("id").isNotNull()).distinct()
    sums = [F.sum(F.col("letters")[k]).alias(str(k)) for k in range(len(LETTERS))]
    found = {r["domain"]: r for r in measured.join(marks, "id").groupBy("domain").agg(F.count("*").alias("n"), *sums).collect()}
    letters = np.array([[found[d][str(k)] if d in found else 0 for k in range(len(LETTERS))] for d in domains], float) + 1
    n = np.array([found[d]["n"] if d in found else 0 for d in domains], float) + 1
    return Mix(domains, np.log(letters / letters.sum(axis=1, keepdims=True)), np.log(n / n.sum()), [])


def fit_mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> tuple[Mix, DataFrame]:
    """Fit rates for ``docs`` (id, text) with ``labelled`` (id, domain); also returns what was measured.

    The mixed corpus has as many tokens as it takes to raise the other domains to their weights
    while the most over-represented one keeps its own, so no document has to go.
    """
    weights = weights or WEIGHTS
    domains = sorted(weights)
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    measured = settled(docs.select("id", tokens.alias("n_tokens"), letter_counts(F.col("text")).alias("letters")))
    mix = _classifier(measured, labelled, domains)
    shared = settled(measured.select("id", "n_tokens", mix.shares(F.col("letters")).alias("shares")))

    k = range(len(domains))
    share = F.col("shares")
    both = shared.agg(*(F.sum(F.col("n_tokens") * share[i] * share[j]) for i in k for j in k)).first()
    moments = np.array([x or 0.0 for x in both]).reshape(len(domains), -1)
    now, wanted = moments.sum(axis=1), np.array([weights[d] for d in domains]) / sum(weights.values())
    if now.sum() > 0:
        target = wanted * (now / wanted).max() * (1 + 2 * CLOSE)
        curves = np.linalg.eigvalsh(moments / np.sqrt(np.outer(target, target)))
        size = 2 / (curves[-1] + max(curves[0], 0.05 * curves[-1]))
        while np.abs(now / target - 1).max() > CLOSE and len(mix.steps) < MOST_STEPS:
            mix.steps.append((size * (now / target - 1)).tolist())
            rated = F.col("n_tokens") * mix.rate(share)
            now = np.array(shared.agg(*(F.sum(rated * share[i]) for i in k)).first())
    return mix, shared


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain") -> DataFrame:
    """One row per row of ``docs``: id, ``n_tokens``, ``shares`` by domain, ``rate`` and ``copies``.

    ``labelled`` gives the domain of some ids; other domains than those of ``weights`` are ignored.
    Null and empty texts have no tokens; their shares are those of the labelled documents. An empty
    table gives an empty result. ``copies`` is the rate rounded up or down by a hash of the id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    mix, shared = fit_mix(texts, labelled.select(F.col(id_col).alias("id"), F.col(domain_col).alias("domain")), weights)
    rated = shared.withColumn("rate", mix.rate(F.col("shares")))
    named = F.map_from_arrays(F.array(*map(F.lit, mix.domains)), "shares")
    return rated.select(F.col("id").alias(id_col), "n_tokens", named.alias("shares"), "rate", copies(F.col("rate"), F.col("id")).alias("copies"))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Language of the documents that reviewers have labelled."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id"), "doc_id", "left_semi")


def document_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that bring the languages of all documents to their weights."""
    docs = read(spark, sf_dir, "documents")
    return mixing_rates(docs, labelled_languages(docs, read(spark, sf_dir, "labels")))
