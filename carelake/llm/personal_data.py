"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is certain. Looser ones add candidates, such as phone numbers without a
country code. On every candidate a pattern, a gazetteer and its context vote. How far each voter can
be trusted is estimated by expectation-maximisation from their agreement alone; the resulting
probabilities train a naive Bayes classifier over features of the span, which decides on candidates.
Everything runs as Spark expressions; only counts over a fixed set of values reach Python.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.spans import digits, matches, without
from carelake.llm.tables import read, settled

KINDS = ("email", "ip", "card", "phone")
ACCEPT_FROM = 0.95

# Possessive forms that match the same as the plain ones, in linear time. An address may follow
# the one before it directly, which \G allows.
_STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![+0-9.()-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9.-])",
}
# What well-formed values begin or end with: common top-level domains, card issuers, area codes.
_KNOWN = {
    "email": r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$",
    "ip": r"^(?!0|127|255)",
    "card": r"^[3-6]",
    "phone": r"^\D*[1-9]",
}
_CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(ip|host|server|address|login)\b",
    "card": r"(?i)\b(card|visa|credit|karte|carte|tarjeta|payment)\b",
    "phone": r"(?i)\b(phone|tel|call|fax|mobile|telefon|téléphone|teléfono)\b",
}
_NOT_PERSONAL = r"(?i)\b(version|isbn|issn|section|chapter|page|order|invoice|example)\b"
_VOTERS = ("pattern", "gazetteer", "context")


def _passes(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern is a valid value."""
    n = F.length(digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "0").try_cast("decimal(38,0)") <= 255)
    if kind == "phone":
        return n.between(8, 15)
    if kind == "card":
        figures = F.reverse(F.split(digits(value), ""))
        doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
        return F.when(n.between(16, 19), F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0).otherwise(False)
    return F.lit(True)


def _candidates(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Matches with votes (1 for, -1 against, 0 none) and the features that the classifier reads."""

    def judged(span: Column) -> Column:
        before, value = span["before"], span["value"]
        votes = [
            F.lit(1 if strict else 0),
            F.when(value.rlike(_KNOWN[kind]), 1).otherwise(-1),
            F.when(before.rlike(_CUES[kind]), 1).when(before.rlike(_NOT_PERSONAL), -1).otherwise(0),
        ]
        shape = F.least(F.length(digits(value)), F.lit(20)), F.least(F.length(value), F.lit(40)), F.length(F.regexp_replace(value, "[A-Za-z0-9]", ""))
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.lit(strict).alias("strict"),
            F.concat_ws(",", *votes).alias("votes"),
            F.array(
                *(F.concat_ws("=", F.lit(f"{kind} {name}"), part) for name, part in zip(("digits", "length", "marks"), (*shape[:2], F.least(shape[2], F.lit(9))), strict=True)),
                *(F.concat_ws("=", F.lit(f"{kind} {name}"), vote) for name, vote in zip(_VOTERS[1:], votes[1:], strict=True)),
            ).alias("features"),
        )

    found = matches(text, pattern)
    return F.transform(F.filter(found, lambda s: _passes(kind, s["value"])) if strict else found, judged)


def estimate_votes(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is personal data, for each combination of votes.

    Voters are taken to err independently. Each has a rate of being right when it votes at all.
    """
    right, share = [0.8] * len(_VOTERS), 0.5
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = share, 1 - share
            for vote, r in zip(votes, right, strict=True):
                if vote:
                    yes, no = yes * (r if vote > 0 else 1 - r), no * (1 - r if vote > 0 else r)
            chance[votes] = yes / (yes + no)
        total = sum(counts.values())
        share = (sum(n * chance[v] for v, n in counts.items()) + 1) / (total + 2)
        for j in range(len(_VOTERS)):
            cast = {v: n for v, n in counts.items() if v[j]}
            agreed = sum(n * (chance[v] if v[j] > 0 else 1 - chance[v]) for v, n in cast.items())
            right[j] = (agreed + 8) / (sum(cast.values()) + 10)
    return chance


def _feature_odds(spans: DataFrame) -> tuple[dict[str, float], float]:
    """Log odds that each feature adds, and those to start from, learned from the voters."""
    counts = {tuple(map(int, votes.split(","))): n for votes, n in spans.groupBy("votes").count().collect()}
    chance = estimate_votes(counts)
    if not chance:
        return {}, 0.0
    known = F.create_map(*(x for v, p in chance.items() for x in (F.lit(",".join(map(str, v))), F.lit(p))))
    rows = (
        spans.select(F.explode("features").alias("feature"), known[F.col("votes")].alias("p"))
        .groupBy("feature")
        .agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
        .collect()
    )  # some hundred values
    yes = sum(n * chance[v] for v, n in counts.items())
    no = sum(counts.values()) - yes
    odds = {r["feature"]: math.log((r["yes"] + 1) / (yes + 2)) - math.log((r["no"] + 1) / (no + 2)) for r in rows}
    return odds, math.log((yes + 1) / (no + 1))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``found``, an array of (kind, start, end, strict).

    Places count characters; ``end`` is exclusive. Matches of the strict patterns always stay.
    Candidates of the loose ones stay if the classifier gives them at least ``ACCEPT_FROM`` and they
    touch no strict match. The order is that of ``KINDS``, then of the text. Null and empty texts
    have none.
    """
    text, rest = F.col("text"), F.col("rest")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("rest", F.when(reduce(Column.__or__, [text.rlike(p) for p in _LOOSE.values()]), text))
    for kind in KINDS:  # what strict patterns match is not searched again
        texts = texts.withColumn("rest", without(rest, _STRICT[kind], partial(_passes, kind)))
    arrays = [_candidates(text, k, _STRICT[k], True) for k in KINDS] + [_candidates(F.coalesce(rest, F.lit("")), k, p, False) for k, p in _LOOSE.items()]
    found = settled(texts.select("id", F.concat(*arrays).alias("spans")))
    odds, start = _feature_odds(found.select(F.explode("spans").alias("s")).select("s.*"))
    spans = F.col("spans")
    if odds:
        table = F.create_map(*(x for feature, o in odds.items() for x in (F.lit(feature), F.lit(o))))
        least = math.log(ACCEPT_FROM / (1 - ACCEPT_FROM))

        def accepted(s: Column) -> Column:
            total = F.aggregate(s["features"], F.lit(start), lambda a, f: a + F.coalesce(table[f], F.lit(0.0)))
            return s["strict"] | (total >= least)

        spans = F.when(F.exists("spans", lambda s: ~s["strict"]), F.filter("spans", accepted)).otherwise(spans)
    rank = {k: i for i, k in enumerate(KINDS)}
    order = F.create_map(*(F.lit(x) for item in rank.items() for x in item))
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(order[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["strict"].alias("strict"))))
    return found.select(F.col("id").alias(id_col), ranked.alias("found"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: strict matches by kind and as a digest, and all spans as text."""
    found = personal_data(read(spark, sf_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")

    strict = F.filter("found", lambda s: s["strict"])
    counts = [number(k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
