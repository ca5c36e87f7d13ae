"""How the tokens of two tokenizers line up in the same texts.

Both cut a text's bytes into tokens that follow one another, so a token of one overlaps a run of
tokens of the other. Each token points to the farthest-right token that it overlaps. Doubling these
pointers leads every token to the last one of its group; groups end where tokens of both end.

Tokens of a byte-level tokenizer and of a SentencePiece model are compared.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from carelake.llm.pieces import SPACE, pieces, read_model
from carelake.llm.tables import read, stored

# How byte-level tokenizers split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK_LINKS = 2_000_000  # links of the documents that are looked up together


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible ones stand for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_encoder(vocabulary: str, spelled: list[bytes]) -> Callable[[str], list[int]]:
    """Text to ids of a byte-level tokenizer; strings of special tokens are plain text.

    Where ids follow the order of the merges, as they usually do, ids serve as merge ranks, which is
    about five times faster. ``spelled`` holds the bytes of each id.
    """
    rules = json.loads(vocabulary)
    model, split = rules["model"], rules.get("pre_tokenizer") or {}
    merged = [model["vocab"].get("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not rules.get("normalizer")
    if plain and merged == list(range(256, 256 + len(merged))) and not model.get("ignore_merges"):
        ranks = {spelled[i]: i for i in range(256 + len(merged))}
        return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


class TokenPair:
    """Both tokenizers, with the bytes of all their tokens."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        self.second = pieces(model)
        letters, entries = _byte_letters(), json.loads(vocabulary)["model"]["vocab"]
        sp = self.second.model
        self.bytes = [b""] * (max(entries.values()) + 1), [b""] * len(sp)
        for entry, i in entries.items():
            self.bytes[0][i] = bytes(letters[c] for c in entry)
        for i in range(len(sp)):
            piece = sp.id_to_piece(i)
            self.bytes[1][i] = bytes([int(piece[3:5], 16)]) if sp.is_byte(i) else piece.replace(SPACE, " ").encode()
        self.first = byte_encoder(vocabulary, self.bytes[0])
        self.sizes = [np.array([len(b) for b in table]) for table in self.bytes]
        # Ids as text, followed by what separates a token from the next: of its own group, then of the next.
        self.names = [
            np.array([f"{i}{mark}" for mark in marks for i in range(len(table))], object)
            for table, marks in zip(self.bytes, (",|", ",;"), strict=True)
        ]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a space and the text in both tokenizers; None if either does not spell it exactly."""
        if not text or SPACE in text:
            return None
        spaced, marked = " " + text, SPACE + text.replace(" ", SPACE)
        if self.second.normal(text) != marked:
            return None
        ids, data = (self.first(spaced), self.second.encode(marked)), spaced.encode()
        if any(b"".join([table[i] for i in own]) != data for table, own in zip(self.bytes, ids, strict=True)):
            return None
        return np.array(ids[0], np.int32), np.array(ids[1], np.int32)


@lru_cache(maxsize=2)
def token_pair(vocabulary: str, model: bytes) -> TokenPair:
    """The two tokenizers, built once in each Python process."""
    return TokenPair(vocabulary, model)


def group_numbers(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from 0, by pointer jumping. Ends are byte offsets; both lists end alike."""
    n = len(a_ends)
    # The token that holds a token's last byte reaches at least as far.
    over_a, over_b = np.searchsorted(a_ends, b_ends), np.searchsorted(b_ends, a_ends)
    last = a_ends[over_a] == b_ends  # of its group
    points = np.concatenate((over_b + n, np.where(last, np.arange(n, n + len(b_ends)), over_a)))
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            break
        points = farther
    group = (np.cumsum(last) - 1)[points - n]
    return group[:n], group[n:]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all pairs of tokens whose bytes overlap."""
    begin = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), side="right")
    many = np.searchsorted(b_ends, a_ends) - begin + 1
    left = np.repeat(np.arange(len(a_ends)), many)
    first = np.cumsum(many) - many
    return left, np.arange(len(left)) - first[left] + begin[left]


def _spelled(own: TokenPair, a: np.ndarray, b: np.ndarray, groups: tuple[np.ndarray, np.ndarray]) -> str:
    """The groups as text: ids of the first tokenizer, a bar, ids of the second; semicolons between groups."""
    out = np.empty(len(a) + len(b), object)
    sizes = [np.bincount(g) for g in groups]
    ends = [np.cumsum(s) for s in sizes]
    before = (ends[1] - sizes[1])[groups[0]], ends[0][groups[1]]
    for ids, group, skip, names, table in zip((a, b), groups, before, own.names, own.bytes, strict=True):
        closing = np.append(group[1:] != group[:-1], True)
        out[np.arange(len(ids)) + skip] = names[ids + closing * len(table)]
    return "".join(out.tolist())[:-1]


def align(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``links``.

    ``groups`` spells the ids of both tokenizers group by group, as in ``a1,a2|b1;a3|b2,b3``. ``links``
    holds every overlapping pair of tokens as the first id times 2^32 plus the second. A space is put before
    each text. Null and empty texts, and those that the tokens of either tokenizer do not spell byte by
    byte, have no tokens: zeros, an empty text and no links. Repeated rows are returned as often as they occur.
    """
    vocabulary, model = read_vocabulary(vocabulary_path), read_model(model_path)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def one(own: TokenPair, text: str | None) -> tuple:
        tokens = own.tokens(text)
        if tokens is None:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        a, b = tokens
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(own.sizes, tokens, strict=True)]
        groups = group_numbers(*ends)
        left, right = overlaps(*ends)
        return len(a), len(b), int(groups[0][-1]) + 1, _spelled(own, a, b, groups), (a.astype(np.int64) << 32)[left] + b[right]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = token_pair(vocabulary, model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = [one(own, text) for text in part["text"]]
                yield pd.concat([part[["id"]].reset_index(drop=True), pd.DataFrame(found, columns=["n_a", "n_b", "n_groups", "groups", "links"])], axis=1)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(rows, f"id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>").withColumnRenamed("id", id_col)


def link_blocks(batches: Iterator[pd.DataFrame], most: int = _BLOCK_LINKS) -> Iterator[pd.DataFrame]:
    """Rows that follow one another, as many as hold ``most`` links together; only a single row may hold more."""
    held, links = [], 0
    for batch in batches:
        start = 0
        for at, found in enumerate(batch["links"]):
            if links and links + len(found) > most:
                yield pd.concat([*held, batch.iloc[start:at]], ignore_index=True)
                held, links, start = [], 0, at
            links += len(found)
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def with_support(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how well the corpus supports them: ``n_links``, ``n_best``, ``count_sum``.

    A pair of ids counts once for each document that links it. ``count_sum`` adds up the counts of a
    document's links; ``n_best`` is how many of them have the highest count of their first id.

    Documents are taken in blocks of a bounded number of links. Each pair of a block is looked up once.
    """
    kept = [f for f in aligned.schema if f.name != "links"]
    packed = T.StructType([*kept, *T.StructType.fromDDL("block long, places array<int>, times array<int>, pairs array<long>, holders array<int>")])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for part in link_blocks(batches):
            if part.empty:
                continue
            count = part["links"].map(len).to_numpy()
            pairs, place = np.unique(np.concatenate(part.pop("links").tolist()), return_inverse=True)
            holders = np.zeros(len(pairs), np.int32)
            places, times = [], []
            for own in np.split(place.astype(np.int32), np.cumsum(count)[:-1]):
                each, n = np.unique(own, return_counts=True)
                holders[each] += 1
                places.append(each)
                times.append(n.astype(np.int32))
            nothing = [None] * (len(part) - 1)
            yield part.assign(block=block, places=places, times=times, pairs=[pairs, *nothing], holders=[holders, *nothing])
            block += 1

    docs = stored(aligned.mapInPandas(pack, packed), "alignment")
    pairs = docs.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p")).select("block", "place", "p.*")
    counts = stored(pairs.groupBy("pairs").agg(F.sum("holders").alias("count")), "alignment-counts")
    first = F.shiftright("pairs", 32).alias("a")
    highest = counts.groupBy(first).agg(F.max("count").alias("highest"))  # a row for each id of the vocabulary at most
    rated = counts.select("*", first).join(F.broadcast(highest), "a").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = pairs.join(rated, "pairs").select(F.col("block").alias("asked"), "place", "count", "best")

    def add_up(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((3, len(known)), np.int64)
        table[:, known["place"]] = np.ones(len(known)), known["best"], known["count"]
        sums = [table[:, places] @ times for places, times in zip(block["places"], block["times"], strict=True)]
        return block[[f.name for f in kept]].assign(**dict(zip(("n_links", "n_best", "count_sum"), np.array(sums).T, strict=True)))

    result = T.StructType([*kept, *T.StructType.fromDDL("n_links long, n_best long, count_sum long")])
    return docs.drop("pairs", "holders").groupBy("block").cogroup(known.groupBy("asked")).applyInPandas(add_up, result)


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both tokenizers' tokens of all documents in groups, with the support of their links."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align(read(spark, sf_dir, "documents"))
    return with_support(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
