"""Near-duplicate texts: a join on the Jaccard similarity of word-shingle sets.

Every set is put in one global order, rare shingles first. Two sets as similar as asked must
share shingles among the first few of each (the prefix). A prefix longer by m - 1 shingles must
share m of them, so texts whose prefix would meet many others get a longer one and have to match
it more often before the whole sets are compared. How rare a shingle is comes from counts over
all texts in a table of fixed size; it decides the order only, never a result.

Texts with equal sets are joined once, as a class. Where a shingle sits in the prefix of many
classes, each is first compared with one typical class, which has few shingles of its own. Those left over
are compared with another one of the largest connected part, over several rounds. Classes already
connected need no further comparison with each other. All others of a shingle meet in blocks of bounded
size, where a bit sketch of each set bounds how much two sets can have in common. Pairs within that bound that
share enough of their prefixes have their whole sets compared.

The result is groups. How many near copies a text has is not known, because texts of one group are
not all compared with each other.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.graph import components
from carelake.llm.shingles import shingle_set
from carelake.llm.tables import read, settled

SIMILARITY = 80  # percent

_COUNTERS = 1 << 22
_COUNTED_TOGETHER = 1 << 14
_SLOTS = 1 << 23
_MOST_MATCHES = 8
_CROWD = 4
_ROUNDS = 2  # of comparing crowds with typical documents
_SKETCH = 1024  # bits
_BLOCK = 2048  # documents of a shingle that meet another such block at a time
_TOGETHER = 1 << 14  # rows of the tiles that one call compares, about
_PAIRS = 1 << 19  # compared at once


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(42)).astype(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """Counts as compressed bytes, in the narrowest type that holds all of them."""
    return zlib.compress(counts.astype(np.min_scalar_type(counts.max())).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    data = zlib.decompress(packed)
    return np.frombuffer(data, f"u{len(data) // _COUNTED_TOGETHER}")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """In how many texts the shingles of each of 4,194,304 hash ranges occur."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_COUNTERS, np.int32)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                sets = [_bucket(shingle_set(text)) for text in batch["text"].iloc[start : start + 1000]]
                np.add.at(total, np.concatenate(sets), 1)
        parts = total.reshape(-1, _COUNTED_TOGETHER)
        used = np.flatnonzero(parts.any(axis=1))
        if len(used):
            yield pd.DataFrame({"part": used, "counts": [_packed(p) for p in parts[used]]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(_COUNTED_TOGETHER, np.int64)
        for packed in rows["counts"]:
            total += _unpacked(packed)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [_packed(total)]})

    kind = "part int, counts binary"
    rows = texts.select("text").mapInPandas(count, kind).groupBy("part").applyInPandas(add, kind)
    found = {part: _unpacked(packed) for part, packed in rows.collect()}  # 256 rows at most
    none = np.zeros(_COUNTED_TOGETHER, np.uint8)
    return np.concatenate([found.get(part, none) for part in range(_COUNTERS // _COUNTED_TOGETHER)])


def _prefix(shingles: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[int, np.ndarray]:
    """How many prefix shingles must match, and the prefix, by the lowest estimated cost."""
    n = len(shingles)
    least = -(-n * percent // 100)  # overlap that any similar set has with this one
    met = counts[_bucket(shingles)]
    order = np.argsort(met, kind="stable")  # ties stay in the order of the hashes
    matches = np.arange(1, min(_MOST_MATCHES, least) + 1)
    rows = np.cumsum(np.maximum(met[order] - usual, 0))[n - least + matches - 1]
    best = int(np.argmin(rows + rows * n / 16 / matches))  # rows to join, then sets to compare
    return int(matches[best]), shingles[order[: n - least + matches[best]]]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Per range of hashes, whether it holds an odd number of shingles, as 64-bit words.

    Two sketches differ in at most as many bits as there are shingles in only one of the sets.
    """
    odd = np.bincount((shingles & np.uint64(_SKETCH - 1)).astype(np.int64), minlength=_SKETCH) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _signed(texts: DataFrame, percent: int) -> DataFrame:
    counts = _shingle_counts(texts)
    usual = float(np.median(counts) + 4 * np.sqrt(np.median(counts)))  # what chance puts in a range
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                found = shingle_set(text)
                if not len(found):
                    rows.append((doc, 0, None, 0, found.view(np.int64), None))
                    continue
                matches, prefix = _prefix(found, shared.value, usual, percent)
                same = hashlib.md5(found.tobytes()).digest()
                rows.append((doc, len(found), same, matches, prefix.view(np.int64), _sketch(found)))
            yield pd.DataFrame(rows, columns=["doc", "n", "same", "matches", "prefix", "sketch"])

    return settled(texts.mapInPandas(sign, "doc long, n long, same binary, matches int, prefix array<long>, sketch array<long>"))


def _sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the wanted documents, and of few others: a bit table of fixed size picks them."""
    slot = F.pmod(F.xxhash64("doc"), F.lit(_SLOTS))
    bits = np.zeros(_SLOTS, bool)
    parts = wanted.select((slot + 1).alias("s")).groupBy(F.expr("bitmap_bucket_number(s)").alias("part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(s))").alias("bits"))
    for part, packed in parts.collect():  # 4 KB for each of at most 256 parts
        # Part k, from 1, holds 32,768 values; its first bit is the lowest.
        found = np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little"))
        bits[found + (part - 1) * 32768] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            batch = batch[chosen[batch["slot"].to_numpy()]]
            if len(batch):
                yield pd.DataFrame({"doc": batch["doc"], "shingles": [shingle_set(t).view(np.int64) for t in batch["text"]]})

    return texts.where("doc IS NOT NULL").withColumn("slot", slot).mapInPandas(sets, "doc long, shingles array<long>")


def _similar(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    sets = _sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc")))
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return settled(both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b"))


def _near(percent: int) -> str:
    """Condition that two sets are close enough in size to be similar."""
    return f"100 * least(l.n, r.n) >= {percent} * greatest(l.n, r.n)"


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, apart) of those (a, b, shared) that may be similar by their prefixes and sketches."""
    about = classes.select("doc", "matches", "n", (F.col("n") - F.size("prefix")).alias("rest"), "sketch")
    both = pairs.join(about.alias("x"), F.col("a") == F.col("x.doc")).join(about.alias("y"), F.col("b") == F.col("y.doc"))
    n = F.col("x.n") + F.col("y.n")
    overlap = F.ceil(n * percent / (100 + percent))  # least overlap of similar sets of these sizes
    # Beyond their common prefix shingles, two sets share at most what follows one of the prefixes.
    needed = F.greatest(F.least("x.matches", "y.matches"), overlap - F.greatest("x.rest", "y.rest"))
    differ = [F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(_SKETCH // 64)]
    apart = reduce(Column.__add__, differ)
    return settled(both.where((F.col("shared") >= needed) & (apart <= n - 2 * overlap)).select("a", "b", apart.alias("apart")))


def _around_typical(loose: DataFrame, hubs: DataFrame, classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """One candidate (a, b, apart) at most for each loose document, and the typical documents they are made with.

    Both tables hold (token, doc, n). A shingle's typical document is the hub with the fewest shingles of its
    own. Each loose document meets the most typical one among those of all its shingles.
    """
    typical = hubs.groupBy("doc").agg((F.count("*") / F.first("n")).alias("typical"))
    first = hubs.join(typical, "doc").groupBy("token").agg(F.max(F.struct("typical", F.xxhash64("doc").alias("tie"), "doc", "n")).alias("r"))
    met = loose.select("token", F.struct("doc", "n").alias("l")).join(first, "token").where(f"l.doc != r.doc AND {_near(percent)}")
    chosen = met.groupBy("l.doc").agg(F.max("r")["doc"].alias("hub"))
    prefixes = classes.select("doc", "prefix")
    shared = F.size(F.array_intersect("prefix", "other")).alias("shared")
    pairs = settled(chosen.join(prefixes, "doc").join(prefixes.toDF("hub", "other"), "hub").select("doc", "hub", shared))
    links = pairs.groupBy(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).agg(F.max("shared").alias("shared"))
    return _promising(links, classes, percent), pairs.select(F.col("hub").alias("doc")).distinct()


def _open(postings: DataFrame, tied: DataFrame) -> DataFrame:
    """Postings of shingles whose documents are not all connected, with each document's ``part`` and the largest, ``main``."""
    sizes = tied.groupBy("component").agg(F.count("*").alias("size"))
    known = tied.join(sizes, "component").withColumnRenamed("node", "doc")
    part, size = F.coalesce("component", "doc").alias("part"), F.coalesce("size", F.lit(1)).alias("size")
    placed = settled(postings.join(known, "doc", "left").select("token", "doc", "n", "met", part, size))
    tokens = placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.max(F.struct("size", "part"))["part"].alias("main"))
    return placed.join(tokens.where("low != high").select("token", "main"), "token")


def _across(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b, apart) between documents that are not known to be connected.

    The documents of a shingle are dealt into blocks of bounded size, and each pair of blocks is a tile
    of its own. Tiles are compared as arrays; only pairs that pass the bounds on sizes and sketches leave them.
    """
    own, other = F.col("own"), F.col("other")
    blocks = F.ceil(F.col("met") / _BLOCK).cast("long")
    groups = (placed.agg(F.sum(blocks)).first()[0] or 0) // _TOGETHER + 1
    dealt = placed.withColumn("own", F.pmod(F.xxhash64("doc"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    side = F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side")  # 0: a block with itself
    tile = F.xxhash64("token", F.least(own, other), F.greatest(own, other)).alias("tile")
    rows = dealt.join(classes.select("doc", "sketch"), "doc").select(tile, side, "doc", "n", "part", (F.col("part") == F.col("main")).alias("tied"), "sketch")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tile", "tied"])  # tied ones last: they need no comparison with each other
        tile, side, doc, n, part = (rows[c].to_numpy() for c in ("tile", "side", "doc", "n", "part"))
        sketch = np.concatenate(rows["sketch"].tolist()).view(np.uint64).reshape(len(rows), -1)
        later = np.where(rows["tied"], 0, np.searchsorted(tile, tile, side="right") - np.arange(len(rows)) - 1)
        ends, found = np.cumsum(later), [np.zeros((2, 0), np.int64)]
        for start in range(0, ends[-1], _PAIRS):
            place = np.arange(start, min(start + _PAIRS, ends[-1]))
            i = np.searchsorted(ends, place, side="right")
            j = i + 1 + place - ends[i] + later[i]
            both, least = n[i] + n[j], np.minimum(n[i], n[j])
            possible = (part[i] != part[j]) & ((side[i] != side[j]) | (side[i] == 0)) & (100 * least >= percent * (both - least))
            i, j, both = i[possible], j[possible], both[possible]
            apart = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
            close = apart <= both + 2 * (-both * percent // (100 + percent))  # minus twice the least overlap, rounded up
            found.append(np.sort([doc[i[close]], doc[j[close]]], axis=0))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b"])

    met = rows.groupBy(F.pmod("tile", F.lit(groups))).applyInPandas(compare, "a long, b long")
    return _promising(met.groupBy("a", "b").agg(F.count("*").alias("shared")), classes, percent)


def _links(texts: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Links between documents with different sets, enough of them to connect all that are similar."""
    columns = F.struct("doc", F.col("n").cast("int").alias("n"), "matches", "prefix", "sketch")
    classes = settled(signed.where("n > 0").groupBy("same").agg(F.min(columns).alias("c")).select("c.*"))
    tokens = classes.select(F.explode("prefix").alias("token")).groupBy("token").agg(F.count("*").alias("met")).where("met > 1")
    postings = settled(classes.select("doc", "n", F.explode("prefix").alias("token")).join(tokens, "token"))
    loose = hubs = postings.where(F.col("met") > _CROWD)
    found = tried = None
    for _ in range(_ROUNDS):
        candidates, used = _around_typical(loose, hubs, classes, percent)
        new = _similar(texts, candidates, percent)
        found, tried = (new, settled(used)) if found is None else (found.union(new), tried.union(settled(used)))
        placed = _open(postings, settled(components(found)))
        crowded = placed.where(F.col("met") > _CROWD)
        loose, hubs = crowded.where("part != main"), crowded.where("part = main").join(tried, "doc", "left_anti")
        if new.isEmpty():
            break
    return found.union(_similar(texts, _across(placed, classes, percent), percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY) -> DataFrame:
    """One row per document: id, ``n_shingles``, and ``component_id``, the smallest id reachable by links.

    Words are what stands between white space, with A-Z read as lower case. A document's set holds
    its distinct runs of five words, or its whole word sequence if that is shorter. Two documents
    link when they share at least ``percent`` per cent of the union of their sets. Null, empty and
    blank texts have no shingles and link with nothing. Rows with a null id link with nothing and
    have a null component. Repeated rows are returned as often as they occur. Ids are integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = _signed(texts, percent)
    known = signed.where("doc IS NOT NULL")
    linked = components(_links(texts, known, percent))
    lowest = known.where("n > 0").groupBy("same").agg(F.min("doc").alias("node"))
    classes = lowest.join(linked, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    return signed.join(classes, "same", "left").select(
        F.col("doc").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read(spark, sf_dir, "documents"))
