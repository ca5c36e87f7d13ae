"""Near-duplicate vectors by cosine, compared tile by tile in the order of their principal axes.

Unit vectors are turned so that their first coordinates carry most of the variance. The first one
cuts the vectors of a label into ranges so wide that links reach the next range at most, and ranges
into tiles of bounded size. Within two tiles, leading coordinates are multiplied first: what the
others can still add is bounded by the lengths of the two remainders, so most pairs end early.
A tile pair returns counts and enough links to connect its rows, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.graph import components
from carelake.llm.tables import read, settled

THRESHOLD = 0.93
TILE_ROWS = 1024

_LEAD = 8
_SLACK = 1e-9  # for rounding in turned coordinates; pairs are decided on the given ones


def _units(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows of length 1; vectors that cannot be compared become zeros, short ones end in zeros."""
    x = np.zeros((len(vectors), size))
    for row, v in zip(x, vectors, strict=True):
        if v is not None:
            row[: len(v)] = np.array(v, float)
    x[~np.isfinite(x).all(axis=1)] = 0
    x /= np.maximum(np.abs(x).max(axis=1, keepdims=True, initial=0), 1e-300)  # keeps squares in range
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-300)


def _axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal axes, strongest first, from the sum of outer products over all vectors."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _units(batch["vector"], size)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    rows = vectors.select("vector").mapInPandas(moments, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(size * size)
    for cell, value in rows.collect():  # size x size numbers
        total[cell] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def _close(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) with x[i] . y[j] >= least."""
    u, v, size, done = x @ axes, y @ axes, x.shape[1], min(_LEAD, x.shape[1])

    def rest(t: np.ndarray) -> np.ndarray:
        return np.sqrt((t[:, done:] ** 2).sum(axis=1))

    dots = u[:, :done] @ v[:, :done].T
    i, j = np.nonzero(dots + np.outer(rest(u), rest(v)) >= least - _SLACK)
    dots = dots[i, j]
    while done < size:
        upto = min(2 * done, size)
        dots = dots + np.einsum("ij,ij->i", u[i, done:upto], v[j, done:upto])
        done = upto
        stay = dots + rest(u)[i] * rest(v)[j] >= least - _SLACK
        i, j, dots = i[stay], j[stay], dots[stay]
    sure = np.einsum("ij,ij->i", x[i], y[j]) >= least
    return i[sure], j[sure]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as the links (a, b): each id with the smallest it reaches."""
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    (a, b), low = at.reshape(2, -1), np.arange(len(ids))
    while True:
        new, least = low.copy(), np.minimum(low[a], low[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == low).all():
            return ids, ids[low]
        low = new[new]


def _links(vectors: DataFrame, size: int, least: float) -> DataFrame:
    """Rows (id, other, links): an id, one that it is connected to, and how many links were found for it."""
    axes = _axes(vectors, size)
    reach = float(np.sqrt(2 - 2 * least)) + _SLACK  # how far apart linked unit vectors are at most

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _units(batch["vector"], size)
            batch = batch.assign(vector=list(x), zone=np.floor(x @ axes[:, 0] / reach).astype(int))
            yield batch[x.any(axis=1)]

    placed = settled(vectors.mapInPandas(place, "id long, label string, vector array<double>, zone int"))
    zones = placed.groupBy("label", "zone").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    tiles = settled(zones.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))))
    pairs = tiles.alias("l").join(
        tiles.alias("r"),
        F.expr("l.label = r.label AND (r.zone = l.zone + 1 OR (r.zone = l.zone AND r.tile >= l.tile))"),
    )
    sides = pairs.select(
        F.col("l.label").alias("label"),
        F.array("l.zone", "l.tile", "r.zone", "r.tile").alias("pair"),
        F.explode(F.array(F.struct("l.zone", "l.tile", F.lit(0).alias("side")), F.struct("r.zone", "r.tile", F.lit(1).alias("side")))).alias("s"),
    ).select("label", "pair", "s.*")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (rows[rows["side"] == side] for side in (0, 1))
        a, b = left["id"].to_numpy(), right["id"].to_numpy()
        zone, tile, other_zone, other_tile = rows["pair"].iloc[0]
        i, j = _close(_units(left["vector"], size), _units(right["vector"], size), axes, least)
        if (zone, tile) == (other_zone, other_tile):  # one tile twice: it has every pair in both orders
            i, j = i[a[i] != b[j]], j[a[i] != b[j]]
            ends = a[i]
        else:
            ends = np.concatenate((a[i], b[j]))
        ids, low = _spanning(a[i], b[j])
        return pd.DataFrame({"id": ids, "other": low, "links": np.unique(ends, return_counts=True)[1]})

    dealt = placed.join(zones, ["label", "zone"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles")).drop("tiles")
    return dealt.join(sides, ["label", "zone", "tile"]).groupBy("label", "pair").applyInPandas(
        compare, "id long, other long, links long"
    )


def embedding_near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = THRESHOLD
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` (smallest id reachable by links), ``kept``.

    Vectors link when their labels are equal and their cosine, in double precision, is at least
    ``least``. Null labels, null, empty and zero vectors and those with null or non-finite
    coordinates link with nothing. Of two lengths, the shorter vector counts as ending in zeros.
    An id in several rows is one vector, the lowest by label and coordinates. Null ids are left out.
    """
    given = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")).alias("v"),
    )
    rows = settled(given.where("id IS NOT NULL").groupBy("id").agg(F.min("v").alias("v")).select("id", "v.*"))
    size = rows.agg(F.max(F.size("vector"))).first()[0]
    result = rows.select("id")
    if size and size > 0:
        links = settled(_links(rows.where("label IS NOT NULL AND vector IS NOT NULL"), size, least))
        counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        linked = components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
        result = result.join(counts, "id", "left").join(linked, "id", "left")
    else:
        result = result.select("id", F.lit(None).alias("links"), F.lit(None).alias("component"))
    lowest = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        lowest.cast("long").alias("component_id"),
        (F.col("id") == lowest).alias("kept"),
    )


def vector_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return embedding_near_duplicates(read(spark, sf_dir, "embeddings"))
