"""SentencePiece encoding and decoding; giant texts are cut into chunks that are encoded in parallel.

A piece may reach from one chunk into the next. How far it does is the state at the boundary, and a
chunk is a matrix: the best score from every state at its start to every state at its end. Matrices
combine by adding along paths and keeping the best, in any grouping, so a text's boundary states
follow from them alone. With both ends fixed, each chunk finds its own pieces.

Models that do not sum scores have no such matrices. Their chunks end only where no piece can reach
across, so a run of text without such a place stays in one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.pieces import Pieces, pieces, read_model
from carelake.llm.tables import read

CHUNK = 1 << 15  # characters; longer texts are cut

_CHUNKS = "hash binary, chunk int, text string, size int, loose boolean"


def chunks(own: Pieces, text: str, size: int = CHUNK) -> Iterator[tuple[int, str, int, bool]]:
    """Cut a normalised text: number, text, length, and whether a piece may reach in from before.

    A chunk ends between two words if its last 256 characters allow it. Its text goes on for as far
    as a piece that begins in it can reach.
    """
    start, number, loose = 0, 0, False
    while start < len(text):
        end, open_end = min(start + size, len(text)), False
        if end < len(text):
            near = max(start + own.longest, end - 256)
            edges = [m.start() for m in own.unit.finditer(text, near, end + 1)][1:]
            end, open_end = (edges[-1], False) if edges else (end, True)
        yield number, text[start : end + own.longest - 1 if open_end else end], end - start, loose
        start, number, loose = end, number + 1, open_end


def closed_chunks(own: Pieces, text: str, size: int = CHUNK) -> Iterator[tuple[int, str, int, bool]]:
    """Cut a normalised text only where no piece can reach across; a chunk is longer if it must be."""
    start, number = 0, 0
    for edge, end in ((m.start(), m.end()) for m in own.unit.finditer(text)):
        if end - start > size and edge > start:
            yield number, text[start:edge], edge - start, False
            start, number = edge, number + 1
    if start < len(text):
        yield number, text[start:], len(text) - start, False


def transfer(own: Pieces, text: str, size: int, loose: bool) -> np.ndarray:
    """Best score from each state at the start of a chunk to each state at its end."""
    matrix = np.full((own.longest, own.longest), -np.inf)
    for entry in range(own.longest if loose else 1):
        if entry < size:
            ends = own.forward(text, entry, size)[0][size:]
            matrix[entry, : len(ends)] = ends
        elif entry - size < own.longest:  # a piece reaches over the whole chunk
            matrix[entry, entry - size] = 0
    return matrix


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix of two neighbouring chunks together."""
    return (left[:, :, None] + right[None]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """How far the piece at each boundary reaches in the best cut, the text's two ends included."""
    upto = list(accumulate(matrices, combine))
    states = [0]
    for before, matrix in zip(upto[-2::-1], matrices[:0:-1], strict=True):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return [0, *states[::-1]]


def traced_chunks(own: Pieces, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ids of chunks whose ends are fixed. A batch holds thousands of long chunks, so ids leave one chunk at a time."""
    for batch in batches:
        for row in batch.itertuples():
            ids = np.array(own.encode(row.text[row.entry : row.size + row.leave]), np.int32)
            yield pd.DataFrame({"hash": [row.hash], "chunk": [row.chunk], "ids": [ids]})


def _encoded_chunks(texts: DataFrame, model: bytes) -> DataFrame:
    """Ids of giant texts (hash, text), each text once."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pieces(model)
        split = chunks if own.summed else closed_chunks
        for batch in batches:
            for key, text in zip(batch["hash"], batch["text"], strict=True):
                yield pd.DataFrame([(key, *c) for c in split(own, own.normal(text))], columns=["hash", "chunk", "text", "size", "loose"])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pieces(model)
        for batch in batches:
            rows = zip(batch["text"], batch["size"], batch["loose"], strict=True)
            yield batch[["hash", "chunk"]].assign(matrix=[transfer(own, *row).ravel() for row in rows])

    def fix(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        side = int(len(rows["matrix"].iloc[0]) ** 0.5)
        states = boundary_states([m.reshape(side, side) for m in rows["matrix"]])
        return rows[["hash", "chunk"]].assign(entry=states[:-1], leave=states[1:])

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return traced_chunks(pieces(model), batches)

    parts = texts.mapInPandas(cut, _CHUNKS).repartition("hash", "chunk")
    if pieces(model).summed:
        states = (
            parts.mapInPandas(score, "hash binary, chunk int, matrix array<double>")
            .groupBy("hash")
            .applyInPandas(fix, "hash binary, chunk int, entry int, leave int")
        )
        parts = parts.join(states, ["hash", "chunk"])
    else:
        parts = parts.withColumns({"entry": F.lit(0), "leave": F.lit(0)})
    traced = parts.mapInPandas(trace, "hash binary, chunk int, ids array<int>")
    return traced.groupBy("hash").agg(F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]).alias("ids"))


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: id and ``ids``, the pieces into which the model cuts its text.

    Null and empty texts have no pieces. A character outside the vocabulary becomes its bytes.
    """
    model = read_model(model_path)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces(model)
        for batch in batches:  # of up to 10,000 texts, so only some are Python strings at a time
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [np.array(own.encode(own.normal(t)), np.int32) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    short = texts.where(F.length("text") <= CHUNK).mapInArrow(whole, f"id {kind}, ids array<int>")
    giant = texts.where(F.length("text") > CHUNK).withColumn("hash", F.unhex(F.sha2("text", 256)))
    cut = _encoded_chunks(giant.select("hash", "text").dropDuplicates(["hash"]), model)
    return short.union(giant.select("id", "hash").join(cut, "hash").select("id", "ids")).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ids_col: str = "ids", model_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that the pieces in ``ids_col`` spell; null for null."""
    model = read_model(model_path)

    @F.pandas_udf("string")
    def spell(ids: pd.Series) -> pd.Series:
        own = pieces(model).model
        return pd.Series([None if i is None else own.decode(i.tolist()) for i in ids], dtype=object)

    return encoded.withColumn("decoded", spell(F.col(ids_col)))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces, and the texts that these pieces spell."""
    return decode(encode(read(spark, sf_dir, "documents"))).withColumn("n_pieces", F.size("ids"))
