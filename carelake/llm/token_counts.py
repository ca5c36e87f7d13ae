"""Token counts of texts without building their tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.pieces import pieces, read_model
from carelake.llm.tables import read


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: id and ``n_tokens``, the number of pieces into which the model cuts its text.

    Null and empty texts have no tokens. A character outside the vocabulary counts as its bytes.
    """
    model = read_model(model_path)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pieces(model)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_tokens": [own.count(own.normal(t)) for t in batch["text"]]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(count, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read(spark, sf_dir, "documents"))
