"""Keep the newest row per key.

``rank``/``row_number`` filtered to 1 is planned by Spark as a ``WindowGroupLimit`` on the
map side before the shuffle, so each task sends at most one row per key (or one per tied
row with ``ties='keep'``): a key that holds a third of all rows shrinks before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.operators.key_marks import split_repeated
from carelake.schema import CLAIM_BUSINESS_COLUMNS


def dedup_latest(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    ties: str = "one",
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Rows that come first per ``key`` under ``order`` (newest first, for example).

    ties='keep' keeps every row tied on ``order`` (rank); ties='one' keeps one row, chosen by
    ``tiebreak`` (row_number), which should make the choice repeatable.
    """
    if ties not in ("one", "keep"):
        raise ValueError("ties must be 'one' or 'keep'")
    if ties == "keep":
        w = Window.partitionBy(*key).orderBy(*order)
        fn = F.rank()
    else:
        w = Window.partitionBy(*key).orderBy(*order, *tiebreak)
        fn = F.row_number()
    return df.withColumn("_pick", fn.over(w)).where(F.col("_pick") == 1).drop("_pick")


def content_tiebreak(cols: Sequence[str] = CLAIM_BUSINESS_COLUMNS) -> list[Column]:
    """Smallest business columns first, compared as text by code point with NULL first."""
    return [F.asc_nulls_first(c) for c in cols]


def latest_claim_versions(passed: DataFrame, newest: Sequence[str] = ("file_modified_at",)) -> DataFrame:
    """One row per record_id: the latest file version, ties broken on the business columns.

    Only rows whose record_id may occur again are sorted and moved.
    """
    single, repeated = split_repeated(passed, ["record_id"])
    latest = dedup_latest(
        repeated,
        ["record_id"],
        [F.desc_nulls_last(c) for c in newest],
        ties="one",
        tiebreak=content_tiebreak() + [F.asc_nulls_first("source_file")],
    )
    return single.unionByName(latest)
