"""Upserts and change application as DataFrame plans.

``upsert`` is the equi-join inside a MERGE: target rows whose key is not in the source, plus
every source row. ``apply_changes`` folds a change feed into the current image by primary
key: the change with the highest sequence wins, and a winning delete removes the key, so an
older change that lands late can neither overwrite a newer one nor revive a deleted row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.dedup import dedup_latest
from carelake.operators.key_marks import split_matching


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Matched rows replaced in full, new keys inserted, other target rows kept; nothing deleted.

    Keys are compared without the rest of their rows. ``source`` is read several times, so it should be stored.
    """
    keys, new = list(key), source.select(*target.columns)
    if [target.schema[k].dataType for k in keys] != [source.schema[k].dataType for k in keys]:  # hashes would differ
        return target.join(source.select(*keys), keys, "left_anti").unionByName(new)
    apart, close = split_matching(target, source, keys)
    spared = close.select(*keys).join(source.select(*keys), keys, "left_anti")
    _, doubtful = split_matching(close, spared, keys)
    return apart.unionByName(doubtful.join(source.select(*keys), keys, "left_anti")).unionByName(new)


def latest_changes(changes: DataFrame, key: Sequence[str], seq: str) -> DataFrame:
    """The change with the greatest ``seq`` per key, delete markers included."""
    return dedup_latest(changes, key, [F.desc(seq)], ties="one")


def apply_changes(
    changes: DataFrame,
    key: Sequence[str] = ("claim_id",),
    seq: str = "change_seq",
    op: str = "op",
    delete_op: str = "D",
) -> DataFrame:
    """Current image: per key the latest change, dropped when it is a delete."""
    latest = latest_changes(changes, key, seq)
    return latest.where(F.col(op).isNull() | (F.col(op) != delete_op))


def merge_changes(
    state: DataFrame,
    changes: DataFrame,
    key: Sequence[str] = ("claim_id",),
    seq: str = "change_seq",
) -> DataFrame:
    """Fold a batch of changes into a state of latest changes (delete markers kept).

    Applying batches one after another, in any split and order, gives the same state as
    ``latest_changes`` over all of them.
    """
    return latest_changes(state.unionByName(changes.select(*state.columns)), key, seq)


def change_history(
    changes: DataFrame, key: str = "claim_id", seq: str = "change_seq", at: str = "commit_ts", op: str = "op"
) -> DataFrame:
    """Every version of every key with its validity interval, in sequence order.

    valid_from is the change's commit time and valid_to the next change's (NULL for the
    current version); is_current marks the last version and is_deleted a delete. Copies of
    one change (same key and sequence) count once. One window per key, over its changes only.
    """
    from pyspark.sql.window import Window

    distinct = changes.dropDuplicates([key, seq])
    w = Window.partitionBy(key).orderBy(seq)
    nxt = F.lead(at).over(w)
    return distinct.select(
        "*",
        F.col(at).alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead(seq).over(w).isNull().alias("is_current"),
        F.coalesce(F.col(op) == "D", F.lit(False)).alias("is_deleted"),
    )


def status_funnel(
    changes: DataFrame,
    key: str = "claim_id",
    seq: str = "change_seq",
    at: str = "commit_ts",
    status: str = "claim_status",
) -> DataFrame:
    """Per month and (from, to) status pair: how many claims moved between the two states in
    their change history, and the mean and longest time between the two changes, in hours.

    Copies of one change count once; only changes that alter the status are transitions.
    Times are summed as whole microseconds, so the mean does not depend on summation order.
    """
    from pyspark.sql.window import Window

    from carelake.functions.columns import utc_text

    w = Window.partitionBy(key).orderBy(seq)
    steps = changes.dropDuplicates([key, seq]).select(
        F.lag(status).over(w).alias("from_status"),
        F.col(status).alias("to_status"),
        (F.unix_micros(at) - F.lag(F.unix_micros(at)).over(w)).alias("_us"),
        utc_text(at, changes.sparkSession, "yyyy-MM").alias("month"),
    )
    moves = steps.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    g = moves.groupBy("month", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.sum("_us").alias("_sum"), F.max("_us").alias("_max")
    )
    return g.select(
        "month",
        "from_status",
        "to_status",
        "transitions",
        (F.col("_sum").cast("double") / F.col("transitions") / F.lit(3600e6)).alias("avg_hours"),
        (F.col("_max").cast("double") / F.lit(3600e6)).alias("max_hours"),
    ).orderBy("month", "from_status", "to_status")


def late_arrivals(changes: DataFrame, key: str = "claim_id", seq: str = "change_seq", arrived: str = "landed_at") -> DataFrame:
    """Changes that landed after a newer change (higher sequence) of the same key had landed.

    A running maximum of the sequence over each key's changes in arrival order: a change whose
    sequence is below the maximum already landed arrived late. Redelivered copies count once.
    """
    return _with_late_flag(changes, key, seq, arrived).where("_late").drop("_late")


def _with_late_flag(changes: DataFrame, key: str, seq: str, arrived: str) -> DataFrame:
    from pyspark.sql.window import Window

    distinct = changes.select(key, seq, arrived).dropDuplicates([key, seq])
    w = Window.partitionBy(key).orderBy(arrived, seq).rowsBetween(Window.unboundedPreceding, -1)
    return distinct.withColumn("_late", F.coalesce(F.col(seq) < F.max(seq).over(w), F.lit(False)))


def late_arrival_report(changes: DataFrame, key: str = "claim_id", seq: str = "change_seq", arrived: str = "landed_at") -> DataFrame:
    """Per arrival month: changes landed, how many arrived after a newer change of the same
    key, and the share of late ones."""
    from carelake.functions.columns import utc_text

    month = utc_text(arrived, changes.sparkSession, "yyyy-MM")
    tagged = _with_late_flag(changes, key, seq, arrived)
    g = tagged.groupBy(month.alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if("_late").alias("late_changes")
    )
    from carelake.functions.columns import r2

    return g.select(
        "arrival_month",
        "changes",
        "late_changes",
        r2(F.lit(100.0) * F.col("late_changes") / F.col("changes")).alias("late_pct"),
    ).orderBy("arrival_month")
