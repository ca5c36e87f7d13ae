"""Retention and churn boards: who is active in a period, retained into the next, churned, new.

Activity is reduced to distinct (entity, period) pairs, then one window per entity, ordered
by period, tells for each pair whether the entity's previous and next active periods are
adjacent. That is one shuffle by entity; an entity's window holds one row per active period,
so a big entity costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions.columns import r2


def retention_board(activity: DataFrame, entity: str, period: str, prefix: str) -> DataFrame:
    """Per period below the last: active, retained into period + 1, churned, new in period + 1."""
    active = (
        activity.select(entity, period)
        .where(F.col(entity).isNotNull() & F.col(period).isNotNull())
        .distinct()
    )
    w = Window.partitionBy(entity).orderBy(period)
    tagged = active.select(
        F.col(period).alias("p"),
        (F.lead(period).over(w) == F.col(period) + 1).alias("_kept"),
        F.coalesce(F.lag(period).over(w) != F.col(period) - 1, F.lit(True)).alias("_new"),
    )
    per = tagged.groupBy("p").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("_kept")).alias("retained"),
        F.count_if(F.col("_new")).alias("new_here"),
    )
    # per holds one row per period, so the look-ahead to the next period is a tiny window.
    nxt = Window.orderBy("p")
    board = per.select(
        "p",
        "active",
        "retained",
        F.lead("p").over(nxt).alias("_next_p"),
        F.lead("new_here").over(nxt).alias("_next_new"),
        F.max("p").over(Window.partitionBy()).alias("_last"),
    ).where(F.col("p") < F.col("_last"))
    new_next = F.when(F.col("_next_p") == F.col("p") + 1, F.col("_next_new")).otherwise(F.lit(0))
    return board.select(
        F.col("p").cast("int").alias("year"),
        F.col("active").alias(f"active_{prefix}"),
        F.col("retained"),
        (F.col("active") - F.col("retained")).alias("churned"),
        new_next.cast("bigint").alias("new_next_year"),
        r2(F.lit(100.0) * F.col("retained") / F.col("active")).alias("retention_pct"),
    ).orderBy("year")
