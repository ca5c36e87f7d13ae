"""Schema evolution for batches merged into an existing table: renamed, added and widened columns.

``evolve`` lines a batch up with a target: batch columns are renamed to the target's names,
each column gets the wider of its two types, and columns missing on either side are NULL.
No data is dropped: a column only the batch has is added to the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
_DIGITS = (3, 5, 10, 19)  # decimal digits that hold every value of these types


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type both values fit in without loss (text when nothing else fits)."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    ia = next((i for i, t in enumerate(_INTEGRAL) if isinstance(a, t)), None)
    ib = next((i for i, t in enumerate(_INTEGRAL) if isinstance(b, t)), None)
    if ia is not None and ib is not None:
        return _INTEGRAL[max(ia, ib)]()
    if ia is not None and isinstance(b, T.DecimalType):
        a = T.DecimalType(_DIGITS[ia], 0)
    if ib is not None and isinstance(a, T.DecimalType):
        b = T.DecimalType(_DIGITS[ib], 0)
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale)
        return T.DecimalType(min(38, digits + scale), scale)
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    if isinstance(a, (T.TimestampType, T.TimestampNTZType, T.DateType)) and isinstance(
        b, (T.TimestampType, T.TimestampNTZType, T.DateType)
    ):
        return T.TimestampType()
    return T.StringType()


def evolved_schema(target: T.StructType, batch: T.StructType) -> T.StructType:
    """Target columns in order (widened where the batch differs), then batch-only columns."""
    bt = {f.name: f.dataType for f in batch.fields}
    fields = [T.StructField(f.name, wider_type(f.dataType, bt.get(f.name, T.NullType()))) for f in target.fields]
    known = set(target.names)
    fields += [T.StructField(f.name, f.dataType) for f in batch.fields if f.name not in known]
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly ``schema``'s columns: casts to the wider types, NULL where missing."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def evolve(target: DataFrame, batch: DataFrame, renames: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame, T.StructType]:
    """Rename batch columns (new name -> table name), then conform both sides to one schema."""
    if renames:
        batch = batch.withColumnsRenamed(dict(renames))
    schema = evolved_schema(target.schema, batch.schema)
    return conform(target, schema), conform(batch, schema), schema
