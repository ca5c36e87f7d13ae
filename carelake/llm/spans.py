"""Where a pattern matches in a text, with built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"

_TOGETHER = 500  # matches that are placed by one running sum


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time."""
    return F.transform(F.array(value), use)[0]


def _parts(text: Column, pattern: str) -> Column:
    """Every match with the gap before it and the match before that; the last part is the rest of the text."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    return _once(
        F.struct(values.alias("v"), gaps.alias("g")),
        lambda p: F.arrays_zip(
            p["v"].alias("value"), p["g"].alias("gap"), F.concat(F.array(F.lit("")), p["v"]).alias("last"), F.slice(p["g"], 2, F.size(p["g"])).alias("next")
        ),
    )


def _block(parts: Column) -> Column:
    """Places of some matches, counted from the first gap, and the length of all parts."""

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            part["value"].alias("value"),
            F.substring(F.concat(part["last"], part["gap"]), -40, 40).alias("before"),
            F.substring(part["next"], 1, 10).alias("after"),
        )
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], span)).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step)


def _joined(blocks: Column) -> Column:
    """Spans of all blocks, counted from the start of the text."""
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(
        blocks, first, lambda done, b: F.struct((done["at"] + b["at"]).alias("at"), F.array_append(done["starts"], done["at"]).alias("starts")), lambda done: done["starts"]
    )
    return F.flatten(
        F.zip_with(blocks, starts, lambda b, at: F.transform(b["spans"], lambda s: s.withField("start", s["start"] + at).withField("end", s["end"] + at)))
    )


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: start and end (exclusive) in characters, the text, and the text around it.

    ``before`` has up to 40 characters, no farther back than the match before; ``after`` has up to 10, no
    farther than the next match. The pieces between matches give their places, in blocks, so that many
    matches in one text take little more than linear time. Texts without a match cost one search.
    """
    found = _once(
        _parts(text, pattern),
        lambda parts: _once(
            F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _TOGETHER).cast("int")), lambda b: _block(F.slice(parts, b * _TOGETHER + 1, _TOGETHER))), _joined
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def without(text: Column, pattern: str, where: Callable[[Column], Column]) -> Column:
    """The text with a mark, U+0001, in place of each character of the matches for which ``where`` holds."""
    kept = F.transform(
        _parts(text, pattern),
        lambda p: F.concat(p["gap"], F.when(p["value"].isNull(), "").when(where(p["value"]), F.repeat(F.lit("\x01"), F.length(p["value"]))).otherwise(p["value"])),
    )
    return F.when(text.rlike(pattern), F.array_join(kept, "")).otherwise(text)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
