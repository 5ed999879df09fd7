"""Finding pattern matches with their positions, by built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,end:bigint,value:string,before:string>>"
CONTEXT_CHARS = 40
# Matches that are placed at a time: adding one copies the list of those before it.
_BLOCK = 64


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, value, before).

    Positions count code points and ``end`` is exclusive; ``before`` holds up to
    ``CONTEXT_CHARS`` characters between the previous match and this one. The
    stretches between matches, from splitting at the pattern, place each match.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.substring(part["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))
        return F.when(part["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    none = F.array().cast(SPAN)

    def placed_blocks(blocks: Column, ends: Column) -> Column:
        return F.transform(blocks, lambda block, k: F.aggregate(
            block, F.struct(F.when(k == 0, F.lit(0)).otherwise(F.get(ends, k - 1)).cast("bigint").alias("at"), none.alias("spans")), place,
            lambda done: done["spans"]))

    def chars(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("bigint"), lambda n, part: n + F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0)))

    def running(sizes: Column) -> Column:
        return F.aggregate(sizes, F.array().cast("array<bigint>"),
                           lambda ends, n: F.concat(ends, F.array(n + F.coalesce(F.get(ends, F.size(ends) - 1), F.lit(0)))))

    placed = _with(parts, lambda p: _with(
        F.transform(F.sequence(F.lit(1), F.size(p), F.lit(_BLOCK)), lambda first: F.slice(p, first, _BLOCK)),
        lambda blocks: _with(running(F.transform(blocks, chars)), lambda ends: F.flatten(placed_blocks(blocks, ends)))))
    return F.when(text.rlike(pattern), placed).otherwise(none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of an array of spans sorted by start, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
