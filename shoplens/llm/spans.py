"""Find patterns in texts with their places, using Spark's own functions only.

Places count code points from 0; ends are exclusive.  All steps take time in
proportion to the text, however many matches it holds: Spark copies an array
to append to it, so long ones are built from short blocks (``scan``), and an
expression inside a lambda runs anew for each element, so what all elements
share is bound once (``let``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands for each character of a blanked span.
BLANK = "\0"
SPAN = "struct<start:int,end:int,value:string>"
#: Elements handled together.
BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def blocks(items: Column) -> Column:
    """An array cut into an array of blocks."""
    def cut(all_items: Column) -> Column:
        last = F.floor((F.size(all_items) - 1) / BLOCK).cast("int")
        return F.when(F.size(all_items) > 0, F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(all_items, b * BLOCK + 1, F.lit(BLOCK))))

    return F.coalesce(let(items, cut), F.array())


def scan(items: Column, state: Column, output: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step(state, item)`` gives for each item beside the next state, as an array of the type ``output``."""
    def add(done: Column, item: Column) -> Column:
        after, out = step(done["state"], item)
        return F.struct(after.alias("state"), F.concat(done["out"], F.array(out)).alias("out"))

    def start(before: Column) -> Column:
        return F.struct(before.alias("state"), F.array().cast(f"array<{output}>").alias("out"))

    done = F.aggregate(blocks(items), F.array(start(state)), lambda done, block: F.concat(done, F.array(F.aggregate(block, start(F.element_at(done, -1)["state"]), add))))
    return F.flatten(F.transform(done, lambda d: d["out"]))


def find_all(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as an array of (start, end, value).

    Splitting the text by the pattern gives what lies between the matches, and
    the lengths of both add up to the places.  The pattern must not match an
    empty string.
    """
    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + piece["gap"]
        end = start + F.length(piece["value"])
        return end, F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))

    def places(found: Column) -> Column:
        between = F.call_function("split", text, F.lit(pattern), F.lit(-1))
        pieces = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda value, gap: F.struct(F.length(gap).alias("gap"), value.alias("value")))
        return F.when(F.size(found) > 0, scan(pieces, F.lit(0), SPAN, place)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), places)


def of_kind(spans: Column, kind: str, order: int) -> Column:
    """Spans of one kind, numbered by its place in the list of kinds."""
    return F.transform(spans, lambda s: F.struct(F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def render(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its ``kind``; of overlapping spans only the first one's shows."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def place(at: Column, s: Column) -> tuple[Column, Column]:
        """Where the text before each mark starts and ends, and the mark."""
        sign = F.when(s["start"] >= at, s["kind"]).otherwise(F.lit(""))
        return F.greatest(at, s["end"]), F.struct(at.alias("from"), F.greatest(s["start"], at).alias("to"), sign.alias("sign"))

    def fill(block: Column) -> Column:
        """One block of pieces, read from its own part of the text."""
        first = block[0]["from"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["to"] - first)
        return let(part, lambda part: F.array_join(F.transform(block, lambda p: F.concat(F.substring(part, p["from"] - first + 1, p["to"] - p["from"]), p["sign"])), ""))

    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    pieces = blocks(scan(ordered, F.lit(0), "struct<from:int,to:int,sign:string>", place))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(pieces, fill), ""), rest)).otherwise(text)


def blank(text: Column, spans: Column) -> Column:
    """The text with each character of the spans replaced by ``BLANK``, so that places stay as they are."""
    def clear(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))

    def place(at: Column, s: Column) -> tuple[Column, Column]:
        left = F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0))
        start = F.greatest(s["start"], at)
        return F.greatest(at, s["end"]), F.struct(start.alias("start"), (start + left).alias("end"), F.repeat(F.lit(BLANK), left).alias("kind"))

    ordered = F.array_sort(F.transform(spans, clear))
    return mask(text, scan(ordered, F.lit(0), "struct<start:int,end:int,kind:string>", place))
