"""Where patterns match in a text column, with positions, in column functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40

_MARK = "\u0001"
_BLOCK = 128
_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


def split_at_matches(text: Column, pattern: str) -> Column:
    """The text cut before and after each match: every second part is a match.

    Matches are the leftmost ones that don't overlap; ``pattern`` must not match
    an empty string.  Joined, the parts give the text again, but for the control
    character that marks the cuts, which becomes another one.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit("\u0002")), pattern, f"{_MARK}$0{_MARK}")
    return F.split(marked, _MARK)


def located(parts: Column) -> Column:
    """``start, end, value, before`` of each match in the parts of a text.

    Positions count code points, the end is exclusive, and ``before`` is what
    stands just before the match.  Long lists of parts are gone through in blocks,
    so that work grows with their number, not its square.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _BLOCK).cast("int")),
        lambda number: F.slice(parts, number * _BLOCK + 1, _BLOCK),
    )
    nothing = F.array().cast(_FOUND)

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        match = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), state["before"].alias("before"))
        return F.struct(
            end.alias("at"),
            (~state["inside"]).alias("inside"),
            F.right(part, F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.when(state["inside"], F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), nothing.alias("found"))
    read = F.transform(blocks, lambda block: F.aggregate(block, start, step))
    offsets = F.aggregate(
        read,
        F.array(F.lit(0)),
        lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + block["at"])),
    )
    moved = F.zip_with(
        read,
        F.slice(offsets, 1, F.size(read)),
        lambda block, offset: F.transform(
            block["found"],
            lambda m: F.struct(
                (m["start"] + offset).alias("start"), (m["end"] + offset).alias("end"), m["value"].alias("value"), m["before"].alias("before")
            ),
        ),
    )
    return F.when(F.size(parts) > 1, F.flatten(moved)).otherwise(nothing)


def digits(value: Column) -> Column:
    """The digits of a string, as an array of numbers."""
    only = F.regexp_replace(value, "[^0-9]+", "")
    return F.transform(
        F.sequence(F.lit(1), F.char_length(only)), lambda i: F.ascii(F.substring(only, i, F.lit(1))) - 48
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
