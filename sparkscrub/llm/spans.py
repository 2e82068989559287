"""Finding pattern matches with their positions, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,match:string,before:string>"
SPANS = f"array<{SPAN}>"
CONTEXT = 40
BLOCK = 1000


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern``, in order.

    Each has its start and end (code points, end exclusive), its text, and up
    to ``CONTEXT`` characters between the previous match and this one.
    Spark's functions return the matches and the pieces between them, so a
    running sum of their lengths gives the positions.  Null text has none.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    none = F.array().cast(SPANS)

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            piece["match"].alias("match"),
            F.right(piece["gap"], F.lit(CONTEXT)).alias("before"),
        )
        return F.struct(
            end.alias("at"),
            F.when(piece["match"].isNull(), state["spans"])
            .otherwise(F.concat(state["spans"], F.array(span)))
            .alias("spans"),
        )

    # A list is copied whenever it grows, so the spans are listed in blocks of bounded length.
    def add_block(state: Column, block: Column) -> Column:
        listed = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return F.transform(
            F.array(listed),
            lambda b: F.struct(b["at"].alias("at"), F.concat(state["blocks"], F.array(b["spans"])).alias("blocks")),
        )[0]

    def in_blocks(all_pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_pieces), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.slice(all_pieces, first, BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["blocks"]))

    return F.coalesce(F.transform(F.array(pieces), in_blocks)[0], none)


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """The spans as (start, rank, kind, end), the order in which reports list them."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
        ),
    )


def listing(spans: Column) -> Column:
    """Labelled spans as ``kind:start:end``, comma-joined, by start and then by rank."""
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def overlaps(spans: Column, other: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < other["end"]) & (other["start"] < s["end"]))
