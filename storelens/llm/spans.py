"""Positions of all regular-expression matches in a text, from built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches that are summed up in one go; running sums copy their result so far, so long lists go in blocks.
BLOCK = 256
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sum(numbers: Column) -> Column:
    """The sum up to and with each element of an array of ints."""
    zero = F.array(F.lit(0).cast("int"))

    def within(block: Column) -> Column:
        add = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
        return F.aggregate(block, zero, add, lambda sums: F.slice(sums, 2, BLOCK))

    def in_blocks(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_numbers), F.lit(BLOCK))
        blocks = F.transform(starts, lambda start: within(F.slice(all_numbers, start, BLOCK)))
        total = lambda block: F.element_at(block, -1)
        add = lambda bases, block: F.concat(bases, F.array(F.element_at(bases, -1) + total(block)))
        shifted = lambda found: F.flatten(
            F.zip_with(
                found,
                F.slice(F.aggregate(found, zero, add), 1, F.size(found)),
                lambda block, base: F.transform(block, lambda x: x + base),
            )
        )
        return once(blocks, shifted)

    return once(numbers, lambda n: F.when(F.size(n) <= BLOCK, within(n)).otherwise(in_blocks(n)))


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (code points, end exclusive) and ``value`` of all leftmost matches that do not overlap.

    ``before`` holds up to 40 characters that stand between the previous match and this one.

    The text between the matches comes from ``split``, the matches from
    ``regexp_extract_all``; their lengths give the positions. ``pattern`` must not match
    an empty string. A text without matches gives an empty array, null gives null.
    """

    def placed(found: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            lengths = F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value))
            parts = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), F.right(gap, F.lit(40)).alias("before")))
            return F.zip_with(
                parts,
                running_sum(lengths),
                lambda part, end: F.struct(
                    (end - F.length(part["value"])).alias("start"), end.alias("end"), part["value"].alias("value"), part["before"].alias("before")
                ),
            )

        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        return F.when(F.size(found) > 0, once(between, with_gaps)).otherwise(F.array().cast(SPANS))

    return once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column, instead: Callable[[Column], Column]) -> Column:
    """``text`` with every stretch that ``spans`` cover replaced by ``instead(span)`` of its first span.

    Spans come by ``start`` and may overlap. They are handled in blocks, each on its own part of the text.
    """
    part = lambda value, start, end: F.substr(value, start + 1, end - start)
    reach = lambda some: F.coalesce(F.array_max(F.transform(some, lambda s: s["end"])), F.lit(0))

    def of_block(first: Column) -> Column:
        def cut(bounds: Column) -> Column:
            def add(done: Column, s: Column) -> Column:
                gap = F.concat(part(bounds["text"], done["end"] - bounds["start"], s["start"] - bounds["start"]), instead(s))
                return F.struct(
                    F.greatest(done["end"], s["end"]).alias("end"),
                    F.when(s["start"] >= done["end"], F.concat(done["text"], gap)).otherwise(done["text"]).alias("text"),
                )

            begin = F.struct(bounds["start"].alias("end"), F.lit("").alias("text"))
            return F.aggregate(F.slice(spans, first, BLOCK), begin, add, lambda done: done["text"])

        start = reach(F.slice(spans, 1, first - 1))
        end = F.greatest(start, reach(F.slice(spans, first, BLOCK)))
        return once(F.struct(start.alias("start"), part(text, start, end).alias("text")), cut)

    blocks = F.transform(F.sequence(F.lit(1), F.size(spans), F.lit(BLOCK)), of_block)
    return F.when(F.size(spans) > 0, F.concat(F.array_join(blocks, ""), F.substr(text, reach(spans) + 1))).otherwise(text)
