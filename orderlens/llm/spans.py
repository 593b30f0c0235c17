"""Finding pattern matches in text with their positions, by built-in expressions.

Positions count code points from 0, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import let

SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"

# A pattern that never matches.
NOTHING = "(?!)"
BLOCK = 128
NEVER = 2**31 - 1  # beyond the end of any text


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def smaller(a: Column, b: Column) -> Column:
    return F.least(a, b)


def running(values: Column, start: Column, add) -> Column:
    """``start``, then the result of ``add`` after each value; for short arrays, since every step copies the result."""
    return F.aggregate(values, F.array(start), lambda done, v: F.array_append(done, add(F.element_at(done, -1), v)))


def accumulated(values: Column, start: Column, add) -> Column:
    """Like ``running``, for arrays of any length: blocks are summed up first, so the time grows nearly with the length.

    ``add`` must give the same whatever the order of adding, as sums, minima and maxima do.
    """

    def in_blocks(values: Column) -> Column:
        block = lambda j: F.slice(values, j * BLOCK + 1, F.lit(BLOCK))
        numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
        sums = F.transform(numbers, lambda j: F.aggregate(F.slice(block(j), 2, BLOCK), F.get(block(j), 0), add))
        each = lambda starts: F.transform(numbers, lambda j: let(running(block(j), F.get(starts, j), add), lambda found: F.slice(found, 2, F.size(found) - 1)))
        return F.concat(F.array(start), F.flatten(let(running(sums, start, add), each)))

    return let(values, lambda v: F.when(F.size(v) <= BLOCK, running(v, start, add)).otherwise(in_blocks(v)))


def find(text: Column, kind: str, pattern: str | Column, valid=None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    Matches for which ``valid`` is false are dropped; the text they cover is
    not searched again. The pieces between matches give the positions.
    """

    def located(parts: Column) -> Column:
        between, matches = parts["between"], parts["matches"]
        lengths = F.flatten(F.transform(matches, lambda m, k: F.array(F.length(F.get(between, k)), F.length(m))))
        span = lambda places: lambda m, k: F.struct(F.lit(kind).alias("kind"), F.get(places, 2 * k + 1).alias("start"), F.get(places, 2 * k + 2).alias("end"), m.alias("value"))
        return let(accumulated(lengths, F.lit(0), lambda a, b: a + b), lambda places: F.transform(matches, span(places))).cast(SPAN)

    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.struct(F.split(text, pattern).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"))
    found = F.when(F.regexp_like(text, pattern), let(parts, located)).otherwise(F.array().cast(SPAN))
    return found if valid is None else F.filter(found, lambda s: valid(s["value"]))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def by_start(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans by start, then by their kind's place in ``kinds``."""
    order = lambda s: F.array_position(F.lit(list(kinds)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order(s).alias("order"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def apart(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans of ``kinds``, and those of the others that overlap none of them; ``spans`` stand by start."""
    fixed = lambda s: s["kind"].isin(*kinds)
    ends = F.transform(spans, lambda s: F.when(fixed(s), s["end"]).otherwise(0))
    starts = F.reverse(F.transform(spans, lambda s: F.when(fixed(s), s["start"]).otherwise(NEVER)))
    both = F.struct(accumulated(ends, F.lit(0), larger).alias("before"), accumulated(starts, F.lit(NEVER), smaller).alias("after"))
    free = lambda around: lambda s, k: fixed(s) | ((F.get(around["before"], k) <= s["start"]) & (F.get(around["after"], F.size(spans) - 1 - k) >= s["end"]))
    return let(both, lambda around: F.filter(spans, free(around)))


def replaced(text: Column, spans: Column, mask) -> Column:
    """The text with each span replaced by ``mask(span)``; of overlapping spans the earlier is replaced and the rest of the later too.

    ``spans`` stand by start. With many of them the text is divided into its
    characters once, as finding a place in it takes longer the further on it is.
    """

    def put_together(piece) -> Column:
        def parts(done: Column) -> Column:
            own = lambda s, k: F.when(s["end"] <= F.get(done, k), "").otherwise(
                F.concat(piece(F.get(done, k), F.greatest(s["start"] - F.get(done, k), F.lit(0))), F.when(s["start"] >= F.get(done, k), mask(s)).otherwise(F.lit("")))
            )
            return F.concat(F.array_join(F.transform(spans, own), ""), piece(F.element_at(done, -1), F.lit(NEVER)))

        return let(accumulated(F.transform(spans, lambda s: s["end"]), F.lit(0), larger), parts)

    by_character = lambda characters: put_together(lambda at, length: F.array_join(F.slice(characters, at + 1, F.least(length, F.size(characters))), ""))
    short = put_together(lambda at, length: F.substring(text, at + 1, length))
    return F.when(F.size(spans) <= BLOCK, short).otherwise(let(F.split(text, ""), by_character))
