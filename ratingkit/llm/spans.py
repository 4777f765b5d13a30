"""Places of pattern matches in texts, with built-in functions only.  Offsets count code points, ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,text:string,before:string>>"
CHUNK = 64


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sums_before(sizes: Column) -> Column:
    """The sum of all sizes before each one.

    Sums are taken inside chunks and over whole chunks: gathering them one by one
    in an array would copy that array each time.
    """
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, b: a + b)
    chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(CHUNK)), lambda at: F.slice(sizes, at, CHUNK))

    def inside(chunk: Column, start: Column) -> Column:
        return F.transform(chunk, lambda _, k: start + total(F.slice(chunk, F.lit(1), k)))

    return bind(
        chunks,
        lambda chunks: bind(
            F.transform(chunks, total),
            lambda totals: F.flatten(F.transform(chunks, lambda chunk, c: bind(total(F.slice(totals, F.lit(1), c)), lambda start: inside(chunk, start)))),
        ),
    )


def find(text: Column, pattern: str, possible: Column | None = None, context: int = 0) -> Column:
    """Leftmost matches that do not overlap, with up to ``context`` characters before each.

    ``possible`` is a cheap condition that every text with a match meets.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
    pairs = F.filter(F.arrays_zip(matches.alias("match"), gaps.alias("gap")), lambda p: p.match.isNotNull())

    def placed(pairs: Column, before: Column) -> Column:
        def span(pair: Column, k: Column) -> Column:
            start = F.get(before, k) + F.length(pair.gap)
            return F.struct(
                start.alias("start"), (start + F.length(pair.match)).alias("end"), pair.match.alias("text"), F.right(pair.gap, F.lit(context)).alias("before")
            )

        return F.transform(pairs, span)

    sizes = lambda pairs: F.transform(pairs, lambda p: F.length(p.gap) + F.length(p.match))
    found = bind(pairs, lambda pairs: bind(sizes(pairs), lambda sizes: bind(sums_before(sizes), lambda before: placed(pairs, before))))
    some = text.rlike(pattern) if possible is None else possible & text.rlike(pattern)
    return F.when(some, found.cast(SPAN)).otherwise(F.array().cast(SPAN))


def joined(spans: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans by start, then in the order of the kinds, with commas between them."""

    def tag(found: Column, order: int, kind: str) -> Column:
        return F.transform(found, lambda x: F.struct(x.start.alias("start"), F.lit(order).alias("order"), x.end.alias("end"), F.lit(kind).alias("kind")))

    tagged = [tag(found, order, kind) for order, (kind, found) in enumerate(spans.items())]
    return F.array_join(F.transform(F.sort_array(F.concat(*tagged)), lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o.start < s.end) & (s.start < o.end)))
