"""Where patterns match in a text, with built-in functions only.

Spark can list the matches of a pattern but not their places. Splitting the text at the same
pattern gives the gaps between the matches, and the running length of gaps and matches gives every
place. Lengths are in code points, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,stop:bigint,hit:string,part:string,before:string>"
# Matches are placed in blocks of this many, blocks in larger blocks, and so on.
BLOCK = 64
BLOCK_LEVELS = 2
CELL = 1024


def _placed(rows: Column, begin: Column, level: int) -> Column:
    """The spans of ``rows(before, hit, part)`` from the place ``begin`` on, and the place after them.

    Every step of an aggregation copies the spans found so far. With blocks there are never more of
    them than one block has, so a text with very many matches takes time in proportion to them.
    """

    def one(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["before"])
        stop = start + F.length(row["hit"])
        found = F.struct(
            start.alias("start"), stop.alias("stop"), row["hit"].alias("hit"),
            row["part"].alias("part"), row["before"].alias("before"),
        )
        return _grown(state, stop, F.array(found))

    def block(state: Column, rows: Column) -> Column:
        inner = _placed(rows, state["at"], level - 1)
        return _once(inner, lambda inner: _grown(state, inner["at"], inner["found"]))

    start = F.struct(begin.alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    if level == 0:
        return F.aggregate(rows, start, one)
    size = BLOCK**level
    numbers = F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / size).cast("int"))
    blocks = F.transform(numbers, lambda n: F.slice(rows, n * size + 1, F.lit(size)))
    return F.aggregate(F.when(F.size(rows) > 0, blocks).otherwise(F.slice(blocks, 1, 0)), start, block)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _grown(state: Column, at: Column, found: Column) -> Column:
    return F.struct(at.cast("long").alias("at"), F.concat(state["found"], found).alias("found"))


def spans(text: Column, pattern: str, group: int = 0, present: Column | None = None) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` in order, as an array of structs.

    ``hit`` is the match, ``part`` its capturing group ``group`` and ``before`` the text since the
    match before it. ``present`` is a cheap condition without which no match is possible; texts
    that fail it, and missing ones, are not searched.
    """
    whole = f"({pattern})"
    gaps = F.split(text, whole, -1)
    hits = F.regexp_extract_all(text, F.lit(whole), F.lit(1))
    parts = F.regexp_extract_all(text, F.lit(whole), F.lit(group + 1)) if group else hits
    rows = F.arrays_zip(
        F.slice(gaps, 1, F.size(hits)).alias("before"), hits.alias("hit"), parts.alias("part")
    )

    found = _once(rows, lambda rows: _placed(rows, F.lit(0).cast("long"), BLOCK_LEVELS)["found"])
    possible = F.size(hits) > 0 if present is None else present
    return F.when(possible, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def of_kind(found: Column, kind: str, order: int) -> Column:
    """Spans reduced to ``start, stop, kind`` and the kind's place in the order of kinds."""
    return F.transform(
        found,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("kind_order"), s["stop"].alias("stop"),
            F.lit(kind).alias("kind"),
        ),
    )


def listed(found: Column, by_kind: bool = False) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by start and then kind.

    With ``by_kind`` all spans of one kind come together, kinds in their order.
    """
    if by_kind:
        found = F.transform(
            found,
            lambda s: F.struct(
                s["kind_order"].alias("kind_order"), s["start"].alias("start"),
                s["stop"].alias("stop"), s["kind"].alias("kind"),
            ),
        )
    return F.array_join(
        F.transform(
            F.sort_array(found),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")),
        ),
        ",",
    )


def coverage(found: Column, counts: Callable[[Column], Column] | None = None) -> Column:
    """Which characters of a text lie in one of the matches ``found``, one byte each in cells of
    ``CELL`` bytes, so that a place can be looked up without touching the rest.

    ``found`` must be all that ``spans`` returned; ``counts`` tells which of them matter. The cells
    end with the last match.
    """

    def piece(s: Column) -> Column:
        mark = F.when(counts(s), "x").otherwise("-") if counts else F.lit("x")
        return F.concat(F.repeat(F.lit("-"), F.length(s["before"])), F.repeat(mark, F.length(s["hit"])))

    def cells(marks: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.length(marks) / CELL).cast("int"))
        return F.transform(numbers, lambda n: F.substring(marks, n * CELL + 1, F.lit(CELL)))

    return _once(F.array_join(F.transform(found, piece), "").cast("binary"), cells)


def is_covered(span: Column, covered: Column) -> Column:
    """Whether a span shares a character with a match in any of the ``coverage`` arrays."""
    start, stop = span["start"].cast("int"), span["stop"].cast("int")

    def in_cell(cells: Column, n: Column) -> Column:
        begin = F.greatest(start - n * CELL, F.lit(0))
        part = F.substring(F.get(cells, n), begin + 1, F.least(stop - n * CELL, F.lit(CELL)) - begin)
        return F.coalesce(part.cast("string").contains("x"), F.lit(False))

    touched = F.sequence(F.floor(start / CELL).cast("int"), F.floor((stop - 1) / CELL).cast("int"))
    return F.exists(covered, lambda cells: F.exists(touched, lambda n: in_cell(cells, n)))
