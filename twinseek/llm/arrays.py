"""Helpers for long arrays inside one row, made of DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items folded into one list before the lists are joined.
BLOCK = 512


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` where ``value`` is computed once, however often ``use`` needs it.

    A lambda function would otherwise compute it anew for every item that it visits.
    """
    return F.get(F.transform(F.array(value), use), 0)


def running(items: Column, start: Column, found: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walk through ``items`` with a carried value and gather what each step finds.

    ``step(carried, item)`` returns the next carried value and an array of type
    ``found``. Adding to one list copies it each time, which takes the square of the
    length; here only the lists of a block are extended. Null for null ``items``.
    """
    none, none_yet = F.array().cast(found), F.array().cast(f"array<{found}>")

    def one(state: Column, item: Column) -> Column:
        carried, more = step(state["carried"], item)
        return F.struct(carried.alias("carried"), F.concat(state["found"], more).alias("found"))

    def block(all_items: Column) -> Callable[[Column, Column], Column]:
        def fold(state: Column, first: Column) -> Column:
            inner = F.aggregate(F.slice(all_items, first, F.lit(BLOCK)),
                                F.struct(state["carried"].alias("carried"), none.alias("found")), one)
            return bind(inner, lambda done: F.struct(
                done["carried"].alias("carried"), F.concat(state["found"], F.array(done["found"])).alias("found")))
        return fold

    def walk(all_items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(firsts, F.struct(start.alias("carried"), none_yet.alias("found")), block(all_items),
                           lambda state: F.flatten(state["found"]))

    return bind(items, walk)
