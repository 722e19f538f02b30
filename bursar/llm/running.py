"""Running totals inside an array column, in time nearly proportional to its length.

Spark has no running total over an array. Appending to a growing array copies
it for every value, so long arrays are cut into blocks: the blocks' totals give
each block its start, and only short arrays ever grow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def combined_before(values: Column, combine: Callable[[Column, Column], Column], levels: int = 3) -> Column:
    """For each of an array's long values: 0 and all values before it, combined from left to right.

    ``combine`` must be associative, as ``+`` and the greater of two are.
    Each level cuts the array into blocks; with three, only arrays of many
    millions of values take noticeably more than linear time.
    """
    return bound(values, lambda xs: _before(xs, F.lit(0).cast("long"), combine, levels))


def _before(values: Column, start: Column, combine: Callable[[Column, Column], Column], levels: int) -> Column:
    if levels == 0:
        grown = F.aggregate(values, F.array(start).cast("array<bigint>"),
                            lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))
        return F.slice(grown, 1, F.size(values))

    def by_block(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, x: combine(a, x)))
        starts = bound(totals, lambda xs: _before(xs, start, combine, levels - 1))
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("block"), starts.alias("start")),
                                     lambda x: _before(x["block"], x["start"], combine, 0)))

    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * BLOCK + 1, BLOCK))
    return F.when(F.size(values) <= BLOCK, _before(values, start, combine, 0)).otherwise(bound(blocks, by_block))
