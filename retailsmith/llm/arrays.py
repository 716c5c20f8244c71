"""Work on long arrays inside a row, with DataFrame functions, in less than quadratic time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def blocks(values: Column) -> Column:
    """An array cut into about as many blocks as each has elements."""
    size = F.ceil(F.sqrt(F.size(values))).cast("int")
    return F.when(F.size(values) > 0, F.transform(F.sequence(F.lit(1), F.size(values), size),
                                                  lambda i: F.slice(values, i, size))).otherwise(F.array())


def running(values: Column, combine) -> Column:
    """What ``combine`` makes of all elements up to each one, for an array of integers.

    Appending copies an array, so long ones are run through in blocks, each on its own.
    """
    none = F.array().cast("array<int>")

    def through(block: Column, before: Column) -> Column:
        state = F.struct(before.alias("now"), none.alias("all"))
        return F.aggregate(block, state, lambda seen, v: bound(combine(seen["now"], v), lambda now: F.struct(
            now.alias("now"), F.array_append(seen["all"], now).alias("all"))), lambda seen: seen["all"])

    def joined(parts: Column) -> Column:
        whole = F.transform(parts, lambda block: F.aggregate(block, F.lit(0), combine))
        return F.flatten(F.zip_with(parts, F.concat(F.array(F.lit(0)), through(whole, F.lit(0))),
                                    lambda block, before: through(F.coalesce(block, none), before)))

    return bound(blocks(values), joined)
