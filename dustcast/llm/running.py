"""A running pass over an array column: every element gets a result that may depend on those before it.

Appending to one long array inside ``aggregate`` copies it for each element.  Here elements go through
in blocks, so that only short arrays are copied and the time grows in step with the array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 500


def running(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], result: str) -> Column:
    """``step(state, item)`` gives the next state and the item's result, of type ``result``.

    ``first`` is the state before the first item.  An empty array gives an empty array.
    """
    none, no_blocks = F.expr(f"CAST(array() AS array<{result}>)"), F.expr(f"CAST(array() AS array<array<{result}>>)")

    def one(so_far: Column, item: Column) -> Column:
        state, found = step(so_far["state"], item)
        return F.struct(state.alias("state"), F.array_append(so_far["found"], found).alias("found"))

    def block(so_far: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(so_far["state"].alias("state"), none.alias("found")), one, lambda done: F.struct(
            done["state"].alias("state"), F.array_append(so_far["found"], done["found"]).alias("found")))

    def whole(array: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(array) / BLOCK).cast("int")),
                            lambda i: F.slice(array, i * BLOCK + 1, F.lit(BLOCK)))
        return F.flatten(F.aggregate(parts, F.struct(first.alias("state"), no_blocks.alias("found")), block, lambda x: x["found"]))

    return F.transform(F.array(items), whole)[0]  # the lambda's variable keeps ``items`` from being computed for every block
