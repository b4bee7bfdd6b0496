"""Comparing the rows of a group with each other in tasks of bounded size.

A group that is too large for one task is cut into blocks, and each pair of blocks makes a cell:
any two rows of the group meet in at least one cell, and no cell holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2000


def in_cells(rows: DataFrame, group: str, value: str, block: int = BLOCK) -> DataFrame:
    """(cell, id, value), each cell together and sorted by id; ``rows`` has the group, its size
    ``n``, an id and a value."""
    blocks = F.greatest(F.ceil(F.col("n") / block), F.lit(1)).cast("int")
    return (rows.withColumn("__own", F.pmod(F.xxhash64("id"), blocks))
            .withColumn("__other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(F.xxhash64(group, F.least("__own", "__other"), F.greatest("__own", "__other")).alias("cell"), "id", value)
            .repartition("cell").sortWithinPartitions("cell", "id"))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list]]:
    """(ids, values) of each cell with at least two rows, read across batches."""
    cell, ids, values = None, [], []
    for batch in batches:
        cells = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1), len(cells)] if len(cells) else []
        for start, end in zip(cuts[:-1], cuts[1:]):
            if cells[start] != cell:
                if len(ids) > 1:
                    yield ids, values
                cell, ids, values = cells[start], [], []
            ids += batch.column(1).slice(start, end - start).to_pylist()
            values += batch.column(2).slice(start, end - start).to_pylist()
    if len(ids) > 1:
        yield ids, values
