"""Work on whole groups of rows, many small ones in each Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_ROWS = 2000


def by_group(
    rows: DataFrame, keys: list[str], work: Callable[[Iterator[tuple[pa.Table, np.ndarray]]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``work`` to tables that hold all rows of each group in them, with the bounds of the groups.

    Rows of a group meet in one task, so callers split groups that have no bound.  Keys are never null.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
        held: list[pa.RecordBatch] = []
        for batch in then_none(batches):
            if batch is not None:
                held.append(batch)
                if sum(b.num_rows for b in held) < LEAST_ROWS:
                    continue
            if not held:
                continue
            table = pa.Table.from_batches(held)
            columns = [np.asarray(table[k]) for k in keys]
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            end = table.num_rows if batch is None else int(new[-1]) if len(new) else 0  # the last group may go on
            held = table.slice(end).to_batches()
            if end:
                yield table.slice(0, end), np.concatenate([[0], new[new < end], [end]])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda batches: work(whole(batches)), schema)


def then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
