"""Embedding vectors as whole numbers, which add up exactly in any order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 256


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(~broken, F.lit(False))


def whole_numbers(vector: str) -> Column:
    """Each component in steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def as_matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)



def added_up(rows: DataFrame, zero: np.ndarray, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work(matrix)`` over all rows of the column ``x``; of the shape and type of ``zero``.

    Each task adds up its own rows; the tasks' sums are added in a tree, so no step gets more than a few.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zero
        for batch in batches:
            if batch.num_rows:
                total = total + work(as_matrix(batch.column("x")))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    sums = rows.select("x").mapInArrow(partial, "total binary").rdd.map(
        lambda r: np.frombuffer(r.total, dtype=zero.dtype).reshape(zero.shape))
    return sums.treeAggregate(zero, np.add, np.add)
