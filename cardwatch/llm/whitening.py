"""Whitening of embeddings: the leading principal components, each scaled to unit variance.

The covariance matrix is never built.  Each product with it is one pass over the fitted vectors:
every task centres its rows, projects them and adds up what comes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.eigen import leading_pairs
from cardwatch.llm.storage import stored
from cardwatch.llm.vectors import added_up, as_matrix, is_complete, whole_numbers


def covariance_product(points: DataFrame, mean: np.ndarray, n: int, block: np.ndarray) -> np.ndarray:
    """The covariance of ``points`` times the columns of ``block``."""

    def project(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ (centred @ block)

    return added_up(points, np.zeros(block.shape), project) / n


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Sum over dimensions of (n * x - total) ** 2 for each row, exactly; null where no long can hold it."""
    reach = n * int(np.abs(x).max()) + int(np.abs(total).max())
    whole = x if x.shape[1] * reach**2 < 2**63 else x.astype(object)
    return [int(v) if v < 2**63 else None for v in np.square(n * whole - total).sum(axis=1)]


def whiten_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained, identity_error for each vector and component.

    Components are counted in steps of 1/256.  The ``n`` distinct vectors set mean and covariance,
    so copies carry no weight.  Vectors that are null or hold null or non-finite components are left out;
    shorter ones count as filled up with zeros.  Directions without variance have no component.
    ``identity_error`` tells how far the whitened covariance is from the identity at most.
    """
    complete = stored(vectors.where(is_complete("embedding")).select("vec_id", whole_numbers("embedding").alias("x")),
                      "whole-vectors")
    size = complete.agg(F.max(F.size("x"))).first()[0] or 0
    points = complete.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x"))))
    kind = points.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not size:
        return points.sparkSession.createDataFrame([], schema)
    fitted = stored(points.select("x").distinct(), "distinct-vectors")
    n, *total = added_up(fitted, np.zeros(size + 1, dtype=np.int64),
                         lambda x: np.append(len(x), x.sum(axis=0))).tolist()
    total = np.array(total)
    mean = total / n
    trace = float(added_up(fitted, np.zeros(1), lambda x: np.square(x - mean).sum(keepdims=True)[0])[0]) / n
    values, axes = leading_pairs(lambda block: covariance_product(fitted, mean, n, block), size, components)
    spread = values > 1e-12 * trace
    values, axes = values[spread], axes[:, spread]
    scaled = axes / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        out = (x - mean) @ scaled
        return np.vstack([out.sum(axis=0), out.T @ out])

    middle, *square = added_up(fitted, np.zeros((len(values) + 1, len(values))), moments) / n
    error = float(np.abs(np.array(square) - np.outer(middle, middle) - np.eye(len(values))).max()) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = as_matrix(batch.column("x"))
            row = np.repeat(np.arange(len(x)), len(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)),
                 pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), n)),
                 pa.array(deviations(x, n, total), pa.int64()).take(pa.array(row)),
                 pa.array(((x - mean) @ scaled).ravel()),
                 pa.array(np.tile(values / trace, len(x))),
                 pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(project, schema)
