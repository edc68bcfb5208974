"""Runs of equal keys in sorted partitions, handed over whole, many small groups at little cost."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_sorted_groups(df: DataFrame, key: str, work: Callable[[pa.Table, np.ndarray], pa.Table],
                      schema: str, rows_at_once: int = 1 << 62) -> DataFrame:
    """``work(rows, bounds)`` over all rows, clustered by the integer column ``key``.

    Group ``i`` is ``rows[bounds[i]:bounds[i + 1]]``; a call gets as many whole groups as came in
    together and hold at most ``rows_at_once`` rows, but at least one.  The caller keeps single groups small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            keys = rows.column(key).to_numpy()
            bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            at = 0
            while at < len(bounds) - 1:
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + rows_at_once, side="right")) - 1)
                some = rows.slice(bounds[at], bounds[end] - bounds[at])
                yield from work(some, bounds[at:end + 1] - bounds[at]).combine_chunks().to_batches()
                at = end

        waiting: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            keys = table.column(key).to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if keys[0] != keys[-1] else 0
            if last or (waiting and waiting[-1].column(key)[-1].as_py() != keys[0]):
                yield from finish(pa.concat_tables([*waiting, table.slice(0, last)]).combine_chunks())
                waiting = []
            waiting.append(table.slice(last))
        if waiting:
            yield from finish(pa.concat_tables(waiting).combine_chunks())

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
