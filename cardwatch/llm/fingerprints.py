"""Order MinHash: fingerprints of texts whose likeness follows their edit distance.

Each of the fingerprint's entries draws the runs of letters with the smallest hashes, equal
runs being told apart by their number, and hashes them in the order they have in the text.  Two
texts share an entry if they share the drawn runs and their order; moved passages part them, unlike
with plain MinHash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.hashing import mixed, running_sums, sum_hashes

ENTRIES = 64
RUN = 5
DRAWN = 2
PLACES_AT_ONCE = 2048


def numbered(runs: np.ndarray) -> np.ndarray:
    """Hashes of ``runs`` together with how often each occurred before."""
    bits = np.uint64(len(runs).bit_length())
    order = np.sort((runs >> bits << bits) | np.arange(len(runs), dtype=np.uint64))
    kinds = order >> bits
    again = np.flatnonzero(kinds[1:] == kinds[:-1]) + 1
    if not len(again):
        return mixed(runs)
    opens = np.concatenate([[True], again[1:] != again[:-1] + 1])  # each row of repeats counts from 1
    first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
    out = runs.copy()
    place = (order[again] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    out[place] += (np.arange(len(again)) - first + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(out)


@lru_cache(maxsize=4)
def _factors(entries: int) -> np.ndarray:
    """Odd numbers, one an entry: multiplying by one puts 32-bit hashes in an order of its own."""
    return np.random.default_rng(1).integers(0, 2**31, (entries, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def fingerprint(text: str, entries: int = ENTRIES, run: int = RUN, drawn: int = DRAWN) -> np.ndarray:
    """``entries`` 16-bit numbers for a text.

    A text shorter than ``run`` is one run; where there are fewer than ``drawn`` runs, all are drawn.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    run = min(run, len(codes))
    starts = np.arange(len(codes) - run + 1)
    runs = sum_hashes(running_sums(codes), starts, starts + run)
    marks = (numbered(runs) >> np.uint64(32)).astype(np.uint32)
    row = np.arange(entries)
    ranks, places = [], []
    for at in range(0, len(marks), PLACES_AT_ONCE):
        order = _factors(entries) * marks[at:at + PLACES_AT_ONCE]
        for _ in range(min(drawn, order.shape[1])):
            place = order.argmin(axis=1)
            ranks.append(order[row, place])
            places.append(at + place)
            order[row, place] = 2**32 - 1
    ranks, places = np.array(ranks).T, np.array(places).T
    best = np.argsort(ranks, axis=1, kind="stable")[:, :drawn]
    places = np.sort(np.take_along_axis(places, best, axis=1), axis=1)
    out = np.zeros(entries, dtype=np.uint64)
    for column in places.T:
        out = mixed(out * np.uint64(0x100000001B3) + runs[column])
    return (out >> np.uint64(48)).astype(">u2")


def likeness(a: str, b: str, entries: int = ENTRIES) -> Column:
    """Share of equal entries in two fingerprint columns, 0 to 1."""
    same = F.filter(F.sequence(F.lit(0), F.lit(entries - 1)),
                    lambda i: F.substr(a, 4 * i + 1, F.lit(4)) == F.substr(b, 4 * i + 1, F.lit(4)))
    return F.size(same) / entries


def fingerprint_texts(rows: DataFrame, prints: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``rows`` and, for each ``name: text column`` of ``prints``, its fingerprint.

    A fingerprint is written as four hexadecimal digits an entry.  A null text counts as empty.  Equal
    texts have equal fingerprints, however often they occur.  Only the named columns are read.
    """
    texts = list(dict.fromkeys(prints.values()))
    kept = rows.select(*keep).schema
    work = rows.select(*(F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)),
                       *(F.coalesce(c, F.lit("")).alias(f"text{i}") for i, c in enumerate(texts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=8)(lambda text: fingerprint(text).tobytes().hex())  # a row may share the next one's
        for batch in batches:
            columns = [batch.column(f"text{i}") for i in range(len(texts))]
            found = list(zip(*([known(c[at].as_py()) for c in columns] for at in range(batch.num_rows))))
            mine = dict(zip(texts, found or [[]] * len(texts)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f"kept{i}") for i in range(len(keep))), *(pa.array(mine[t], pa.string()) for t in prints.values())],
                [*(f.name for f in kept), *prints])

    schema = T.StructType([*kept, *(T.StructField(name, T.StringType()) for name in prints)])
    return work.mapInArrow(run, schema)
