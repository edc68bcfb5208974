"""Packing token sequences: combinations of lengths solved against the length histogram.

1. Every document becomes pieces: full windows, then a remainder.
2. Shallow combinations that fill a window exactly (``k`` pieces of one length
   and one of another) are enumerated, and non-negative least squares finds how
   often to use each so that together they take up the histogram of lengths.
3. The counts are rounded down to what is there; a greedy best fit packs the rest.

Only the histogram, one number per length, reaches the driver.  Pieces are
numbered within their length and look up their place by that number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.encoding import encoder_for, read_vocabulary
from cardwatch.llm.storage import stored

SOLVER_STEPS = 400
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, vocabulary_path: str, window: int, end_id: int) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut into windows and a remainder."""
    content, version = read_vocabulary(vocabulary_path)
    shipped = docs.sparkSession.sparkContext.broadcast(content)  # one file of a few MB

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(version, shipped.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def filling_combinations(window: int) -> np.ndarray:
    """Rows (a, k, b): ``k`` pieces of length ``a`` and one of ``b`` (none if 0) fill the window."""
    rows = [(a, k, window - k * a) for a in range(1, window + 1) for k in range(1, window // a + 1)]
    return np.array(rows, dtype=np.int64)


def solve_counts(histogram: np.ndarray, combinations: np.ndarray, steps: int = SOLVER_STEPS) -> np.ndarray:
    """Non-negative repeat counts whose pieces come closest, in least squares, to the histogram.

    Accelerated projected gradient descent; each combination touches two lengths,
    so a step costs a few passes over the combinations.
    """
    a, k, b = combinations.T
    size, has_b = len(histogram), (combinations[:, 2] > 0).astype(float)
    scale = 1.0 / np.sqrt(k * k + has_b)  # unit columns
    used = np.bincount(a, weights=(k * scale) ** 2, minlength=size) \
        + np.bincount(b, weights=(has_b * scale) ** 2, minlength=size)
    step = 1.0 / max(1.0, 2 * used.max())
    x = momentum = np.zeros(len(a))
    t = 1.0
    for _ in range(steps):
        y = momentum * scale
        left = np.bincount(a, weights=y * k, minlength=size) + np.bincount(b, weights=y * has_b, minlength=size)
        left[0] = 0
        left -= histogram
        new = np.maximum(0.0, momentum - step * scale * (k * left[a] + has_b * left[b]))
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        momentum = new + (t - 1) / t_next * (new - x)
        x, t = new, t_next
    return x * scale


def plan_sequences(histogram: np.ndarray, window: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences as (repeats, [(length, pieces of it), ...]) that together use up the histogram."""
    left = histogram.astype(np.int64).copy()
    plans: list[tuple[int, list[tuple[int, int]]]] = []

    def take(repeats: int, parts: list[tuple[int, int]]) -> None:
        if repeats > 0:
            for length, pieces in parts:
                left[length] -= repeats * pieces
            plans.append((int(repeats), parts))

    take(left[window], [(window, 1)])
    combinations = filling_combinations(window)
    a, k, b = combinations.T
    there = (left[a] >= k + (a == b)) & ((b == 0) | (left[b] > 0))
    combinations = combinations[there]
    if len(combinations):
        wanted = solve_counts(left.astype(float), combinations)
        for i in np.argsort(-wanted, kind="stable"):
            if wanted[i] < 0.5:
                break
            a, k, b = map(int, combinations[i])
            parts = [(a, k + 1)] if a == b else [(a, k)] + ([(b, 1)] if b else [])
            take(min(int(round(wanted[i])), *(left[n] // m for n, m in parts)), parts)
    lengths = np.flatnonzero(left)
    while len(lengths):
        gap, parts = window, []
        while len(fits := lengths[lengths <= gap]):
            longest = int(fits[-1])
            pieces = min(gap // longest, int(left[longest]))
            parts.append((longest, pieces))
            gap -= pieces * longest
            lengths = lengths[lengths != longest]
        take(min(left[n] // m for n, m in parts), parts)
        lengths = np.flatnonzero(left)
    return plans


def _places(plans: list, window: int) -> tuple[np.ndarray, ...]:
    """Per length, runs of piece numbers: (length, first number, pieces a sequence, first sequence, offset)."""
    taken = np.zeros(window + 1, dtype=np.int64)
    rows, sequence = [], 0
    for repeats, parts in plans:
        offset = 0
        for length, pieces in parts:
            rows.append((length, taken[length], pieces, sequence, offset))
            taken[length] += repeats * pieces
            offset += length * pieces
        sequence += repeats
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T)


def _numbered(pieces: DataFrame, groups: int) -> DataFrame:
    """``number``: 0, 1, ... within each length, counted in ``groups`` parts so that no length is one task."""
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy("length", "part").agg(F.count("*").alias("size"))
             .select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    return (dealt.withColumn("inner", F.row_number().over(inside) - 1)
            .join(sizes, ["length", "part"]).withColumn("number", F.col("inner") + F.col("base"))
            .drop("inner", "base", "part"))


def pack(docs: DataFrame, vocabulary_path: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Every token of ``docs`` in exactly one piece, pieces placed in sequences of at most ``window``.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.  A null
    or empty text is its end token alone; a null doc_id stays null; repeated rows are
    packed each; no rows give no sequences; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, vocabulary_path, window, end_id), "token-pieces")
    histogram = np.zeros(window + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[length] = count
    length, first, each, sequence, offset = _places(plan_sequences(histogram, window), window)
    key = length * (1 << 42) + first
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(key, size * (1 << 42) + number, side="right") - 1
            round_, slot = np.divmod(number - first[at], each[at])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names),
                 pa.array(sequence[at] + round_), pa.array(offset[at] + slot * size)],
                [*names, "sequence_id", "offset"])

    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_numbered(pieces, groups).select(*names, F.col("number").cast("long"))
            .mapInArrow(place, f"{PIECES}, sequence_id long, offset long"))
