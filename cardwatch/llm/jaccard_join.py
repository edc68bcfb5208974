"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Every distinct shingle set gets a MinHash sketch.  A run splits the sets by
sampled tokens that they share: each set follows a few of its own sketch tokens,
picked by a hash that all sets agree on, so similar sets tend to take the same
path.  Buckets that stay large are split again; small ones are compared pair by
pair.  Independent runs repeat this until the target recall is reached.

Sets whose sketches look alike form candidate groups.  Inside these the true
Jaccard similarity of every pair is computed from the whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import pair_blocks
from cardwatch.llm.components import connected_components, local_groups
from cardwatch.llm.grouped import map_sorted_groups
from cardwatch.llm.hashing import Words, chunked, mixed, word_runs
from cardwatch.llm.storage import stored

SKETCH = 64
BUCKET = 256
MAX_LEVELS = 3
SLACK = 0.2  # how far below the threshold a sketch's estimate may lie
BLOCK_ROWS = 512
_SEEDS = mixed(np.arange(1, SKETCH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def runs_for(recall: float, levels: int) -> int:
    """Runs that find a pair at the threshold with probability ``recall``.

    At the threshold a pair expects one common token a level, a critical branching process.
    """
    survive = 1.0
    for _ in range(levels):
        survive = 1 - math.exp(-survive)
    return math.ceil(math.log(1 - recall) / math.log(1 - survive))


def _shingle_sets(texts: list[str | None], shingle: int) -> Iterator[np.ndarray]:
    for part in chunked(texts):
        words = Words(part)
        for first, last in zip(words.bounds[:-1], words.bounds[1:]):
            yield (np.unique(word_runs(words.hashes[first:last], shingle)) if last > first
                   else np.zeros(0, np.uint64))


def _digest(runs: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(runs.tobytes())


def sketch_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, digest of the shingle set, and its sketch; documents without words are left out."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, sketches = [], [], []
            for i, runs in enumerate(_shingle_sets(batch.column("text").to_pylist(), shingle)):
                if len(runs):
                    rows.append(i)
                    digests.append(_digest(runs))
                    lowest = np.full(SKETCH, 2**64 - 1, dtype=np.uint64)
                    for at in range(0, len(runs), 4096):
                        values = (runs[at:at + 4096] ^ _SEEDS[:, None]) * np.uint64(0xD6E8FEB86659FD93)
                        lowest = np.minimum(lowest, (values ^ (values >> np.uint64(32))).min(axis=1))
                    sketches.append((lowest * _SEEDS >> np.uint64(32)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.binary())], ["doc_id", "digest", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        sketch, "doc_id long, digest binary, sketch binary")


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").reshape(-1, SKETCH)


def follow_paths(sets: DataFrame, threshold: float, runs: int = 0) -> DataFrame:
    """``sets`` (rep, sketch) one level down, along each token that the hash of their ``path`` picks.

    With ``runs``, the sets are at the start of so many runs and have no path yet.
    """
    limit = np.uint64(int(2**64 / (threshold * SKETCH)))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = mixed(_sketches(batch.column("sketch")).astype(np.uint64) + _SEEDS)
            starts = ([np.full(len(tokens), run, dtype=np.uint64) for run in range(1, runs + 1)] if runs
                      else [batch.column("path").to_numpy().view(np.uint64)])
            for path in starts:
                steps = mixed(tokens ^ mixed(path)[:, None])
                row, token = np.nonzero(steps < limit)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rep").take(pa.array(row)),
                     pa.array(mixed(steps[row, token] ^ np.uint64(1)).view(np.int64))], ["rep", "path"])

    return sets.mapInArrow(follow, "rep long, path long")


def _alike(rows: pa.Table, bounds: np.ndarray, least: float) -> pa.Table:
    """Links (a, b) that connect all members of a bucket whose sketches agree in ``least`` of the places."""
    sketches, rep = _sketches(rows.column("sketch")), rows.column("rep").to_numpy()
    end = np.repeat(bounds[1:], np.diff(bounds))
    labels, at, step = np.arange(len(rep)), np.arange(len(rep)), 1
    while len(at := at[at + step < end[at]]):
        for part in np.array_split(at, len(at) // 50_000 + 1):
            agree = (sketches[part] == sketches[part + step]).mean(axis=1) >= least
            labels = local_groups(len(rep), part[agree], part[agree] + step, labels)
        step += 1
    linked = np.flatnonzero(labels != np.arange(len(rep)))
    return pa.table({"a": rep[linked], "b": rep[labels[linked]]})


def candidate_links(classes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links between sets that met in a bucket and whose sketches look alike."""
    sets, runs, small = classes.select("rep", "sketch"), runs_for(recall, MAX_LEVELS), []
    for level in range(1, MAX_LEVELS + 1):
        places = stored(follow_paths(sets, threshold, runs if level == 1 else 0).distinct(), "paths")
        sizes = places.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        met = places.join(sizes, "path")
        last = level == MAX_LEVELS
        small.append(met if last else met.where(F.col("size") <= BUCKET))
        if last or not sizes.where(F.col("size") > BUCKET).head(1):
            break
        sets = met.where(F.col("size") > BUCKET).select("rep", "path").join(classes.select("rep", "sketch"), "rep")
    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.unionByName(more)
    units = pair_blocks(buckets.select("path", "rep"), "path", "rep", BUCKET)
    least = threshold - SLACK
    return map_sorted_groups(units.join(classes.select("rep", "sketch"), "rep").select("unit", "rep", "sketch"),
                             "unit", lambda rows, bounds: _alike(rows, bounds, least), "a long, b long")


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from shingles that at least two of the sets have."""
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.cumsum(times > 1) - 1
    keep = times[place] > 1
    owner, column = owner[keep], shared[place[keep]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, 8_000_000 // len(sets)))
    for first in range(0, columns, width):
        low, high = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        common += part @ part.T
    return common


def _true_links(rows: pa.Table, bounds: np.ndarray, threshold: float) -> pa.Table:
    """Per set: how many documents of other sets it is linked with here, and one set of its group."""
    ids, all_copies, sides = (rows.column(c).to_numpy() for c in ("rep", "copies", "side"))
    data = rows.column("runs").to_pylist()
    found = [np.zeros((3, 0), dtype=np.int64)]
    for first, last in zip(bounds[:-1], bounds[1:]):
        at = first + np.unique(ids[first:last], return_index=True)[1]  # repeated rows are one set
        if len(at) < 2:
            continue
        sets = [np.frombuffer(data[i], dtype="<u8") for i in at]
        rep, copies, side = ids[at], all_copies[at], sides[at]
        sizes, common = np.array([len(s) for s in sets]), _common_counts(sets)
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if side.any():
            linked &= side[:, None] != side[None, :]  # pairs inside a block have a unit of their own
        groups, any_link = local_groups(len(at), *np.nonzero(linked)), linked.any(axis=1)
        found.append(np.array([rep, linked @ copies, rep[groups]])[:, any_link])
    return pa.table(dict(zip(["rep", "links", "linked_to"], np.concatenate(found, axis=1))))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, recall: float = 0.999) -> DataFrame:
    """doc_id, class_id and n_links for each row of ``docs`` (doc_id, text).

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``class_id`` is the smallest doc_id that a document is linked with, directly or through
    others; ``n_links`` counts the documents it is linked with directly.  A text of fewer than
    ``shingle`` words is one shingle; a null or wordless text is linked with nothing, nor is a
    row without doc_id.  Repeated rows are copies of each other.
    """
    signatures = stored(sketch_documents(docs, shingle), "sketches")
    classes = stored(signatures.groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.min("sketch").alias("sketch")), "shingle-sets")
    groups = connected_components(candidate_links(classes, threshold, recall))

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_shingle_sets(batch.column("text").to_pylist(), shingle))
            same = [i for i, d in enumerate(batch.column("digest").to_pylist()) if _digest(sets[i]) == d]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(same, pa.int64())) for c in ("root", "rep", "copies")),
                 pa.array([sets[i].tobytes() for i in same], pa.binary())], ["root", "rep", "copies", "runs"])

    members = groups.join(classes.drop("sketch"), groups.node == classes.rep).drop("node")
    whole = (docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(members, "rep")
             .mapInArrow(shingle_sets, "root long, rep long, copies long, runs binary"))
    links = stored(map_sorted_groups(
        pair_blocks(stored(whole, "members"), "root", "rep", BLOCK_ROWS), "unit",
        lambda rows, bounds: _true_links(rows, bounds, threshold), "rep long, links long, linked_to long"), "near-links")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(F.col("rep").alias("a"), F.col("linked_to").alias("b")))
    judged = (classes.drop("sketch").join(counts, "rep", "left")
              .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
              .select("digest", F.coalesce("root", "rep").alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = signatures.select("doc_id", "digest").join(judged, "digest").drop("digest")
    rest = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNull() | ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))
    return found.unionByName(rest.select("doc_id", F.col("doc_id").alias("class_id"),
                                         F.lit(0).cast("long").alias("n_links")))
