"""Exact substring deduplication: bytes that repeat an earlier string of a given length are removed.

Equal strings must meet in one task without any task seeing the whole corpus.
Each window of ``length`` bytes is known by the smallest hash among its short
runs of bytes; neighbouring windows with the same one form a stretch.  Equal
windows have equal smallest hashes, so

1. stretches go to the task of their hash; equal stretches are settled there,
   the first stays, the others repeat it;
2. only where different stretches share a hash is their text fetched, and a
   backward search on its Burrows-Wheeler transform finds the windows in common;
3. a hash with very many different stretches is settled window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.grouped import map_sorted_groups
from cardwatch.llm.hashing import CHUNK_BYTES, mixed, running_sums, sum_hashes
from cardwatch.llm.repeats import repeat_groups
from cardwatch.llm.storage import stored

RUN = 32
LONGEST_STRETCH = 255
WAITING_STRETCHES = 1_000_000
CROWDED = 500
PIECES_AT_ONCE = 3000  # of at most LONGEST_STRETCH windows each: about 1 MB of text is searched at a time
STRETCH = np.dtype([("key", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("windows", "u1"),
                    ("inner", "u1")])
FOUND = "doc_id long, start int, windows int, kind int, key long"
REPEATED, UNSURE, CROWD = 0, 1, 2


def stretches(ids: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """The stretches of some documents, as STRETCH records."""
    run = min(RUN, length)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(raw) < length:
        return np.zeros(0, STRETCH)
    sums = running_sums(raw)
    hashes = smallest = sum_hashes(sums, np.arange(len(raw) - run + 1), np.arange(run, len(raw) + 1))
    width, step = length - run + 1, 1
    while 2 * step <= width:
        smallest = np.minimum(smallest[:-step], smallest[step:])
        step *= 2
    if step < width:
        smallest = np.minimum(smallest[:len(smallest) - (width - step)], smallest[width - step:])
    doc = np.repeat(np.arange(len(texts)), sizes)[:len(smallest)]
    inside = np.arange(len(smallest)) + length <= ends[doc]
    opens = np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]])
    stops = np.append(np.flatnonzero(opens | ~inside), len(smallest))
    first = np.flatnonzero(opens & inside)
    last = stops[np.searchsorted(stops, first, side="right")]
    parts = (last - first - 1) // LONGEST_STRETCH + 1
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, last = np.repeat(first, parts) + number * LONGEST_STRETCH, np.repeat(last, parts)
    last = np.minimum(last, first + LONGEST_STRETCH)
    # the smallest hash leaves the window, yet stays the smallest: it occurs twice, windows may repeat inside
    again = np.cumsum((smallest == hashes[:len(smallest)]) & ~np.append(opens[1:], True))
    out = np.empty(len(first), dtype=STRETCH)
    out["inner"] = again[last - 1] > again[first] - (smallest[first] == hashes[first])
    out["key"] = smallest[first]
    out["content"] = sum_hashes(sums, first, last - 1 + length)
    out["doc"] = ids[doc[first]]
    out["start"] = first - (ends - sizes)[doc[first]]
    out["windows"] = last - first
    return out


def _settle(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records in order of key, content and place, and which of them repeat an earlier equal one."""
    records = records[np.lexsort((records["start"], records["doc"], records["content"], records["key"]))]
    same = np.zeros(len(records), dtype=bool)
    if len(records):
        a, b = records[1:], records[:-1]
        same[1:] = (a["key"] == b["key"]) & (a["content"] == b["content"])
        again = np.concatenate([[False], (a["doc"] == b["doc"]) & (a["start"] == b["start"])])
        records, same = records[~(same & again)], same[~(same & again)]  # rows that share a doc_id
    return records, same


def _deal(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """(part, repeated, data): packed stretches for the task of their hash; what a task can settle alone is settled."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            records, same = _settle(np.concatenate(waiting))
            for repeated in (False, True):
                mine = records[same == repeated]
                part = (mixed(mine["doc"].astype(np.uint64) + mine["start"].astype(np.uint64)) if repeated
                        else mixed(mine["key"])) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                mine, part = mine[order], part[order]
                bounds = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else [0]
                rows = [mine[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[np.array(bounds[:-1], dtype=int)].astype(np.int32)),
                     pa.array([repeated] * len(rows), pa.bool_()), pa.array(rows, pa.binary())],
                    ["part", "repeated", "data"])

        waiting, count = [], 0
        for batch in batches:
            ids, texts, size, first = batch.column("doc_id").to_numpy(), [], 0, 0
            for i, text in enumerate(batch.column("text")):
                texts.append(text.as_py().encode("utf-8"))
                size += len(texts[-1])
                if size >= CHUNK_BYTES or i + 1 == batch.num_rows:
                    waiting.append(stretches(ids[first:i + 1], texts, length))
                    count += len(waiting[-1])
                    texts, size, first = [], 0, i + 1
            if count >= WAITING_STRETCHES:
                yield from flush(waiting)
                waiting, count = [], 0
        if waiting:
            yield from flush(waiting)

    return docs.mapInArrow(scan, "part int, repeated boolean, data binary")


def _meet(dealt: DataFrame, parts: int) -> DataFrame:
    """What is settled by equal stretches, and what needs a look at the text (FOUND rows)."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, open_ = [np.zeros(0, STRETCH)], [np.zeros(0, STRETCH)]
        for batch in batches:
            for repeated, data in zip(batch.column("repeated").to_pylist(), batch.column("data").to_pylist()):
                (known if repeated else open_).append(np.frombuffer(data, dtype=STRETCH))
        records, same = _settle(np.concatenate(open_))
        kinds = np.zeros(len(records), dtype=np.int32)
        if len(records):
            group = np.cumsum(np.concatenate([[0], records["key"][1:] != records["key"][:-1]]))
            different = np.bincount(group, weights=~same)[group]
            kinds[~same & ((different > 1) | (records["inner"] > 0))] = UNSURE
            kinds[~same & (different > CROWDED)] = CROWD
        keep = same | (kinds > 0)
        records = np.concatenate([records[keep], *known])
        kinds = np.concatenate([kinds[keep], np.zeros(len(records) - keep.sum(), dtype=np.int32)])
        for at in range(0, len(records), 100_000):
            some = records[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(some["doc"])), pa.array(np.ascontiguousarray(some["start"])),
                 pa.array(some["windows"].astype(np.int32)), pa.array(kinds[at:at + 100_000]),
                 pa.array(mixed(some["key"]).view(np.int64))], ["doc_id", "start", "windows", "kind", "key"])

    return dealt.repartition(parts, "part").mapInArrow(meet, FOUND)


def _per_document(found: DataFrame, docs: DataFrame, *columns: str, how: str) -> DataFrame:
    """``docs`` with the ``places`` found in each; a document has fewer places than bytes."""
    places = (found.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("places"))
              .withColumnRenamed("doc_id", "found_id"))
    if how == "inner":
        return docs.join(places.hint("shuffle_hash"), docs.doc_id == places.found_id).drop("found_id")
    return docs.join(places.hint("shuffle_hash"), docs.doc_id.eqNullSafe(places.found_id), "left").drop("found_id")


def _runs(doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Neighbouring windows joined to (doc_id, start, windows) rows."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    opens = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)])) \
        if len(doc) else np.zeros(0, dtype=int)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[opens]), pa.array(place[opens].astype(np.int32)),
         pa.array(np.diff(np.append(opens, len(doc))).astype(np.int32))], ["doc_id", "start", "windows"])


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("key", pa.int64()),
                    ("half", pa.int64()), ("text", pa.binary())])


def _cut_out(docs: DataFrame, unsure: DataFrame, length: int) -> DataFrame:
    """What is left to compare: the text of unsure stretches, and hashes for the windows of crowded ones.

    Of equal windows in a batch only the first moves on; the others are settled (no key).
    """

    def windows_of(doc: int, data: bytes, places: list[dict]) -> np.ndarray:
        at = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in places])
        at = at[at + length <= len(data)]
        sums = running_sums(np.frombuffer(data, dtype=np.uint8))
        return np.array([sum_hashes(sums, at, at + length).view(np.int64),
                         sum_hashes(sums, at, at + length // 2).view(np.int64), np.full(len(at), doc), at])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, crowd = [], [np.zeros((4, 0), dtype=np.int64)]
            for doc, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                         batch.column("places").to_pylist()):
                data = text.as_py().encode("utf-8")
                rows += [{"doc_id": doc, "start": p["start"], "key": p["key"],
                          "text": data[p["start"]:p["start"] + p["windows"] - 1 + length]}
                         for p in places if p["kind"] == UNSURE]
                if crowded := [p for p in places if p["kind"] == CROWD]:
                    crowd.append(windows_of(doc, data, crowded))
            yield pa.RecordBatch.from_pylist(rows, schema=PIECES)
            key, half, doc, at = np.concatenate(crowd, axis=1)
            order = np.lexsort((at, doc, half, key))
            key, half, doc, at = key[order], half[order], doc[order], at[order]
            later = np.zeros(len(key), dtype=bool)
            later[1:] = (key[1:] == key[:-1]) & (half[1:] == half[:-1])
            new = ~later
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[new]), pa.array(at[new].astype(np.int32)), pa.array(np.ones(new.sum(), np.int32)),
                 pa.array(key[new]), pa.array(half[new]), pa.nulls(new.sum(), pa.binary())], schema=PIECES)
            settled = _runs(doc[later], at[later])
            yield pa.RecordBatch.from_arrays(
                [*settled.columns, *(pa.nulls(settled.num_rows, PIECES.field(c).type) for c in ("key", "half", "text"))],
                schema=PIECES)

    return _per_document(unsure, docs, "start", "windows", "kind", "key", how="inner").mapInArrow(
        cut, "doc_id long, start int, windows int, key long, half long, text binary")


def _compare(pieces: DataFrame, length: int) -> DataFrame:
    """Windows whose string starts earlier in another piece of the same key; some whole keys are searched at a time."""

    def compare(rows: pa.Table, bounds: np.ndarray) -> pa.Table:
        texts = rows.column("text").to_pylist()
        sizes = np.array([len(t) for t in texts])
        tail = np.arange(len(texts))  # closes each text with codes that no other text has there
        codes = np.full(sizes.sum() + 3 * len(texts) + 1, 511, dtype=np.int64)
        start = np.cumsum(sizes + 3) - sizes - 3
        inside = np.ones(len(codes), dtype=bool)
        for i in range(3):
            codes[start + sizes + i] = 256 + tail // 200**i % 200
            inside[start + sizes + i] = False
        inside[-1] = False
        codes[inside] = np.frombuffer(b"".join(texts), dtype=np.uint8)
        groups = repeat_groups(codes, length)
        windows = sizes - length + 1
        at = np.repeat(start, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        piece = np.repeat(tail, windows)
        doc = rows.column("doc_id").to_numpy()[piece]
        place = rows.column("start").to_numpy()[piece] + at - start[piece]
        groups = groups[at]
        order = np.lexsort((place, doc, groups))
        groups, doc, place = groups[order], doc[order], place[order]
        later = np.flatnonzero(np.concatenate([[False], groups[1:] == groups[:-1]]))
        return pa.Table.from_batches([_runs(doc[later], place[later])])

    return map_sorted_groups(pieces.where("text is not null").select("doc_id", "start", "key", "text"), "key", compare,
                             "doc_id long, start int, windows int", PIECES_AT_ONCE)


def _compare_hashes(pieces: DataFrame) -> DataFrame:
    """Single windows whose two hashes occur together earlier."""
    windows = pieces.where("half is not null").select("key", "half", "doc_id", "start")
    first = (windows.groupBy("key", "half").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    return (windows.join(first, ["key", "half"]).where(F.struct("doc_id", "start") != F.col("first"))
            .select("doc_id", "start", F.lit(1).alias("windows")))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` (the bytes left) for each row of ``docs``.

    A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
    document with a smaller doc_id, or further left in the same one.  Strings are judged on the
    input and never cross documents.  A null text is empty.  A row without doc_id is kept whole and
    not compared; rows that share a doc_id are one document.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = docs.where("doc_id is not null")
    found = stored(_meet(_deal(named, length, parts), parts), "stretches")
    pieces = stored(_cut_out(named, found.where(F.col("kind") != REPEATED), length), "unsure-text")
    repeated = (found.where(F.col("kind") == REPEATED).select("doc_id", "start", "windows")
                .unionByName(pieces.where("key is null").select("doc_id", "start", "windows"))
                .unionByName(_compare(pieces, length)).unionByName(_compare_hashes(pieces)))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("places")):
                data = text.as_py().encode("utf-8")
                if not places.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                start, windows = (places.values.field(c).to_numpy() for c in ("start", "windows"))
                change = np.zeros(len(data) + length + LONGEST_STRETCH + 1, dtype=np.int32)
                np.add.at(change, np.minimum(start, len(data)), 1)
                np.add.at(change, np.minimum(start + windows - 1 + length, len(data)), -1)
                gone = np.cumsum(change)[:len(data)] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(data) else 0
                rows.append((len(data), int(gone.sum()), spans,
                             np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()))
            n, removed, spans, kept = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n, removed, spans)),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add(
        "n_spans", "long").add("kept", "binary")
    return _per_document(repeated, docs, "start", "windows", how="left").mapInArrow(remove, schema)
