"""Benchmark decontamination: documents are scanned for word windows of the test items.

The items' windows go to every task as a set of hashes; a window of a document
whose hash is in the set is compared word by word before it counts.  A set of
items too large to broadcast is worked off in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.hashing import Words, chunked, mixed
from cardwatch.llm.storage import stored

BLOCK_BYTES = 6 << 20  # of item text; its index takes about ten times as much
HITS = "array<struct<first:int,last:int,item:string>>"


def _window_hashes(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(len(at), dtype=np.uint64)
    for i in range(width):
        out = mixed(out * np.uint64(0x100000001B3) + words[at + i])
    return out


def _spaced(words: Words, first: int, size: int) -> bytes:
    """``size`` words from ``first`` on, one blank between them."""
    return b" ".join(words.data[words.starts[first]:words.ends[first + size - 1]].replace(b"\0", b" ").split())


class ItemWindows:
    """The word windows of some items: by width, their sorted hashes, and the item and place that each comes from."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.items = [item for item, _ in items]
        self.text = Words([text.encode("utf-8") for _, text in items])
        self.words = np.unique(self.text.hashes)
        counts = self.text.counts()
        self.windows = {}
        for size in np.unique(np.minimum(counts[counts > 0], width)).tolist():
            mine = np.flatnonzero(np.minimum(counts, width) == size)
            n = counts[mine] - size + 1
            owner = np.repeat(mine, n)
            at = np.repeat(self.text.bounds[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
            hashes = _window_hashes(self.text.hashes, at, size)
            order = np.lexsort((at, owner, hashes))
            hashes, owner, at = hashes[order], owner[order], at[order]
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])
            self.windows[size] = hashes[new], owner[new].astype(np.int32), at[new].astype(np.int32)

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int, str]]]]:
        """Each text's number of words, and its (first word, last word, item) for each window found."""
        words = Words(texts)
        hits: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        if len(self.words) and len(words.hashes):
            near = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
            known = np.concatenate([[0], np.cumsum(self.words[near] == words.hashes)])
            for size, (hashes, owner, place) in self.windows.items():
                at = np.flatnonzero(known[size:] - known[:-size] == size)
                found = _window_hashes(words.hashes, at, size)
                low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, side="right")
                text_of = np.searchsorted(words.bounds, at, side="right") - 1
                # equal hashes, and the window doesn't run into the next text
                for i in np.flatnonzero((high > low) & (at + size <= words.bounds[text_of + 1])).tolist():
                    window, first = _spaced(words, at[i], size), int(at[i] - words.bounds[text_of[i]])
                    hits[text_of[i]] += [(first, first + size - 1, self.items[owner[j]]) for j in range(low[i], high[i])
                                         if _spaced(self.text, place[j], size) == window]
        return words.counts(), hits


def find_items(docs: DataFrame, items: DataFrame, width: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``: the word ranges that hold a window of an item.

    ``items`` needs ``item_id`` and ``text``; an item without words or id has no window, one with
    fewer than ``width`` words is a single window.  A null text has no words.  All
    columns and rows of ``docs`` stay; its columns may not be called n_words or hits.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.lit([]).cast(HITS)})
    hit_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("item", pa.string())]))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shipped = docs.sparkSession.sparkContext.broadcast(
            ItemWindows([tuple(r) for r in part.collect()], width))  # at most about block_bytes of text

        def scan(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names, counts, hits = batch.schema.names, [], []
                for texts in chunked(batch.column("text").to_pylist()):
                    n, found = shipped.value.find(texts)
                    counts += n.tolist()
                    hits += [[{"first": a, "last": b, "item": i} for a, b, i in h] for h in found]
                if block:
                    hits = [a + b for a, b in zip(batch.column("hits").to_pylist(), hits)]
                new = {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(hits, hit_type)}
                yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names)

        out = out.mapInArrow(scan, T.StructType(out.schema.fields))
        if block + 1 < blocks:
            out = stored(out, "scanned-documents")
    return out


def judge(found: DataFrame, share: float = 0.05) -> DataFrame:
    """Adds ``n_hit``, ``items`` and ``contaminated`` (hit words are at least ``share`` of all).

    A word inside several hits counts once.
    """

    def covered(hits: F.Column) -> F.Column:
        step = F.aggregate(
            F.array_sort(hits), F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end")),
            lambda s, h: F.struct(
                (s["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(h["first"] - 1, s["end"]))).alias("n"),
                F.greatest(s["end"], h["last"]).alias("end")))
        return step["n"].cast("long")

    return (found.withColumn("n_hit", covered(F.col("hits")))
            .withColumn("items", F.array_sort(F.array_distinct(F.col("hits.item"))))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") >= F.ceil(F.col("n_words") * F.lit(str(share)).cast("decimal(9,6)")))))


def remove_documents(docs: DataFrame, items: DataFrame, width: int = 13, share: float = 0.05) -> DataFrame:
    """``docs`` without the contaminated ones; columns and all other rows stay as they are."""
    return judge(find_items(docs, items, width), share).where(~F.col("contaminated")).select(*docs.columns)
