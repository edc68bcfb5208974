"""Line deduplication that can be taken back: reference counts, and cuckoo filters in front of them.

The exact state is a table of line keys with the number of documents that hold
each.  Adding documents adds to the counts, deleting them subtracts, so the
state after a deletion is as if the documents had never come.  Keys held by
``threshold`` documents or more are common; each shard of the key space keeps
its common keys in a cuckoo filter.  A line that no filter knows stays without
any join; the others are checked against the counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.cuckoo import CuckooFilter, contains_all
from cardwatch.llm.storage import stored

BLANKS = " \t\n\v\f\r"
KEYS_PER_SHARD = 50_000
BROADCAST_BYTES = 64 << 20
FILTER_COPIES = 16  # so that the rows of a very common line are tested in several tasks
_UPPER = re.compile("[A-Z]+")


def line_digest(line: str) -> bytes | None:
    """128-bit digest of a line's key (blanks stripped, A-Z lower-cased); None for an empty key."""
    key = line.strip(BLANKS)
    if not key:
        return None
    return xxhash.xxh3_128_digest(_UPPER.sub(lambda m: m[0].lower(), key).encode("utf-8"))


def _shard(shards: int) -> F.Column:
    return F.conv(F.hex(F.substring("digest", 13, 4)), 16, 10).cast("long") % shards


def count_lines(docs: DataFrame) -> DataFrame:
    """Reference counts of ``docs``: digest and the number of rows whose text has the line."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [d for text in batch.column("text")
                     for d in {line_digest(line) for line in (text.as_py() or "").split("\n")} if d]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["digest"])

    return docs.select("text").mapInArrow(keys, "digest binary").groupBy("digest").agg(
        F.count("*").alias("n_docs"))


def change_counts(counts: DataFrame, added: DataFrame | None = None,
                  deleted: DataFrame | None = None) -> DataFrame:
    """The counts after documents came and went; keys that nobody holds any more disappear."""
    if added is not None:
        counts = counts.unionByName(count_lines(added))
    if deleted is not None:
        counts = counts.unionByName(count_lines(deleted).withColumn("n_docs", -F.col("n_docs")))
    return counts.groupBy("digest").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def build_filters(counts: DataFrame, threshold: int) -> DataFrame:
    """One cuckoo filter per shard with its common keys; as many shards as the keys need."""
    common = counts.where(F.col("n_docs") >= threshold).select("digest")
    shards = common.count() // KEYS_PER_SHARD + 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = CuckooFilter.build(rows["digest"].tolist(), room=len(rows) // 4)
        return pd.DataFrame({"shards": [shards], "shard": [key[0]], "filter": [table.slots.tobytes()]})

    return common.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(
        build, "shards long, shard long, filter binary")


def change_filters(filters: DataFrame, before: DataFrame, after: DataFrame, threshold: int) -> DataFrame:
    """The filters after a change of counts: keys that became common go in, the others come out.

    A filter that has no room left is built anew from its shard's common keys.
    """
    shards = (filters.first() or {"shards": 1})["shards"]
    was, now = F.col("was") >= threshold, F.col("now") >= threshold
    touched = (before.withColumnRenamed("n_docs", "was")
               .join(after.withColumnRenamed("n_docs", "now"), "digest", "full")
               .na.fill(0).where(was | now)
               .select(_shard(shards).alias("shard"), "digest", now.alias("common"), (was != now).alias("crossed")))

    def change(key: tuple, old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        common, crossed = (rows[c].astype(bool) for c in ("common", "crossed"))
        made = CuckooFilter() if old.empty else CuckooFilter(table=old["filter"][0])
        for digest in rows.loc[crossed & ~common, "digest"]:
            made.delete(digest)
        try:
            for digest in rows.loc[crossed & common, "digest"]:
                made.insert(digest)
        except OverflowError:
            made = CuckooFilter.build(rows.loc[common, "digest"].tolist(), room=len(rows) // 4)
        return pd.DataFrame({"shards": [shards], "shard": [key[0]], "filter": [made.slots.tobytes()]})

    return filters.groupBy("shard").cogroup(touched.groupBy("shard")).applyInPandas(
        change, "shards long, shard long, filter binary")


def _tested_in_shards(lines: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The ``lines`` (doc_id, digest) that their shard's filter knows; each filter travels ahead of its lines."""
    unit = F.col("shard") * FILTER_COPIES
    ahead = filters.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(FILTER_COPIES - 1)))).select(
        (unit + F.col("copy")).alias("unit"), "filter")
    placed = lines.withColumn("shard", _shard(shards)).select(
        "doc_id", "digest", (unit + F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_COPIES))).alias("unit"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, table = None, np.zeros((1, 4), "<u2")
        for batch in batches:
            units, keep = batch.column("unit").to_numpy(), [np.zeros(0, np.int64)]
            edges = [0, *(np.flatnonzero(np.diff(units)) + 1), len(units)] if len(units) else []
            for first, last in zip(edges[:-1], edges[1:]):
                brought = batch.column("filter")[first].as_py()
                if brought is not None:
                    held, table = units[first], np.frombuffer(brought, "<u2").reshape(-1, 4)
                    first += 1
                if units[last - 1] == held and first < last:
                    found = b"".join(batch.column("digest").slice(first, last - first).to_pylist())
                    known = contains_all(table, np.array([len(table)]), np.zeros(1, np.int64),
                                         np.zeros(last - first, np.int64), np.frombuffer(found, np.uint8).reshape(-1, 16))
                    keep.append(first + np.flatnonzero(known))
            yield batch.select(["doc_id", "digest"]).take(pa.array(np.concatenate(keep)))

    return (placed.unionByName(ahead, allowMissingColumns=True).repartition("unit")
            .sortWithinPartitions("unit", F.col("filter").isNull()).mapInArrow(test, lines.schema))


def _possible(docs: DataFrame, filters: DataFrame) -> DataFrame:
    """doc_id and digest of the lines that may be common.

    Small filters go to the documents; beyond ``BROADCAST_BYTES`` the lines go to the filters.
    """
    size = filters.agg(F.sum(F.octet_length("filter")), F.max("shards")).first()
    shipped = None
    if (size[0] or 0) <= BROADCAST_BYTES:
        tables = {r["shard"]: np.frombuffer(r["filter"], "<u2").reshape(-1, 4) for r in filters.collect()}
        parts = [tables.get(i, np.zeros((1, 4), "<u2")) for i in range(size[1] or 1)]
        lengths = np.array([len(p) for p in parts])
        shipped = docs.sparkSession.sparkContext.broadcast(
            (np.concatenate(parts), lengths, np.cumsum(lengths) - lengths))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text")):
                mine = {line_digest(line) for line in (text.as_py() or "").split("\n")} - {None}
                found += mine
                rows += [i] * len(mine)
            keep = np.arange(len(found))
            if shipped and found:
                digests = np.frombuffer(b"".join(found), dtype=np.uint8).reshape(-1, 16)
                shards = np.ascontiguousarray(digests[:, 12:]).view(">u4").ravel() % len(shipped.value[1])
                keep = np.flatnonzero(contains_all(*shipped.value, shards, digests))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.array(rows, dtype=np.int64)[keep])),
                 pa.array([found[i] for i in keep], pa.binary())], ["doc_id", "digest"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("digest", T.BinaryType())])
    found = docs.select("doc_id", "text").mapInArrow(lines, schema)
    return found if shipped else _tested_in_shards(found, filters, size[1])


def drop_common_lines(docs: DataFrame, counts: DataFrame, filters: DataFrame, threshold: int) -> DataFrame:
    """``docs`` without their common lines, plus ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and becomes the empty text; lines of blanks alone
    are never common.  Rows with a null or repeated ``doc_id`` and other columns stay.  Columns
    called n_lines, n_dropped or common_lines are not allowed.
    """
    common = counts.where(F.col("n_docs") >= threshold).select("digest")
    hits = (_possible(docs, filters).join(common, "digest").groupBy("doc_id")
            .agg(F.collect_set("digest").alias("common_lines"))
            .select(F.col("doc_id").alias("hit_id"), "common_lines"))
    joined = docs.join(hits, docs.doc_id.eqNullSafe(hits.hit_id), "left").drop("hit_id")

    names = docs.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("common_lines")):
                lines = (text.as_py() or "").split("\n")
                common = set(drop.as_py() or ())
                kept = [x for x in lines if line_digest(x) not in common] if common else lines
                texts.append("\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            new = {"text": pa.array(texts, batch.schema.field("text").type)}
            yield pa.RecordBatch.from_arrays(
                [*(new.get(n, batch.column(n)) for n in names), pa.array(n_lines, pa.int64()),
                 pa.array(n_dropped, pa.int64())], [*names, "n_lines", "n_dropped"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return joined.select(*names, "common_lines").mapInArrow(rebuild, schema)


def dedup_lines(docs: DataFrame, threshold: int = 10) -> DataFrame:
    """Count the lines of ``docs``, build the filters, and drop the common lines."""
    counts = stored(count_lines(docs), "line-counts")
    filters = stored(build_filters(counts, threshold), "line-filters")
    return drop_common_lines(docs, counts, filters, threshold)
