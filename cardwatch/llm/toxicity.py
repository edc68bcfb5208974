"""Toxicity scores from a learned lexicon, found in spite of misspellings and read in context.

Learning takes a bounded sample of labelled documents.  Words and word stems
that toxic documents share and others lack become the lexicon; how often a
match, exact or misspelled, came from a toxic document becomes its weight.
Scoring reads every word of every text.  A match between quotation marks counts
for less, because it reports abuse rather than dealing it out; further matches
close by count for more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.hashing import Words, mixed, word_runs
from cardwatch.llm.lexicon import LexiconAutomaton, Match, Term
from cardwatch.llm.storage import stored

STEM_LENGTHS = range(4, 9)
KNOWN_WORDS = 200_000
UNSEEN = (0.9, 0.5)  # weight of an exact and of a misspelled match that the sample did not have
WORD = re.compile(r"[^\W_]+")
OPENING, CLOSING = tuple('"“„«‹‘'), tuple('"”“»›’')


class ToxicityModel(NamedTuple):
    terms: list[Term]
    weights: dict[Match, float]
    base: float


def balanced_sample(labelled: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each label, chosen by a hash of their id."""
    picked = [labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id")
              .limit(per_class) for label in (0, 1)]
    return picked[0].unionByName(picked[1])


def _terms_of(text: str) -> set[tuple[str, bool]]:
    words = set(WORD.findall(text.lower()))
    return {(w, False) for w in words if len(w) > 2} | {
        (w[:n], True) for w in words for n in STEM_LENGTHS if len(w) >= n}


def choose_terms(counts: list[tuple[str, bool, int]]) -> list[Term]:
    """The most specific of terms that stand for the same rows, the most general of the others.

    ``counts`` has text, whether it is a stem, and in how many toxic rows it is.
    """
    rows = {(text, stem): n for text, stem, n in counts}
    chosen: list[Term] = []
    for text, stem in sorted(rows, key=lambda k: (len(k[0]), not k[1], k[0])):
        if any(text.startswith(t.text) if t.stem else text == t.text and not stem for t in chosen):
            continue
        while stem:
            longer = [k for k, n in rows.items() if k != (text, stem) and k[0].startswith(text)
                      and len(k[0]) <= len(text) + k[1] + 20 * (not k[1]) and n >= 0.9 * rows[text, stem]]
            if not longer:
                break
            text, stem = min(longer, key=lambda k: (k[1], len(k[0]), k[0]))
        if Term(text, stem) not in chosen:
            chosen.append(Term(text, stem))
    return chosen


def without_copies(sample: DataFrame) -> DataFrame:
    """One row of each group of near copies, so that a text copied often doesn't pass its words off as toxic.

    Rows that share the smallest hash of their five-word runs, under any of four hashes, count as copies.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            smallest = []
            for text in batch.column("text"):
                runs = word_runs(Words([text.as_py().encode("utf-8")]).hashes, 5)
                smallest.append([int(mixed(runs ^ np.uint64(seed)).min() >> np.uint64(1)) for seed in range(4)])
            yield batch.append_column("smallest", pa.array(smallest, pa.list_(pa.int64())))

    rows = sample.mapInArrow(sketch, T.StructType([*sample.schema.fields,
                                                   T.StructField("smallest", T.ArrayType(T.LongType()))]))
    for i in range(4):
        order = Window.partitionBy(F.col("smallest")[i]).orderBy(F.xxhash64("text"), F.desc("toxic"))
        rows = rows.withColumn(f"place{i}", F.row_number().over(order))
    return rows.where("greatest(place0, place1, place2, place3) = 1").select(*sample.columns)


def learn(sample: DataFrame, prior: float, min_rows: int = 4, min_share: float = 0.01,
          precision: float = 0.95, lexicon_size: int = 2000) -> ToxicityModel:
    """Lexicon and weights from labelled rows (``text``, ``toxic``); the caller bounds their number.

    ``prior`` is the share of toxic texts where the model will be used.  Without toxic rows the
    lexicon is empty and every text gets the base score.
    """
    sample = stored(without_copies(sample.select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))), "labelled-texts")
    n_rows, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    min_rows = max(min_rows, int(min_share * n_toxic))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = list(_terms_of(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t for t, _ in found], pa.string()), pa.array([s for _, s in found], pa.bool_()),
                     pa.array([toxic] * len(found), pa.int32())], ["text", "stem", "toxic"])

    counted = (sample.mapInArrow(terms, "text string, stem boolean, toxic int").groupBy("text", "stem")
               .agg(F.sum("toxic").alias("bad"), F.count("*").alias("rows"))
               .where((F.col("bad") >= min_rows) & (F.col("bad") >= precision * F.col("rows")))
               .orderBy(F.desc("bad"), "text", "stem").limit(lexicon_size))
    lexicon = choose_terms([(r["text"], r["stem"], r["bad"]) for r in counted.collect()])

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(lexicon)
        for batch in batches:
            rows = [(*m, toxic) for text, toxic in zip(batch.column("text").to_pylist(),
                                                       batch.column("toxic").to_pylist())
                    for m in {automaton.match(w) for w in WORD.findall(text.lower())} - {None}]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32()) for c in (zip(*rows) if rows else [[]] * 3)], ["term", "edits", "toxic"])

    seen = (sample.mapInArrow(matches, "term int, edits int, toxic int").groupBy("term", "edits")
            .agg(F.sum("toxic").alias("bad"), F.count("*").alias("rows")).collect())
    weights = {}
    for r in seen:
        toxic = prior * r["bad"] / max(1, n_toxic)
        clean = (1 - prior) * (r["rows"] - r["bad"] + 0.5) / (n_rows - n_toxic + 1)
        # what the match says beyond the prior
        weights[Match(r["term"], r["edits"])] = max(0.0, (toxic / (toxic + clean) - prior) / (1 - prior))
    return ToxicityModel(lexicon, weights, 0.02)


def in_quotation(chunks: list[str]) -> list[bool]:
    """Which blank-separated parts of a text lie between an opening mark and the closing one after it.

    A straight mark opens before a word and closes after one; after a digit it is an inch sign.
    """
    inside, opened = [False] * len(chunks), None
    for i, chunk in enumerate(chunks):
        if chunk.lstrip("([").startswith(OPENING):
            opened = i
        end = chunk.rstrip(".,;:!?)]")
        if opened is not None and end.endswith(CLOSING) and (i > opened or len(end) > 1) and not (
                end[-1] == '"' and end[-2:-1].isdigit()):
            inside[opened:i + 1] = [True] * (i + 1 - opened)
            opened = None
    return inside


class Scorer:
    """Scores texts; one per task, with the words it has met."""

    def __init__(self, model: ToxicityModel, window: int = 8, quoted: float = 0.25):
        self.model, self.window, self.quoted = model, window, quoted
        self.automaton = LexiconAutomaton(model.terms)
        self.known: dict[str, float] = {}

    def _weight(self, chunk: str) -> float:
        found = {self.automaton.match(word) for word in WORD.findall(chunk)} - {None}
        weight = max((self.model.weights.get(m, UNSEEN[m.edits]) for m in found), default=0.0)
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        if len(chunk) <= 40:
            self.known[chunk] = weight
        return weight

    def score(self, text: str) -> float:
        chunks = text.lower().split()
        weights = list(map(self.known.get, chunks))
        if None in weights:
            weights = [self._weight(c) if w is None else w for c, w in zip(chunks, weights)]
        clean, last = 1.0 - self.model.base, None
        if any(weights):
            inside = in_quotation(chunks)
            for i, weight in enumerate(weights):
                if not weight:
                    continue
                if inside[i]:
                    weight *= self.quoted
                elif last is not None and i - last <= self.window:
                    weight += (1 - weight) / 2
                clean *= 1.0 - min(weight, 0.995)
                last = i
        return 1.0 - clean


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 for each whole ``text``; null and empty texts get the base score.

    All rows and other columns stay; a column called score is not allowed.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the lexicon's size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shipped.value)
        for batch in batches:
            scores = [scorer.score(text.as_py() or "") for text in batch.column("text")]
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Text and label of a balanced, bounded sample of the labelled documents."""
    sample = balanced_sample(labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"]), per_class)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
