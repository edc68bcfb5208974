"""Recovering speakers from plain-text transcripts with a hidden Markov model.

Hidden are a line's role and whether it opens a turn.  Seen are the marker in
front of it, if any ("User:", "### Assistant", "Q:"), and features of the
line: its length, and how it ends.  Transition and emission counts come from labelled
transcripts; Viterbi finds the likeliest roles of all lines together, so turns
without a marker are recovered from what surrounds them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLES = ("system", "user", "assistant")
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
MARKER = re.compile(r"\s*([^\w\s]{0,4}\s?[A-Za-z]{1,12}\s?[:>\]|*]{1,4}|#{1,6}\s*[A-Za-z]{1,12}\s*$)\s*")
MARKERS = 500


class RoleModel(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    markers: dict[str, np.ndarray]
    unknown: np.ndarray
    shapes: dict[str, np.ndarray]


def read_line(line: str) -> tuple[str, str, str]:
    """A line's marker (lower case, blanks removed; empty if none), its shape, and the text behind the marker."""
    found = MARKER.match(line)
    text = line[found.end():] if found else line
    size = min(5, len(text).bit_length() // 2)
    ending = "?" if text.rstrip().endswith("?") else "." if text.rstrip()[-1:] in (".", "!") else "-"
    return re.sub(r"\s", "", found[1].lower()) if found else "", f"{size}{ending}", text


def learn_roles(labelled: DataFrame) -> RoleModel:
    """Counts over labelled transcripts: ``lines``, and for each line its ``roles`` entry and ``opens``.

    Rows whose arrays are null or differ in length are left out; unknown roles too.  Without any row
    all roles are equally likely.
    """
    known = {state: i for i, state in enumerate(STATES)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for lines, roles, opens in zip(*(batch.column(c).to_pylist() for c in ("lines", "roles", "opens"))):
                before = None
                for line, role, first in zip(lines, roles, opens):
                    state = known.get((role, bool(first)))
                    if state is None:
                        before = None
                        continue
                    marker, shape, _ = read_line(line or "")
                    seen["start" if before is None else "move", str(before), state] += 1
                    seen["marker", marker, state] += 1
                    seen["shape", shape, state] += 1
                    before = state
        kinds, values, states = zip(*seen) if seen else [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(values, pa.string()), pa.array(states, pa.int32()),
             pa.array(list(seen.values()), pa.int64())], ["kind", "value", "state", "n"])

    usable = labelled.where("size(lines) = size(roles) and size(lines) = size(opens)")
    counted = usable.select("lines", "roles", "opens").mapInArrow(
        count, "kind string, value string, state int, n long").groupBy("kind", "value").agg(
        F.sum("n").alias("total"), *(F.sum(F.when(F.col("state") == i, F.col("n")).otherwise(0)).alias(f"s{i}")
                                     for i in range(len(STATES))))
    rows = (counted.where("kind <> 'marker'").unionByName(
        counted.where("kind = 'marker'").orderBy(F.desc("total"), "value").limit(MARKERS))).collect()
    table: dict[str, dict[str, np.ndarray]] = {"start": {}, "move": {}, "marker": {}, "shape": {}}
    for row in rows:  # a bounded number of markers, shapes and states
        table[row["kind"]][row["value"]] = np.array([row[f"s{i}"] for i in range(len(STATES))], dtype=float)
    per_state = sum(table["shape"].values(), np.zeros(len(STATES))) + 1

    def emitted(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.05) / per_state)

    start = table["start"].get("None", np.zeros(len(STATES))) + 0.1
    move = np.array([table["move"].get(str(i), np.zeros(len(STATES))) + 0.1 for i in range(len(STATES))])
    return RoleModel(np.log(start / start.sum()), np.log(move / move.sum(axis=1, keepdims=True)),
                     {m: emitted(c) for m, c in table["marker"].items()}, emitted(np.zeros(len(STATES))),
                     {s: emitted(c) for s, c in table["shape"].items()})


def likeliest_states(lines: list[tuple[str, str, str]], model: RoleModel) -> list[int]:
    """Viterbi: the state of each line in the likeliest whole sequence."""
    best, back = None, []
    for marker, shape, _ in lines:
        seen = model.markers.get(marker, model.unknown) + model.shapes.get(shape, model.unknown)
        if best is None:
            best = model.start + seen
            continue
        paths = best[:, None] + model.move
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + seen
    states = [int(best.argmax())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    return states[::-1]


def turns_of(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of each turn; a marker that the model knows as one is cut off."""
    lines = text.split("\n")
    read = [read_line(line) for line in lines]
    turns: list[tuple[str, list[str]]] = []
    for line, (marker, _, rest), state in zip(lines, read, likeliest_states(read, model)):
        role, opens = STATES[state]
        if marker and marker in model.markers and opens:
            line = rest
        if opens or not turns or turns[-1][0] != role:
            turns.append((role, []))
        turns[-1][1].append(line)
    return [(role, "\n".join(part).strip("\n")) for role, part in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: a header line for each turn, its text, and an end mark."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``transcripts`` with ``turns`` (role, text) and the canonical ``chat`` text.

    Needs a column ``transcript``; all rows and columns stay.  A null or blank transcript has no
    turns and an empty chat.  Columns called turns or chat are not allowed.
    """
    shipped = transcripts.sparkSession.sparkContext.broadcast(model)  # a few hundred short arrays
    turn = T.StructType().add("role", "string").add("text", "string")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [turns_of(text.as_py(), shipped.value) if (text.as_py() or "").strip() else []
                      for text in batch.column("transcript")]
            rows = [[{"role": r, "text": t} for r, t in turns] for turns in parsed]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array([render(turns) for turns in parsed], pa.string())], [*batch.schema.names, "turns", "chat"])

    return transcripts.mapInArrow(parse, T.StructType(
        [*transcripts.schema.fields, T.StructField("turns", T.ArrayType(turn)), T.StructField("chat", T.StringType())]))
