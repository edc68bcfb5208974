"""Fingerprints against a plain Order MinHash; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from cardwatch.llm import fingerprints
from cardwatch.llm.hashing import mixed, running_sums, sum_hashes


def plain_fingerprint(text: str, run: int = 5) -> list[int]:
    """Sorts all numbered runs for each entry instead of searching the smallest."""
    codes = np.array([ord(c) for c in text], dtype=np.uint32)
    run = min(run, len(codes))
    runs = [int(sum_hashes(running_sums(codes), np.array([i]), np.array([i + run]))[0]) for i in range(len(codes) - run + 1)]
    marks, seen = [], {}
    for value in runs:
        seen[value] = seen.get(value, -1) + 1
        marks.append(int(mixed(np.array([(value + seen[value] * 0x9E3779B97F4A7C15) % 2**64], dtype=np.uint64))[0]) >> 32)
    out = []
    for factor in fingerprints._factors(64).ravel().tolist():
        drawn = sorted(sorted(range(len(runs)), key=lambda i: (factor * marks[i] % 2**32, i))[:2])
        entry = np.zeros(1, dtype=np.uint64)
        for i in drawn:
            entry = mixed(entry * np.uint64(0x100000001B3) + np.uint64(runs[i]))
        out.append(int(entry[0]) >> 48)
    return out


def test_fingerprint_draws_the_smallest_runs_in_text_order(monkeypatch):
    monkeypatch.setattr(fingerprints, "PLACES_AT_ONCE", 50)
    texts = ["", "a", "abcdef", "ab" * 90, "the quick brown fox é 日本 " * 9, "".join(random.Random(2).choices("abcde ", k=400))]
    for text in texts:
        assert fingerprints.fingerprint(text).tolist() == plain_fingerprint(text)


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(300)]
    text, other = " ".join(words), " ".join(words[150:] + words[:150])
    slight, half = text.replace(words[40], "changed"), text[:len(text) // 2] + "zyxwv " * 150
    rows = [(1, text, text, "x"), (2, text, slight, "x"), (3, text, half, "x"), (4, text, other, "x"), (5, None, "", "x")]
    rows.append((6, text, "".join(chance.choices("ijklmn ", k=900)), "x"))
    table = spark.createDataFrame(rows, "doc_id long, text string, changed string, a string")
    got = fingerprints.fingerprint_texts(table, {"a": "text", "b": "changed"}, ["doc_id"])
    assert got.columns == ["doc_id", "a", "b"]
    near = {r.doc_id: r.near for r in got.select("doc_id", fingerprints.likeness("a", "b").alias("near")).collect()}
    assert near[1] == near[5] == 1 > near[2] > 0.8 > near[3] > 0.05 > near[6]
    assert 0.3 < near[4] < 0.75  # all runs but a few are shared; half of the drawn pairs changed their order
    assert fingerprints.fingerprint_texts(table.limit(0), {"a": "text"}, ["doc_id"]).count() == 0
