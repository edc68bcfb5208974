"""Finding misspelled lexicon terms: Levenshtein automata run along a trie of the terms.

A state holds the trie nodes that the letters so far can stand for and how many
edits that took.  States are made when first reached and kept, so a word costs
one table step a letter, and most words die after two or three.
"""

from __future__ import annotations

from typing import NamedTuple


class Term(NamedTuple):
    """A word, or the start of words if ``stem``."""

    text: str
    stem: bool = False


class Match(NamedTuple):
    term: int
    edits: int


class LexiconAutomaton:
    """Matches words with at most one edit; terms under ``fuzzy_length`` letters must match exactly."""

    def __init__(self, terms: list[Term], fuzzy_length: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.words: list[int | None] = [None]
        self.stems: list[int | None] = [None]
        self.fuzzy = [len(t.text) >= fuzzy_length for t in terms]
        for index, term in enumerate(terms):
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.words.append(None)
                    self.stems.append(None)
                node = self.children[node][letter]
            (self.stems if term.stem else self.words)[node] = index
        self.letters = {letter for c in self.children for letter in c}
        self.ids: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.at_end: list[Match | None] = []
        self.at_once: list[Match | None] = []
        self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        skipped = {(child, 1) for node, edits in places if edits == 0 for child in self.children[node].values()}
        best = {node: min(e for n, e in places | skipped if n == node) for node, _ in places | skipped}
        key = frozenset(best.items())
        if not key:
            return -1
        if key not in self.ids:
            self.ids[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.at_once.append(self._best(key, self.stems))
            self.at_end.append(self._best(key, self.words))
        return self.ids[key]

    def _best(self, key: frozenset, ends: list[int | None]) -> Match | None:
        found = [Match(ends[node], edits) for node, edits in key
                 if ends[node] is not None and (not edits or self.fuzzy[ends[node]])]
        return min(found, key=lambda m: (m.edits, m.term), default=None)

    def _step(self, state: int, letter: str) -> int:
        places: set[tuple[int, int]] = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits:
                places.add((node, 1))
                places |= {(child, 1) for child in self.children[node].values()}
        return self._state(places)

    def match(self, word: str) -> Match | None:
        """The closest term: an exact one first, a stem before a word."""
        state, stem = 0, None
        for letter in word:
            letter = letter if letter in self.letters else ""
            following = self.steps[state].get(letter)
            if following is None:
                following = self.steps[state][letter] = self._step(state, letter)
            state = following
            if state < 0:
                return stem
            now = self.at_once[state]
            if now and (stem is None or now.edits < stem.edits):
                stem = now
                if not now.edits:
                    return now
        end = self.at_end[state]
        return min((m for m in (stem, end) if m), key=lambda m: m.edits, default=None)
