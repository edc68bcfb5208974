"""Exact token ids of whole texts under a ``tokenizers`` vocabulary file, at corpus speed.

The ``tokenizers`` library defines what is right and encodes every text that
needs care.  Two common layouts have a faster way to the same ids:

* byte-level BPE whose blanks lead words: ``tiktoken`` applies the same merges;
* lower-cased BPE with word ends, which drops blanks: ``tiktoken`` applies the
  merges once each word's end is marked by a character of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata

import numpy as np
import regex

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

LED_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FREE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
END_MARK = "\x01"
_TWO_MARKS = re.compile(r"[.,][.,]")
_WORDS = regex.compile(FREE_PATTERN)


def read_vocabulary(path: str) -> tuple[str, str]:
    """A vocabulary file's content and its digest, which names the tokenizer version."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    return content, hashlib.sha256(content.encode("utf-8")).hexdigest()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE writes printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _has_unassigned(text: str) -> bool:
    """Whether a text holds characters that only some versions of Unicode know, so that libraries disagree on them."""
    return (not text.isascii() and not text.replace("\n", " ").isprintable()
            and any(unicodedata.category(c) == "Cn" for c in set(text)))


def _layout(spec: dict) -> str:
    """``led``, ``free`` or ``other``: which of the faster ways gives the same ids."""
    model, pre = spec["model"], spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or model.get("dropout") or spec.get("post_processor", None) not in (
            None, {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": False, "use_regex": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
            {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True}):
        return "other"
    if (pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space") and not spec.get("normalizer")
            and not model.get("end_of_word_suffix")):
        return "led"
    steps = pre.get("pretokenizers") or [{}]
    normal = [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    if (steps[0].get("pattern") == {"Regex": FREE_PATTERN} and steps[0].get("invert")
            and normal == ["NFC", "Replace", "Lowercase"]
            and model.get("end_of_word_suffix") == WORD_END):
        return "free"
    return "other"


class TextEncoder:
    """Token ids of texts, without added begin, end or padding tokens and without truncation."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.layout = _layout(spec)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = list(added)
        if self.layout == "other":
            return
        symbols = _byte_of_symbol()
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in added:
                ended = self.layout == "free" and token.endswith(WORD_END)
                body = token[:-len(WORD_END)] if ended else token
                ranks[bytes(symbols[c] for c in body) + (END_MARK.encode() if ended else b"")] = rank
        self.merges = tiktoken.Encoding(
            "merges", pat_str=LED_PATTERN if self.layout == "led" else rf"[^{END_MARK}]+{END_MARK}",
            mergeable_ranks=ranks, special_tokens=added if self.layout == "led" else {})

    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def count(self, text: str) -> int:
        """How many tokens a whole text has."""
        if self.layout == "led":
            return len(self.merges.encode(text, allowed_special="all"))
        return len(self.encode(text))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, in order."""
        if self.layout == "free" and (marked := self._mark_words(text)) is not None:
            return np.asarray(self.merges.encode_ordinary(marked), dtype="<u4")
        return np.asarray(self._library(text), dtype="<u4")

    def _mark_words(self, text: str) -> str | None:
        """The text with END_MARK after each word, or None if only the library normalises it right."""
        if "Σ" in text or "İ" in text or END_MARK in text or _has_unassigned(text) \
                or not unicodedata.is_normalized("NFC", text) or any(s in text for s in self.special):
            return None
        text = text.lower()
        letters = text.replace(" ", "").replace("\n", "").replace(".", "").replace(",", "")
        if (letters.isalpha() or not letters) and not _TWO_MARKS.search(text):
            return (text.replace(".", f"{END_MARK}.{END_MARK}").replace(",", f"{END_MARK},{END_MARK}")
                    .replace(" ", END_MARK).replace("\n", END_MARK) + END_MARK)
        return END_MARK.join(_WORDS.findall(text)) + END_MARK


_encoders: dict[str, TextEncoder] = {}


def encoder_for(digest: str, vocabulary: str) -> TextEncoder:
    """One encoder per worker process; a change of vocabulary replaces it."""
    if digest not in _encoders:
        _encoders.clear()
        _encoders[digest] = TextEncoder(vocabulary)
    return _encoders[digest]
