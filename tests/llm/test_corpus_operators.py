"""The corpus operators against brute-force versions, on small rows that hold the odd cases too.

All texts, labels and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cardwatch.llm import (
    cover_tree,
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    substring_dedup,
    token_counts,
    toxicity,
    transcripts,
    url_filter,
)
from cardwatch.llm.cuckoo import CuckooFilter
from cardwatch.llm.encoding import TextEncoder, read_vocabulary
from cardwatch.llm.lexicon import LexiconAutomaton, Match, Term
from cardwatch.llm.repeats import repeat_groups

SCHEMA = "doc_id long, text string, score_note string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_texts() -> list[str | None]:
    chance = random.Random(4)
    words = ["".join(chance.choices("abcdefgé", k=chance.randint(2, 7))) for _ in range(300)]
    texts: list[str | None] = [" ".join(chance.choices(words, k=60)) for _ in range(12)]
    near = texts[0].split()
    near[30] = "changed"
    return texts + [" ".join(near), texts[1], texts[1], texts[2] + "\nShared Line\n" + texts[3], None, "", "  \n\n ",
                    "one", "one", "ab" * 300, "Shared line \nx", "\tshared line", " ".join(chance.choices(words, k=5000))]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_agrees_with_the_library(name, texts):
    encoder = TextEncoder(read_vocabulary(vocabulary(name))[0])
    odd = ["a  b", " a ", "a \n \nb", "it's <|endoftext|> b", "x...,y", "é é", "ΑΣ Σ", "İ", "日本 12", "a\x01b", "\x1c",
           "a\u0558b \u0558", "x\u088f", "\u1c89\n"]
    for text in odd + [t for t in texts if t]:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == want and encoder.count(text) == len(want)


def test_token_counts_come_from_the_cache_the_second_time(docs, nothing, texts, tmp_path, spark):
    path, cache = vocabulary("byte_bpe_50k.json"), str(tmp_path / "cache")
    encoder = TextEncoder(read_vocabulary(path)[0])
    want = {i: (len((t or "").encode()), encoder.count(t or "")) for i, t in enumerate(texts)}
    for _ in range(2):
        got = token_counts.count_tokens(docs, path, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want and len(got) == len(want)
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    assert token_counts.count_tokens(nothing, path, cache).count() == 0


def brute_repeats(texts: list[str | None], length: int) -> dict[int, tuple[int, str]]:
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            gone[at:at + length] |= part in seen
            seen.add(part)
        out[i] = int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("crowded", [500, 1])
def test_repeated_substrings_go(docs, nothing, texts, crowded, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs, 40).collect()}
    assert got == brute_repeats(texts, 40)
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_repeat_groups_match_equal_strings():
    codes = np.append(np.random.default_rng(2).integers(1, 3, 150), 300)
    groups = repeat_groups(codes, 5)
    strings = [tuple(codes[i:i + 5]) for i in range(len(codes) - 4)]
    for i, a in enumerate(strings):
        assert [groups[i] == groups[j] for j in range(i)] == [a == b for b in strings[:i]]


def line_key(line: str) -> str:
    return lowered(line.strip(" \t\n\v\f\r"))


def test_common_lines_go(docs, nothing, texts):
    held = Counter(k for t in texts for k in {line_key(x) for x in (t or "").split("\n")} if k)
    want = {i: "\n".join(x for x in (t or "").split("\n") if held[line_key(x)] < 3) for i, t in enumerate(texts)}
    got = line_dedup.dedup_lines(docs, 3)
    assert got.columns[:3] == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert line_dedup.dedup_lines(nothing, 3).count() == 0


def test_large_filters_sort_out_the_same_lines(docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 2)
    counts = line_dedup.count_lines(docs)
    filters = line_dedup.build_filters(counts, 2)
    want = Counter(line_dedup._possible(docs, filters).collect())
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", 0)
    assert Counter(line_dedup._possible(docs, filters).collect()) == want
    assert 0 < want.total() < counts.agg({"n_docs": "sum"}).first()[0]


def test_deleting_documents_takes_their_lines_back(docs):
    before = line_dedup.count_lines(docs)
    more = docs.where("doc_id < 8")
    after = line_dedup.change_counts(before, added=more)
    assert set(line_dedup.change_counts(after, deleted=more).collect()) == set(before.collect())
    filters = line_dedup.change_filters(line_dedup.build_filters(before, 2), before, after, 2)
    tables = [CuckooFilter(table=r["filter"]) for r in filters.collect()]
    assert all(bytes(r.digest) in tables[0] for r in after.where("n_docs >= 2").collect())


def shingles(text: str | None) -> set:
    words = WORD.findall(lowered(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_share_a_class(docs, nothing, texts):
    sets = [shingles(t) for t in texts]
    links = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (min([i, *links[i]]), len(links[i])) for i in range(len(texts))}
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_one_row_of_near_copies_stays(spark, texts):
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[12]), (2, texts[3]), (3, texts[4]), (4, ""), (4, ""), (5, ""),
            (None, texts[0]), (None, texts[0])]
    got = corpus_pipeline.keep_one_of_each_class(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, got.collect())) == Counter(
        [(1, texts[0]), (2, texts[3]), (3, texts[4]), (4, ""), (5, ""), (None, texts[0]), (None, texts[0])])


def test_pairs_are_found_through_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET", 1)  # every shared bucket is split down to the last level
    first = np.random.default_rng(6).integers(0, 2**32, (4000, jaccard_join.SKETCH), dtype="<u4")
    second = first.copy()
    second[:, :13] += 1  # 51 of 64 places agree, as at a similarity of 0.8
    rows = [(2 * i + j, s.tobytes()) for i, pair in enumerate(zip(first, second)) for j, s in enumerate(pair)]
    links = jaccard_join.candidate_links(spark.createDataFrame(rows, "rep long, sketch binary"), 0.8, 0.999)
    found = {r.a // 2 for r in links.collect() if r.a // 2 == r.b // 2}
    assert len(found) >= 0.998 * len(first)


def test_benchmark_windows_are_found(spark, docs, nothing, texts):
    passage = re.sub("[a-z]", lambda m: m[0].upper(), " ".join(texts[4].split()[10:30]))
    items = spark.createDataFrame([(1, passage), (2, None), (3, "One"), (4, "...")], "item_id long, text string")
    for block_bytes in (1 << 20, 100):  # one block of items, and several
        found = {r.doc_id: r for r in decontamination.judge(
            decontamination.find_items(docs, items, block_bytes=block_bytes)).collect()}
        assert {i: r["items"] for i, r in found.items() if r["items"]} == {4: ["1"], 19: ["3"], 20: ["3"]}
        assert found[4].n_hit == 20 and found[4].n_words == 60 and found[4].contaminated
    assert decontamination.remove_documents(docs, items).count() == len(texts) - 3
    assert decontamination.remove_documents(nothing, items).count() == 0


def test_benchmark_hits_equal_a_plain_search(spark):
    chance = random.Random(9)
    texts = [" ".join(chance.choices("a b c. É".split(), k=chance.randint(0, 60))) for _ in range(80)]
    items = [(i, " ".join(chance.choices("A b C é".split(), k=chance.randint(0, 9)))) for i in range(40)] + [(40, "a b a b a b a b")]
    words = {i: WORD.findall(lowered(t)) for i, t in items}
    got = {r.doc_id: r for r in decontamination.judge(decontamination.find_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), width=6)).collect()}
    for i, text in enumerate(texts):
        mine, hit, found = WORD.findall(lowered(text)), set(), set()
        for item, own in words.items():
            size = min(6, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(mine) - size + 1):
                if tuple(mine[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(mine), len(hit), sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(mine))


def test_longest_rule_judges_a_url(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow")],
                                  "rule_host string, rule_path string, verdict string")
    urls = {"http://A.net/en/x?y": "allow", "http://b.a.net/de": "block", "http://ba.net/en/": "block", "http://net.org/": "allow",
            "net/": "allow", None: "allow", "http://x.net": "allow", "ftp://x.NET/#f": "block"}
    pages = spark.createDataFrame([(1, u, "x") for u in [*urls, None]], "page_id long, url string, rule_host string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1 and {r.url: r.verdict for r in got} == urls
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_packing_holds_every_token_once(docs, nothing, texts):
    path = vocabulary("word_bpe_49k.json")
    encoder = TextEncoder(read_vocabulary(path)[0])
    rows = [r.asDict() for r in packing.pack(docs, path, window=256).collect()]
    for i, text in enumerate(texts):
        mine = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == i)
        assert [s for s, _ in mine] == [sum(n for _, n in mine[:k]) for k in range(len(mine))]
        assert sum(n for _, n in mine) == len(encoder.encode(text or "")) + 1
    for sequence in {r["sequence_id"] for r in rows}:
        parts = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert packing.pack(nothing, path).count() == 0


@pytest.mark.parametrize("unit_rows", [8192, 40])
def test_vectors_above_the_cosine_are_linked(spark, unit_rows):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(12, 8))
    vectors = [(centres[i % 12] + chance.normal(size=8) * 0.06).tolist() for i in range(240)] + [centres[0].tolist()] * 3
    rows = [(i, v, i % 2 if i < 200 else 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] + [1.0] * 7, 0), (903, vectors[0], None), (904, [1.0], 0)]
    got = {r.vec_id: r for r in cover_tree.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98, unit_rows).collect()}
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:len(vectors)]])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert [got[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        root = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
    assert [got[i].component_id for i in range(len(vectors))] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_lexicon_finds_misspellings():
    automaton = LexiconAutomaton([Term("rotten"), Term("bad"), Term("gru", stem=True)])
    words = {"rotten": Match(0, 0), "roten": Match(0, 1), "r0tten": Match(0, 1), "rottten": Match(0, 1), "rtn": None,
             "bad": Match(1, 0), "bed": None, "grumpf": Match(2, 0), "": None}
    assert {w: automaton.match(w) for w in words} == words


def test_toxicity_is_learned_and_read_in_context(spark, nothing):
    chance = random.Random(1)
    words = ["".join(chance.choices("aeioulmn", k=6)) for _ in range(400)]
    rows = [(i, " ".join(chance.choices(words, k=40) + ["rotten"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(120)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(known.select("text", "toxic"), 0.25)
    cases = spark.createDataFrame([(1, f"you rotten {words[0]}", ""), (2, f'they said "rotten {words[0]}" once', ""),
                                   (3, words[1], ""), (4, None, ""), (5, "you rottten thing", "")], SCHEMA)
    score = {r.doc_id: r.score for r in toxicity.score_documents(cases, model).collect()}
    assert score[1] > 0.8 and score[5] >= 0.3 and score[3] == score[4] < 0.1 and score[3] < score[2] < 0.3
    assert toxicity.score_documents(nothing, model).count() == 0
    assert toxicity.learn(known.select("text", "toxic").limit(0), 0.0).terms == []


def test_roles_come_back_from_transcripts(spark):
    told = [["User: what is this?", "Assistant: It is a long answer about this.", "More of it.", "User: why?", "It goes on: so."]] * 20
    roles = [["user", "assistant", "assistant", "user", "user"]] * 20
    opens = [[True, True, False, True, False]] * 20
    model = transcripts.learn_roles(spark.createDataFrame(list(zip(told, roles, opens)),
                                                          "lines array<string>, roles array<string>, opens array<boolean>"))
    rows = spark.createDataFrame([(1, "\n".join(told[0])), (2, None), (3, " \n")], "conv_id long, transcript string")
    got = {r.conv_id: r for r in transcripts.format_transcripts(rows, model).collect()}
    assert [t.role for t in got[1].turns] == ["user", "assistant", "user"]
    assert got[1].chat.startswith("<|user|>\nwhat is this?\n<|end|>\n<|assistant|>\nIt is a long answer")
    assert got[2].turns == got[3].turns == [] and got[2].chat == ""


def test_digest_of_a_line_ignores_case_and_outer_blanks():
    assert line_dedup.line_digest(" \tAbc É\r") == line_dedup.line_digest("abc É") != line_dedup.line_digest("abc é")
    assert line_dedup.line_digest(" \v") is None and len(hashlib.md5(b"").digest()) == len(line_dedup.line_digest("x"))
