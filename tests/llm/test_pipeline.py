"""The stages of the corpus pipeline on a small folder of tables; all texts and labels are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from cardwatch.llm.toxicity import in_quotation

CLASHING = ["n_words", "hits", "items", "contaminated", "_row", "score", "n_lines", "n_dropped", "a.b", "part"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    chance = random.Random(8)
    words = ["".join(chance.choices("abcdeghiklmnoprstu", k=chance.randint(4, 9))) for _ in range(3000)]
    texts = [" ".join(chance.choices(words, k=60)) for _ in range(120)]
    for i in range(0, 60, 2):
        texts[i] += " you wretched zorgling"
    texts[101] = texts[100] + " again"
    item = " ".join(chance.choices(words, k=20))
    texts[110] = " ".join(texts[110].split()[:20]) + " " + item
    for i in range(61, 73):
        texts[i] += "\n  Shared footer line "
    rows = [(i, t, *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, ["doc_id", "text", *CLASHING]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60 and i % 2 == 0)) for i in range(100)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


GONE = {"toxicity": set(range(0, 60, 2)), "line dedup": set(), "near duplicates": {101}, "decontamination": {110}}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_a_stage_drops_its_documents_and_keeps_all_columns(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    before, after = ({r.doc_id: tuple(r) for r in df.collect()} for df in (docs, kept))
    assert set(before) - set(after) == GONE[name]
    changed = {i for i, row in after.items() if row != before[i]}
    assert changed == (set(range(61, 73)) if name == "line dedup" else set())
    assert all(after[i][2:] == before[i][2:] and after[i][1] + "\n  Shared footer line " == before[i][1] for i in changed)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_pipeline_packs_what_all_stages_keep(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(range(120)) - set().union(*GONE.values())


def test_quotations_are_told_by_paired_marks():
    def quoted(text: str) -> str:
        chunks = text.split()
        return " ".join(c for c, q in zip(chunks, in_quotation(chunks)) if q)

    assert quoted('"Hello," she said. you are rotten. "Bye"') == '"Hello," "Bye"'
    assert quoted('he wrote "one two three four five six seven eight nine ten." then left') == \
        '"one two three four five six seven eight nine ten."'
    assert quoted('a 12" pipe and rotten 14" pipes') == quoted('rotten" and "so') == quoted("") == ""
    assert quoted("il dit « un deux » ou („drei“)") == "« un deux » („drei“)"
