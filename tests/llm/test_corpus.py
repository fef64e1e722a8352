"""Stages of the corpus pipeline on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# The last four columns have names that the operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, target string, copies string"
WORDS = {"en": "the house and garden were open with light".split(), "de": "das haus und der garten waren offen mit licht".split()}
ITEM = "a made up question that no document should hold in any form at all"


def made_up_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for i in range(120):
        lang = rng.choice(["en", "de"])
        text = " ".join(f"{rng.choice(WORDS[lang])}{rng.choice(['', 'e', 'n', 's'])}" for _ in range(rng.randint(20, 60)))
        rows.append((i, text, lang if i % 5 else None, rng.choice(["web", "books", None]), None, f"s{i}", "big", "t", "c"))
    odd = [(200, None), (201, ""), (202, "12 !?"), (203, f"Before. {ITEM.title()} after"), (204, "garden " * 30_000)]
    rows += [(i, t, None, "web", None, f"s{i}", "big", None, "c") for i, t in odd]
    return rows + rows[:3]


def test_rows_without_an_id_of_their_own_stay(spark):
    words = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcdef"]
    rows = [(None, words[0]), (None, words[1]), (5, words[2]), (5, words[3]), (9, words[4]), (7, words[4] + " end"), (None, words[4]), (8, words[5]), (8, words[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = [tuple(r) for r in corpus_pipeline.first_of_duplicates(spark, docs, "").collect()]
    assert sorted(out, key=str) == sorted([*rows[:4], rows[5], rows[7]], key=str)


def test_smallest_id_of_a_group_stays(spark):
    words = [" ".join(f"{name}{i}" for i in range(30)) for name in "ab"]
    docs = spark.createDataFrame([(5, words[0]), (3, words[0] + " end"), (4, words[0]), (1, words[1]), (2, None), (6, "")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.first_of_duplicates(spark, docs, "").collect()) == [1, 2, 3, 6]


def test_texts_stay_without_language_labels(spark):
    rows = [(i, text, None) for i, text in enumerate(["some words", "漢字", "12 !?", "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1]


def test_stages_return_the_rows_they_keep_as_they_were(spark, tmp_path):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, gone in (("known_language", {200, 201, 202}), ("free_of_benchmarks", {203})):
        kept = getattr(corpus_pipeline, name)(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema
        assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r[0] not in gone), key=str)
    mix = corpus_pipeline.source_mix(spark, docs, "")
    assert mix.columns == docs.columns and set(map(tuple, mix.collect())) <= set(rows)
    cut = corpus_pipeline.shards(spark, docs, "")
    assert sorted((tuple(r)[:-2] for r in cut.collect()), key=str) == sorted(rows, key=str) and cut.columns == [*docs.columns, "shard", "slot"]


@pytest.mark.parametrize("rows", [made_up_rows(), []])
def test_whole_run(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(out) == bool(rows) and not {r.doc_id for r in out} & {200, 201, 202, 203}
    assert {tuple(r)[:-2] for r in out} <= set(rows)
    assert len({(r.shard, r.slot) for r in out}) == len(out)


def test_language_mix_report(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.language_mix_report(spark, str(tmp_path)).collect()
    documents = {s: sum(r.documents for r in out if r.step == s) for s in range(6)}
    assert documents[0] == len(rows) and documents[1] == len(rows) - 3 and documents[3] == documents[2] - 1 and documents[5] == documents[4]
    came = {(r.source, r.lang): (r.documents, r.words) for r in out if r.step == 0}
    for source, lang in came:
        texts = [r[1] or "" for r in rows if (r[3], r[2]) == (source, lang)]
        assert came[source, lang] == (len(texts), sum(len(t.split()) for t in texts))
    for step in documents:
        assert sum(r.share_of_words for r in out if r.step == step) == pytest.approx(1)


def test_report_counts_words_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame(made_up_rows(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    counted, count = [], corpus_pipeline.number_of_words
    monkeypatch.setattr(corpus_pipeline, "number_of_words", lambda text: counted.append(text) or count(text))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, lambda _, docs, __: docs) for name in ("first", "second")])
    out = corpus_pipeline.language_mix_report(spark, str(tmp_path)).collect()
    assert len(counted) == 1 and len({sum(r.words for r in out if r.step == s) for s in range(3)}) == 1
