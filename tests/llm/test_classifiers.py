"""Language, quality, toxicity and benchmark search on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from staylake.llm.decontamination import benchmark_matches, best_match, without_benchmark
from staylake.llm.language import language_samples, suffix_automaton, with_language
from staylake.llm.quality import EPOCHS, HASH_BITS, Learner, quality_scores, quality_weights
from staylake.llm.toxicity import features, with_toxicity
from staylake.llm.words import text_slices, word_hashes

WORDS = {"en": "the house and garden were open with light".split(), "de": "das haus und der garten waren offen mit licht".split()}


def sentence(rng, lang: str, n: int = 30) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_automaton_knows_exactly_the_substrings():
    rng = random.Random(1)
    text = [rng.randrange(3) for _ in range(40)]
    table = suffix_automaton(text, 3)
    known = {tuple(text[i:j]) for i in range(40) for j in range(i, 41)}
    for _ in range(3000):
        word, state = [rng.randrange(3) for _ in range(rng.randint(0, 8))], 0
        for c in word:
            state = table[state, c] if state >= 0 else -1
        assert (state >= 0) == (tuple(word) in known)


def test_language_of_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 30)]
    samples = language_samples(spark.createDataFrame([*rows, (99, None, "fr"), (98, "x", None)], "doc_id long, text string, lang string"))
    odd = [(1, None), (2, ""), (3, "12 !?"), (4, sentence(rng, "de", 20_000)), (5, sentence(rng, "en").upper()), (6, "漢字")]
    df = spark.createDataFrame([(i, t, 0.5) for i, t in odd], "doc_id long, text string, score double")  # a clashing name
    out = {r.doc_id: r for r in with_language(df, samples).collect()}
    assert [out[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "de", "en"]
    assert out[6].lang_pred in ("de", "en") and all(0 <= r.score <= 1 for r in out.values())
    assert with_language(df, ()).where("lang_pred <> 'und'").count() == 0


def test_language_is_learned_from_whole_texts(spark):
    rng = random.Random(7)
    header = sentence(rng, "en", 100)  # longer than an excerpt
    rows = [(i, f"{header} {sentence(rng, lang, 400)}", lang) for i, lang in enumerate(["en", "de"] * 30)]
    samples = dict(language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert samples["de"].count("garten") > samples["de"].count("garden")


def test_quality_on_held_out_texts():
    rng = random.Random(3)
    good = [sentence(rng, "en") + "." for _ in range(200)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good[:50]] + [f"{w} " * 30 for w in WORDS["de"] * 5]
    texts, labels = good + bad, np.array([1] * len(good) + [0] * len(bad))
    part = np.arange(len(texts)) % 3 == 0
    learner, order = Learner(), np.random.default_rng(0)
    for _ in range(EPOCHS):
        turn = order.permutation(np.flatnonzero(~part))
        learner.learn(pa.array([texts[i] for i in turn]), labels[turn])
    weights = learner.weights()
    scores = quality_scores(pa.array([t for t, p in zip(texts, part) if p]), weights)
    assert ((scores >= 0.5) == labels[part]).mean() > 0.97
    assert np.isfinite(quality_scores(pa.array(["", None, "x" * 100_000], pa.string()), weights)).all()


def test_parts_of_a_batch_do_not_matter(spark):
    rng = random.Random(8)
    texts = pa.array([None, "", *(sentence(rng, "en", rng.randint(1, 900)) for _ in range(60)), None])
    parts = list(text_slices(texts, 2_000))
    assert [a for a, _ in parts] == [0, *(b for _, b in parts[:-1])] and parts[-1][1] == len(texts) and len(parts) > 20
    lexicon = np.sort(word_hashes(pa.array(["garden", "light"]))[0] ^ np.uint64(2))
    assert (np.concatenate([features(texts[a:b], lexicon) for a, b in parts]) == features(texts, lexicon)).all()
    weights = np.random.default_rng(0).normal(size=(1 << HASH_BITS) + 1)
    assert np.allclose(np.concatenate([quality_scores(texts[a:b], weights) for a, b in parts]), quality_scores(texts, weights))


def test_quality_is_learned_in_one_pass_an_epoch(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, "en") if i % 3 else sentence(rng, "de"), int(i % 3 > 0)) for i in range(300)]
    df = spark.createDataFrame([*rows, *rows[:5], (900, None, 0), (901, "", 1)], "doc_id long, text string, label int")
    scores = quality_scores(pa.array([t for _, t, _ in rows]), quality_weights(df))
    assert ((scores >= 0.5) == np.array([label for *_, label in rows])).all()
    assert not quality_weights(df.limit(0)).any()


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, "en") + (" you are such a " + rng.choice(["snark", "grumble"]) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "the " * 100_000)], "doc_id long, text string")
    out = {r.doc_id: r.score for r in with_toxicity(df.select("doc_id", "text").union(odd), df.where("doc_id < 450")).collect()}
    assert np.mean([(out[i] >= 0.5) == label for i, _, label in rows[450:]]) > 0.97
    assert all(out[i] < 0.5 for i in (1000, 1001, 1002))
    assert with_toxicity(odd, df.limit(0)).agg({"score": "max"}).first()[0] == 0


def test_distance_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(2000):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(low, 14))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert best_match(pattern, text) == (min(row), row.index(min(row)))


def test_items_are_found_with_edits(spark):
    rng = random.Random(6)
    item = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(20))
    edited = item[:30] + "X" + item[31:90] + item[92:]
    far = "".join(rng.choice("xyz") if i % 8 == 0 else c for i, c in enumerate(item))
    texts = [(1, f"Before. {item.upper()}! After"), (2, f"so {edited} on"), (3, far), (4, None), (5, ""), (6, "yes and yesterday"), (7, "yesterday")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "Yes")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (6, 4)}
    exact = found[1, 1]
    assert exact.distance == 0 and texts[0][1][exact.start_char : exact.end_char].strip(" .!") == item.upper()
    assert found[2, 1].distance == 3
    assert sorted(r.doc_id for r in without_benchmark(docs, items).collect()) == [3, 4, 5, 7]


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_no_items(spark, items):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_matches(docs, benchmark).count() == 0 and without_benchmark(docs, benchmark).count() == 1
