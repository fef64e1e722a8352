"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from staylake.llm import decontamination, ranked_search
from staylake.llm.ranked_search import benchmark_documents, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def every_score(docs, items, results: int = 20) -> dict:
    bags = [(i, Counter(terms(t))) for i, t, *_ in docs]
    bags = [(i, b) for i, b in bags if b]
    n_docs, length = len(bags), sum(b.total() for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    out = {}
    for item, text, *_ in items:
        found = []
        for i, b in bags:
            m, score = 75 + 25 * b.total() * n_docs // length, 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                score += w * (1_000_000_000 * b[t] // (1000 * b[t] + 12 * m))
            if score > 0:
                found.append((-score, i))
        out[item] = [(i, -s) for s, i in sorted(found)[:results]]
    return {k: v for k, v in out.items() if v}


def answers(df) -> dict:
    out: dict = {}
    for r in sorted(df.collect(), key=lambda r: (r.item_id, r.rank)):
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return out


def made_up(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "été", "ABC", "abc", "日本語"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n: int) -> str:
        return "".join(w + rng.choice([" ", "-", "\n", ", "]) for w in rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.choice([1, 5, 30, 300])), "x") for i in rng.sample(range(10**6), 800)]
    copy = text(20)
    docs += [(2 * 10**6 + i, copy, "x") for i in rng.sample(range(500), 200)]  # more equal scores than results
    docs += [(1, None, "x"), (2, "", "x"), (3, " -- ", "x"), (4, "w1 " * 50_000, "x")]
    items = [(i, text(12), "x") for i in range(15)] + [(20, copy, "x"), (21, "w1 w1 w1 W2", "x"), (22, "unheard", "x"), (23, None, "x"), (24, "", "x")]
    rng.shuffle(docs)
    return docs, items


@pytest.mark.parametrize("postings", [1 << 20, 300])
def test_equals_scoring_every_document(spark, tmp_path, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    docs, items = made_up(random.Random(5))
    spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string, doc_id string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert answers(benchmark_documents(spark, str(tmp_path))) == every_score(docs, items)


def test_items_in_blocks_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    docs = [(i, f"red house {i % 7} green", "x") for i in range(60)]
    items = [(i, f"house {i} green", "x") for i in range(12)]
    documents, benchmark = spark.createDataFrame(docs, "doc_id long, text string, n string"), spark.createDataFrame(items, "item_id long, text string, n string")
    assert answers(best_documents(documents, benchmark, 3)) == every_score(docs, items, 3)
    assert best_documents(documents.limit(0), benchmark).count() == best_documents(documents, benchmark.limit(0)).count() == 0
