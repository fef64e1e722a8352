"""The similarity join against a comparison of all pairs on small made-up texts."""

from __future__ import annotations

import random
import re

from staylake.llm.near_join import near_duplicates


def by_all_pairs(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """(n_shingles, component_id) of each document by comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    reach = {d: d for d in sets}
    changed = True
    ids = sorted(sets)
    links = [
        (a, b)
        for i, a in enumerate(ids)
        for b in ids[i + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(reach[a], reach[b])
            changed |= reach[a] != low or reach[b] != low
            reach[a] = reach[b] = low
    return {d: (len(sets[d]), reach[d]) for d in sets}


def joined(spark, rows) -> dict[int, tuple[int, int]]:
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}


def made_up_texts(seed: int, copies: int) -> list[tuple]:
    """Families of edited copies, texts that share a passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(30)]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "one two three four five", "One two three four FIVE "]
    for family in range(4):
        base = [word() for _ in range(rng.randint(20, 90))]
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.randint(0, 5)):
                edited[rng.randrange(len(edited))] = word()
            texts.append(" ".join(edited).upper() if rng.random() < 0.2 else "  ".join(edited))
    for _ in range(copies):
        texts.append(" ".join([word() for _ in range(rng.randint(0, 12))] + passage + [word() for _ in range(rng.randint(0, 12))]))
    ids = rng.sample(range(-50, 10_000), len(texts))
    return list(zip(ids, texts))


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_texts(seed=3, copies=40)
    assert joined(spark, rows) == by_all_pairs(rows)


def test_equals_comparison_of_all_pairs_without_common_shingles(spark, monkeypatch):
    monkeypatch.setattr("staylake.llm.near_join.COMMON_SHARE", 1.1)
    rows = made_up_texts(seed=4, copies=25)
    assert joined(spark, rows) == by_all_pairs(rows)


def test_ranges_and_parts_do_not_matter(spark, monkeypatch):
    rows = made_up_texts(seed=5, copies=25)
    monkeypatch.setattr("staylake.llm.near_join.RANGE_SHINGLES", 500)
    monkeypatch.setattr("staylake.llm.near_join._SLICE_BYTES", 2_000)
    assert joined(spark, rows) == by_all_pairs(rows)


def test_links_exactly_at_the_threshold(spark):
    words = [f"w{i}" for i in range(40)]
    # 9 shingles, the last replaced: 8 in common of 10 in all; then 7 of 9 and 4 of 5.
    rows = [(1, " ".join(words[:13])), (2, " ".join(words[:12] + ["x"]))]
    rows += [(3, " ".join(words[20:31])), (4, " ".join(words[20:29]))]
    rows += [(5, " ".join(words[31:39])), (6, " ".join(words[31:40]))]
    assert joined(spark, rows) == by_all_pairs(rows)
    assert joined(spark, rows)[2] == (9, 1) and joined(spark, rows)[6] == (5, 5)


def test_empty_table_and_repeated_rows(spark):
    assert joined(spark, []) == {}
    df = spark.createDataFrame([(1, "a b c d e f", "x"), (1, "a b c d e f", "y"), (2, "A b c d e f", None)], "doc_id long, text string, n string")
    rows = sorted(tuple(r) for r in near_duplicates(df).collect())
    assert rows == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_long_text(spark):
    text = " ".join(str(i) for i in range(200_000))
    assert joined(spark, [(1, text), (2, text + " end"), (3, "short")]) == {1: (199_996, 1), 2: (199_997, 1), 3: (1, 3)}
