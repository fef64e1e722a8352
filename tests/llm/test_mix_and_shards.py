"""Source mixing, sharding and fingerprints against plain computations. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from staylake.llm import sharding
from staylake.llm.fingerprints import LANES, added, document_fingerprints, fingerprint, likeness, removed
from staylake.llm.mixing import mixed, number_of_words
from staylake.llm.sharding import balanced_shards, byte_size
from staylake.session import stored


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", "d", None, "a", "a"]), rng.randint(0, 50), "x") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, words long, size string")  # a clashing name
    out = mixed(df, F.col("words")).collect()
    assert len(out) == len(rows) and {(r.doc_id, r.size) for r in out} == {(r[0], r[2]) for r in rows}
    size = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", "d", None)}
    weight, target, free = dict(zip(size, (5, 2, 1, 5, 2))), {}, set(size)
    while free:  # hand out by weight; who would get too much gets its limit, and the others share again
        left = 1.5 * sum(size.values()) - sum(target.values())
        rate = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * rate > 2 * size[s]}
        target |= {s: 2 * size[s] for s in over} if over else {s: weight[s] * rate for s in free}
        free = free - over if over else set()
    for s in size:
        mine = [r for r in out if r.source == s]
        assert mine[0].target == pytest.approx(target[s]) and mine[0].source_size == size[s]
        assert abs(sum(r.size * r.copies for r in mine) - target[s]) <= 50 and all(0 <= r.copies <= 2 for r in mine)
    assert sorted(map(tuple, mixed(df, F.col("words")).collect()), key=str) == sorted(map(tuple, out), key=str)


def test_mix_of_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixed(df, number_of_words(F.col("text"))).count() == 0
    empty = spark.createDataFrame([(1, "a", None), (2, None, " ")], df.schema)
    assert {(r.size, r.target, r.copies) for r in mixed(empty, number_of_words(F.col("text"))).collect()} == {(0, 0.0, 0)}


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(2)
    rows = [(i * 3, "é" * rng.randint(0, 40) if i % 9 else None, i) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, slot long")  # a clashing name
    out = sorted(balanced_shards(df, byte_size(F.col("text")), "doc_id", 7).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in out] == sorted(r[0] for r in rows)
    assert [r.size for r in out] == [len((t or "").encode()) + 1 for _, t, _ in sorted(rows)]
    assert [r.shard for r in out] == sorted(r.shard for r in out)
    sizes = [sum(r.size for r in out if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 81
    for s in range(7):
        assert [r.slot for r in out if r.shard == s] == list(range(sum(r.shard == s for r in out)))
    assert balanced_shards(df.limit(0), byte_size(F.col("text")), "doc_id").count() == 0


def test_shards_of_repeated_and_missing_ids(spark, monkeypatch):
    rows = [(None if i % 5 == 0 else i // 7, "x" * (i % 3)) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = []
    monkeypatch.setattr(sharding, "stored", lambda frame, name: kept.append(frame.schema.simpleString()) or stored(frame, name))
    out = sharding.balanced_shards(df, byte_size(F.col("text")), "doc_id", 7).collect()
    assert not any("text" in schema for schema in kept)  # texts are not copied to find their places
    assert sorted((r.doc_id or -1, r.text) for r in out) == sorted((i or -1, t) for i, t in rows)
    ordered = sorted(out, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in ordered] == sorted((r.doc_id for r in out), key=lambda i: (i is not None, i))
    for s in range(7):
        mine = [r for r in ordered if r.shard == s]
        assert [r.slot for r in mine] == list(range(len(mine)))
        assert abs(sum(r.size for r in mine) - sum(r.size for r in out) / 7) <= 6


def test_fingerprints_add_up(spark):
    df = spark.createDataFrame([("one\ntwo\n\nthree", "three\none\ntwo", "one\ntwo", "three", "four")], "a string, b string, c string, d string, e string")
    f = {c: fingerprint(F.col(c)) for c in "abcde"}
    row = df.select(
        (f["a"] == f["b"]).alias("order"), (added(f["c"], f["d"]) == f["a"]).alias("sum"), (removed(f["a"], f["d"]) == f["c"]).alias("rest"),
        likeness(f["a"], f["b"]).alias("same"), likeness(f["d"], f["e"]).alias("other"), likeness(f["a"], f["c"]).alias("part"),
    ).first()
    assert row.order and row.sum and row.rest and row.same == 1 and row.other < 0.1 and 0.2 < row.part < 1


def test_fingerprint_is_a_sum_of_independent_hashes(spark):
    paragraphs = ["one", "two", "two", "é" * 5_000]
    text = "\n".join(["", *paragraphs, " "])
    hashes = [F.sum(F.xxhash64(F.lit(i), "p").bitwiseAND(F.lit((1 << 32) - 1))) % F.lit(1 << 32) for i in range(LANES)]
    sums = spark.createDataFrame([(p,) for p in paragraphs], "p string").agg(F.array(*hashes)).first()[0]
    found = spark.createDataFrame([(text,), (None,), ("",)], "t string").select(fingerprint(F.col("t"))).collect()
    assert found[0][0][:LANES] == sums and not any(found[1][0]) and not any(found[2][0])


def test_likeness_of_texts_of_any_length(spark):
    rows = []
    for n in (10, 100, 3000):
        text, other = ([f"{name} {i}" for i in range(n)] for name in "ab")
        half = text[: n // 2]
        rows += [(text, half + other[n // 2 :], 1 / 3), (text, text[: n * 9 // 10], 0.9), (text, other, 0.0), (text, text[::-1], 1.0)]
        rows.append((text + ["again"] * n, other + ["again"] * n, 1 / 3))  # one line often repeated in both
    df = spark.createDataFrame([("\n".join(a), "\n".join(b), share) for a, b, share in rows], "a string, b string, share double")
    for r in df.select("share", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("found")).collect():
        assert r.found == pytest.approx(r.share, abs=0.3 * (1 - r.share**2))  # three standard errors


def test_likeness_within_one_line(spark):
    text = "One house. Is it two? Three! Four gardens. Five of them. Six."
    df = spark.createDataFrame([(text, "One house. Is it two? Three! Other words. And more. End."), ("一。二。三。四。", "一。二。五。六。")], "a string, b string")
    for r in df.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("found")).collect():
        assert 0 < r.found < 1


def test_next_document_across_ranges(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, None if i % 50 == 0 else "".join(rng.choice("aé\n") for _ in range(rng.randint(0, 30)))) for i in rng.sample(range(10**12), 400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    ordered = [(i, t or "") for i, t in sorted(rows, reverse=True)]
    assert len(out) == len(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        assert out[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
