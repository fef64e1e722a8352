"""Hash trees and proofs against a plain computation. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from staylake.llm.merkle import completed, digest, document_proofs, height, leaf_hash, position, proofs
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(doc_id, text, lang, source, n_chars) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str], i: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """The root over ``nodes`` and the siblings of node i on the way to it."""
    path = []
    while len(nodes) > 1:
        run = nodes[i // 8 * 8 : i // 8 * 8 + 8]
        path.append((run[: i % 8], run[i % 8 + 1 :]))
        nodes, i = [sha("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)], i // 8
    return nodes[0], path


def expected(rows) -> dict:
    langs = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[2] == s), key=lambda r: r[0]) for s in langs}
    leaves = {s: [row_hash(*r[:5]) for r in trees[s]] for s in langs}
    subroots = [climb(leaves[s], 0)[0] for s in langs]
    out = {}
    for k, s in enumerate(langs):
        root, upper = climb(subroots, k)
        for i, r in enumerate(trees[s]):
            path = climb(leaves[s], i)[1] + upper
            node = leaves[s][i]
            if zlib.crc32(str(r[0]).encode()) % 3 == 0 and r[1] is not None:
                small = "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1])
                node = row_hash(r[0], small, *r[2:5])
            for left, right in path:
                node = sha("".join(left) + node + "".join(right))
            proof = sha("".join("".join(a + b) for a, b in path))
            out[r[0]] = (leaves[s][i], subroots[k], root, proof, node, node == root)
    return out


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 129, 513])
def test_log_positions(leaves):
    nodes = [digest(str(i)) for i in range(leaves)]
    levels = height(leaves)
    log = completed(nodes, levels)
    places = set()
    for level in range(levels + 1):
        for i, node in enumerate(nodes):
            assert log[position(level, i, leaves)] == node
            places.add(position(level, i, leaves))
        nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
    assert places == set(range(len(log)))


def made_rows() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in rng.sample(range(5000), 700):
        lang = rng.choice(["en"] * 8 + ["fr", None, "é", "Z"])
        text = rng.choice([None, "", "Ünë Text", "all small", "A" * 9000, "same", "B c"])
        rows.append((i, text, lang, rng.choice([None, "web"]), rng.choice([None, 4]), "x"))
    return [*rows, (9999, "Alone", "xx", "web", 5, "x")]


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_against_plain_trees(spark, tmp_path, levels):
    rows = made_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    if levels == 4:
        found = document_proofs(spark, str(tmp_path))
    else:  # small builders: many rounds
        df = spark.createDataFrame(rows, SCHEMA)
        leaf = leaf_hash(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
        found = proofs(df.select(F.col("lang").alias("name"), "doc_id", leaf.alias("leaf"), F.lit(None).cast("string").alias("changed")), levels)
    want = expected(rows)
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert len(got) == len(want) == len(rows)
    if levels == 4:
        assert got == want and {r[-1] for r in got.values()} == {True, False}
    else:
        assert {k: v[:4] for k, v in got.items()} == {k: v[:4] for k, v in want.items()} and all(v[-1] for v in got.values())


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(None, 1, digest("a"), None)] * 3 + [("x", None, digest("b"), None)], "name string, doc_id long, leaf string, changed string")
    rows = proofs(df).collect()
    assert len(rows) == 4 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    assert proofs(df.limit(0)).count() == 0
