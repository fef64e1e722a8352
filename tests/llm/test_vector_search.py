"""Vector search against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import vector_search
from staylake.llm.vector_search import MultiIndex, _groups, embedding_neighbours, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"  # a clashing name


def brute_force(rows, k: int = 5) -> dict[int, list[tuple[int, float]]]:
    def direction(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)

    rows = [(i, np.array(v, np.float32).astype(float)) for i, v, *_ in rows if direction(v)]
    ids, m = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i, v in rows:
        if i % 50 == 0:
            scores = (m * v).sum(axis=1) / (np.sqrt((m * m).sum(axis=1)) * np.sqrt((v * v).sum()))
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def answers(df) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list] = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_cells_come_by_distance():
    rng = np.random.default_rng(1)
    index = MultiIndex(rng.normal(size=(300, 6)), 9)
    index.counts[:] = 1
    first, second = rng.normal(size=(2, 9))
    total = (first[:, None] + second[None, :]).ravel()
    found = list(index.nearest_cells(first, second))
    assert sorted(found) == list(range(81)) and (np.diff(total[found]) >= 0).all()


def test_groups_are_bounded():
    counts = np.array([5, 3 * vector_search.GROUP_ENTRIES, 0, 7, vector_search.GROUP_ENTRIES + 1])
    first, parts = _groups(counts)
    assert parts.tolist() == [1, 3, 1, 1, 2]
    own = [set(range(f, f + p)) for f, p in zip(first, parts)]
    assert not own[1] & own[4] and not (own[1] | own[4]) & (own[0] | own[3])


def test_odd_rows_with_copies(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), "x") for i in range(1, 250)]
    rows += [(i, [1.0] * 8, "x") for i in range(250, 420)]  # copies, several of them queries
    rows += [(500, None, "x"), (550, [0.0] * 8, "x"), (600, [float("nan")] * 8, "x"), (650, [None] + [1.0] * 7, "x"), (700, [float("inf")] * 8, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    found, want = answers(nearest(df, F.col("vec_id") % 50 == 0, recall=1.0)), brute_force(rows)
    assert found.keys() == want.keys()
    hits = 0
    for q in want:
        assert len(found[q]) == 5
        hits += len(dict(found[q]).keys() & dict(want[q]).keys())
        if q in range(250, 420):
            assert [i for i, _ in found[q]] == [i for i, _ in want[q]]
    assert hits >= 0.9 * 5 * len(want)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [2.0, 4.0], "x"), (2, [-1.0, 0.0], "x"), (3, [1.0], "x")], SCHEMA)
    assert answers(nearest(df, F.col("vec_id") == 0)) == {0: [(1, pytest.approx(1.0)), (2, pytest.approx(-(5**-0.5)))]}
    assert nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_recall_on_clusters_with_small_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP_ENTRIES", 64)
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[rng.integers(20) if i % 3 else 0] + 0.3 * rng.normal(size=16)).tolist(), "x") for i in range(3000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found, want = answers(embedding_neighbours(spark, str(tmp_path))), brute_force(rows)
    hits = sum(len(dict(found[q]).keys() & dict(want[q]).keys()) for q in want)
    assert found.keys() == want.keys() and hits >= 0.9 * 5 * len(want)
    scores = {(q, i): s for q, near in want.items() for i, s in near}
    assert all(s == pytest.approx(scores[q, i], rel=1e-12) for q, near in found.items() for i, s in near if (q, i) in scores)
