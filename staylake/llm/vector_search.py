"""Approximate nearest neighbours by cosine: an inverted multi-index over two halves of each vector.

Each half of the vectors is quantised on its own, to K centroids. A pair of centroids, one for each
half, is a cell, so K * K cells come from only 2 * K centroids. A query visits cells in order of their summed distance,
which a heap yields without sorting all pairs, until they hold enough entries, and ranks those by their true cosine.

How many entries are enough depends on the vectors, so it is measured: the true neighbours of a few
probes are found by comparing them with every row, and a search goes as far as 95% of these need.

Cells are packed into groups of bounded size, and a query is sent once to each group it visits. Of vectors
that are equal, only as many rows are compared as an answer can hold, so copies make no cell large.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.session import stored

# The centroids are learned from so many vectors at most, chosen by a hash of the id; all vectors are indexed.
SAMPLE_VECTORS = 20_000
ROUNDS = 12
# Entries in a cell on average, as long as K stays below its bound.
CELL_ENTRIES, MAX_CENTROIDS = 16, 1024
PROBES = 200
TARGET_RECALL = 0.95
# What one task compares at a time.
GROUP_ENTRIES, GROUP_QUERIES = 4096, 2048
# Scores this near to the last place are compared exactly.
_CLOSE = 1e-9


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def centroids(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means. It begins with k of the points, so dense regions get as many centroids as they have rows."""
    rng = np.random.default_rng(seed)
    found = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(ROUNDS if len(points) else 0):
        nearest = ((found * found).sum(axis=1) - 2 * points @ found.T).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        held, first = np.unique(nearest[order], return_index=True)
        found[held] = np.add.reduceat(points[order], first, axis=0) / np.diff(np.r_[first, len(order)])[:, None]
    return found


class MultiIndex:
    """The centroids of both halves, and how many entries each cell holds once these are counted."""

    def __init__(self, sample: np.ndarray, k: int):
        self.half = sample.shape[1] // 2
        self.sides = [centroids(points, k, i) for i, points in enumerate(self.halves(_unit(sample)))]
        self.k = len(self.sides[0])
        self.counts = np.zeros(self.k * self.k, dtype=np.int64)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each half of each (unit) vector to each centroid, less the half's own square."""
        return [(c * c).sum(axis=1) - 2 * points @ c.T for c, points in zip(self.sides, self.halves(vectors))]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(axis=1) for d in self.distances(vectors))
        return first * self.k + second

    def nearest_cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """All cells that hold entries, by summed distance of their two centroids."""
        a, b = np.argsort(first), np.argsort(second)
        x, y = first[a].tolist(), second[b].tolist()
        a, b = a.tolist(), b.tolist()
        heap = [(x[0] + y[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < self.k:
                heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
            if j == 0 and i + 1 < self.k:
                heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
            cell = a[i] * self.k + b[j]
            if self.counts[cell]:
                yield cell

    def visited(self, first: np.ndarray, second: np.ndarray, wanted: int) -> list[int]:
        """The nearest cells that together hold ``wanted`` entries."""
        out, held = [], 0
        for cell in self.nearest_cells(first, second):
            out.append(cell)
            held += self.counts[cell]
            if held >= wanted:
                break
        return out


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (vec_id, embedding) that have a direction: finite numbers, not all of them 0.

    Rows without an id have no part in a search, nor have those of another length than most vectors.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)
    )
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths.n if lengths else 0))


def build_index(rows: DataFrame, copies: int) -> tuple[MultiIndex, DataFrame]:
    """The index of ``rows`` (vec_id, vector) and its entries: vec_id, vector, cell.

    Of equal vectors, the ``copies`` rows with the smallest ids are entries.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    entries = stored(rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= copies).drop("copy"), "distinct-vectors")
    k = min(max(math.isqrt(entries.count() // CELL_ENTRIES), 1), MAX_CENTROIDS)
    sample = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    index = MultiIndex(_matrix(sample.column(0)), k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_unit(_matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], names=[*batch.schema.names, "cell"])

    schema = entries.withColumn("cell", F.lit(None).cast("int")).schema
    entries = stored(entries.mapInArrow(assign, schema), "multi-index")
    for r in entries.groupBy("cell").count().collect():  # at most MAX_CENTROIDS squared
        index.counts[r[0]] = r[1]
    return index, entries


def entries_needed(index: MultiIndex, entries: DataFrame, neighbours: int, recall: float) -> int:
    """How many entries a search must visit to find the share ``recall`` of the true neighbours of PROBES rows."""
    probes = entries.orderBy(F.xxhash64("vec_id", F.lit("probe")), "vec_id").limit(PROBES).select("vec_id", "vector").toArrow()
    ids, points = probes.column(0).to_numpy(), _unit(_matrix(probes.column(1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = points @ _unit(_matrix(batch.column(1))).T
            scores[ids[:, None] == batch.column(0).to_numpy()[None, :]] = -2
            best = np.argsort(-scores, axis=1)[:, :neighbours]
            probe = np.repeat(np.arange(len(ids)), best.shape[1])
            found = [pa.array(probe, pa.int32()), batch.column(2).take(pa.array(best.ravel())), pa.array(scores[probe, best.ravel()])]
            yield pa.RecordBatch.from_arrays(found, names=["probe", "cell", "score"])

    best = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "cell"))
    near = entries.select("vec_id", "vector", "cell").mapInArrow(compare, "probe int, cell int, score double")
    near = near.withColumn("rank", best).where((F.col("rank") <= neighbours) & (F.col("score") > -2)).collect()
    needed, distances = [], index.distances(points)
    for i in {r.probe for r in near}:
        cells = list(index.nearest_cells(distances[0][i], distances[1][i]))
        reached = dict(zip(cells, np.cumsum(index.counts[cells])))
        needed += [reached[r.cell] for r in near if r.probe == i]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per cell its first group and how many groups it has: more than one only if it fills them."""
    parts = np.maximum(-(-counts // GROUP_ENTRIES), 1)
    small = np.where(parts == 1, counts, 0)
    first = (np.cumsum(small) - small) // GROUP_ENTRIES
    large = parts > 1
    first[large] = first.max(initial=0) + 1 + np.cumsum(parts[large]) - parts[large]
    return first, parts


def _best_of_group(neighbours: int):
    """Compares the entries of a group with the queries that visit it, cell by cell."""

    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        if entries.num_rows and queries.num_rows:
            entries = entries.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
            ids, cell = entries.column("vec_id").to_numpy(), entries.column("cell").to_numpy()
            vectors, asked = _matrix(entries.column("vector")), _matrix(queries.column("vector"))
            unit, asked_unit = _unit(vectors), _unit(asked)
            visits = queries.column("cells").combine_chunks()
            who = np.repeat(np.arange(len(asked)), np.diff(visits.offsets.to_numpy()))
            visits = visits.flatten().to_numpy()
            order = np.argsort(visits, kind="stable")
            who, visits = who[order], visits[order]
            best, found = np.full((len(asked), neighbours), -2.0), []
            for c in np.unique(visits):
                lo, hi = np.searchsorted(cell, [c, c + 1])
                q = who[slice(*np.searchsorted(visits, [c, c + 1]))]
                if lo == hi:
                    continue
                scores = asked_unit[q] @ unit[lo:hi].T
                best[q] = np.partition(np.concatenate((best[q], scores), axis=1), -neighbours, axis=1)[:, -neighbours:]
                row, column = np.nonzero(scores >= best[q].min(axis=1)[:, None] - _CLOSE)
                found.append((q[row], column + lo, scores[row, column]))
            q, e, score = (np.concatenate(x) for x in zip(*found)) if found else out
            keep = score >= best.min(axis=1)[q.astype(np.int64)] - _CLOSE
            q, e = q[keep].astype(np.int64), e[keep].astype(np.int64)
            a, b = asked[q], vectors[e]
            length = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
            out = [queries.column("lead").to_numpy()[q], ids[e], (a * b).sum(axis=1) / length]
        return pa.table(dict(zip(("lead", "vec_id", "score"), out)))

    return run


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 5, recall: float = TARGET_RECALL) -> DataFrame:
    """The ``neighbours`` nearest rows found for each query: query_id, rank (from 1), vec_id, score (the cosine).

    ``vectors`` has vec_id and embedding, and ``is_query`` picks queries by vec_id. Every row is a candidate but the query's
    own; equal scores rank by vec_id. Rows without a usable vector (see :func:`usable`) take no part. Rows that
    share an id count as one row if their vectors are equal, and are never each other's neighbours.
    """
    rows = usable(vectors)
    index, entries = build_index(rows, neighbours + 1)
    wanted = entries_needed(index, entries, neighbours, recall)

    # Equal queries are searched for once, under the smallest of their ids.
    asked = stored(rows.where(is_query).distinct(), "queries")
    leads = asked.groupBy("vector").agg(F.min("vec_id").alias("lead"))
    first, parts = _groups(index.counts)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = index.distances(_unit(_matrix(batch.column(0))))
            row, group, cells = [], [], []
            for i in range(batch.num_rows):
                seen = np.array(index.visited(distances[0][i], distances[1][i], wanted), np.int32)
                seen = np.repeat(seen, parts[seen])  # a cell of several groups is visited in each
                again = np.r_[True, seen[1:] != seen[:-1]]
                to = first[seen] + np.arange(len(seen)) - np.maximum.accumulate(np.where(again, np.arange(len(seen)), 0))
                order = np.argsort(to, kind="stable")
                cuts = np.flatnonzero(np.r_[True, np.diff(to[order]) > 0])
                row += [i] * len(cuts)
                group += to[order][cuts].tolist()
                cells += np.split(seen[order], cuts[1:])
            taken = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(group, pa.int64()), pa.array(cells, pa.list_(pa.int32()))], names=["vector", "lead", "group", "cells"]
            )

    schema = leads.select("*", F.lit(0).cast("long").alias("group"), F.array().cast("array<int>").alias("cells")).schema
    visits = stored(leads.repartition("lead").mapInArrow(visit, schema), "visits")
    # A group that many queries visit is compared with them in blocks.
    blocks = visits.groupBy("group").agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("blocks"))
    places = entries.sparkSession.createDataFrame(
        pa.table({"cell": pa.array(np.arange(len(first)), pa.int32()), "first": pa.array(first), "parts": pa.array(parts)})
    )
    grouped = entries.join(F.broadcast(places), "cell").withColumn(  # one row for each cell, at most MAX_CENTROIDS squared
        "group", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    )
    left = grouped.join(blocks, "group").select(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "vec_id", "vector", "cell"
    )
    right = visits.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("lead"), F.col("blocks"))).drop("blocks")
    found = (
        left.groupBy("group", "block")
        .cogroup(right.groupBy("group", "block"))
        .applyInArrow(_best_of_group(neighbours + 1), "lead long, vec_id long, score double")
    )

    def ranked(of: str) -> Column:
        return F.row_number().over(Window.partitionBy(of).orderBy(F.desc("score"), "vec_id"))

    best = stored(found.withColumn("rank", ranked("lead")).where(F.col("rank") <= neighbours + 1).drop("rank"), "neighbours")
    answers = asked.join(leads, "vector").select(F.col("vec_id").alias("query_id"), "lead").join(best, "lead")
    answers = answers.where("vec_id <> query_id").withColumn("rank", ranked("query_id")).where(F.col("rank") <= neighbours)
    return answers.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by id."""
    return nearest(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet"), F.pmod("vec_id", F.lit(50)) == 0)
