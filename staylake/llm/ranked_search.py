"""Ranked search: for each query text, the documents whose words fit it best.

Documents are searched in blocks. A block has a posting list for each term: the documents that hold
it, with the most the term can add to their score. Over all lists lies a sparse table of range maxima,
so the largest addition within any interval of documents is read from two of its cells, and their
sum over a query's terms bounds every score in the interval. The search always takes the intervals with the highest
bounds, scores the document at which a term adds most, and splits the interval there. It ends
when no interval can reach the last of the best documents found so far, in this block or an earlier one.

Scores are whole numbers, so they don't depend on the order of additions. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.decontamination import item_blocks
from staylake.llm.words import hash_words, text_bytes, text_slices
from staylake.session import stored

RESULTS = 20
# ASCII characters other than letters and digits stand between terms.
SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())
# Postings in a block of documents; its sparse table takes up to 80 bytes for each.
BLOCK_POSTINGS = 1 << 20
# Intervals split in one step: few at first, while every result still raises the bar for the rest.
STEP, MAX_STEP = 16, 1024

_MATCHED = "doc_id long, n long, terms array<int>, times array<int>"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of all texts in order, and each text's bounds."""
    return hash_words(*text_bytes(texts), separators=SEPARATORS)


def matched_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term: doc_id, n (its terms with repeats), and which of ``vocabulary`` it holds how many times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch.column(1)):
                words, at = term_hashes(batch.column(1)[begin:end])
                n = np.diff(at)
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[place] == words
                row = np.repeat(np.arange(len(n)), n)[known]
                found, times = np.unique(row * len(vocabulary) + place[known], return_counts=True)
                bounds = pa.array(np.searchsorted(found, np.arange(len(n) + 1) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (found % len(vocabulary), times)]
                made = pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(n), *lists], names=["doc_id", "n", "terms", "times"])
                yield made.filter(pa.array(n > 0))

    return documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(run, _MATCHED)


class Postings:
    """The posting lists of a block of documents, one after another, under a sparse table of range maxima."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, ids: np.ndarray, adds: np.ndarray):
        """``docs``, ``terms`` and ``adds``: document (its place in ``ids``), term and addition of each posting."""
        self.ids = ids
        keys = terms.astype(np.int64) * len(ids) + docs
        order = np.argsort(keys, kind="stable")
        self.keys, self.adds = np.append(keys[order], np.iinfo(np.int64).max), np.append(adds[order], 0)
        self.docs = docs[order]
        longest = int(np.bincount(terms).max(initial=1))
        self.maxima = self._table(self.adds, longest)
        self.first_ids = self._table(-ids, len(ids))

    @staticmethod
    def _table(values: np.ndarray, longest: int) -> np.ndarray:
        """Row j has for each place where the maximum of the next 2^j values is, the first of equals."""
        rows = [np.arange(len(values), dtype=np.int32)]
        for j in range(longest.bit_length() - 1):
            here, there = rows[-1], np.append(rows[-1][1 << j :], rows[-1][-1:].repeat(min(1 << j, len(values))))
            rows.append(np.where(values[there] > values[here], there, here))
        return np.array(rows)

    @staticmethod
    def _largest(table: np.ndarray, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the largest of values[begin:end] is, from two overlapping ranges. Empty ranges give any place."""
        size = np.maximum(end - begin, 1)
        j = np.frexp(size)[1] - 1
        here = table[j, np.minimum(begin, len(values) - 1)]
        there = table[j, np.maximum(end - (1 << j), 0)]
        return np.where(values[there] > values[here], there, here)

    def best(self, terms: np.ndarray, repeats: np.ndarray, top: tuple[np.ndarray, np.ndarray], results: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents of ``top`` (scores, ids) and this block for a query, best first."""
        n, scores, ids = len(self.ids), *top
        base = terms[:, None] * n
        begin, end = np.searchsorted(self.keys, base), np.searchsorted(self.keys, base + n)
        held = (end > begin)[:, 0]
        base, begin, end, repeats = base[held], begin[held], end[held], repeats[held, None]
        low, high, step = np.zeros(1, np.int64), np.full(1, n), STEP
        waiting = [np.zeros(0, np.int64)] * 4 + [np.zeros((len(base), 0), np.int64)] * 2  # bound, low, split, high, begin, end
        while len(base):
            # Bounds of the new intervals, and the document of each at which a term adds most.
            where = self._largest(self.maxima, self.adds, begin, end)
            adds = np.where(end > begin, self.adds[where], 0) * repeats
            bound = adds.sum(axis=0)
            split = self.docs[np.minimum(where[adds.argmax(axis=0), np.arange(len(low))], len(self.docs) - 1)]
            waiting = [np.concatenate(x, axis=-1) for x in zip(waiting, (bound, low, split, high, begin, end))]
            bound, low, split, high, begin, end = waiting
            open_ = bound > 0
            if len(scores) == results:
                first_id = self.ids[self._largest(self.first_ids, -self.ids, low, high)]
                open_ &= (bound > scores[-1]) | ((bound == scores[-1]) & (first_id < ids[-1]))
            order = np.flatnonzero(open_)
            if not len(order):
                break
            order = order[np.argsort(-bound[order], kind="stable")]
            now, later = order[:step], order[step:]
            step = min(2 * step, MAX_STEP)
            waiting = [x[..., later] for x in waiting]
            low, split, high, begin, end = (x[..., now] for x in (low, split, high, begin, end))

            at = np.searchsorted(self.keys, base + split)
            hit = self.keys[at] == base + split
            reached = (np.where(hit, self.adds[at], 0) * repeats).sum(axis=0)
            scores, ids = np.concatenate((scores, reached)), np.concatenate((ids, self.ids[split]))
            order = np.lexsort((ids, -scores))[:results]
            scores, ids = scores[order], ids[order]
            # On both sides of the split document.
            low, high = np.concatenate((low, split + 1)), np.concatenate((split, high))
            begin, end = np.concatenate((begin, at + hit), axis=1), np.concatenate((at, end), axis=1)
            some = low < high
            low, high, begin, end = (x[..., some] for x in (low, high, begin, end))
        return scores, ids


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """The documents of a batch of ``matched_terms`` in blocks: ids, n, and document, term and times of each posting."""
    ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    bounds = batch.column(2).offsets.to_numpy()
    terms, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
    bounds = bounds - bounds[0]
    begin = 0
    while begin < len(ids):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + BLOCK_POSTINGS, side="right")) - 1)
        part, held = slice(bounds[begin], bounds[end]), np.diff(bounds[begin : end + 1])
        # Documents of like length, and copies above all, get like scores: side by side, they make tight intervals.
        order = np.lexsort((ids[begin:end], n[begin:end]))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        yield ids[begin:end][order], n[begin:end][order], np.repeat(place, held), terms[part], times[part]
        begin = end


def _search(matched: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, words: int, results: int) -> DataFrame:
    """The best documents of each partition for each query: query (its number), doc_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for ids, n, docs, terms, times in _blocks(batch):
                if not len(terms):
                    continue
                length = 75 + 25 * n * documents // words
                tf = times.astype(np.int64)
                adds = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * length[docs]))
                postings = Postings(docs, terms, ids, adds)
                top = [postings.best(*query, found, results) for query, found in zip(queries, top)]
        number = np.repeat(np.arange(len(top)), [len(s) for s, _ in top])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*top)) if top else [np.zeros(0, np.int64)] * 2
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return matched.mapInArrow(run, "query int, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents for each row of ``items``: item_id, rank (from 1), doc_id, score.

    Equal scores rank by doc_id, and a document needs a score above 0. ``documents`` has doc_id and text, ``items``
    item_id and text. Rows without an id take no part; null texts have no terms. Rows that repeat an id count as
    documents, or queries, of their own. Items are searched for in blocks, each in a pass over the documents.
    """
    spark = documents.sparkSession
    answers = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in item_blocks(items):
        words, at = term_hashes(pa.array([text for _, text in block], pa.string()))
        vocabulary = np.unique(words)
        if not len(vocabulary):
            continue
        queries = [np.unique(np.searchsorted(vocabulary, words[a:b]), return_counts=True) for a, b in zip(at, at[1:])]
        matched = stored(matched_terms(documents, vocabulary), "matched-terms")
        n, total = matched.agg(F.count("*"), F.sum("n")).first()
        weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n + 2)), np.int64)
        for r in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the terms of one block
            weights[r[0]] = math.floor(1000 * math.log((2 * n + 2) / (2 * r[1] + 1)))
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        found = _search(matched, queries, weights, n, total or 1, results).withColumn("rank", best).where(F.col("rank") <= results)
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(block)), pa.int32()), "item_id": pa.array([i for i, _ in block])}))
        # One row for each item of the block.
        ranked = found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        answers = answers.union(stored(ranked, "ranked-documents"))
    return answers


def benchmark_documents(spark, source_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    root = source_dir.rstrip("/")
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
