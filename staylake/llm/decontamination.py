"""Finding benchmark items in documents, with a budget of edits.

An item may occur with up to k edits. Cut into k + 1 pieces, at least one piece must then occur
unchanged, so documents are searched for all pieces of all items at once, and only where a piece is found
is the edit distance computed, by Myers' bit-parallel method. Texts are compared in small letters
and digits, with one space for everything else, and items match at word boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Edits allowed, as a share of an item's characters.
ERROR_SHARE = 0.05
# Items are searched for in blocks of about so many characters, each block in a pass over the documents.
BLOCK_CHARS = 4_000_000


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For every code point its small letter or digit, or a space for any other sign."""
    table = np.full(0x110000, ord(" "), dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalnum():
            table[i] = ord(c.lower()[0])
    return table


def normalised(text: str) -> tuple[str, np.ndarray]:
    """The text as it is compared, with a space at both ends, and the place of each of its characters in ``text``."""
    signs = _folded()[np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)]
    keep = np.ones(len(signs), dtype=bool)
    keep[1:] = (signs[1:] != 32) | (signs[:-1] != 32)
    return signs[keep].tobytes().decode("utf-32-le"), np.clip(np.flatnonzero(keep) - 1, 0, len(text))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends.

    Myers' method: one column of the distance table is held as two numbers with a bit for each character of the pattern.
    """
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for j, c in enumerate(text, 1):
        same = where.get(c, 0)
        zero = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(zero | up)), up & zero
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(zero | more)), more & zero
        if distance < best:
            best, end = distance, j
    return best, end


class ItemSearch:
    """Finds all items of a block in a text."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_share: float):
        pieces: dict[str, list[tuple[int, int]]] = {}
        self.items = []
        for item_id, text in items:
            pattern = normalised(text)[0]
            if not pattern.strip():
                continue
            budget = math.floor(error_share * len(pattern))
            cuts = [i * len(pattern) // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(pattern[a:b], []).append((len(self.items), a))
            self.items.append((item_id, pattern, budget))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def matches(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Per item_id found: distance, start and end of the nearest match in ``text`` (normalised)."""
        found: dict[int, tuple[int, int, int]] = {}
        if not len(self.pieces):
            return found
        checked: dict[int, int] = {}
        for last, (size, places) in self.pieces.iter(text):
            for i, offset in places:
                item_id, pattern, budget = self.items[i]
                begin = last + 1 - size - offset  # where the item begins if nothing before the piece was edited
                # Hits come in order of their ends. The last window checked covers those that are no more than the budget apart.
                if abs(begin - checked.get(i, -(1 << 60))) <= budget or found.get(item_id, (1,))[0] == 0:
                    continue
                checked[i] = begin
                low = max(begin - 2 * budget, 0)
                window = text[low : begin + len(pattern) + 2 * budget]
                distance, end = best_match(pattern, window)
                if distance <= budget and distance < found.get(item_id, (budget + 1,))[0]:
                    start = end - best_match(pattern[::-1], window[:end][::-1])[1]
                    found[item_id] = (distance, low + start, low + end)
        return found


@lru_cache(maxsize=2)
def _search(items: tuple[tuple[int, str], ...], error_share: float) -> ItemSearch:
    """Built once in each Python process that needs it."""
    return ItemSearch(items, error_share)


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items of ``benchmark`` (item_id, text) in blocks of bounded size; null items are left out."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i)
        yield tuple(sorted((r.item_id, r.text) for r in block.collect()))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """Every item found in a document: doc_id, item_id, distance, start_char, end_char.

    The nearest match of each item in each row of ``documents`` (doc_id, text), the first of equals; its
    characters lie from start_char up to end_char of the text. Documents without a match have no row.
    """

    def finder(items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for doc_id, text, found in _found(batch.column(0), batch.column(1), items, error_share):
                    places = np.append(normalised(text)[1], len(text))
                    rows += [(doc_id, i, d, int(places[a]), int(places[b])) for i, (d, a, b) in found.items()]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 3)],
                    names=["doc_id", "item_id", "distance", "start_char", "end_char"],
                )

        return run

    schema = "doc_id long, item_id long, distance int, start_char int, end_char int"
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    parts = [texts.mapInArrow(finder(items), schema) for items in item_blocks(benchmark)]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def _found(keys: pa.Array, texts: pa.Array, items: tuple, error_share: float) -> Iterator[tuple]:
    """(key, text, matches) of each text with a match."""
    search = _search(items, error_share)
    for key, text in zip(keys, texts):
        value = text.as_py() or ""
        found = search.matches(normalised(value)[0])
        if found:
            yield key.as_py(), value, found


def without_benchmark(documents: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``documents`` without those in which an item of ``benchmark`` is found."""

    def cleaner(items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                rows = pa.array(np.arange(batch.num_rows))
                keep[[i for i, _, _ in _found(rows, batch.column("text"), items, error_share)]] = False
                yield batch.filter(pa.array(keep))

        return run

    for items in item_blocks(benchmark):
        documents = documents.mapInArrow(cleaner(items), documents.schema)
    return documents


def contaminated_documents(spark, source_dir: str) -> DataFrame:
    """All benchmark items found in documents."""
    root = source_dir.rstrip("/")
    return benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
