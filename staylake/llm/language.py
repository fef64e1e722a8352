"""Language identification by cross-parsing: how few known phrases does a text need?

Each language has a suffix automaton of sample text, which recognises every phrase that occurs in
the sample. A text is parsed with each automaton into the longest phrases it knows, and the
language that needs the fewest wins. The count is normalised to bits a letter: a phrase costs as
many bits as it takes to point into the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.llm.labels import fold
from staylake.llm.words import text_bytes, text_slices

UNDETERMINED = "und"
# What is learned from: the whole texts of so many documents of each language. Texts longer than LONG_TEXT
# are chosen only where a language has too few others, as the automata take some 200 bytes a character.
SAMPLE_DOCUMENTS = 32
LONG_TEXT = 5_000
# Long texts are parsed in segments of this many letters side by side. A phrase ends with its segment.
SEGMENT = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its small letter, or a space for what is no letter."""
    table = np.full(0x110000, ord(" "), dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def letters(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Small letters of the UTF-8 text with one space for everything between, and which positions were kept."""
    signs = _letters()[np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)]
    keep = np.ones(len(signs), dtype=bool)
    keep[1:] = (signs[1:] != 32) | (signs[:-1] != 32)
    return signs[keep], keep


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring: a table of states by symbols, -1 for none."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    table = np.full((len(moves), alphabet), -1, dtype=np.int32)
    for state, to in enumerate(moves):
        table[state, list(to)] = list(to.values())
    return table


class LanguageModel:
    """The automata of all languages in one table, ready to parse many segments at once."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        texts = [letters(text.encode())[0] for _, text in samples]
        known = np.unique(np.concatenate([*texts, [32]])).astype(np.int64)
        # Symbol 0 stands for letters that no sample has, the last one for the padding of short segments.
        self.symbols = np.zeros(0x110000, dtype=np.int32)
        self.symbols[known] = np.arange(1, len(known) + 1)
        self.padding, width = len(known) + 1, len(known) + 2
        tables, roots, offset = [], [], 0
        for text in texts:
            table = suffix_automaton(self.symbols[text].tolist(), width)
            if (offset + len(table)) * width >= 1 << 31:
                table = table.astype(np.int64)
            at_root = np.where(table[0] >= 0, table[0], 0)
            stuck = table < 0
            table += offset
            table *= width
            # Where a phrase can't go on, a new one begins with the symbol: marked by a negative entry.
            np.copyto(table, ~((at_root + offset) * width), where=stuck)
            table[:, self.padding] = (np.arange(len(table)) + offset) * width
            tables.append(table)
            roots.append(offset * width)
            offset += len(table)
        self.moves = np.concatenate(tables).ravel()
        self.roots = np.array(roots, self.moves.dtype)
        self.bits = np.log2([len(t) + 1 for t in texts])

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Phrases that each column of ``segments`` (symbols by segments) needs in each language."""
        state = np.repeat(self.roots[:, None], segments.shape[1], axis=1)
        count = np.ones(state.shape, dtype=np.int32)
        for symbols in segments:
            state = self.moves[state + symbols]
            ended = state < 0
            count += ended
            state ^= -ended.astype(state.dtype)
        return count

    def identify(self, data: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language and score of each text, given as :func:`text_bytes` returns them."""
        signs, keep = letters(data.tobytes())
        begins = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
        at = np.concatenate(([0], np.cumsum(keep)))[np.searchsorted(begins, bounds)]
        n = np.diff(at)
        pieces = -(-n // SEGMENT)
        text_of = np.repeat(np.arange(len(n)), pieces)
        first = np.concatenate(([0], np.cumsum(pieces)))
        start = at[:-1][text_of] + (np.arange(len(text_of)) - first[text_of]) * SEGMENT
        size = np.minimum(at[1:][text_of] - start, SEGMENT)
        symbols = np.concatenate((self.symbols[signs], np.zeros(SEGMENT, np.int32)))
        grid = symbols[start[None, :] + np.arange(SEGMENT)[:, None]]
        grid[np.arange(SEGMENT)[:, None] >= size[None, :]] = self.padding
        count = self.phrases(grid).astype(np.float64)
        total = np.array([np.bincount(text_of, c, minlength=len(n)) for c in count])
        cost = total * self.bits[:, None]
        has_letter = np.concatenate(([0], np.cumsum(signs != 32)))
        has_letter = (has_letter[at[1:]] - has_letter[at[:-1]]) > 0
        best = cost.argmin(axis=0)
        low, rest = cost.min(axis=0), np.sort(cost, axis=0)[1] if len(cost) > 1 else np.full(len(n), np.inf)
        with np.errstate(invalid="ignore", divide="ignore"):
            score = np.where(has_letter, 1 - low / (low + rest), 0.0)
        return [self.languages[b] if h else UNDETERMINED for b, h in zip(best, has_letter)], score


@lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    """Built once in each Python process that needs it."""
    return LanguageModel(samples)


def language_samples(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """Sample text of each language in ``labelled`` (doc_id, text, lang), in order of the languages.

    The whole texts of at most SAMPLE_DOCUMENTS of each, chosen by a hash of the id; of texts longer than LONG_TEXT the shortest.
    """
    length = F.greatest(F.char_length("text"), F.lit(LONG_TEXT))
    chosen = Window.partitionBy("lang").orderBy(length, F.xxhash64("doc_id"), "doc_id", "text")
    rows = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", "doc_id", "text")
        .withColumn("i", F.row_number().over(chosen))
        .where(F.col("i") <= SAMPLE_DOCUMENTS)
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.i)):
        texts.setdefault(r.lang, []).append(r.text)
    return tuple((lang, "\n".join(parts)) for lang, parts in texts.items())


def with_language(
    documents: DataFrame, samples: tuple[tuple[str, str], ...], columns: list[str] | None = None
) -> DataFrame:
    """``columns`` of ``documents`` (all by default) with lang_pred and score (0 to 1, higher when surer).

    A text without any letter, and any text if there are no samples, is ``und`` with score 0. Of
    languages that need equally many phrases the first by name wins. Columns of these names are replaced.
    """
    kept = [c for c in columns or documents.columns if c not in ("lang_pred", "score")]
    rows = documents.select("text", F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            languages, scores = [], []
            for i, j in text_slices(batch.column(0)):
                if samples:
                    found, score = _model(samples).identify(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                else:
                    found, score = [UNDETERMINED] * (j - i), np.zeros(j - i)
                languages += found
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(languages, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))],
                names=["row", "lang_pred", "score"],
            )

    schema = T.StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema).select("row.*", "lang_pred", "score")


def document_languages(spark, source_dir: str) -> DataFrame:
    """The language of every document. One third of the ids, by hash, are never learned from."""
    documents = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    samples = language_samples(documents.where(~held_out))
    return with_language(documents, samples, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
