"""Token sequences of equal length in Arrow files, for random access without copying.

Documents are encoded in order of their ids, one after another, and the stream of ids is cut into
sequences of one length. Each file is an Arrow IPC file with two columns: ``input_ids`` and ``mask``, both
lists of that fixed size; the mask is false for the padding at a file's end. All record batches of a file but the
last have the same number of sequences, so sequence i lies at a known place of a known batch, and a
memory-mapped file hands it out as it is. Beside each file lies an index of its documents. A table of the finished
files (``files``) is written last, through Spark's commit: a file of a task that failed or ran
twice is not in it and is never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylake.llm.storage import file_at
from staylake.llm.words import hash_ranges, text_bytes

SEQUENCE = 2048
BATCH_SEQUENCES = 512
_SLICE_BYTES = 4 << 20
_FILES = "part int, file string, documents long, tokens long"


_PLAIN_WORD = re.compile(rb" ?[A-Za-z]+")
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True
_SIGN = _VISIBLE & ~_LETTER
_SIGN[48:58] = False


def _pieces(data: np.ndarray, bounds: np.ndarray, whole: list[tuple[int, int]]) -> np.ndarray:
    """Where the texts can be cut so that encoding the pieces gives the ids of the whole.

    A byte-level tokenizer first splits a text into words, and no word goes on across these places: before
    a space or line feed that follows a visible character, between a letter and a sign, and after a
    single line feed. All further cuts are left to the tokenizer. The ranges in ``whole`` become one piece each.
    """
    cut = np.zeros(len(data), dtype=bool)
    left, right = data[:-1], data[1:]
    cut[1:] = ((right == 32) | (right == 10)) & (_VISIBLE[left] | (left >= 128))
    i = np.flatnonzero(cut[1:] & (left >= 128)) + 1  # may follow a white-space character outside ASCII
    c, b, a = data[i - 1], np.where(i > 1, data[i - 2], 0), np.where(i > 2, data[i - 3], 0)
    spaces = (
        ((b == 0xC2) & ((c == 0x85) | (c == 0xA0)))
        | ((a == 0xE1) & (b == 0x9A) & (c == 0x80))
        | ((a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF)))
        | ((a == 0xE2) & (b == 0x81) & (c == 0x9F))
        | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    )
    cut[i[spaces]] = False
    after_line = cut[1:-1] & (data[1:-1] == 10) & _VISIBLE[data[2:]] if len(data) > 2 else np.zeros(0, bool)
    cut[1:] |= _LETTER[left] & _SIGN[right]
    cut[2:] |= after_line
    for start, end in whole:
        cut[start:end] = False
        cut[start : start + 1] = cut[end : end + 1] = True
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts, keeping the ids of every piece it has seen: most words of a corpus come again and again."""

    MAX_KNOWN = 3_000_000

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = {t.content.encode(): t.lstrip or t.rstrip or t.single_word for t in added}
        self.find_added = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.count = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int32))
        self.ids = np.zeros(0, self.dtype)

    def _whole(self, raw: bytes, bounds: np.ndarray) -> list[tuple[int, int]]:
        """What must not be cut: the tokenizer's added tokens, which it takes out of a text before it splits words.

        If such a token depends on the text around it, that is the whole text.
        """
        ranges, at = [], 0
        while self.added and (found := self.find_added.search(raw, at)):
            i = int(np.searchsorted(bounds, found.start(), side="right"))
            start, end = int(bounds[i - 1]), int(bounds[i])
            token = self.find_added.match(raw, found.start(), end)  # none if it only appears where two texts meet
            if token is None:
                at = found.start() + 1
                continue
            ranges.append((start, end) if self.added[token[0]] else token.span())
            at = ranges[-1][1]
        return ranges

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Encode pieces that are new and file their ids under their hashes (sorted)."""
        plain = [_PLAIN_WORD.fullmatch(p) is not None and not (self.added and self.find_added.search(p)) for p in pieces]
        rest = [p.decode() for p, word in zip(pieces, plain) if not word]
        encoded = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        # The tokenizer leaves a plain word whole and marks a space before it; its model can take that directly.
        merge = self.tokenizer.model.tokenize
        ids = [
            [t.id for t in merge(p.decode().replace(" ", "\u0120"))] if word else next(encoded).ids
            for p, word in zip(pieces, plain)
        ]
        count = np.fromiter(map(len, ids), np.int32, len(ids))
        first = len(self.ids) + np.concatenate(([0], np.cumsum(count[:-1], dtype=np.int64)))
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in ids for i in x), self.dtype, int(count.sum()))))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first, self.count = np.insert(self.first, at, first), np.insert(self.count, at, count)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each."""
        if not len(data):
            return np.zeros(0, self.dtype), np.zeros(len(bounds) - 1, np.int64)
        raw = data.tobytes()
        starts = _pieces(data, bounds, self._whole(raw, bounds))
        ends = np.append(starts[1:], len(data))
        hashes = hash_ranges(data, starts, ends)
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        found, where = hashes[new], order[new]
        piece = np.empty(len(order), np.int64)
        piece[order] = np.cumsum(new) - 1
        if len(self.known) > self.MAX_KNOWN:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, found), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[at] != found) if len(self.known) else np.arange(len(found))
        if len(new):
            self._learn(found[new], [raw[starts[i] : ends[i]] for i in where[new]])
            at = np.searchsorted(self.known, found)
        first, count = self.first[at][piece], self.count[at][piece].astype(np.int64)
        before = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder in each Python process, so that its tasks share the known pieces."""
    return Encoder(tokenizer)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches of equal size."""

    def __init__(self, path: str, dtype: np.dtype, sequence: int):
        fs, where = file_at(path)
        fs.create_dir(where.rsplit("/", 1)[0])
        self.sequence, self.dtype = sequence, dtype
        self.schema = pa.schema(
            [("input_ids", pa.list_(pa.from_numpy_dtype(dtype), sequence)), ("mask", pa.list_(pa.bool_(), sequence))]
        )
        self.sink = fs.open_output_stream(where)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.sequence)
        padded = np.zeros(rows * self.sequence, self.dtype)
        padded[: len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.sequence) for x in (padded, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        full = BATCH_SEQUENCES * self.sequence
        if self.held >= full:
            stream = np.concatenate(self.waiting)
            for i in range(0, len(stream) - full + 1, full):
                self._write(stream[i : i + full])
            self.waiting = [stream[len(stream) // full * full :]]
            self.held = len(self.waiting[0])

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting))
        self.file.close()
        self.sink.close()


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, sequence: int = SEQUENCE) -> None:
    """Write the ids of all texts of ``documents`` (doc_id, text) under ``path``, in ascending order of doc_id.

    ``tokenizer`` is the file of a byte-level tokenizer. ``end_id`` follows every document, so a null or
    empty text has that one id. Rows that repeat a doc_id are all written, in any order.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        name = f"{path}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        writer, ids, sizes = None, [], []
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + _SLICE_BYTES, side="right")) - 1)
                tokens, counts = encoder.encode(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                writer = writer or SequenceWriter(name, encoder.dtype, sequence)
                writer.add(np.insert(tokens, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
                i = j
            ids.append(batch.column(0))
        if writer:
            writer.close()
            sizes = np.concatenate(sizes)
            fs, where = file_at(f"{name}.index")
            index = pa.table({"doc_id": pa.chunked_array(ids), "n_tokens": sizes})
            with fs.open_output_stream(where) as sink, pa.ipc.new_file(sink, index.schema) as file:
                file.write_table(index)
            row = {"part": [part], "file": [name], "documents": [len(sizes)], "tokens": [int(sizes.sum())]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _FILES).write.parquet(f"{path}/files")


class TokenFile:
    """Random access to one file: by sequence, or by position in its stream of ids."""

    def __init__(self, path: str):
        fs, where = file_at(path)
        local = isinstance(fs, pa.fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(where) if local else fs.open_input_file(where))
        self.sequence = self.file.schema.field("input_ids").type.list_size
        self._at, self._ids = -1, None

    def _batch(self, i: int) -> np.ndarray:
        if i != self._at:
            self._at, self._ids = i, self.file.get_batch(i).column("input_ids").flatten().to_numpy()
        return self._ids

    def sequence_at(self, i: int) -> np.ndarray:
        at = i % BATCH_SEQUENCES * self.sequence
        return self._batch(i // BATCH_SEQUENCES)[at : at + self.sequence]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; a view of the file unless they lie in several batches."""
        size = BATCH_SEQUENCES * self.sequence
        parts = [
            self._batch(i)[max(start - i * size, 0) : end - i * size] for i in range(start // size, -(-end // size))
        ]
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.zeros(0, np.uint16)])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds unsigned little-endian numbers of 32 bits.
    """
    files = spark.read.schema(_FILES).parquet(f"{path}/files")
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # one row for each file
    placed = files.select("file", before.alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens, (fs, where) = TokenFile(name), file_at(f"{name}.index")
                with fs.open_input_file(where) as source:
                    index = pa.ipc.open_file(source).read_all()
                ends = np.cumsum(index.column("n_tokens").to_numpy())
                starts = ends - index.column("n_tokens").to_numpy()
                i = 0
                while i < len(ends):
                    j = max(i + 1, int(np.searchsorted(ends, starts[i] + (_SLICE_BYTES >> 2), side="right")))
                    ids = [tokens.ids(a, b).astype("<u4").tobytes() for a, b in zip(starts[i:j], ends[i:j])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            index.column("doc_id").slice(i, j - i).combine_chunks(), pa.array(start + starts[i:j]),
                            pa.array(ends[i:j] - starts[i:j]), pa.array(ids, pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    i = j

    spread = placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
