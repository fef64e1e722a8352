"""Hashes of words and word shingles, computed for a whole Arrow batch of texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; the letters A to Z count as a to z. Texts are read as UTF-8 bytes, so a word of
any script hashes correctly without decoding. Hashes have 64 bits and depend on nothing but the
word, so every task of every run computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5
# Bytes hashed in one step: large enough for vector speed, small enough for the processor's cache.
SLICE_BYTES = 1 << 19
# Bytes of text that are worked on together, which bounds the memory of a task.
BATCH_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_table(fold_case: bool) -> np.ndarray:
    """A random value for each byte, upper-case ASCII letters sharing those of the lower case."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        table[65:91] = table[97:123]
    return table


_FOLDED = _byte_table(True)
_EXACT = _byte_table(False)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2 to the 64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more entry for the end).

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def text_slices(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Where to cut ``texts`` so that a part has at most ``most`` bytes, or one text: (begin, end) of each part.

    Arrow batches have a fixed number of rows, whatever their length, so what works on every byte goes part by part.
    """
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin, before = 0, 0
    while begin < len(ends):
        end = max(begin + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield begin, end
        begin, before = end, ends[end - 1]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The hash of each range of bytes; the ranges are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    table = _FOLDED if fold_case else _EXACT
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, side="right")))
        lo, hi = starts[i], ends[j - 1]
        up, down = _powers(int(hi - lo) + 1)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(table[data[lo:hi]] * up[: hi - lo], out=sums[1:])
        at = starts[i:j] - lo
        out[i:j] = mix((sums[ends[i:j] - lo] - sums[at]) * down[at])
        i = j
    return out


def hash_words(
    data: np.ndarray, bounds: np.ndarray, fold_case: bool = True, separators: bytes = SEPARATORS, first_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`word_hashes`, for texts given as :func:`text_bytes` returns them.

    ``first_bytes`` hashes only the beginning of each word, so words with one stem agree.
    """
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    first[cuts] = inside[cuts]  # a text never continues the word of the text before it
    last = ~inside
    last[cuts] = True
    last[1:] &= inside[:-1]
    last[0] = False
    starts, ends = np.flatnonzero(first[:-1]), np.flatnonzero(last)
    if first_bytes:
        ends = np.minimum(ends, starts + first_bytes)
    return hash_ranges(data, starts, ends, fold_case), np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array | pa.ChunkedArray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the index of each text's first word.

    The second array has one entry more than there are texts, the number of words.
    """
    return hash_words(*text_bytes(texts), fold_case)


def shingle_hashes(texts: pa.Array | pa.ChunkedArray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of every text, repeats included, with text bounds.

    A text of fewer words gives one hash of its whole word sequence; one without words gives none.
    """
    words, bounds = word_hashes(texts)
    n_words = np.diff(bounds)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    padded = np.concatenate((words, np.zeros(size - 1, dtype=np.uint64)))
    runs = padded[: len(words)] * weights[0]
    for k in range(1, size):
        runs += padded[k : len(words) + k] * weights[k]
    whole = np.ones(len(words), dtype=bool)  # does a run of ``size`` words of one text start here?
    for k in range(1, size):
        whole[(bounds[1:] - k)[n_words >= k]] = False
    for i in np.flatnonzero((n_words > 0) & (n_words < size)):
        few = words[bounds[i] : bounds[i + 1]]
        runs[bounds[i]] = (few * weights[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))
        whole[bounds[i]] = True
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    return mix(runs[whole]), np.concatenate(([0], np.cumsum(counts)))
