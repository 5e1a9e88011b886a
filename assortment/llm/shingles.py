"""Word and shingle fingerprints of whole texts, computed on Arrow buffers.

Words are runs of bytes other than the space and the ASCII control spaces (tab to
carriage return), with A-Z read as a-z. Every fingerprint is a 64-bit hash that
depends on the words alone, so it is the same on any machine and in any batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; keeps the temporary arrays in the processor's cache.
STEP = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers that spreads every input bit (changes `x`)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(between: bytes) -> np.ndarray:
    """The part of each byte in its word's hash; 0 for the bytes between words."""
    values = mix64((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(between)] = 0
    return values


_SPACES = b" \t\n\x0b\x0c\r"
#: Words between spaces, and words between spaces or ASCII punctuation.
SPACED = _byte_values(_SPACES)
PLAIN = _byte_values(bytes(b for b in range(0x80) if not chr(b).isalnum()))


#: All bytes count, each by itself.
EXACT = mix64((np.arange(256, dtype=np.uint64) + np.uint64(1000)) * np.uint64(_BASE)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, STEP)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), STEP)


def power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `n` powers of the hash base, and of its inverse."""
    return (_UP, _DOWN) if n <= STEP else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one entry more than texts).

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray, values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Where words start in `data`, and the number of the first word of each text (one entry more)."""
    space = (values == 0)[data]
    before = np.empty(len(data), bool)
    before[:1] = True
    before[1:] = space[:-1]
    before[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(before & ~space)
    return starts, np.searchsorted(starts, at)


def run_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash for each run of bytes from one start to the next; bytes of value 0 at its end do not count."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, begin + STEP, "right")) - 1)  # runs that end within the step
        end = starts[j] if j < len(starts) else len(data)
        if end - begin > STEP and j > i + 1:
            j -= 1
            end = starts[j]
        n = end - begin
        up, down = power_table(n)
        local = starts[i:j] - begin
        value = values[data[begin:end]]
        value *= up[:n]
        out[i:j] = np.add.reduceat(value, local) * down[local]
        i = j
    return mix64(out)


def word_hashes(data: np.ndarray, at: np.ndarray, values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in a row, and the number of each text's first word (one entry more)."""
    starts, first = word_spans(data, at, values)
    return run_hashes(data, starts, values), first


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of `n` words of one text; a shorter text is one run, a text without words none."""
    if not len(words):
        return words
    k = min(n, len(words))
    out = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        out *= np.uint64(_BASE)
        out += words[i : len(words) - k + 1 + i]
        out ^= out >> np.uint64(29)
    return mix64(out)


def text_words(texts: pa.Array, values: np.ndarray = SPACED, most_bytes: int = 4 << 20) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; texts are hashed together up to `most_bytes`."""
    data, at = text_buffers(texts)
    i = 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most_bytes, "right")) - 1)
        words, first = word_hashes(data[at[i] : at[j]], at[i : j + 1] - at[i], values)
        for k in range(j - i):
            yield words[first[k] : first[k + 1]]
        i = j


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
