"""Removal of passages that repeat across documents, by sliding spans of sentences.

Every run of several consecutive sentences is hashed, from each sentence of each text: at least
`SENTENCES` of them and at least `WORDS` words. Where a run occurs in more than one document, the one
with the smallest key keeps it, and the others lose all sentences that the run covers. A run that
repeats inside a document is kept at its first place.

A passage often sits in the middle of a foreign sentence, or has no sentence marks at all. So sentences of
over `CUT` words are cut at words picked by their hash: in any `CUT` words in a row at least one ends a
sentence, and which one depends on nearby words alone, so the same passage is cut alike wherever it stands.
Every passage of 50 words or more thus holds whole runs, and all of it goes but up to `CUT` words at its
start and twice as many at its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.llm.scratch import stored
from assortment.llm.shingles import mix64, power_table, text_buffers, word_hashes, word_spans

#: A run has at least so many sentences, and so many words.
SENTENCES, WORDS = 3, 25
#: No sentence has more words.
CUT = 6

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each `n` values in a row."""
    out, have = values, 1
    while have < n:
        step = min(have, n - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def cuts(ends: np.ndarray, words: np.ndarray, most: int = CUT) -> np.ndarray:
    """`ends`, and the words of least hash in those stretches of `most` words that have no end."""
    if len(words) < most:
        return ends
    ranks = np.where(ends, np.uint64(0), words | np.uint64(1))
    least = ~np.pad(_least(ranks, most), most - 1)
    return ends | (ranks == ~_least(least, most))  # the largest of the least values around each word


def sentence_ends(data: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word of one text, whether a sentence ends with it."""
    if not len(starts):
        return np.zeros(0, bool)
    nexts = np.append(starts[1:], len(data))
    lines = np.cumsum(data == ord("\n"))
    out = lines[nexts - 1] > lines[starts]  # a line break before the next word
    marks = _ENDS[data]
    last = np.maximum.accumulate(np.where(data > ord(" "), np.arange(len(data)), 0))[nexts - 1]
    out |= marks[last]
    out[-1] = True
    out = cuts(out, words)
    return out


def runs(words: np.ndarray, ends: np.ndarray, sentences: int = SENTENCES, least: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers where the sentences of a text begin (and its end), and each run: hash, first and next sentence."""
    at = np.append(0, np.flatnonzero(ends) + 1)
    first = np.arange(len(at) - 1)
    after = np.maximum(first + sentences, np.searchsorted(at, at[:-1] + least))
    first, after = first[after < len(at)], after[after < len(at)]
    if not len(first):
        return at, np.zeros(0, np.uint64), first, after
    if after[-1] < len(at) - 1:  # one more run, up to the end of the text
        first, after = np.append(first, first[-1]), np.append(after, len(at) - 1)
    up, down = power_table(len(words) + 1)
    total = np.append(np.uint64(0), np.cumsum(words * up[: len(words)], dtype=np.uint64))
    return at, mix64((total[at[after]] - total[at[first]]) * down[at[first]]), first, after


def _texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes, word starts and word hashes of each text."""
    data, at = text_buffers(texts)
    for i in range(len(at) - 1):
        own, ends = data[at[i] : at[i + 1]], np.array([0, at[i + 1] - at[i]])
        yield own, word_spans(own, ends)[0], word_hashes(own, ends)[0]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(runs(words, sentence_ends(data, starts, words))[1]) for data, starts, words in _texts(batch.column(1))]
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
        hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64))], ["id", "run"])


def without_runs(data: np.ndarray, starts: np.ndarray, words: np.ndarray, foreign: np.ndarray) -> tuple[str | None, int]:
    """The text without the sentences of `foreign` runs and of its own repeats, and how many went; None if none did."""
    at, hashes, first, after = runs(words, sentence_ends(data, starts, words))
    _, earliest = np.unique(hashes, return_index=True)
    gone = np.isin(hashes, foreign)
    repeated = np.ones(len(hashes), bool)
    repeated[earliest] = False
    gone |= repeated
    if not gone.any():
        return None, 0
    depth = np.zeros(len(at), np.int64)
    np.add.at(depth, first[gone], 1)
    np.add.at(depth, after[gone], -1)
    drop = np.cumsum(depth)[:-1] > 0
    bytes_at = np.append(starts, len(data))[at]
    bytes_at[0] = 0
    kept = b"".join(data[a:b].tobytes() for a, b, d in zip(bytes_at[:-1], bytes_at[1:], drop, strict=True) if not d)
    return kept.decode("utf-8", "replace").rstrip(), int(drop.sum())


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        foreign = batch.column(batch.num_columns - 1)
        for i, (data, starts, words) in enumerate(_texts(batch.column(batch.num_columns - 2))):
            hashes = np.array(foreign[i].as_py() or [], np.int64).view(np.uint64)
            text, gone = without_runs(data, starts, words, hashes)
            texts.append(batch.column(batch.num_columns - 2)[i].as_py() if text is None else text)
            counts.append(gone)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string()), pa.array(counts, pa.int64())], [*batch.schema.names[:-2], "new_text", "removed"])


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "removed_sentences") -> DataFrame:
    """`documents` with repeated passages cut from `text`, and `removed`, the number of sentences that went.

    A text without repeats stays as it is, a null text too; a text of which nothing is new becomes empty.
    Rows with equal keys count as one document, which does not repeat itself in another row. Rows with a
    null key only lose what they repeat themselves. All other columns are kept.
    """
    found = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(_find, "id long, run long")
    owners = found.groupBy("run").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner != last").select("run", "owner")
    foreign = stored(found.join(owners, "run").where("id != owner").groupBy("id").agg(F.collect_set("run").alias("runs")), "passages")
    rows = documents.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("id"), F.col(text).alias("old"))
    rows = rows.join(foreign, "id", "left").select("row", "old", "runs")
    kind = rows.schema["row"].dataType.simpleString()
    cleaned = rows.mapInArrow(_clean, f"row {kind}, new_text string, removed long")
    columns = [F.col("new_text").alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns if c != removed]
    return cleaned.select(*columns, F.col("removed").alias(removed))
