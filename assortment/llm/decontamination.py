"""Test items found inside documents: MinHash containment search by size, confirmed on exact shingles.

A short item inside a long text has almost no weight in the text's own signature. So items are grouped by
size, and for each size the text is read in overlapping windows of about twice that size: wherever the
item stands, one window holds all of it, and at least a fifth of the window's shingles are the item's. A window
and an item that agree in one of `COORDINATES` MinHash coordinates are candidates (an item of which 80 % stands
together in a text is missed about once in a million), and the item counts as found if the text has
`percent` per cent of its distinct shingles. Items of up to `FEW` shingles would be lost in such a window; they are
looked up by their shingles themselves, which misses none.

The items go to the tasks in blocks of bounded size, and documents are only read, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.llm.near_duplicates import circulant_coordinates
from assortment.llm.scratch import stored
from assortment.llm.shingles import distinct, shingle_hashes, text_words

COORDINATES = 64
#: Items of so many distinct shingles at most are looked up by these.
FEW = 3
#: Items whose texts have about so many bytes in all go to the tasks together.
BLOCK_BYTES = 8 << 20
#: Shingles of a text whose coordinates are computed at once.
STEP = 4096


class Items:
    """Test items, ready to be looked up: the shingles of the smallest, and for each window size the coordinates of the items of that size."""

    def __init__(self, ids: list[int], texts: list[str | None], words: int) -> None:
        sets = [distinct(shingle_hashes(w, words)) for w in text_words(pa.array(texts, pa.string()))]
        self.ids = [i for i, s in zip(ids, sets, strict=True) if len(s)]
        self.sets = [s for s in sets if len(s)]
        self.sizes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        few = [i for i, s in enumerate(self.sets) if len(s) <= FEW]
        keys = np.concatenate([np.zeros(0, np.uint64), *(self.sets[i] for i in few)])
        order = np.argsort(keys, kind="stable")
        low = np.zeros(1 << 16, bool)
        low[keys & np.uint64(0xFFFF)] = True
        self.few = keys[order], np.repeat(np.array(few, np.int64), [len(self.sets[i]) for i in few])[order], low
        size = np.array([0 if len(s) <= FEW else max(8, 1 << (len(s) - 1).bit_length()) for s in self.sets], np.int64)
        for half in np.unique(size[size > 0]).tolist():
            own = np.flatnonzero(size == half)
            values = np.stack([circulant_coordinates(self.sets[i], COORDINATES).min(axis=1) for i in own])
            keys = (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) | values
            order = np.argsort(keys, axis=None, kind="stable")
            low = np.zeros((COORDINATES, 1 << 16), bool)  # tells most windows that no item agrees
            low[np.arange(COORDINATES), values & np.uint32(0xFFFF)] = True
            self.sizes[half] = keys.ravel()[order], np.repeat(own, COORDINATES)[order], low

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Places of the items that share a shingle with a text, if they have few, or else agree in a coordinate with some window of it."""
        found = [np.zeros(0, np.int64)]
        keys, items, low = self.few
        if len(keys):
            wanted = distinct(shingles[low[shingles & np.uint64(0xFFFF)]])
            begin, end = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            found += [items[b:e] for b, e in zip(begin, end, strict=True) if b < e]
        if not self.sizes or not len(shingles):
            return np.unique(np.concatenate(found))
        half = min(self.sizes)
        step = max(half, STEP // half * half)
        parts = [circulant_coordinates(shingles[i : i + step], COORDINATES) for i in range(0, len(shingles), step)]
        least = np.concatenate([np.minimum.reduceat(p, np.arange(0, p.shape[1], half), axis=1) for p in parts], axis=1)
        while True:
            if half in self.sizes:
                keys, items, low = self.sizes[half]
                windows = np.minimum(least[:, :-1], least[:, 1:]) if least.shape[1] > 1 else least
                k, at = np.nonzero(low[np.arange(COORDINATES)[:, None], windows & np.uint32(0xFFFF)])
                wanted = distinct((k.astype(np.uint64) << np.uint64(32)) | windows[k, at])
                begin, end = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
                found += [items[b:e] for b, e in zip(begin, end, strict=True) if b < e]
            if half >= max(self.sizes):
                return np.unique(np.concatenate(found))
            half *= 2
            least = np.minimum.reduceat(least, np.arange(0, least.shape[1], 2), axis=1)


def _search(items: Items, words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, share = [], [], []
            for row, text in enumerate(text_words(batch.column(1))):
                shingles = shingle_hashes(text, words)
                places = items.candidates(shingles)
                own = distinct(shingles) if len(places) else shingles
                for place in places.tolist():
                    item = items.sets[place]
                    at = np.minimum(np.searchsorted(own, item), len(own) - 1)
                    shared = int((own[at] == item).sum())
                    if 100 * shared >= percent * len(item):
                        rows.append(row)
                        found.append(items.ids[place])
                        share.append(shared / len(item))
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.int64()), pa.array(share, pa.float64())], ["id", "item", "containment"])

    return run


def contained_items(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """`key`, `item` and `containment` (0 to 1) for each document and test item found in it.

    Both tables have their texts in `text`. An item shorter than `words` words is found where it is a
    document's whole text. Null, empty and blank texts contain nothing and are found nowhere. A repeated item or
    document is reported once for each of its rows; other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    tests = items.where(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("id"), F.col(text).alias("text"))
    blocks = 1 + int((tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = []
    for block in range(blocks):
        own = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        run = _search(Items([r.id for r in own], [r.text for r in own], words), words, percent)
        part = rows.mapInArrow(run, "id long, item long, containment double")
        # One of several blocks is searched at once, so that the driver holds one block at a time.
        found.append(stored(part, "found-items") if blocks > 1 else part)
    return reduce(DataFrame.union, found).select(F.col("id").alias(key), F.col("item").alias(item), "containment")
