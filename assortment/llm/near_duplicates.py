"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A document is the set of its distinct word shingles. Two documents are linked if the
intersection of their sets is at least `percent` per cent of the union, and a component holds all
documents that links connect.

1. Each set gets a signature. One permutation scatters the shingles over a ring of 2^32 places; a
   second one, shifted by one place for each coordinate, orders them, and the first shingle in that
   order gives the coordinate. So two permutations replace one per coordinate.
2. Documents with equal sets form a class and go on as one.
3. Signatures are cut into bands. Classes that agree in a band are candidates: with 32 bands of 4,
   a pair at the limit of 0.8 is missed once in 20 million.
4. Candidates gather in blocks of bounded size around the fullest band they share, and every pair of
   blocks with a band in common is compared in a task of its own: exact intersections of all pairs
   as a matrix product, of which only a spanning tree of the links leaves the task. A large group
   of different texts thus spreads over many tasks, and no list of pairs is ever written.
5. The links' connected components give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.llm.components import connected_components
from assortment.llm.scratch import stored
from assortment.llm.shingles import distinct, mix64, shingle_hashes, text_words

BANDS, BAND_ROWS = 32, 4
#: A block holds about so many documents, and so many shingles, at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 20
#: Rows of the table of bits that picks the texts to compare.
FILTER_WORDS = 1 << 20


def _permute(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers (changes `x`)."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def circulant_coordinates(shingles: np.ndarray, size: int) -> np.ndarray:
    """The place of each 64-bit shingle hash in each of `size` orders, as a matrix with a row for each order."""
    shift = np.arange(size, dtype=np.uint32)[:, None]
    places = _permute((shingles ^ (shingles >> np.uint64(32))).astype(np.uint32) + np.uint32(0x9E3779B9))
    return _permute(places + shift)


def circulant_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """`size` MinHash coordinates of a set of 64-bit shingle hashes."""
    out = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(shingles), 256):
        np.minimum(out, circulant_coordinates(shingles[i : i + 256], size).min(axis=1), out=out)
    return out


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of `rows` coordinates; the band's number is part of it."""
    bands = signature.astype(np.uint64).reshape(-1, rows)
    out = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for i in range(rows):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + bands[:, i])
    return out.view(np.int64)


def _signatures(n: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, keys = [], [], []
            for words in text_words(batch.column(1)):
                found = distinct(shingle_hashes(words, n))
                sizes.append(len(found))
                if len(found):
                    spread = found * np.uint64(0x9E3779B97F4A7C15)
                    sums.append([int(np.bitwise_xor.reduce(mix64(spread)).view(np.int64)), int(found.sum().view(np.int64))])
                    keys.append(band_hashes(circulant_signature(found, bands * rows), rows))
                else:
                    sums.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "set_key", "bands"],
            )

    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [distinct(shingle_hashes(words, n)).tobytes() for words in text_words(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of `left` shares with each of `right`."""

    def flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (a, of_a), (b, of_b) = flat(left), flat(right)
    common = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    keep = np.isin(a, common), np.isin(b, common)
    a, of_a = np.searchsorted(common, a[keep[0]]), of_a[keep[0]]
    b, of_b = np.searchsorted(common, b[keep[1]]), of_b[keep[1]]
    order_a, order_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    a, of_a, b, of_b = a[order_a], of_a[order_a], b[order_b], of_b[order_b]
    step = 4096
    for i in range(0, len(common), step):
        width = min(step, len(common) - i)
        x, y = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        s, t = np.searchsorted(a, [i, i + width]), np.searchsorted(b, [i, i + width])
        x[of_a[s[0] : s[1]], a[s[0] : s[1]] - i] = 1
        y[of_b[t[0] : t[1]], b[t[0] : t[1]] - i] = 1
        out += x @ y.T
    return out


def _spanning_links(ids: list[int], links: np.ndarray) -> list[tuple[int, int]]:
    """Of all links, given as pairs of places in `ids`, enough to connect what they connect."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept = []
    for i, j in links.tolist():
        x, y = find(i), find(j)
        if x != y:
            root[y] = x
            kept.append((ids[i], ids[j]))
    return kept


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        ids, second = table.column("id").to_pylist(), np.array(table.column("second").to_pylist())
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        if not len(right):  # a block with itself
            right = left
        shared = shared_counts([own[i] for i in left], [own[i] for i in right]).astype(np.int64)
        size = np.array([len(s) for s in own])
        union = size[left][:, None] + size[right][None, :] - shared
        i, j = np.nonzero(100 * shared >= percent * union)
        links = _spanning_links(ids, np.stack([left[i], right[j]], axis=1))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return run


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = BAND_ROWS
) -> DataFrame:
    """For each row of `documents`: `key`, `n_shingles`, `component_id` (the smallest key of its group) and `kept`.

    `key` is an integer column. Shingles have `words` words; a shorter text is one shingle. A null,
    empty or blank text has no shingle and is linked with nothing. Rows with equal keys count as one
    document and share its group; a null key stays alone with a null group. Other columns are ignored.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(words, bands, rows), "id long, n long, set_key array<long>, bands array<long>"), "signatures")
    filled = signed.where("n > 0 and id is not null")
    firsts = filled.groupBy("set_key").agg(F.min("id").alias("class"))
    links = _links(texts, filled.join(firsts.select("set_key", F.col("class").alias("id")), ["id", "set_key"]), words, percent)
    copies = filled.join(firsts, "set_key").where("id != class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    return _grouped(signed, connected_components(links.union(copies)), key)


def _grouped(signed: DataFrame, components: DataFrame, key: str) -> DataFrame:
    roots = components.select(F.col("node").alias("id"), "root")
    group = F.coalesce("root", "id")
    return signed.select("id", "n").join(roots, "id", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), group.alias("component_id"), (F.col("id").eqNullSafe(group)).alias("kept"))


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ids are in `wanted`, and some others, without a shuffle of texts.

    Each wanted id sets one of 64 * `FILTER_WORDS` bits, so the broadcast table has at most `FILTER_WORDS`
    rows of two integers, whatever the size of `wanted`.
    """
    word, bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_WORDS)).alias("word"), F.pmod(F.xxhash64("id", F.lit("bit")), F.lit(64)).cast("int")
    bits = wanted.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(pmod(xxhash64(id, 'bit'), 64) as int)))").alias("bits"))
    return texts.withColumns({"word": word, "bit": bit}).join(F.broadcast(bits), "word").where("getbit(bits, bit) = 1").select("id", "text")


def _links(texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different texts, as many as connect all that belong together."""
    banded = classes.select("id", "n", F.explode("bands").alias("band"))
    full = banded.groupBy("band").agg(F.count("*").alias("members"), F.sum("n").alias("size")).where("members > 1")
    shared = stored(banded.join(full, "band"), "bands")
    parts = F.greatest(F.ceil(F.col("home.members") / BLOCK_DOCUMENTS), F.ceil(F.col("home.size") / BLOCK_SHINGLES))
    homes = shared.groupBy("id").agg(F.max(F.struct("members", "size", "band")).alias("home"))
    blocks = stored(homes.select("id", F.xxhash64("home.band", F.pmod(F.xxhash64("id"), parts)).alias("block")), "blocks")
    in_band = shared.select("id", "band").join(blocks, "id").select("band", "block").distinct()
    pairs = in_band.join(in_band.withColumnRenamed("block", "other"), "band").where("block <= other").select("block", "other").distinct()
    sets = stored(_likely(texts, blocks).mapInArrow(_sets(words), "id long, shingles binary"), "sets").join(blocks, "id")
    first = sets.join(pairs, "block").select("id", "shingles", "block", "other", F.lit(False).alias("second"))
    second = sets.withColumnRenamed("block", "other").join(pairs.where("block != other"), "other").select("id", "shingles", "block", "other", F.lit(True).alias("second"))
    return first.union(second).groupBy("block", "other").applyInArrow(_compare(percent), "a long, b long")
