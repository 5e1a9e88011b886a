"""Sampled segmentations of whole texts into SentencePiece pieces, and back into text.

All ways to cut a text into pieces form a lattice, in which each segmentation has a probability. Drawing
the k largest Gumbel-perturbed log-probabilities gives k different segmentations, as if drawn without
replacement. They are found best first, without listing any others:

* The root of the search is the set of all segmentations, with a perturbed maximum drawn for the set.
* The set with the largest maximum is taken up. One segmentation is drawn from it, which takes over the
  maximum; what is left falls apart by the first piece that differs, and each part gets its own maximum,
  drawn below the one it comes from. As maxima are exact bounds, this is an A* search that never turns back.
* The best part left after k segmentations is the threshold for the inclusion scores.

No piece spans certain pairs of bytes (such as a letter and a space), so the lattice falls apart there, and
equal words share their lattice, also with those of earlier batches. Random numbers are hashes of the row's key, the sample and the
place in the text: a row gets the same segmentations in any batch and on any machine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assortment.llm.shingles import EXACT, mix64, power_table, run_hashes, text_buffers

#: Texts whose lattices are built together have about so many bytes.
BATCH_BYTES = 1 << 20
#: Lattices of so many bytes of different strings are kept for later batches.
KNOWN_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The pieces of a SentencePiece model with byte fallback, as bytes, with their log-weights."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        size = model.get_piece_size()
        self.bytes = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
        single = [i for i in range(size) if model.is_byte(i)]
        if len(single) != 256:
            raise ValueError("the model has no piece for each byte, so it cannot encode every text")
        self.fallback = np.zeros(256, np.int64)
        for i in single:
            value = int(model.id_to_piece(i)[1:-1], 16)
            self.fallback[value], self.bytes[i] = i, bytes([value])
        scores = np.array([model.get_score(i) for i in range(size)])
        if (scores == np.round(scores)).all():  # merge ranks and no log-probabilities: by Zipf's law
            rank = -scores
            rank[single] = rank.max() + 1
            scores = -np.log(rank + 2) + np.log(np.sum(1 / (rank + 2))) * -1
        self.weights = scores
        self.at = np.cumsum([0, *map(len, self.bytes)])
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.joined = np.zeros((256, 256), bool)  # pairs of bytes that stand side by side in a piece
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        whole = [i for i in range(size) if self.bytes[i] and not model.is_byte(i)]
        for length in sorted({len(self.bytes[i]) for i in whole}):
            ids = np.array([i for i in whole if len(self.bytes[i]) == length])
            own = np.frombuffer(b"".join(self.bytes[i] for i in ids), np.uint8).reshape(-1, length)
            for k in range(length - 1):
                self.joined[own[:, k], own[:, k + 1]] = True
            hashes = (EXACT[own] * power_table(length)[0][:length]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            low = np.zeros(1 << 16, bool)
            low[hashes >> np.uint64(48)] = True
            self.by_length[length] = hashes[order], ids[order], low
        self.lattices = Lattices(self)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that the pieces spell, without the space that encoding puts in front."""
        size = self.at[ids + 1] - self.at[ids]
        ends = np.cumsum(size)
        return self.flat[np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.at[ids] - ends + size, size)].tobytes()[1:]


@lru_cache(maxsize=2)
def load(content: bytes) -> Pieces:
    return Pieces(content)


class Lattice:
    """The lattices of different strings in a row: from each byte, the pieces that may begin there.

    `chance` is the part of an edge among all segmentations that pass its first byte. A string's lattice
    does not depend on the strings beside it.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, ends: np.ndarray) -> None:
        n = len(data)
        up, down = power_table(n + 1)
        total = np.append(np.uint64(0), np.cumsum(EXACT[data] * up[:n], dtype=np.uint64))
        places = np.arange(n)
        room = ends - places
        width = np.select([data >= 0xF0, data >= 0xE0, data >= 0xC0], [4, 3, 2], 1)
        begin, end, ids = [], [], []
        own = np.zeros(n + 1, np.int64)  # bytes of characters that have a piece of their own
        for length, (hashes, numbers, low) in pieces.by_length.items():
            at = places[room >= length]
            if not len(at):
                continue
            value = (total[at + length] - total[at]) * down[at]
            maybe = low.take((value >> np.uint64(48)).astype(np.int64))
            at, value = at[maybe], value[maybe]
            k = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            found = hashes[k] == value
            at = at[found]
            begin.append(at)
            end.append(at + length)
            ids.append(numbers[k[found]])
            alone = at[(width[at] == length) & ((data[at] < 0x80) | (data[at] >= 0xC0))]
            own[alone] += 1
            own[alone + length] -= 1
        single = places[np.cumsum(own)[:n] == 0]
        begin, end, ids = np.concatenate([*begin, single]), np.concatenate([*end, single + 1]), np.concatenate([*ids, pieces.fallback[data[single]]])
        order = np.argsort((room[begin] * np.int64(n + 1) + begin) * 128 + end - begin)
        begin, end, ids = begin[order], end[order], ids[order]
        after = np.zeros(n + 1)  # log of the weight of all segmentations from a byte to its string's end
        weight = pieces.weights[ids]
        left = room[begin]
        steps = np.flatnonzero(np.append(True, left[1:] != left[:-1])) if len(left) else np.zeros(0, np.int64)
        inner = np.append(ends[:-1] != places[1:], False) if n else np.zeros(0, bool)
        inside = np.append(False, np.append(inner, False)[:n])  # whether a byte's place belongs to the string before it
        for s, e in zip(steps, np.append(steps[1:], len(left)), strict=True):
            value = weight[s:e] + np.where(inside[end[s:e]], after[end[s:e]], 0)
            heads = np.flatnonzero(np.append(True, begin[s + 1 : e] != begin[s : e - 1]))
            after[begin[s:e][heads]] = np.logaddexp.reduceat(value, heads)
        log_chance = np.minimum(weight + np.where(inside[end], after[end], 0) - after[begin], 0)
        rank = np.minimum(log_chance * -(1 << 16), (1 << 26) - 1).astype(np.int64)
        order = np.argsort(((begin << 26) + rank << 7) + end - begin)  # likely edges first
        self.end, self.ids, self.log_chance = end[order].astype(np.int32), ids[order].astype(np.int32), log_chance[order]
        self.chance = np.exp(self.log_chance)
        self.first = np.searchsorted(begin[order], np.arange(n + 1)).astype(np.int32)


class Lattices:
    """The lattices of the strings met so far, in a row; they begin anew once they hold `KNOWN_BYTES`."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.end, self.ids, self.first = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(1, np.int32)
        self.log_chance, self.chance = np.zeros(0), np.zeros(0)

    def places(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where the lattice of each string of `data` begins. Places hold until the next call."""
        if len(self.first) > KNOWN_BYTES:
            self.clear()
        hashes = run_hashes(data, starts, EXACT) + sizes.astype(np.uint64) * _ODD
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known &= at < len(self.hashes)
        out = np.empty(len(starts), np.int64)
        out[known] = self.starts[at[known]]
        if not known.all():
            new = np.flatnonzero(~known)
            own, one = np.unique(hashes[new], return_index=True)
            self._add(own, data, starts[new[one]], sizes[new[one]])
            out[new] = self.starts[np.searchsorted(self.hashes, hashes[new])]
        return out

    def _add(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        ends = np.cumsum(sizes)
        flat = data[np.arange(int(ends[-1])) + np.repeat(starts - ends + sizes, sizes)]
        new = Lattice(self.pieces, flat, np.repeat(ends, sizes))
        before, edges = len(self.first) - 1, len(self.ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts = np.insert(self.hashes, at, hashes), np.insert(self.starts, at, ends - sizes + before)
        self.first = np.append(self.first[:-1], new.first + edges)
        self.end, self.ids = np.append(self.end, new.end + before), np.append(self.ids, new.ids)
        self.log_chance, self.chance = np.append(self.log_chance, new.log_chance), np.append(self.chance, new.chance)

    def choose(self, at: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """For each place, the edge that a number from 0 to 1 picks."""
        edge, last = self.first[at], self.first[at + 1] - 1
        rest = chance - self.chance[edge]
        more = np.flatnonzero((rest > 0) & (edge < last))
        while len(more):
            edge[more] += 1
            rest[more] -= self.chance[edge[more]]
            more = more[(rest[more] > 0) & (edge[more] < last[more])]
        return edge


def uniform(seed: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, fixed by a seed and a place."""
    return ((mix64(seed + place.astype(np.uint64) * _ODD) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _walk(lattice: Lattices, start: np.ndarray, stop: np.ndarray, seed: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges drawn from each start to its stop, in a row, and how many each has."""
    count = np.zeros(len(start), np.int64)
    steps = []
    active, at = np.flatnonzero(start < stop), start[start < stop]
    while len(active):
        edge = lattice.choose(at, uniform(seed[active], place[active] + (at - start[active])))
        steps.append((active, edge))
        count[active] += 1
        at = lattice.end[edge]
        more = at < stop[active]
        active, at = active[more], at[more]
    offset = np.cumsum(count) - count
    out = np.empty(int(count.sum()), np.int64)
    for k, (active, edge) in enumerate(steps):
        out[offset[active] + k] = edge
    return out, count


def _log_rest(chance: np.ndarray) -> np.ndarray:
    """Log of the chance of all other edges; none are left beside one that is all but certain."""
    return np.where(chance > 1 - 1e-12, -np.inf, np.log(np.maximum(1 - chance, 1e-300)))


def sample(pieces: Pieces, keys: np.ndarray, data: np.ndarray, at: np.ndarray, k: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """(row, sample, piece ids, log-probability, log of the chance to be among the k) for texts in a row.

    Each text begins with the space that encoding puts in front.
    """
    if not len(data):
        yield from ((row, 0, np.zeros(0, np.int64), 0.0, 0.0) for row in range(len(keys)))
        return
    cut = np.ones(len(data), bool)
    cut[1:] = ~pieces.joined.ravel().take((data[:-1].astype(np.uint16) << np.uint16(8)) | data[1:])
    cut[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    sizes = np.diff(np.append(starts, len(data)))
    lattice = pieces.lattices
    start = lattice.places(data, starts, sizes)
    stop = start + sizes
    first = np.searchsorted(starts, at)
    rows = np.flatnonzero(np.diff(first))  # texts with words
    seeds = mix64(keys.astype(np.int64).view(np.uint64) * _ODD + np.uint64(1))
    own_place = starts - np.repeat(at[:-1], np.diff(first))  # a word's place in its text
    # For each text: the parts still to search, as (-maximum, order, path, piece, log-weight before it, edges tried there).
    parts: dict[int, list] = {row: [] for row in rows}
    paths: dict[int, list] = {row: [] for row in rows}
    todo = [(row, -np.log(-np.log(float(uniform(seeds[row : row + 1], np.array([1 << 40]))[0]))), None) for row in rows]
    for number in range(k):
        salted = mix64(seeds + np.uint64(number + 2))
        begin, end, seed, place, owner = [], [], [], [], []
        for row, _, branch in todo:
            words = slice(first[row] if branch is None else branch[2], first[row + 1])
            begin.append(start[words])
            if branch is not None:  # the rest of a word
                begin[-1] = begin[-1].copy()
                begin[-1][0] = lattice.end[branch[1]]
            end.append(stop[words])
            place.append(own_place[words])
            seed.append(np.full(len(begin[-1]), salted[row]))
            owner.append(len(begin[-1]))
        if not todo:
            break
        edges, count = _walk(lattice, np.concatenate(begin), np.concatenate(end), np.concatenate(seed), np.concatenate(place))
        word_ends = np.cumsum([0, *owner])
        edge_at = np.append(0, np.cumsum(count))
        next_todo = []
        for i, (row, top, branch) in enumerate(todo):
            tail = edges[edge_at[word_ends[i]] : edge_at[word_ends[i + 1]]]
            counts = count[word_ends[i] : word_ends[i + 1]]
            if branch is None:
                path, words, done, before = tail, np.repeat(np.arange(first[row], first[row + 1]), counts), 0, 0.0
            else:
                head, edge, w, head_words, before = branch
                path = np.concatenate([head, [edge], tail])
                words = np.concatenate([head_words, [w], np.repeat(np.arange(w, first[row + 1]), counts)])
                done, before = len(head) + 1, before + lattice.log_chance[edge]
            prefix = before + np.append(0.0, np.cumsum(lattice.log_chance[path[done:]]))
            paths[row].append((path, words, top, float(prefix[-1])))
            size, wanted = min(len(path) - done, 96), k - number
            while size:
                weight = prefix[:size] + _log_rest(lattice.chance[path[done : done + size]])
                noise = -np.log(uniform(np.full(size, salted[row] ^ _ODD), np.arange(done, done + size)))
                with np.errstate(divide="ignore", over="ignore"):
                    most = weight - np.log(np.exp(weight - top) + noise)
                keep = np.argpartition(-most, wanted - 1)[:wanted] if size > wanted else np.arange(size)
                # A maximum is at most 37 above its weight, and weights fall along the path: later parts may not matter.
                if done + size == len(path) or (len(keep) == wanted and prefix[size] + 38 < most[keep].min()):
                    for j in keep.tolist():
                        if most[j] > -np.inf:
                            heapq.heappush(parts[row], (-float(most[j]), number, done + j, float(prefix[j]), (int(path[done + j]),)))
                    break
                size = min(len(path) - done, 4 * size)
            if number + 1 < k and parts[row]:
                most, of, j, weight, tried = heapq.heappop(parts[row])
                path, words = paths[row][of][:2]
                place_ = int(lattice.end[tried[0]] - len(pieces.bytes[lattice.ids[tried[0]]]))
                edges_here = np.arange(lattice.first[place_], lattice.first[place_ + 1])
                chances = lattice.chance[edges_here].copy()
                chances[np.isin(edges_here, tried)] = 0
                u = uniform(salted[row : row + 1] + np.uint64(7), np.array([j, j + (1 << 41)]))
                picked = int(edges_here[min(np.searchsorted(np.cumsum(chances), u[0] * chances.sum(), "right"), len(chances) - 1)])
                left = chances.sum() - lattice.chance[picked]
                if left > 1e-12:
                    rest = weight + np.log(left)
                    heapq.heappush(parts[row], (-float(rest - np.log(np.exp(rest + most) - np.log(u[1]))), of, j, weight, (*tried, picked)))
                next_todo.append((row, -most, (path[:j], picked, int(words[j]), words[:j], weight)))
        todo = next_todo
    for row in range(len(keys)):
        if row not in paths:
            yield row, 0, np.zeros(0, np.int64), 0.0, 0.0
            continue
        limit = -parts[row][0][0] if parts[row] else -np.inf
        for number, (path, _, _, weight) in enumerate(paths[row]):
            x = weight - limit
            yield row, number, lattice.ids[path], weight, float(x if x < -30 else np.log(-np.expm1(-np.exp(min(x, 700)))))


def _run(content: bytes, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(content)
        for batch in batches:
            data, at = text_buffers(batch.column(1))
            keys = batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
            i = 0
            while i < len(keys):
                j = max(i + 1, int(np.searchsorted(at, at[i] + BATCH_BYTES, "right")) - 1)
                size = np.diff(at[i : j + 1])
                shift = np.where(size > 0, 1, 0)
                ends = np.append(0, np.cumsum(size + shift))
                spaced = np.full(int(ends[-1]), ord(" "), np.uint8)
                spaced[np.arange(int(size.sum())) + np.repeat(np.cumsum(shift), size)] = data[at[i] : at[j]]
                found = list(sample(pieces, keys[i:j], spaced, ends, k))
                rows = np.array([f[0] for f in found])
                good = [pieces.decode(f[2]) == spaced[ends[f[0]] + 1 : ends[f[0] + 1]].tobytes() for f in found]
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(f[2]) for f in found)]), pa.int32()), pa.array(np.concatenate([f[2] for f in found]).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows + i)), pa.array([f[1] for f in found], pa.int32()), ids, pa.array([f[3] for f in found]), pa.array([f[4] for f in found]), pa.array(good)],
                    ["id", "sample", "pieces", "log_probability", "log_inclusion", "decodes"],
                )
                i = j

    return run


def sampled_segmentations(documents: DataFrame, model: str, samples: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`samples` different segmentations of each text, or all if it has fewer.

    Columns: `key`, `sample` (from 0, by falling perturbed log-probability), `pieces` (ids), `log_probability`,
    `log_inclusion` (log of the chance to be among the samples, for weighting) and `decodes` (whether the pieces
    give back the exact text). `model` is a SentencePiece `.model` file with byte fallback. A null or empty text
    has one segmentation, without pieces. Equal rows get equal samples; other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    kind = "id long, sample int, pieces array<int>, log_probability double, log_inclusion double, decodes boolean"
    return rows.mapInArrow(_run(Path(model).read_bytes(), samples), kind).withColumnRenamed("id", key)


def decoded_texts(encoded: DataFrame, model: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """`encoded` with the column `text`, spelled by the piece ids in `pieces`; null ids give a null text."""
    content = Path(model).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load(content)
        for batch in batches:
            texts = [None if x is None else known.decode(np.array(x, np.int64)).decode("utf-8", "replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "new_text"])

    rows = encoded.select(F.struct("*").alias("row"), F.col(pieces).alias("ids"))
    spelled = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, new_text string")
    return spelled.select(*(F.col(f"row.`{c}`") for c in encoded.columns if c != text), F.col("new_text").alias(text))
