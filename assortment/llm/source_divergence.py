"""How differently the sources of a language use words.

Each source has a smoothed share p of every term of its language, in billionths. The divergence of a source from
another is the sum of floor((p - q)^2 / q) over all terms. Most terms are missing in most sources, where all of them
have the same small share; so the sum is that of two sources without any term, plus a correction for every term that
one has, plus another for every term that both have.

The last ones come from a tree of frequent patterns. A term's row lists the sources that have it, with its shares
there; the sources with most terms come first. Sorted rows form the tree: those that begin alike share a path. Every
node is combined once with each of its ancestors, times the number of terms below it.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assortment.llm.scratch import stored

#: Shares are in parts of this number.
WHOLE = 1_000_000_000
#: Terms that a task counts before it hands them on, and cells of the matrix that holds a piece of the tree.
HELD, CELLS = 300_000, 4_000_000
#: Bytes that end a term become blanks, and A-Z become a-z; all bytes of other alphabets belong to terms.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def count_terms(batches):
    """Per language and source, in how many texts each term is and how often, as far as one task has seen."""

    def table():
        rows = [(lang, source, term, docs, often[term]) for (lang, source), (within, often) in held.items() for term, docs in within.items()]
        for start in range(0, len(rows), 50_000):
            lang, source, term, docs, often = zip(*rows[start : start + 50_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(source), pa.array(term, pa.binary()).cast(pa.string()), pa.array(docs, pa.int64()), pa.array(often, pa.int64())], ["lang", "source", "term", "docs", "n"])

    held: dict = defaultdict(lambda: (Counter(), Counter()))
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
            terms = Counter(text.translate(LETTERS).split())
            within, often = held[lang, source]
            within.update(terms.keys())
            often.update(terms)
        if sum(len(within) for within, _ in held.values()) > HELD:
            yield from table()
            held.clear()
    yield from table()


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term with `count` of `total` occurrences, among `terms` terms; null without terms."""
    return F.expr(f"if({terms} > 0, 1 + (cast({WHOLE} as decimal(10, 0)) * ({count} + 1)) div ({total} + {terms}), null)")


def gap(p: str, q: str) -> str:
    """SQL for how far share `p` is from `q`."""
    return f"((({p} - {q}) * ({p} - {q})) div {q})"


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def path_corrections(batches):
    """What the terms that two sources share add to the divergence of either from the other.

    Paths come in order, so a node of the tree is a run of rows that begin alike.
    """
    for batch in batches:
        longest = max(batch["path"].value_lengths().to_pylist(), default=1)
        for start in range(0, batch.num_rows, max(1, CELLS // longest)):
            part = batch.slice(start, max(1, CELLS // longest))
            lang = part["lang"].dictionary_encode()
            times, length = part["times"].to_numpy(), part["path"].value_lengths().to_numpy()
            row, flat = np.repeat(np.arange(len(length)), length), part["path"].flatten()
            column = np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)
            at, p, zero = (np.full((len(length), length.max()), -1, np.int64) for _ in range(3))
            for grid, name in ((at, "at"), (p, "p"), (zero, "zero")):
                grid[row, column] = flat.field(name).to_numpy()
            codes = lang.indices.to_numpy()
            alike = (at[1:] == at[:-1]) & (p[1:] == p[:-1]) & (codes[1:] == codes[:-1])[:, None]
            begins = np.vstack([np.ones(at.shape[1], bool), ~np.logical_and.accumulate(alike, axis=1)])
            sums: dict = defaultdict(int)
            for depth in range(1, at.shape[1]):
                nodes = np.flatnonzero(begins[:, depth])
                below = np.add.reduceat(times, nodes)
                real = length[nodes] > depth
                nodes, below = nodes[real], below[real][:, None]
                a, a0, b, b0 = p[nodes, :depth], zero[nodes, :depth], p[nodes, depth : depth + 1], zero[nodes, depth : depth + 1]
                width = int(at.max()) + 1
                pair = ((codes[nodes][:, None] * width + at[nodes, :depth]) * width + at[nodes, depth : depth + 1]).ravel()
                keys, where = np.unique(pair, return_inverse=True)
                both = np.zeros((2, len(keys)), np.int64)
                np.add.at(both[0], where, (below * (_gap(a, b) - _gap(a, b0) - _gap(a0, b) + _gap(a0, b0))).ravel())
                np.add.at(both[1], where, (below * (_gap(b, a) - _gap(b, a0) - _gap(b0, a) + _gap(b0, a0))).ravel())
                for key, there, back in zip(keys.tolist(), *both.tolist(), strict=True):
                    which, first, second = key // width**2, key // width % width, key % width
                    sums[which, first, second] += there
                    sums[which, second, first] += back
            if sums:
                which, one, other = zip(*sums, strict=True)
                yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(which)), pa.array(one, pa.int32()), pa.array(other, pa.int32()), pa.array(list(sums.values()), pa.int64())], ["lang", "at", "other", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per language and source: the other sources by divergence (`part` is pair), and the terms that it uses more than
    the whole language does (`part` is term; the `top` first ones).

    Terms are runs of letters a-z, whatever their case, and of characters beyond ASCII. A language keeps the terms that
    are in at least `least_docs` of its documents. `value` is the divergence as a whole number, computed exactly; `rank`
    counts from 1 by falling value, ties by `item` in UTF-8 order. A null text, language or source counts as empty, and
    repeated rows count each time. A source without kept terms has the smallest share of all; in a language without
    kept terms all pairs have value 0. A language's only source has no pairs, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counted = docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(count_terms, "lang string, source string, term string, docs long, n long")
    counted = counted.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", F.col("n").alias("here"))).alias("held"))
    kept = stored(kept.where(F.col("docs") >= least_docs).drop("docs"), "terms")

    held = kept.select("lang", "term", "n", F.inline("held"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all"))
    sizes = held.groupBy("lang", "source").agg(F.sum("here").alias("total"), F.count("*").alias("own"))
    groups = docs.groupBy("lang", "source").count().drop("count").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    order = Window.partitionBy("lang").orderBy(F.desc("own"), "source")  # a row for each source
    groups = groups.fillna(0).select("*", F.row_number().over(order).alias("at"), share("0", "total", "terms").alias("zero"))
    groups = stored(groups, "sources")

    shares = held.join(groups, ["lang", "source"]).withColumns({"p": share("here", "total", "terms"), "q": share("n", "all", "terms")})
    distinctive = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(gap("p", "q")).alias("value"))

    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("at", "p", "zero"))).alias("path")).where("size(path) > 1")
    paths = paths.groupBy("lang", "path").agg(F.count("*").alias("times")).repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    shared = paths.mapInArrow(path_corrections, "lang string, at int, other int, value long")
    others = groups.select("lang", F.col("at").alias("other"), F.col("zero").alias("theirs"))
    single = shares.groupBy("lang", "at", "p", "zero").agg(F.count("*").alias("times")).join(others, "lang").where("at != other")
    there, back = (f"times * ({gap(a, b)} - {gap(c, d)})" for a, b, c, d in (("p", "theirs", "zero", "theirs"), ("theirs", "p", "theirs", "zero")))
    single = single.select("lang", F.expr(f"inline(array(struct(at, other, {there} as value), struct(other as at, at as other, {back} as value)))"))
    absent = groups.join(others, "lang").where("at != other").select("lang", "at", "other", F.expr(f"coalesce(terms * {gap('zero', 'theirs')}, 0)").alias("value"))
    pairs = shared.unionByName(single).unionByName(absent).groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "at", "source")
    pairs = pairs.join(names, ["lang", "at"]).join(names.select("lang", F.col("at").alias("other"), F.col("source").alias("item")), ["lang", "other"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranks).unionByName(distinctive.withColumn("rank", ranks).where(F.col("rank") <= top))
