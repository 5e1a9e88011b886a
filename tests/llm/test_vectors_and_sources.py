"""Vector codes, exact search and the audit of sources against plain versions, on small rows built here."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from assortment.llm.exact_search import best_products
from assortment.llm.source_divergence import source_divergence
from assortment.llm.vector_codes import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, id string, whole string"


def vectors(spark, count, seed=1, groups=6, width=16):
    """Made-up vectors in groups, with repeats, ties and rows that can't take part."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(groups, width))
    rows = [(i, (centres[i % groups] + 0.3 * r.normal(size=width)).astype(np.float32).tolist(), i % 3 or None, "x", "y") for i in range(count)]
    rows += [(count + i, rows[i][1], 1, None, None) for i in range(min(count, 7))]
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [1.0] * (width - 1), [1e30] * width]
    rows += [(10_000 + 50 * i, v, 2, None, None) for i, v in enumerate(odd)] + [(None, rows[0][1], 1, None, None)] if count else []
    return spark.createDataFrame(rows, VECTORS).repartition(3), [x for x in rows[: count + min(count, 7)]]


def plain_codes(rows, parts, entries, rounds):
    whole = [[math.floor(4096 * x) for x in v] for _, v, *_ in sorted(rows)]
    width = len(whole[0]) // parts
    cut = [[tuple(v[j * width : (j + 1) * width]) for j in range(parts)] for v in whole]
    books = [[v[j] for v in cut[:entries]] for j in range(parts)]

    def nearest(j, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[j]))

    for _ in range(rounds):
        for j in range(parts):
            members = defaultdict(list)
            for v in cut:
                members[nearest(j, v[j])[1]].append(v[j])
            books[j] = [tuple(sum(c) // len(members[i]) for c in zip(*members[i])) if i in members else e for i, e in enumerate(books[j])]
    found = [[nearest(j, v[j]) for j in range(parts)] for v in cut]
    return {key: ([i for _, i in f], sum(d for d, _ in f)) for (key, *_), f in zip(sorted(rows), found)}, books


@pytest.mark.parametrize("count", [3, 120])
def test_codes_equal_plain_rounds(spark, count):
    table, rows = vectors(spark, count)
    codes = vector_codes(table, parts=4, keep=("label", "id"))
    expected, books = plain_codes(rows, 4, 16, 6)
    got = {r["vec_id"]: (list(r["code"]), r["error"]) for r in codes.rows.collect()}
    assert got == expected
    assert codes.books.tolist() == [[list(e) for e in b] for b in books]
    assert {r["vec_id"]: r["label"] for r in codes.rows.collect()} == {r[0]: r[2] for r in rows}


def test_codes_of_nothing_and_of_lengths_that_do_not_fit(spark):
    assert vector_codes(vectors(spark, 0)[0]).rows.count() == 0
    with pytest.raises(ValueError, match="parts"):
        vector_codes(vectors(spark, 5)[0], parts=5)


@pytest.mark.parametrize("count,groups", [(4, 1), (90, 90), (700, 5)])
def test_search_equals_all_products(spark, count, groups):
    table, rows = vectors(spark, count, groups=groups)
    whole = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows}
    expected = {}
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected[q] = [(n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    got = defaultdict(list)
    for r in best_products(table, "vec_id % 10 = 0").orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert got == expected


def test_search_in_an_empty_table(spark):
    assert best_products(vectors(spark, 0)[0], "vec_id % 10 = 0").count() == 0


def plain_audit(rows, least, top):
    """All terms of all pairs of sources, one by one."""
    docs, often = defaultdict(Counter), defaultdict(Counter)
    groups = defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang].update(set(terms))
        often[lang, source].update(terms)
        often[lang].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole, each = shares(often[lang]), {s: shares(often[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((each[s][t] - each[o][t]) ** 2 // each[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((each[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if often[lang, s][t] and each[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, n) for n, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_audit_equals_all_terms_of_all_pairs(spark):
    r = np.random.default_rng(5)
    words = ["Word", "été", "ÉTÉ", "naïve", "x", "中文", "ß"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    rows = [
        (" ".join(words[int(w)] for w in np.minimum(r.zipf(1.4, size=r.integers(0, 60)) - 1, len(words) - 1)) + "!", ["en", "fr", None][i % 3], f"s{r.integers(0, 7)}")
        for i in range(240)
    ]
    rows += [(None, "en", "silent"), ("", None, None), ("once", "xx", "a"), ("twice 12_3", "xx", "b"), ("alone alone", "yy", "a")] + [("Word word-word", "en", "s1")] * 3
    table = spark.createDataFrame([(*row, "extra", 1) for row in rows], "text string, lang string, source string, term string, n int").repartition(4)
    got = sorted(tuple(row) for row in source_divergence(table, top=20).select("lang", "source", "part", "item", "value", "rank").collect())
    assert got == plain_audit(rows, 3, 20)
    assert source_divergence(table.limit(0)).count() == 0
