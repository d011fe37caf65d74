"""Ranked search, exact product search and source divergence against plain versions that look at everything."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlight.llm import ranked_search, sliced_search, source_divergence

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None, digits: bool) -> list[str]:
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+" if digits else r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
    return re.findall(pattern, (text or "").translate(LOWER))


def ranked(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    counts = [(i, Counter(words(t, True))) for i, t in docs if i is not None]
    held = [c for _, c in counts if c]
    n, total, df = len(held), sum(map(Counter.total, held)), Counter(t for c in held for t in c)
    rows = set()
    for item, texts in items.items():
        found = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in {w for x in texts for w in words(x, True)} if c[t])
            found += [(-score, i)] if score else []
        rows |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(found)[:k])}
    return rows


def test_ranked_search_equals_scoring_everything(spark, odd_docs, monkeypatch):
    rng = np.random.default_rng(3)
    docs = [(100 + i, " ".join(f"w{int(x)}" for x in rng.zipf(1.3, size=int(rng.integers(1, 80))) % 300)) for i in range(900)]
    docs += [(2000 + i, docs[5][1]) for i in range(30)] + [(5000, "Needle " * 400_000), (5001, "ÉCOLE école needle w1\x00w2")]
    odd = [(r.doc_id, r.text) for r in odd_docs.collect()]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs + odd], "doc_id long, text string, item_id string, score int").repartition(5)
    asked = [(1, "w1 w2 w3 W4 w250 needle"), (2, docs[5][1]), (3, None), (4, "unknown"), (5, "the cat école"), (None, "w7 w7 w8"), (1, "w9 w9"), (2, docs[5][1])]
    items = spark.createDataFrame(asked, "item_id long, text string")
    grouped = defaultdict(list)
    for item, text in asked:
        grouped[item].append(text)
    expected = ranked(docs + odd, grouped, 7)
    assert {tuple(r) for r in ranked_search.rank_documents(table, items, k=7).collect()} == expected
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 200)
    assert {tuple(r) for r in ranked_search.rank_documents(table, items, k=7).collect()} == expected
    assert ranked_search.rank_documents(table.limit(0), items).count() == 0
    assert ranked_search.rank_documents(table, items.limit(0)).count() == 0


def products(vectors: list[tuple], queries: set, k: int) -> set[tuple]:
    quantised = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    rows = set()
    for q, own in quantised:
        if q in queries:
            best = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in quantised if i != q)[:k]
            rows |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    return rows


@pytest.mark.parametrize("spread", [0.2, 3000.0, 0.001])
def test_largest_products_equal_multiplying_everything(spark, spread, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.normal(size=9) * spread).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[50][1]) for i in range(90)] + [(2000, [0.0] * 9)]
    odd = [(901, None), (902, [None] + [1.0] * 8), (903, [math.nan] * 9), (904, [1.0]), (905, [math.inf] * 9), (906, [1e30] * 9), (None, [1.0] * 9), (950, [])]
    table = spark.createDataFrame([(*v, "clash") for v in vectors + odd], "vec_id long, embedding array<double>, score string").repartition(3)
    ask = (F.col("vec_id") % 50 == 0)
    expected = products(vectors, {i for i, _ in vectors if i % 50 == 0}, 5)
    assert {tuple(r) for r in sliced_search.largest_products(table, ask).collect()} == expected
    monkeypatch.setattr(sliced_search, "QUERY_BYTES", 200)
    monkeypatch.setattr(sliced_search, "BLOCK_ROWS", 64)
    assert {tuple(r) for r in sliced_search.largest_products(table, ask).collect()} == expected


def test_largest_products_of_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, -1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in sliced_search.largest_products(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 128 - 512 * 256)]
    assert sliced_search.largest_products(few, F.lit(False)).count() == 0
    assert sliced_search.largest_products(few.limit(0), F.lit(True)).count() == 0


def divergence(docs: list[tuple], least: int) -> set[tuple]:
    counts, df = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        counts[lang or "", source or ""].update(words(text, False))
        df[lang or ""].update(set(words(text, False)))
    rows = set()
    for lang in df:
        kept = [t for t, n in df[lang].items() if n >= least]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        own[None] = sum(own.values(), Counter())
        p = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[u] for u in kept) + 2 * len(kept)) for t in kept} for s, c in own.items()}

        def price(a, b, t):
            return (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])

        for s in own.keys() - {None}:
            pairs = sorted((-sum(price(s, o, t) for t in kept), o.encode()) for o in own if o not in (s, None))
            terms = sorted((-price(s, None, t), t.encode()) for t in kept if own[s][t] and p[s][t] > p[None][t])[:10]
            rows |= {(lang, s, part, i.decode(), -v, r + 1) for part, found in (("pair", pairs), ("term", terms)) for r, (v, i) in enumerate(found)}
    return rows


def test_source_divergence_equals_pricing_every_word(spark, odd_docs, monkeypatch):
    rng = np.random.default_rng(8)
    docs = [("xx", f"s{int(rng.integers(7))}", " ".join("é" + "abcdefghij"[int(x) % 10] * (1 + int(x) // 10 % 5) for x in rng.zipf(1.4, size=60))) for _ in range(300)]
    docs += [(r.lang, r.source, r.text) for r in odd_docs.collect()] + [("yy", "only", "a b"), ("zz", None, None), ("zz", "b", "c"), (None, None, "d"), ("xx", "s1", "Ab " * 900_000)]
    table = spark.createDataFrame([(*d, 1, "n") for d in docs], "lang string, source string, text string, term int, number string").repartition(4)
    for least in (10, 2):
        assert {tuple(r) for r in source_divergence.source_divergence(table, least).collect()} == divergence(docs, least)
    for name, value in (("SOURCE_BLOCK", 3), ("MOST_WORDS", 8), ("FEWEST_WORDS", 2), ("COUNTED_WORDS", 5)):
        monkeypatch.setattr(source_divergence, name, value)
    assert {tuple(r) for r in source_divergence.source_divergence(table, 2).collect()} == divergence(docs, 2)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0
