"""Ranked search against scores computed for every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderrisk.llm import lexical_search
from orderrisk.llm.lexical_search import ImpactLists, rank_documents


def plain_terms(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def plain_ranking(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    terms = [(i, Counter(plain_terms(t))) for i, t in docs]
    count, total = sum(1 for _, c in terms if c), sum(c.total() for _, c in terms)
    holding = Counter(t for _, c in terms for t in c)
    asked: dict = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(plain_terms(text))
    out = []
    for item_id, wanted in asked.items():
        scored = []
        for doc_id, c in terms:
            m = 10 + (90 * c.total() * count // total if total else 0)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_all_pairs(spark, monkeypatch, odd_texts, small):
    if small:  # several blocks of items and several shards a task
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 40)
        monkeypatch.setattr(lexical_search, "SHARD_DOCS", 16)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["École", "ÉCOLE", "naïve", "X1"]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.12)), 63)] for _ in range(n))
    texts = [*odd_texts, *(draw(rng.randint(1, 60)) for _ in range(250)), *["w1 w2, w3; W4!"] * 30]
    docs = [*enumerate(texts), (20, texts[20]), (None, "w1 w2 w3 w4")]
    items = [(i, draw(8)) for i in range(20)] + [(30, None), (31, "?!"), (32, "unseen"), (33, "w1"), (33, "w2 w2"), (None, "w5 one"), (34, "w1 w2 w3 w4"), (35, odd_texts[-1])]
    got = rank_documents(spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item_id string, score int").repartition(3),
                         spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, doc_id int"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_ranking(docs, items)


@pytest.mark.parametrize("first_read", [1, 64])
def test_sorted_reads_find_the_best(monkeypatch, first_read):
    monkeypatch.setattr(lexical_search, "FIRST_READ", first_read)
    rng = np.random.default_rng(2)
    for n in (1, 9, 400):
        impacts = rng.integers(1, 30, (6, n)) * (rng.random((6, n)) < [[0.02], [0.1], [0.3], [0.6], [0.9], [1]])
        terms, docs = np.nonzero(impacts)
        ids = rng.permutation(n)
        lists = ImpactLists(ids, docs, terms, impacts[terms, docs])
        for weights in ([9, 7, 5, 3, 2, 1], [0, 0, 0, 0, 1, 0], [100, 1, 1, 1, 1, 1]):
            scores = np.array(weights) @ impacts
            want = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if s > 0)[:10]
            found, gained = lists.top([*enumerate(weights), (99, 5)], 10)
            assert list(zip((-gained).tolist(), found.tolist())) == want


def test_empty_tables(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "one word")], "item_id long, text string")
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(odd_docs, items.limit(0)).count() == 0
