"""Exact copies against a plain grouping of whole texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderrisk.llm.exact_copies import block_mark, exact_copies


def plain_copies(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    groups = defaultdict(list)
    for at, (doc_id, text) in enumerate(rows):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id, at))
    out = []
    for packed, members in groups.items():
        first = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(packed.encode()).hexdigest()
        stays = [m[:3] == first[:3] and m is first for m in members]
        out += [(m[2], first[2], len(members), kept, digest) for m, kept in zip(members, stays)]
    return sorted(out, key=repr)


def found(docs, **settings) -> list[tuple]:
    return sorted((tuple(r) for r in exact_copies(docs, **settings).collect()), key=repr)


@pytest.mark.parametrize("block_bytes", [7, 2048])
def test_groups_equal_whole_texts(spark, odd_texts, block_bytes):
    # Long texts that differ in one place, in their order or in their length only; spacing does not count.
    base = [f"w{i}" for i in range(60)]
    texts = [*odd_texts[:9], " ".join(base), "".join(base), "\n".join(base), " ".join(base[::-1]), " ".join([*base[:40], "x", *base[41:]]),
             " ".join(base) * 2, " ".join(base * 2), "abcdefg" * 2, "abcdefg" * 3, "abcdefg", "\x0b\x0c"]
    rows = [*enumerate(texts), (3, "one"), (None, "one"), (None, "only here"), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in rows], "doc_id long, text string, name string, row int").repartition(3)
    assert found(docs, block_bytes=block_bytes) == plain_copies(rows)


def test_long_texts_and_empty_table(spark, odd_docs, no_docs, odd_texts):
    assert found(odd_docs) == plain_copies(list(enumerate(odd_texts)))
    assert exact_copies(no_docs).count() == 0


def test_blocks_that_share_a_mark_stay_apart(spark):
    texts = ["aaaabbbb", "aaaacccc", "bbbbaaaa", "aaaa bbbb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tried = []

    def weak(salt, block):  # all blocks of one size look alike at first
        tried.append(salt)
        return block_mark(salt, block) if salt else F.octet_length(block)

    assert found(docs, block_bytes=4, mark=weak) == plain_copies(list(enumerate(texts)))
    assert {0, 1} <= set(tried)
