"""BPE against the tokenizers library; packing and token shards by exact round trips."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from orderrisk.llm import bpe, encoding, packing, token_files


def ids_of(path: str, texts: list[str | None]) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_bpe_equals_the_library_and_round_trips(odd_docs, no_docs, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    got = {r["doc_id"]: r for r in bpe.decode_ids(bpe.encode_texts(odd_docs, path), path).collect()}
    for i, (text, ids) in enumerate(zip(odd_texts, ids_of(path, odd_texts))):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert got[i]["text"] == (text or "")
    assert bpe.encode_texts(no_docs, path).count() == 0


def test_every_token_is_packed_once(odd_docs, no_docs, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = packing.pack_documents(odd_docs, path, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] == len(r["ids"]) // 4 > 0
    for i, ids in enumerate(ids_of(path, odd_texts)):
        whole = []
        for start, part in sorted(pieces[i]):
            assert start == len(whole)
            whole += part
        assert whole == [*ids, packing.END_OF_TEXT]
    padding = 0
    for parts in sequences.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= 256
        padding += 0 if filled & (filled - 1) == 0 else 256 - filled
    assert padding < 0.02 * sum(r["length"] for r in rows)
    assert packing.pack_documents(no_docs, path).count() == 0


def test_permutation_fills_the_range():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(token_files.permuted(np.arange(size), size, key=5).tolist()) == list(range(size))
    assert token_files.permuted(np.arange(50), 1000, 1).tolist() != token_files.permuted(np.arange(50), 1000, 2).tolist()


def test_shards_hold_every_sequence_in_its_place(spark, odd_docs, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    total = token_files.write_token_shards(odd_docs, str(tmp_path / "a"), path, key=3, length=64, shard_sequences=100)
    read = lambda first=0: {r["place"]: bytes(r["ids"]) for r in token_files.read_token_shards(spark, str(tmp_path / "a"), 64, 100, first).collect()}
    found = read()
    assert sorted(found) == list(range(total)) and total > 300
    assert sorted(found.values()) == sorted(bytes(r["ids"]) for r in token_files.cut_sequences(odd_docs, path, 64).collect())
    assert read(250) == {p: ids for p, ids in found.items() if p >= 250}


def test_many_new_words_are_learned_in_portions(tokenizers_dir, monkeypatch):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    sizes, learn = [], encoding.WordEncoder._learn
    monkeypatch.setattr(encoding.WordEncoder, "_learn", lambda self, words: (sizes.append(len(words)), learn(self, words)))
    # Words made up for the test, some with marks and some repeated.
    letters = str.maketrans("0123456789", "abcdefghij")
    text = " ".join(f"{i * 7919}".translate(letters) + ("", ",", ".")[i % 3] for i in range(50_000)) + " abc, Abc.\tabc\x0b,\n. a,b "
    assert np.frombuffer(encoding.WordEncoder(encoding.read_vocabulary(path))([text.encode()])[0], "<u4").tolist() == ids_of(path, [text])[0]
    assert sum(sizes) > 40_000 and max(sizes) <= 20_000
