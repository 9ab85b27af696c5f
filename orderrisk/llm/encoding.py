"""Token ids of whole texts through a word cache, for tokenizers that treat white space as a boundary."""

from __future__ import annotations

import os
import re
from collections.abc import Collection
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words kept per Python worker; about 200 bytes each. The first ones met stay, which include all frequent words.
# With the new words of one slice, they fit into a table of 2^20 places; the next size takes twice the memory.
CACHED_WORDS = 660_000
# Words learned at once; the tokenizer's notes on them take far more memory than their ids.
LEARNED_WORDS = 20_000
# Western European letters, perhaps closed by a comma or full stop: one word for any split pattern. The letter is looked
# for last, as marks are rare.
CLOSING_MARK = re.compile(rb"[,.](?=[ \n])(?<=[A-Za-z].)")
# All ASCII white space as spaces.
SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")


def read_vocabulary(path: str) -> str:
    """A tokenizer file as text, read once where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts word by word, asking the tokenizer only for words that are not cached.

    Words are the runs between ASCII white space. This equals encoding the whole text when the tokenizer drops
    white space and never joins two words into one token. Ids come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, vocabulary: str, keep: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        ends = [i for token, i in self.tokenizer.get_vocab(False).items() if token.endswith("</w>")]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[ends] = True
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.folds_case = '"Lowercase"' in vocabulary
        self.keep = keep
        self.known: dict[bytes, bytes] = {b"": b""}

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        split = pc.split_pattern(pa.array([self._folded(t).translate(SPACES) for t in texts], pa.large_binary()), b" ")
        # Each different word is looked up once; words next to more white space are empty and have no ids.
        words = split.flatten().dictionary_encode()
        different, place = words.dictionary.to_pylist(), words.indices.to_numpy()
        new = [w for w in different if w not in self.known]
        for at in range(0, len(new), LEARNED_WORDS):
            self._learn(new[at:at + LEARNED_WORDS])
        found = list(map(self.known.__getitem__, different))
        if len(self.known) > self.keep:
            for word in new:
                del self.known[word]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first = np.cumsum(size) - size
        own = size[place]
        ends = np.concatenate([[0], np.cumsum(own)])
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(first[place] - ends[:-1], own) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [ids[start:end] for start, end in zip(bounds, bounds[1:])]

    def _folded(self, text: bytes) -> bytes:
        """The text with fewer different words: in lower case where the tokenizer does the same, closing marks set apart.

        Texts that hold special tokens, or would in lower case, stay as they are.
        """
        low = text.lower() if self.folds_case else text
        return text if any(s in low for s in self.special) else CLOSING_MARK.sub(rb" \g<0>", low)

    def _learn(self, words: Collection[bytes]) -> None:
        """Cache the ids of new words; plain ones, with or without a closing comma or full stop, in a single call."""
        known = self.known
        found = [PLAIN_WORD.fullmatch(w.decode("utf-8", "replace")) for w in words]
        self._one_by_one({w for w, m in zip(words, found) if not m} | ({b",", b"."} - known.keys()))
        plain = list({m[1] for m in found if m})
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) != len(plain):  # a vocabulary that does not mark word ends
            return self._one_by_one(words)
        flat = ids.tobytes()
        cut = dict(zip(plain, map(flat.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))
        tails = {"": b"", ",": known[b","], ".": known[b"."]}
        known.update((w, cut[m[1]] + tails[m[2]]) for w, m in zip(words, found) if m)

    def _one_by_one(self, words: Collection[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        for word, encoded in zip(words, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker, so its cache serves all tasks that the worker runs."""
    return WordEncoder(vocabulary)
