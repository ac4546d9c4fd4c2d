"""Token ids of whole texts, a batch of texts at a time.

A tokenizer that lower-cases, drops white space and never joins letters with the punctuation beside
them gives a word the same ids wherever it stands. For such a tokenizer, texts are cut into words
and each different word is encoded once per Python worker. Other tokenizers get the whole texts.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tamis.llm.words import WHITESPACE, hash_spans, text_bytes

# Kinds of bytes. A text is cut at white space and between a letter and a sign, whose kinds add up
# to 3. Apostrophes and all but ASCII stay with their neighbours.
SPACE, LETTER, SIGN, STICKY = 0, 1, 2, 8
KINDS = np.full(256, STICKY, np.uint8)
KINDS[:128] = SIGN
KINDS[[b for b in range(128) if chr(b).isalpha()]] = LETTER
KINDS[ord("'")] = STICKY
KINDS[list(WHITESPACE)] = SPACE

# The split pattern and normalizer of tokenizers whose texts may be cut so.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
# Words remembered by a Python worker; the memory is dropped and refilled beyond it.
REMEMBERED = 3_000_000


def encodes_by_word(definition: dict) -> bool:
    """Whether texts may be cut into words without changing their ids."""
    steps = [s.get("type") for s in (definition.get("normalizer") or {}).get("normalizers", [])]
    splits = (definition.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    return (steps == NORMALIZERS and splits[0].get("pattern") == {"Regex": WORDS}
            and splits[0].get("invert") is True and not definition.get("post_processor"))


class IdEncoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False).ids`` does."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = encodes_by_word(json.loads(definition))
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[tuple[int, bytes]]) -> None:
        """Encode new words and remember their ids."""
        model, found, other = self.tokenizer.model, {}, []
        for number, (_, word) in enumerate(words):
            if word.isalpha():  # of bytes: only ASCII letters, which make one piece
                found[number] = [t.id for t in model.tokenize(word.decode().lower())]
            else:
                other.append(number)
        encoded = self.tokenizer.encode_batch_fast([words[i][1].decode() for i in other],
                                                   add_special_tokens=False)
        found |= {i: e.ids for i, e in zip(other, encoded)}
        new = [found[i] for i in range(len(words))]
        first = len(self.bounds) - 1
        self.known.update((h, first + i) for i, (h, _) in enumerate(words))
        ends = np.cumsum([len(x) for x in new]) + self.bounds[-1]
        self.bounds = np.concatenate([self.bounds, ends])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in new for i in x), np.uint32)])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        kinds = KINDS[data]
        before = np.concatenate([[np.uint8(SPACE)], kinds[:-1]]) if len(kinds) else kinds
        begins = (kinds != SPACE) & ((before == SPACE) | (before + kinds == LETTER + SIGN))
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = kinds[edges] != SPACE
        stops = kinds != SPACE
        stops[:-1] &= (kinds[1:] == SPACE) | begins[1:]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        numbers, words = pd.factorize(hash_spans(data, starts, ends))
        rows = list(map(self.known.get, words.tolist()))
        if None in rows:
            if len(self.known) > REMEMBERED:
                self._forget()
                rows = [None] * len(rows)
            first = np.empty(len(words), np.int64)
            first[numbers[::-1]] = np.arange(len(numbers) - 1, -1, -1)
            self._learn([(int(words[i]), data[starts[first[i]]:ends[first[i]]].tobytes())
                         for i, row in enumerate(rows) if row is None])
            rows = list(map(self.known.get, words.tolist()))
        rows = np.array(rows, np.int64)[numbers] if len(numbers) else np.empty(0, np.int64)
        begin, length = self.bounds[rows], self.bounds[rows + 1] - self.bounds[rows]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(begin - total[:-1], length) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin and end; NULL is empty."""
        texts = pc.fill_null(texts, "")
        whole = np.full(len(texts), not self.by_word)
        for token in self.added:  # the library takes these out of a text first
            whole |= pc.match_substring(texts, token).to_numpy(False)
        if not whole.any():
            return self._encode_words(texts)
        ids, bounds = self._encode_words(pc.if_else(pa.array(whole), "", texts))
        parts = np.split(ids, bounds[1:-1])
        for i in np.flatnonzero(whole):
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids,
                                np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_ENCODERS: dict[str, IdEncoder] = {}


def worker_encoder(definition: str) -> IdEncoder:
    """The encoder of this Python process, so that later tasks keep what it has encoded."""
    if definition not in _ENCODERS:
        _ENCODERS[definition] = IdEncoder(definition)
    return _ENCODERS[definition]
