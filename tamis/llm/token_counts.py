"""Token counts of whole texts under a byte-level BPE tokenizer.

Most pre-tokens of running text are single tokens. ``whole_tokens`` proves once, before any
text is read, which vocabulary strings the tokenizer encodes alone as one token. Counting then
looks pre-tokens up in that set and runs the BPE merges only for the rest. Texts are cut where
a single space stands between two other characters: no pre-token spans such a cut, so the count
of a piece never depends on its neighbours and repeated pieces are counted once per worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# A space beside other white space: such texts are cut with CUT instead of a plain split.
UNEVEN = re.compile(r"\s |\s$| \s|^\s")
CUT = re.compile(r"(?<=\S) (?=\S)")
# Pieces remembered by a Python worker; the memory is dropped and refilled beyond it.
REMEMBERED = 1_000_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings (in the byte-level alphabet) that the merges turn into one token."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return frozenset(t for t in tokenizer.get_vocab(with_added_tokens=False)
                     if t not in special and len(tokenizer.model.tokenize(t)) == 1)


class TokenCounter:
    """Counts tokens of texts as ``tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: str, whole: frozenset[str] | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        self.known = dict.fromkeys(whole or whole_tokens(self.tokenizer), 1)
        self.merged: dict[str, int] = {}
        self.counts: dict[str, int] = {}

    def piece(self, text: str) -> int:
        total = 0
        for token, _ in self.split(text):
            n = self.known.get(token) or self.merged.get(token)
            if n is None:
                n = self.merged[token] = len(self.merge(token))
            total += n
        return total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):  # the library cuts these out of the text first
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        first, *rest = CUT.split(text) if UNEVEN.search(text) else text.split(" ")
        total, counts = self.piece(first), self.counts
        for piece in rest:
            n = counts.get(piece)
            if n is None:
                n = counts[piece] = self.piece(" " + piece)
            total += n
        if len(counts) > REMEMBERED or len(self.merged) > REMEMBERED:
            counts.clear()
            self.merged.clear()
        return total


_COUNTERS: dict[str, TokenCounter] = {}


def worker_counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    """The counter of this Python process, so that later tasks keep what it has counted."""
    if definition not in _COUNTERS:
        _COUNTERS[definition] = TokenCounter(definition, whole)
    return _COUNTERS[definition]


def _check(definition: dict) -> None:
    steps = definition.get("pre_tokenizer") or {}
    if (definition.get("normalizer") or definition.get("post_processor")
            or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space")
            or not steps.get("use_regex", True)):
        raise ValueError("a byte-level BPE tokenizer without normalizer, prefix space or "
                         "post-processor is needed")


def count_tokens(documents: DataFrame, tokenizer_path: str, text: str = "text",
                 column: str = "n_tokens") -> DataFrame:
    """``documents`` with the number of tokens of each whole text in ``column``.

    NULL and empty texts have 0 tokens. No special tokens are added; their strings inside a
    text count as the tokenizer's library counts them. An existing ``column`` is replaced. The
    definition and the proven vocabulary travel to the tasks, so only the caller needs the file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    _check(json.loads(definition))
    shared = documents.sparkSession.sparkContext.broadcast(
        (definition, whole_tokens(Tokenizer.from_str(definition))))

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = worker_counter(*shared.value).count
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return documents.withColumn(column, tokens(F.col(text)))
