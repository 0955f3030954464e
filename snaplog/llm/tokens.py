"""Counting the tokens of byte-level BPE tokenizers.

Most of a text's words are single tokens. Which strings are is proved once, by
encoding the vocabulary itself; these are counted by lookup, and only the rest
goes through the tokenizer's merges.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: How byte-level BPE splits a text before it merges.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Blocks where every Unicode version in use agrees on what is a letter, digit or space.
#: Texts with other characters are split by the tokenizer itself.
SETTLED = regex.compile(r"[\x00-ԯḀ-⁯₠-₿　-ヿ一-龥가-힣]*+")
#: Merged pieces that a worker remembers.
REMEMBERED = 500_000


class PieceCounts(dict):
    """Tokens of a piece: 1 for strings proved to be one token, the rest by merging."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._symbols = ByteLevel(add_prefix_space=False, use_regex=False)
        strings = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]
        encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        super().__init__((s, 1) for s, e in zip(strings, encoded, strict=True) if len(e) == 1)
        self._proved = len(self)

    def __missing__(self, piece: str) -> int:
        if len(self) > self._proved + REMEMBERED:
            for old in list(self)[self._proved:]:
                del self[old]
        [(symbols, _)] = self._symbols.pre_tokenize_str(piece)
        self[piece] = n = len(self._model.tokenize(symbols))
        return n


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer gives them, without begin and end tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._counts = PieceCounts(self._tokenizer)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not SETTLED.fullmatch(text):
            return self._count_others(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(sum(map(self._counts.__getitem__, SPLIT.findall(p))) for p in parts)

    def _count_others(self, text: str) -> int:
        parts = self._special.split(text)
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return len(parts) - 1 + sum(self._counts[p[a:b]] for p in parts if p for _, (a, b) in split(p))


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a whole text; null and empty texts have none.

    ``tokenizer_file`` is a byte-level BPE definition of the ``tokenizers`` library.
    It is read once, here, and sent to the workers. Special tokens written out in a
    text count as one token each, as the library has it by default.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
        counter = TokenCounter(definition)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return counted(text)
