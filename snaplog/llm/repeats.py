"""Periodic runs: stretches of a text in which the same words come round again and again.

Recompression turns the words of a batch of texts into a run-length grammar: in turn,
blocks of one symbol and then pairs of symbols are replaced by new symbols, until one
symbol a text is left. As equal stretches are compressed alike, the grammar tells how far
two places of a text agree by climbing to the largest symbols they share and down again.
Every run of period ``q`` covers two places ``q`` apart on a grid that gets coarser with
``q``, so a few such questions for each word find all runs with their exact ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words compressed together, unless one text has more, and places compared together.
BATCH_WORDS, BATCH_PLACES = 250_000, 1_000_000

RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
REPEATS = T.StructType().add("runs", T.ArrayType(RUN)).add("collapsed", "string")


class Level(NamedTuple):
    """One round of compression, by position in the symbols that it started from."""

    symbols: np.ndarray
    #: Equal symbols from here to the end of the block.
    run: np.ndarray
    #: The symbol of the next level that covers this one.
    parent: np.ndarray
    #: For each symbol of the next level, the first one that it covers.
    first: np.ndarray

    def mirrored(self) -> Level:
        """The same round for the text read backwards."""
        n, above = len(self.symbols), len(self.first)
        past = np.append(self.first[1:], n)
        within = np.arange(n) - self.first[self.parent] + 1 if self.run.max(initial=1) > 1 else self.run
        return Level(self.symbols[::-1], within[::-1], above - 1 - self.parent[::-1], n - past[::-1])


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of texts that each end in a negative symbol of their own."""
    levels, coins, blocks = [], np.random.default_rng(0), True
    while True:
        n, top = len(symbols), int(symbols.max(initial=0)) + 1
        inner = (symbols[1:] >= 0) & (symbols[:-1] >= 0)
        if blocks:
            joined = symbols[1:] == symbols[:-1]
        else:
            # Only a symbol of the left half followed by one of the right half makes a pair.
            left = (coins.random(top) < 0.5)[np.maximum(symbols, 0)]
            joined = left[:-1] & ~left[1:] & inner
        first = np.flatnonzero(np.append(True, ~joined))
        size = np.diff(first, append=n)
        parent = np.repeat(np.arange(len(first)), size)
        run = (first + size)[parent] - np.arange(n) if blocks else np.ones(n, dtype=np.int64)
        levels.append(Level(symbols, run, parent, first))
        if not inner.any():
            return levels
        head = symbols[first]
        second = size if blocks else np.where(size == 2, symbols[np.minimum(first + 1, n - 1)] + 1, 0)
        names, _ = pd.factorize(head * (max(n, top) + 1) + second)
        symbols, blocks = np.where(head < 0, head, names), not blocks


def agreement(levels: Sequence[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many symbols from ``x`` and ``y`` on are equal, for many pairs of different places of one text."""
    x, y, start = x.copy(), y.copy(), x
    live, stopped = np.arange(len(x)), []
    for level in levels:
        a, b = x[live], y[live]
        same = level.symbols[a] == level.symbols[b]
        whole = (level.first[level.parent[a]] == a) & (level.first[level.parent[b]] == b)
        left_a, left_b = level.run[a], level.run[b]
        step = np.where(same & ~whole, np.minimum(left_a, left_b), 0)
        up = same & (whole | (left_a == left_b))
        a, b = a + step, b + step
        stopped.append(live[~up])
        x[live], y[live] = np.where(up, level.parent[a], a), np.where(up, level.parent[b], b)
        live = live[up]
    live = stopped.pop()
    for level, more in zip(reversed(levels[:-1]), reversed(stopped), strict=True):
        a, b = level.first[x[live]], level.first[y[live]]
        step = np.where(level.symbols[a] == level.symbols[b], np.minimum(level.run[a], level.run[b]), 0)
        x[live], y[live] = a + step, b + step
        live = np.append(live, more)
    return x - start


def places(sizes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods, such that every run covers a position and the one a period later."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # A run of the least length has this many places whose partner lies in it, too.
    stride = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    count = -(-(sizes[text] - period) // stride)
    group = np.cumsum(count) // BATCH_PLACES
    for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(group)) + 1):
        of = np.repeat(part, count[part])
        step = np.arange(len(of)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        yield offsets[text[of]] + step * stride[of], period[of]


def find_runs(texts: Sequence[Sequence[str]]) -> list[np.ndarray]:
    """The runs of each text, given as its words, as rows ``start, length, period`` in order."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    names, _ = pd.factorize(np.array([w for t in texts for w in t], dtype=object))
    # A symbol that nothing equals stands before the first text and after each.
    ends = np.cumsum(sizes + 1)
    offsets = ends - sizes
    symbols = np.empty(ends[-1] + 1, dtype=np.int64)
    marks = np.append(0, ends)
    symbols[marks] = -1 - np.arange(len(marks))
    symbols[np.delete(np.arange(len(symbols)), marks)] = names

    levels = compress(symbols)
    backwards = [level.mirrored() for level in levels]
    found = [np.empty((0, 3), dtype=np.int64)]
    for at, period in places(sizes, offsets):
        equal = symbols[at] == symbols[at + period]
        at, period = at[equal], period[equal]
        after = agreement(levels, at, at + period)
        before = agreement(backwards, len(symbols) - at, len(symbols) - at - period)
        length = before + after + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([at - before, length, period], axis=1)[long])
    # Multiples of a period find the same stretch; its smallest period sorts first.
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], offsets)
    return [part - [offset, 0, 0] for part, offset in zip(np.split(runs, bounds[1:]), offsets, strict=True)]


def collapse(words: Sequence[str], runs: np.ndarray) -> str:
    """The text with one period of each run."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    return " ".join(w for w, drop in zip(words, repeated, strict=False) if not drop)


def _batches(texts: pd.Series) -> Iterator[list[list[str]]]:
    batch, size = [], 0
    for text in texts:
        words = WORD.findall(text or "")
        if batch and size + len(words) > BATCH_WORDS:
            yield batch
            batch, size = [], 0
        batch.append(words)
        size += len(words)
    if batch:
        yield batch


@F.pandas_udf(REPEATS)
def _repeats(texts: pd.Series) -> pd.DataFrame:
    rows = [(list(map(tuple, runs.tolist())), collapse(words, runs))
            for batch in _batches(texts) for words, runs in zip(batch, find_runs(batch), strict=True)]
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def repeats(text: Column) -> Column:
    """The periodic runs of a text and the text without the repetitions.

    A run is a stretch of words whose smallest period is ``period``, of at least 24 words and
    three periods, that can't be extended either way. ``runs`` lists ``start, length, period``
    in words, by start and then period. ``collapsed`` has the words joined by single spaces,
    but only the first period of each run. Words are separated by ASCII white space and
    compared exactly. Null and empty texts have no runs and an empty ``collapsed``. One text
    is searched by one task, in memory of some 200 bytes a word.
    """
    return _repeats(text)
