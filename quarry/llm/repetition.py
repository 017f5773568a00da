"""Stretches of a text that repeat with a fixed period, such as a sentence said over and over.

Texts are sequences of words. Those of a batch lie in one array, parted by numbers that occur once, with one
suffix array over all of them. A run of period q and four periods or more contains a whole block of the next
power of two, L >= q, that starts at a multiple of L, and inside the run that block occurs again exactly q words further on or
back. So for every such block the nearest other occurrences are looked up: a block's occurrences are an
interval of the suffix array, and a wavelet matrix over the array gives the next larger or smaller text position in it. The step between
them is the candidate period, which is then extended to both sides as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"


class Suffixes:
    """A suffix array, and after each doubling the start of every position's group in it.

    ``groups[k][i]`` is where the suffixes that agree with suffix i in 2**k symbols start in the array, ``sizes[k][i]`` how
    many there are. Symbols behind the end differ from all others.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        in_order = symbols[self.order]
        group = np.empty(n, np.int64)
        opens = np.append(True, in_order[1:] != in_order[:-1])[:n]
        group[self.order] = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
        self.groups, self.sizes = [group], [np.bincount(group, minlength=n)[group]]
        width = 1
        while width < longest:
            places = np.flatnonzero(self.sizes[-1][self.order] > 1)       # only groups of several are parted further
            items = self.order[places]
            behind = np.where(items + width < n, group[np.minimum(items + width, n - 1)], -1)
            by = np.lexsort((behind, group[items]))
            items, behind = items[by], behind[by]
            self.order[places] = items
            old, group = group[items], group.copy()
            opens = np.append(True, (old[1:] != old[:-1]) | (behind[1:] != behind[:-1]))[: len(items)]
            group[items] = np.maximum.accumulate(np.where(opens, places, 0))
            self.groups.append(group)
            self.sizes.append(np.bincount(group, minlength=n)[group])
            width *= 2

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols agree from ``a`` and ``b`` on, or right before them with ``back``."""
        n, total = len(self.order), np.zeros(len(a), np.int64)
        going = np.ones(len(a), bool)
        top = len(self.groups) - 1
        while going.any():                                                # whole blocks of the widest kind, then smaller ones
            going &= self._equal(top, a, b, total, back, n)
            total[going] += 1 << top
        for k in range(top - 1, -1, -1):
            total[self._equal(k, a, b, total, back, n)] += 1 << k
        return total

    def _equal(self, k: int, a: np.ndarray, b: np.ndarray, total: np.ndarray, back: bool, n: int) -> np.ndarray:
        width = 1 << k
        x, y = (a - total - width, b - total - width) if back else (a + total, b + total)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + width <= n)
        return inside & (self.groups[k][np.where(inside, x, 0)] == self.groups[k][np.where(inside, y, 0)])


class WaveletMatrix:
    """The numbers of an array bit by bit, highest first, each level dealt into zeros and ones."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(values.max(initial=0)).bit_length(), 1)
        self.ones, self.zeros = [], []                                    # ones before each place; zeros of a level
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.ones.append(np.append(0, np.cumsum(one)).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
        """How many values at places ``low`` to ``high`` (without) are less than ``x``."""
        low, high, x = (a.astype(np.int32) for a in (low, high, x))
        found = np.zeros(len(x), np.int32)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            a, b = ones[low], ones[high]
            one = (x >> (self.bits - 1 - level) & 1).astype(bool)
            found += np.where(one, (high - b) - (low - a), 0)
            low, high = np.where(one, a + np.int32(zeros), low - a), np.where(one, b + np.int32(zeros), high - b)
        return found

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest value (from 0) at places ``low`` to ``high`` (without)."""
        low, high, n = (a.astype(np.int32) for a in (low, high, n))
        value = np.zeros(len(n), np.int32)
        for ones, zeros in zip(self.ones, self.zeros):
            a, b = ones[low], ones[high]
            n_zeros = (high - b) - (low - a)
            one = n >= n_zeros
            n = np.where(one, n - n_zeros, n)
            low, high = np.where(one, a + np.int32(zeros), low - a), np.where(one, b + np.int32(zeros), high - b)
            value = value << 1 | one
        return value


def runs_of(symbols: np.ndarray, longest: int, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """``start``, ``length`` and ``period`` of all runs in texts of at most ``longest`` symbols, by start and period.

    ``periods`` has to be four or more: shorter runs need not hold a whole block.
    """
    if periods < LEAST_PERIODS:
        raise ValueError(f"runs of fewer than {LEAST_PERIODS} periods aren't found")
    suffixes = Suffixes(symbols, max(longest // periods, 1))
    matrix, found = None, [np.zeros((0, 3), np.int64)]
    for k, (group, size) in enumerate(zip(suffixes.groups, suffixes.sizes)):
        width = 1 << k
        at = np.arange(0, len(symbols), width)
        at = at[size[at] > 1]                                             # blocks that occur again
        if not len(at):
            continue
        matrix = matrix or WaveletMatrix(suffixes.order)
        low, high = group[at], group[at] + size[at]
        rank = matrix.below(low, high, at)                                # a block's own place among its occurrences
        for step in (1, -1):
            other = (rank + step >= 0) & (rank + step < high - low)
            a = at[other]
            period = np.abs(matrix.nth(low[other], high[other], rank[other] + step).astype(np.int64) - a)
            near = (period <= width) & (2 * period > width)
            a, period = a[near], period[near]
            if step < 0:
                a = a - period
            start = a - suffixes.common(a, a + period, back=True)
            length = a + suffixes.common(a, a + period) + period - start
            whole = length >= np.maximum(least, periods * period)
            found.append(np.stack([start, length, period], axis=1)[whole])
    return np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _collapsed(docs: pa.Array, texts: list[str]) -> pa.RecordBatch:
    spaced = pc.replace_substring_regex(pa.array(texts, pa.large_string()), r"[\x09-\x0D]", " ")
    cut = pc.split_pattern(spaced, " ")
    coded = cut.flatten().dictionary_encode()
    words, codes = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), cut.value_lengths().to_numpy())
    full = np.append(words != "", True)[codes]                            # white space at an edge or in a row leaves empty words
    codes, doc = codes[full], doc[full]
    sizes = np.bincount(doc, minlength=len(texts))
    ends = np.cumsum(sizes)
    symbols = np.insert(codes, ends, len(words) + np.arange(len(texts)))  # each text is followed by a number of its own
    runs = runs_of(symbols, int(sizes.max(initial=0)))
    owner = np.searchsorted(ends + np.arange(len(texts)), runs[:, 0])
    runs[:, 0] -= owner                                                   # places without the numbers between texts
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    runs[:, 0] -= (ends - sizes)[owner]
    left = np.append(0, np.cumsum(np.bincount(doc[kept], minlength=len(texts))))
    each = pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(words, pa.string()).take(pa.array(codes[kept])))
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))).astype(np.int32)
    fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
    return pa.RecordBatch.from_pydict({"doc_id": docs, "n_words": pa.array(sizes), "runs": pa.ListArray.from_arrays(pa.array(offsets), fields),
                                       "text": pc.binary_join(each, " ")})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its ``text`` with only the first period of each run.

    A run is a stretch of words with smallest period q that has four periods and six words or more and can't be extended; words
    are parted by ASCII white space and joined by one space again. ``runs`` are ordered by start, then period. A
    word goes if any run holds it behind that run's first period. A null text is an empty one, without runs; repeated
    rows each give their row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first, end in slices(texts):
                yield _collapsed(batch.column(0).slice(first, end - first), texts[first:end])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, RUNS_SCHEMA)
