"""Pack documents into training windows with the sum-of-squares rule.

Every task packs its own documents as they arrive. A level array counts the open
windows at each fill level; a document goes to the level that leaves the smallest sum
of squared counts, which keeps windows of many different levels open, so that a later
document is likely to fit one exactly. Text longer than a window is cut into full
windows first. When the input ends, the emptiest open windows are cut up to fill the
fullest ones, and what is then left over becomes windows of 1, 2, 4, ... tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import tokens

WINDOW = 2048
PIECE_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Packer:
    """Windows of ``size`` ids made of pieces (document, start, ids in the document, ids)."""

    def __init__(self, size: int = WINDOW):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)                   # open windows at each level
        self.open: list[list[list[tuple]]] = [[] for _ in range(size + 1)]
        self.full: list[list[tuple]] = []                            # windows that are ready to leave

    def level_for(self, n: int) -> int:
        """The level whose window takes ``n`` more ids with the smallest sum of squared counts; 0: a new window.

        Of equally good levels the fullest is taken.
        """
        here, after = self.counts[: self.size - n + 1], self.counts[n:]
        change = 2 * (after - here) + 2
        change[-1] = 1 - 2 * here[-1]                                # a full window is no longer counted
        change[0] = 2 * after[0] + 1 if n < self.size else 0
        change[1:][here[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self.full.append([(doc_id, start, len(ids), ids[start:start + self.size])])
        if rest := len(ids) - whole:
            level = self.level_for(rest)
            window = self.open[level].pop() if level else []
            window.append((doc_id, whole, len(ids), ids[whole:].copy()))
            if level:
                self.counts[level] -= 1
            if level + rest == self.size:
                self.full.append(window)
            else:
                self.open[level + rest].append(window)
                self.counts[level + rest] += 1

    def close(self) -> None:
        """Fill the fullest open windows from the emptiest; cut the last one at powers of two."""
        windows = [(level, w) for level, ws in enumerate(self.open) for w in ws]
        loose: list[tuple] = []                                      # pieces of windows that were taken apart
        first, last = 0, len(windows) - 1
        while first <= last:
            level, window = windows[last]
            last -= 1
            while level < self.size and (loose or first <= last):
                if not loose:
                    loose = windows[first][1]
                    first += 1
                level += self._move(loose, window, self.size - level)
            if level == self.size:
                self.full.append(window)
            else:
                loose = window
        left = sum(len(p[3]) for p in loose)
        while left:
            window, n = [], min(self.size, 1 << (left.bit_length() - 1))
            left -= n
            while n:
                n -= self._move(loose, window, n)
            self.full.append(window)

    @staticmethod
    def _move(pieces: list[tuple], window: list[tuple], room: int) -> int:
        doc_id, start, n, ids = pieces.pop()
        if len(ids) > room:
            pieces.append((doc_id, start + room, n, ids[room:]))
            ids = ids[:room]
        window.append((doc_id, start, n, ids))
        return len(ids)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its window, and its ids.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); each text is ended by ``end_id``. Every id lies
    in exactly one piece. ``ids`` are little-endian with 4 bytes each. Windows are numbered within each
    task, so give a plan whose rows come in the same order when a task is repeated, such as a table scan.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = tokens.loaded(tokenizer_path), Packer(window)
        next_id = TaskContext.get().partitionId() << 36

        def ready() -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for pieces in packer.full:
                offset = 0
                for doc_id, start, n, ids in pieces:
                    rows.append((doc_id, start, n, next_id, offset, ids.astype("<u4", copy=False).tobytes()))
                    offset += len(ids)
                next_id += 1
            packer.full.clear()
            names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
            types = [pa.int64()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], names)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for first, end in tokens.slices(texts):
                ids, lengths = tokens.with_end(*tokenizer.encode(texts[first:end]), end_id)
                for doc_id, own in zip(doc_ids[first:end], np.split(ids, np.cumsum(lengths)[:-1])):
                    packer.add(doc_id, own)
                yield ready()
        packer.close()
        yield ready()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECE_SCHEMA)
