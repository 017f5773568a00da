"""Token ids of a corpus in compact files: canonical Huffman codes in independently readable blocks.

Format (a Parquet folder, so that any Spark reader and store can hold it):

- ``codebook``: ``id``, ``bits`` - the code length of every token id. Codes are
  canonical: sorted by (length, id) and counted up, so lengths are all a reader needs.
- ``segments``: one row per run of about a million ids. ``part`` and ``seq`` put the
  segments in the order of the document ids; ``first`` is the number of ids before the
  segment in its part; ``doc_ids`` (signed 64 bit) and ``lengths`` (unsigned 32 bit) list
  its documents; ``codes`` holds the codes, most significant bit first; ``offsets``
  (unsigned 32 bit) is the bit at which each block of BLOCK ids starts.

Blocks can be decoded on their own. A whole segment is decoded by stepping through
all of its blocks side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import tokens

BLOCK = 256                 # ids between two checkpoints
SEGMENT = 1 << 20           # ids after which a segment is closed
LONGEST_CODE = 16           # bits, more only if the vocabulary needs it
NULL_ID = -(1 << 63)        # stands for a null document id in a segment
SEGMENT_SCHEMA = ("part int, seq int, first bigint, n_tokens bigint, doc_ids binary, lengths binary, "
                  "codes binary, offsets binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    merged, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):                      # each list: the leaves and the last list's pairs, by weight
        merged = np.concatenate([leaves, merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        by_weight = np.argsort(merged, kind="stable")
        merged = merged[by_weight]
        is_leaf.append(by_weight < len(leaves))
    take, found = 2 * len(leaves) - 2, np.zeros(len(leaves), np.int64)
    for leaf in reversed(is_leaf):                    # a code is one bit longer for each list that its leaf is taken from
        n_leaves = int(leaf[:take].sum())
        found[:n_leaves] += 1
        take = 2 * (take - n_leaves)
    lengths[order] = found
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id, given all code lengths."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes, code, before = np.zeros(len(lengths), np.uint64), 0, 0
    by_length = lengths[order]
    for bits in np.unique(by_length).tolist():
        same = order[by_length == bits]
        code <<= bits - before
        codes[same] = np.arange(code, code + len(same), dtype=np.uint64)
        code, before = code + len(same), bits
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as bytes, and the bit offset of every block."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    starts = ends - bits
    words = np.zeros((int(ends[-1]) if len(ids) else 0) // 32 + 2, np.uint64)
    at, shift = starts >> 5, (64 - bits - (starts & 31)).astype(np.uint64)
    placed = codes[ids] << shift                      # a code lies in its 32-bit word and the next
    # each word's codes have different bits, so their sum is their union
    words += np.bincount(at, placed >> np.uint64(32), len(words)).astype(np.uint64)
    words[1:] += np.bincount(at, placed & np.uint64(0xFFFFFFFF), len(words)).astype(np.uint64)[:-1]
    return words.astype(">u4").tobytes(), starts[::BLOCK].astype("<u4")


class Decoder:
    """Looks up the next ``longest`` bits in a table that gives the id and its code length."""

    def __init__(self, lengths: np.ndarray):
        self.longest = int(lengths.max()) if len(lengths) else 1
        self.ids = np.zeros(1 << self.longest, np.uint32)
        self.bits = np.zeros(1 << self.longest, np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        span = 1 << (self.longest - lengths[order])   # canonical codes fill the table in this order
        self.ids[: span.sum()] = np.repeat(order, span)
        self.bits[: span.sum()] = np.repeat(lengths[order], span)

    def unpack(self, codes: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of consecutive blocks that start at ``offsets``."""
        words = np.frombuffer(codes, ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at, out = offsets.astype(np.int64), np.empty((len(offsets), BLOCK), np.uint32)
        mask = (1 << self.longest) - 1
        last = 32 * len(pairs) - 1
        for i in range(BLOCK):
            np.minimum(at, last, out=at)              # the last block may be short
            seen = (pairs[at >> 5] >> (64 - self.longest - (at & 31)).astype(np.uint64)).astype(np.int64) & mask
            out[:, i] = self.ids[seen]
            at += self.bits[seen]
        return out.reshape(-1)[:n]


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, ``width`` bytes an id: 2 where all fit, else 4), each text ended by ``end_id``.

    A null text is an empty one. Every task adds one row without ids, whose ``counts`` say how often each id
    occurred in it; that column is null in the rows of documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, counts = tokens.loaded(tokenizer_path), np.zeros(0, np.int64)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first, end in tokens.slices(texts):
                ids, lengths = tokens.with_end(*tokenizer.encode(texts[first:end]), end_id)
                found = np.bincount(ids, minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
                width = 4 if ids.max() > 0xFFFF else 2
                data, ends = ids.astype(f"<u{width}"), np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, end - first),
                    "width": pa.array([width] * (end - first), pa.int32()),
                    "ids": pa.array([data[b - n:b].tobytes() for b, n in zip(ends, lengths)], pa.binary()),
                    "counts": pa.nulls(end - first, pa.list_(pa.int64()))})
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(1, pa.int64()), "width": pa.nulls(1, pa.int32()), "ids": pa.nulls(1, pa.binary()),
            "counts": pa.array([counts], pa.list_(pa.int64()))})
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, width int, ids binary, counts array<bigint>")


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    width, ids = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("width", "ids"))
    return [np.frombuffer(b, f"<u{w}") for w, b in zip(width, ids)]


def count_ids(tokenized: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus: the sum of what the tasks counted."""
    rows = (tokenized.filter("counts IS NOT NULL").select(F.posexplode("counts").alias("id", "n")).filter("n > 0")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)   # one number for each id of the vocabulary
    counts[rows["id"]] = rows["n"]
    return counts


def write_tokens(tokenized: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write documents' ids to ``path`` in ascending order of their document ids (null first).

    ``tokenized`` comes from :func:`tokenize` and is read three times; give it from a table, not from a tokenizing plan.
    Documents that share an id are all written, one after the other.
    """
    spark = tokenized.sparkSession
    counts = count_ids(tokenized)
    lengths = code_lengths(counts, max(LONGEST_CODE, int(np.count_nonzero(counts)).bit_length()))
    codes = canonical_codes(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id bigint, bits int").coalesce(
        1).write.parquet(f"{path}/codebook")

    def run(batches):
        part, seq, before = TaskContext.get().partitionId(), 0, 0
        held: list[np.ndarray] = []
        names: list[int] = []

        def segment():
            nonlocal seq, before
            ids = np.concatenate(held).astype(np.int64)
            payload, offsets = pack(ids, codes, lengths)
            row = {"part": pa.array([part], pa.int32()), "seq": pa.array([seq], pa.int32()), "first": [before],
                   "n_tokens": [len(ids)], "doc_ids": [np.array(names, "<i8").tobytes()],
                   "lengths": [np.array([len(x) for x in held], "<u4").tobytes()], "codes": [payload],
                   "offsets": [offsets.tobytes()]}
            seq, before = seq + 1, before + len(ids)
            held.clear()
            names.clear()
            return pa.RecordBatch.from_pydict(row)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), _arrays(batch)):
                held.append(ids)
                names.append(NULL_ID if doc_id is None else doc_id)
                size += len(ids)
                if size >= SEGMENT:
                    yield segment()
                    size = 0
        if held:
            yield segment()

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tokenized.filter("counts IS NULL").drop("counts").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(run, SEGMENT_SCHEMA).write.parquet(f"{path}/segments"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 4 bytes an id)."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()   # a row for each id of the vocabulary
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.int64)
    lengths[book["id"]] = book["bits"]
    segments = spark.read.parquet(f"{path}/segments")

    def run(batches):
        decoder = Decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoder.unpack(row["codes"], np.frombuffer(row["offsets"], "<u4"), row["n_tokens"]).astype("<u4", copy=False)
                names = np.frombuffer(row["doc_ids"], "<i8")
                sizes = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(names), row["part"], np.int32)),
                    "doc_id": pa.array(names, mask=names == NULL_ID), "within": row["first"] + ends - sizes,
                    "ids": pa.array([ids[b - n:b].tobytes() for b, n in zip(ends, sizes)], pa.binary())})

    per_part = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))     # a row for each part file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    docs = segments.mapInArrow(run, "part int, doc_id bigint, within bigint, ids binary")
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "ids")
