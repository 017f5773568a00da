"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A BK-tree files each fingerprint under its parent by their distance in bits. To find
everything within a radius of a query, only children whose distance to the parent is
within the radius of the query's own distance have to be visited.

One tree over the corpus would make every search longer as the corpus grows. Instead
fingerprints are cut into ``max_bits + 2`` blocks: two that differ in ``max_bits`` bits or
fewer agree in at least two blocks. So each pair of blocks and their values names a
shard, every link lies inside some shard, and Spark brings a shard's distinct
fingerprints to one task, which builds and searches the trees of its shards together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import component_roots
from quarry.llm.tokens import slices
from quarry.session import checkpoint_root

SHARD = 200_000       # distinct fingerprints in a shard, above which it is dealt out in parts
ROWS_AT_ONCE = 400_000
VISITS_AT_ONCE = 1_000_000


def fingerprints_of(texts: list[str], shingle: int = 3) -> np.ndarray:
    """The SimHash of each text as unsigned 64-bit numbers.

    Words are separated by ASCII white space and A-Z lower-cased. A shingle's hash is XXH64 with
    seed 42; a bit is set if over half of all shingles, repeats included, have it set. A text with fewer words
    than a shingle is one shingle; one without words gives 0.
    """
    shingles, sizes = [], []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        own = list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) or ([b" ".join(words)] if words else [])
        shingles.append(own)
        sizes.append(len(own))
    n = sum(sizes)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(shingles), repeat(42)), np.uint64, n)
    out, sizes = np.zeros(len(texts), np.uint64), np.array(sizes, np.int64)
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    for bit in range(64 if len(full) else 0):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
        out[full] |= (2 * ones > sizes[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``simhash`` (the 64 bits as a bigint) of every document; a null text is an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = [fingerprints_of(texts[a:b], shingle) for a, b in slices(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))], ["doc_id", "simhash"])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, simhash bigint")


class Forest:
    """BK-trees of many shards: every fingerprint is a node, each shard's first one its root."""

    def __init__(self, shards: np.ndarray, values: np.ndarray):
        """``shards`` is sorted; a shard's ``values`` are distinct."""
        self.values = values
        items = np.arange(len(values))
        opens = np.append(True, shards[1:] != shards[:-1])[: len(values)]
        self.roots = np.maximum.accumulate(np.where(opens, items, 0))
        items = items[~opens]
        parents, edges, children = self.roots[items], [], []
        while len(items):
            edge = parents * 65 + np.bitwise_count(values[items] ^ values[parents])
            used, first, of = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(used)
            children.append(items[first])
            rest = np.ones(len(items), bool)
            rest[first] = False
            parents, items = items[first][of][rest], items[rest]
        edges = np.concatenate([*edges, np.zeros(0, np.int64)])
        order = np.argsort(edges)
        self.edges, self.children = edges[order], np.concatenate([*children, np.zeros(0, np.int64)])[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of nodes of one shard within ``radius`` bits, each pair once, in pieces of bounded size."""
        waiting = [(np.arange(len(self.values)), self.roots)]
        while waiting:
            queries, nodes = waiting.pop()
            if len(queries) > VISITS_AT_ONCE:
                half = len(queries) // 2
                waiting += [(queries[:half], nodes[:half]), (queries[half:], nodes[half:])]
                continue
            apart = np.bitwise_count(self.values[queries] ^ self.values[nodes]).astype(np.int64)
            near = (apart <= radius) & (nodes < queries)
            if near.any():
                yield queries[near], nodes[near]
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, nodes * 65 + np.minimum(apart + radius, 64), "right")
            wide = high - low
            if total := int(wide.sum()):
                ends = np.cumsum(wide)
                at = np.arange(total) + np.repeat(low - (ends - wide), wide)
                waiting.append((np.repeat(queries, wide), self.children[at]))


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked nodes one label, their smallest; ``labels`` points from every node to a smaller one or itself."""
    while True:
        while (up := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = up
        a, b = labels[a], labels[b]
        open_ = a != b
        if not open_.any():
            return
        a, b = a[open_], b[open_]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))


def _shard_keys(value: Column, max_bits: int) -> Column:
    """One number for each pair of blocks with the pair's two values."""
    blocks, bounds = max_bits + 2, np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    at = [F.shiftrightunsigned(value, bounds[i]).bitwiseAND((1 << (bounds[i + 1] - bounds[i])) - 1) for i in range(blocks)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), a.alias("x"), b.alias("y")) for i, (a, b) in enumerate(combinations(at, 2))])


def near_links(values: DataFrame, max_bits: int = 3, shard: int = SHARD) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``simhash`` values within ``max_bits`` bits of each other.

    Within a shard, values that hang together are each linked to the smallest of them rather than pair by pair.
    A shard with more than ``shard`` values is dealt out in parts, and every two parts meet in a task.
    """
    keyed = values.select("simhash", F.explode(_shard_keys(F.col("simhash"), max_bits)).alias("k")).select("simhash", "k.*")
    large = keyed.groupBy("pair", "x", "y").agg(F.ceil(F.count("*") / shard).alias("parts")).filter("parts > 1")
    mine = F.pmod(F.xxhash64("simhash"), F.col("parts"))
    meetings = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
                           lambda other: F.least(mine, other) * F.col("parts") + F.greatest(mine, other))
    dealt = (keyed.join(large, ["pair", "x", "y"], "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint")))
             .select(F.explode(meetings).alias("meeting"), "pair", "x", "y", "simhash"))
    key = ["pair", "x", "y", "meeting"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def search(columns: list[np.ndarray]) -> pa.RecordBatch:
            changes = np.zeros(len(columns[0]), bool)
            for c in columns[:-1]:
                changes[1:] |= c[1:] != c[:-1]
            found = columns[-1].view(np.uint64)
            labels = np.arange(len(found))
            for a, b in Forest(np.cumsum(changes), found).links(max_bits):
                merge(labels, a, b)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.RecordBatch.from_pydict({"a": columns[-1][linked], "b": columns[-1][labels[linked]]})

        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            size += batch.num_rows
            if size >= ROWS_AT_ONCE:                  # search all shards but the last, which may go on
                columns = [np.concatenate(c) for c in zip(*held)]
                same = np.logical_and.reduce([c == c[-1] for c in columns[:-1]])
                cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
                if cut:
                    yield search([c[:cut] for c in columns])
                held, size = [[c[cut:] for c in columns]], size - cut
        if size:
            yield search([np.concatenate(c) for c in zip(*held)])

    return (dealt.repartition(*key).sortWithinPartitions(*key, "simhash").select(*key, "simhash")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id``, the smallest document id that chains of links reach.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or fewer; texts without words
    have fingerprint 0 and are linked like any other. Repeated rows each keep their row. Documents without an id
    never name a component; one made of those only has a null ``component_id``.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle).checkpoint()
    values = found.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = component_roots(near_links(values, max_bits))
    labelled = values.join(roots, values["simhash"] == roots["node"], "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    names = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return found.join(labelled.join(names, "root").select("simhash", "component_id"), "simhash")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest id stays.

    Of rows that repeat a document's id one stays. Rows without an id all stay, as nothing tells them apart.
    """
    found = near_duplicates(docs, shingle, max_bits)
    kept = (found.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("_copies"))
            .withColumnRenamed("doc_id", "_kept"))
    rows = docs.join(kept, F.col("doc_id") == F.col("_kept"))
    return (rows.filter("_copies = 1").unionByName(rows.filter("_copies > 1").dropDuplicates(["_kept"]))
            .drop("_kept", "_copies").unionByName(docs.filter("doc_id IS NULL")))
