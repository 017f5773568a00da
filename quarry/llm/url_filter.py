"""Allow and block lists for URLs, looked up in a cascade of Bloom filters.

A Bloom filter never misses a listed key but lets some others through. All keys that the
corpus can ask for are known beforehand, so a second filter holds those false positives, a
third the listed keys that the second would take for false positives, and so on until none are left. Over that
corpus the cascade answers exactly, at about ten bits for each listed key, and no join is needed to look keys up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

BITS_PER_KEY = 10
HASHES = 7
MOST_BITS = 1 << 32       # of one filter: half a gigabyte sent to every executor


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"


def parsed(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both '' without '://'."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def keys_of(host: Column, path: Column, label_counts: list[int], path_lengths: list[int]) -> Column:
    """Every rule text that could fit, longest first: the host's last labels, with beginnings of the path.

    ``label_counts`` and ``path_lengths`` are those that occur among the rules, so very long hosts and paths give no more keys than others.
    """
    labels = F.length(host) - F.length(F.translate(host, ".", "")) + 1
    hosts = F.array_compact(F.array(*[F.when(labels >= n, F.substring_index(host, ".", -n)) for n in label_counts]))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]))
    both = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    ordered = F.sort_array(F.transform(both, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False)
    return F.when(host != "", F.transform(ordered, lambda x: x["key"])).otherwise(F.array().cast("array<string>"))


def hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key), F.xxhash64(key, F.lit(1))]


def positions(a: np.ndarray, b: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits that each key sets in a level, from its two hashes; levels differ so that their errors do."""
    with np.errstate(over="ignore"):
        start = (a.view(np.uint64) + np.uint64(2 * level + 1) * np.uint64(0x9E3779B97F4A7C15)) ^ (b.view(np.uint64) >> np.uint64(level % 64))
        steps = np.arange(HASHES, dtype=np.uint64)[:, None] * (b.view(np.uint64) | np.uint64(1))
        return ((start + steps) >> np.uint64(11)) % np.uint64(bits)


class Cascade:
    """Filters in turn of listed keys and of keys that the filters before got wrong."""

    def __init__(self, levels: list[np.ndarray] = ()):
        self.levels = list(levels)

    def passes(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        words = self.levels[level]
        at = positions(a, b, level, 64 * len(words))
        return ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        listed, left = np.zeros(len(a), bool), np.arange(len(a))
        for level in range(len(self.levels)):
            left = left[self.passes(level, a[left], b[left])]
            listed[left] = level % 2 == 0
        return listed

    @classmethod
    def build(cls, universe: DataFrame) -> "Cascade":
        """``universe`` has each key the corpus can ask for once: hashes ``a`` and ``b``, and whether it is ``listed``.

        The first filter gets enough bits to let through no more other keys than are listed, so all sizes follow the list, not the corpus.
        """
        cascade, asked = cls(), universe.count()
        while True:
            level = len(cascade.levels)
            wrong = universe.filter(F.col("listed") == F.lit(level % 2 == 0))
            if level:
                wrong = cascade._told_wrong(wrong)
            n = wrong.count()
            if not n:
                return cascade
            bits = n * BITS_PER_KEY if level else max(n * BITS_PER_KEY, math.ceil(-HASHES * n / math.log1p(-min(0.5, n / asked) ** (1 / HASHES))))
            words = max(1, -(-bits // 64))
            if 64 * words > MOST_BITS:
                raise ValueError(f"{n} keys need a filter of over {MOST_BITS} bits; split the list and look each part up")

            def marked(batches: Iterator[pd.DataFrame], level=level, words=words) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    at = positions(batch["a"].to_numpy(), batch["b"].to_numpy(), level, 64 * words).ravel()
                    yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64), "bit": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

            rows = wrong.mapInPandas(marked, "word bigint, bit bigint").groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
            new = np.zeros(words, np.uint64)
            new[rows["word"]] = rows["bits"].to_numpy(np.int64).view(np.uint64)
            cascade.levels.append(new)

    def _told_wrong(self, keys: DataFrame) -> DataFrame:
        """Keys that pass every filter so far."""
        sent = keys.sparkSession.sparkContext.broadcast(self.levels)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            filters = Cascade(sent.value)
            for batch in batches:
                for level in range(len(filters.levels)):
                    batch = batch[filters.passes(level, batch["a"].to_numpy(), batch["b"].to_numpy())]
                yield batch
        return keys.mapInPandas(run, keys.schema)


def judge(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest ``rule`` that fits (else null) and the ``verdict``.

    A URL on neither list gets the verdict ``otherwise``, a null one too. If both lists hold a rule, the block list counts. Repeated rows each give one.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    host, path = parsed(F.col("url").cast("string"))
    labels, lengths = sorted({r.host.count(".") + 1 for r in rules}), sorted({len(r.path) for r in rules})
    asked = pages.select(F.col("page_id").cast("bigint").alias("page_id"), host.alias("host"), path.alias("path"))
    asked = asked.withColumn("keys", keys_of(F.col("host"), F.col("path"), labels, lengths))
    keys = asked.select(F.explode("keys").alias("key")).distinct().select("key", *[h.alias(n) for h, n in zip(hashes(F.col("key")), "ab")]).checkpoint()
    lists = {}
    for verdict in ("block", "allow"):
        named = spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == verdict], "listed_key string").distinct()
        universe = keys.join(named, F.col("key") == F.col("listed_key"), "left").select("a", "b", F.col("listed_key").isNotNull().alias("listed"))
        lists[verdict] = Cascade.build(universe).levels
    sent = spark.sparkContext.broadcast(lists)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["a"].map(len).to_numpy()
            a, b = (np.concatenate([*batch[c], np.zeros(0, np.int64)]).astype(np.int64) for c in "ab")
            found = {verdict: Cascade(levels).contains(a, b) for verdict, levels in sent.value.items()}
            any_list, page = np.logical_or(*found.values()), np.repeat(np.arange(len(batch)), sizes)
            hit = np.flatnonzero(any_list)
            pages_hit, first = np.unique(page[hit], return_index=True)
            at, verdicts = np.full(len(batch), -1), np.full(len(batch), otherwise, object)
            at[pages_hit] = hit[first] - (np.cumsum(sizes) - sizes)[pages_hit]
            verdicts[pages_hit] = np.where(found["block"][hit[first]], "block", "allow")
            yield batch[["page_id", "host", "path"]].assign(
                rule=[k[i] if i >= 0 else None for k, i in zip(batch["keys"], at)], verdict=verdicts)

    hashed = asked.select("*", F.transform("keys", lambda k: hashes(k)[0]).alias("a"), F.transform("keys", lambda k: hashes(k)[1]).alias("b"))
    return hashed.mapInPandas(run, "page_id bigint, host string, path string, rule string, verdict string")
