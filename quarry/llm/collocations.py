"""Phrases whose words occur together far more often than apart, the best of every language.

A phrase scores by its cuts in two: 1000 * f(phrase) * n / (f(first part) * f(rest)), the lowest cut counts. No longer phrase
scores above 1000 * n / f(prefix) for any of its prefixes, so the count of its first word already bounds everything that
can be grown from it. The best-bounded first words are grown first, and as soon as a language has enough surviving phrases at
or above the bound of the words still waiting, those are never grown.

Counts of words and of word pairs are taken over all texts first. Only words that are frequent enough, in pairs that
are frequent enough, can make phrases; what is left of a text are short runs of words, which repeat, so they are
stored once with their number of occurrences. Membership is tested in bit maps of fixed size: a bit set by chance lets a
rare pair into a run, where exact counts drop it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import slices
from quarry.session import checkpoint_root

LEAST = 100           # occurrences of a phrase
LONGEST = 5           # words of a phrase
BEST = 2000           # phrases of a language
MAP_BITS = 26         # a bit map has 2**MAP_BITS bits (8 MB)
SENT_ROWS = 500_000   # words or phrases that are sent to every executor, about 30 MB; more are joined by a shuffle
ROWS_HELD = 2_000_000 # counts that a task holds before it hands them on


class Words:
    """The words of some texts in order, as places in a list of distinct words; -1 parts pieces and texts."""

    def __init__(self, texts: list[str], lang: str):
        lower = pc.ascii_lower(pa.array([t + "\n" for t in texts], pa.large_string()))
        marked = pc.replace_substring_regex(pc.replace_substring(lower, "\t", " "), r"[.,;:!?\n-\r]+", " \n ")
        coded = pc.split_pattern(marked, " ").flatten().dictionary_encode()
        self.names, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        names = self.names.to_numpy(zero_copy_only=False)
        number = np.where(names == "\n", -1, np.arange(len(names)))[codes]
        self.codes = number[(names != "")[codes]]
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(str.encode, names), repeat(seed)), np.uint64, len(names))

    def pairs(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a frequent word is followed by another in the same piece, and a hash of each such pair."""
        known = np.append(is_in(frequent, self.hashes), False)[self.codes]
        at = np.flatnonzero(known[:-1] & known[1:])
        mixed = self.hashes[self.codes[at]] * np.uint64(0x9E3779B97F4A7C15) ^ self.hashes[self.codes[at + 1]]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return at, mixed ^ mixed >> np.uint64(32)


def is_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    place = hashes & np.uint64(64 * len(bits) - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_map(hashes: DataFrame, bits: int = MAP_BITS) -> np.ndarray:
    """A map of 2**``bits`` bits in which those of the column ``hash`` are set."""
    place = F.col("hash").bitwiseAND((1 << bits) - 1)
    rows = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("word")).toPandas()      # at most 2**(bits - 6) rows
    found = np.zeros(1 << (bits - 6), np.uint64)
    found[rows["at"].to_numpy(np.int64)] = rows["word"].to_numpy(np.int64).view(np.uint64)
    return found


def _summed(docs: DataFrame, schema: str, count: Callable[[Words, str], pa.Table]) -> DataFrame:
    """``count`` of all texts by language; a task adds up equal rows before it hands them on."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def add_up() -> pa.Table:
            return pa.concat_tables(held).group_by(names[:-1]).aggregate([("n", "sum")]).rename_columns(names)

        for batch in batches:
            for lang in pc.unique(batch.column(0)):
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang)).to_pylist()
                for first, end in slices(texts):
                    held.append(count(Words(texts[first:end], lang.as_py()), lang.as_py()))
            if sum(map(len, held)) > ROWS_HELD:
                held = [add_up()]
                if len(held[0]) > ROWS_HELD // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from add_up().to_batches()

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, schema).groupBy(*names[:-1]).agg(F.sum("n").alias("n"))


def _table(lang: str, key: str, values: pa.Array, n: np.ndarray) -> pa.Table:
    columns = {"lang": pa.array([lang] * len(values), pa.string())} if lang is not None else {}
    return pa.table(columns | {key: values, "n": pa.array(n, pa.int64())})


def count_words(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``word`` and ``n`` of frequent words; the word '' has the number of all words of its language."""
    def count(words: Words, lang: str) -> pa.Table:
        n = np.bincount(words.codes[words.codes >= 0], minlength=len(words.names))
        used = np.flatnonzero(n)
        return _table(lang, "word", pa.concat_arrays([words.names.take(pa.array(used)).cast(pa.string()), pa.array([""])]), np.append(n[used], n.sum()))
    return _summed(docs, "lang string, word string, n bigint", count).filter((F.col("n") >= least) | (F.col("word") == ""))


def word_runs(docs: DataFrame, words: DataFrame, least: int = LEAST, bits: int = MAP_BITS) -> DataFrame:
    """``lang``, ``run`` and ``n``: stretches of words in which every pair of neighbours is frequent, and how often each occurs."""
    frequent = bit_map(words.filter("word <> ''").select(F.xxhash64("lang", "word").alias("hash")), bits)

    def count_pairs(words: Words, _: str) -> pa.Table:
        hashes, n = np.unique(words.pairs(frequent)[1], return_counts=True)
        return _table(None, "hash", pa.array(hashes.view(np.int64)), n)
    pairs = bit_map(_summed(docs, "hash bigint, n bigint", count_pairs).filter(F.col("n") >= least), bits)

    def cut(words: Words, lang: str) -> pa.Table:
        at, hashes = words.pairs(frequent)
        at = at[is_in(pairs, hashes)]
        opens = np.diff(at, prepend=-2) > 1                            # pairs that don't go on the one before
        starts = at[opens]
        ends = at[np.append(np.flatnonzero(opens)[1:] - 1, len(at) - 1)] + 2 if len(at) else at
        sizes = ends - starts
        offsets = np.append(0, np.cumsum(sizes))
        codes = words.codes[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        each = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.names.cast(pa.string()).take(pa.array(codes)))
        return _table(lang, "run", pc.binary_join(each, " "), np.ones(len(sizes), np.int64))
    return _summed(docs, "lang string, run string, n bigint", cut)


def _places(runs: DataFrame) -> DataFrame:
    """Every place of every run that another word follows: the words from there on (``w``) and the word before it."""
    words = runs.select("lang", "n", F.split("run", " ").alias("words"))
    places = words.select("lang", "n", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("i"))
    return places.select("lang", "n", F.get("words", F.col("i") - 1).alias("before"), F.slice("words", F.col("i") + 1, LONGEST).alias("w"))


def _beginnings(places: DataFrame, shortest: int, longest: int) -> DataFrame:
    """The phrases of ``shortest`` to ``longest`` words that begin at each place."""
    sizes = places.filter(F.size("w") >= shortest).withColumn("size", F.explode(F.sequence(F.lit(shortest), F.least(F.size("w"), F.lit(longest)))))
    return sizes.withColumn("phrase", F.array_join(F.slice("w", 1, F.col("size")), " ")).drop("w")


def _score(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 * a * n / (left * right)), exact for counts of up to 17 digits."""
    a, n, left, right = (f"cast({c} AS decimal(17, 0))" for c in (a, n, left, right))
    return F.expr(f"(1000 * {a} * {n}) div ({left} * {right})")


def _best(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= best)


def start_levels(runs: DataFrame, words: DataFrame, best: int, least: int) -> DataFrame:
    """``lang`` and ``level``, the score of the last of the language's ``best`` word pairs; growing starts with what can reach it."""
    pairs = _beginnings(_places(runs), 2, 2).groupBy("lang", "phrase").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    parts = pairs.select("lang", "phrase", "a", *(F.substring_index("phrase", " ", at).alias(side) for side, at in (("left", 1), ("right", -1))))
    for word, n in (("left", "l"), ("right", "r")):
        parts = parts.join(words.select("lang", F.col("word").alias(word), F.col("n").alias(n)), ["lang", word])
    scored = parts.join(words.filter("word = ''").select("lang", "n"), "lang").withColumn("score", _score("a", "n", "l", "r"))
    return _best(scored, best).filter(F.col("rank") == best).select("lang", F.col("score").alias("level"))


def _among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose values in the columns of ``keys`` (a stored table) occur there."""
    return rows.join(F.broadcast(keys) if keys.count() <= SENT_ROWS else keys, keys.columns, "left_semi")


def grow(runs: DataFrame, words: DataFrame, firsts: DataFrame, least: int = LEAST) -> DataFrame:
    """Scores of all surviving phrases that begin with one of the words ``firsts`` (``lang``, ``first``).

    A phrase is dropped if a longer one around it occurs just as often. It is enough to look at one more word before or
    behind it, as every phrase in between occurs as often too.
    """
    places = _places(runs)
    begun = _among(places.withColumn("first", F.col("w")[0]), firsts).drop("first")
    counted = (_beginnings(begun, 2, LONGEST).groupBy("lang", "phrase", "size", "before").agg(F.sum("n").alias("n"))
               .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a"), F.max(F.when(F.col("before").isNotNull(), F.col("n"))).alias("longer"))
               .filter(F.col("a") >= least).checkpoint())
    behind = counted.filter("size > 2").groupBy("lang", F.expr("substring_index(phrase, ' ', size - 1)").alias("phrase")).agg(F.max("a").alias("behind"))
    alive = counted.join(behind, ["lang", "phrase"], "left").filter(
        (F.col("size") == LONGEST) | (F.greatest(F.coalesce("longer", F.lit(0)), F.coalesce("behind", F.lit(0))) < F.col("a")))
    cuts = alive.select("lang", "phrase", "size", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")}).checkpoint()
    rests = cuts.filter("size - k > 1").select("lang", F.col("right").alias("phrase")).distinct().checkpoint()
    of_rests = _among(_beginnings(places, 2, LONGEST - 1), rests).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    single = words.filter("word <> ''").select("lang", F.col("word").alias("part"), F.col("n"))
    lefts = single.unionByName(counted.select("lang", F.col("phrase").alias("part"), F.col("a").alias("n")))
    rights = single.unionByName(of_rests.withColumnRenamed("phrase", "part"))
    scored = (cuts.join(lefts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(rights.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(words.filter("word = ''").select("lang", F.col("n").alias("n")), "lang").withColumn("score", _score("a", "n", "l", "r")))
    return scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, best: int = BEST, least: int = LEAST, bits: int = MAP_BITS) -> DataFrame:
    """The ``best`` phrases of 2 to 5 words of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends, so that no phrase goes across; words are parted by
    spaces and tabs. ``a`` counts a phrase's occurrences, ``l`` and ``r`` those of the two parts that give the lowest score, ``n`` all words
    of the language. Equal scores are ordered by ``a``, then by phrase. A null text is empty, a null language 'und'; repeated rows
    count as often as they occur.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, least).checkpoint()
    runs = word_runs(docs, words, least, bits).checkpoint()
    bounds = (words.filter("word <> ''").join(words.filter("word = ''").select("lang", F.col("n").alias("all")), "lang")
              .select("lang", F.col("word").alias("first"), F.expr("1000 * all div n").alias("bound")).checkpoint())
    levels = start_levels(runs, words, best, least).checkpoint()
    while True:
        # a language without a level has too few good phrases: all of its words are grown
        firsts = bounds.join(levels, "lang", "left").filter(F.col("bound") >= F.coalesce("level", F.lit(0))).select("lang", "first").checkpoint()
        found = _best(grow(runs, words, firsts, least), best).checkpoint()
        reached = found.filter(F.col("rank") == best).select("lang", F.col("score").alias("level"))
        # words not grown yet are bounded by less than the level, so they can't reach a last phrase at or above it
        if levels.join(reached.withColumnRenamed("level", "last"), "lang", "left").filter("last IS NULL OR last < level").isEmpty():
            return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        levels = reached
