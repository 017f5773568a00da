"""Payloads cut into parts where their bytes say so, so that what different downloads share is stored once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.fetches import latest_contents, succeeded_bodies

SHORTEST, LONGEST = 256, 4096
SEEN = 64                   # bytes before a place that decide about a cut there
STRETCH = 1 << 20           # bytes looked at in one go
TOP = np.uint32(0xFFFFFFFF)


def place_values(data: np.ndarray) -> np.ndarray:
    """A number for every place that has ``SEEN`` bytes before it, from those bytes alone; the first is for place ``SEEN``."""
    h, step = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1), 1
    while step < SEEN:
        h = h[:-step] * np.uint32(0x85EBCA6B) + h[step:]
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0xC2B2AE35)
        step *= 2
    return h


def _least_of(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        h, step = np.minimum(h[:-step], h[step:]), 2 * step
    return np.minimum(h[:len(h) - (width - step)], h[width - step:])


def _natural_cuts(data: np.ndarray) -> list[int]:
    """Places whose value is the smallest within ``SHORTEST`` - 1 places on both sides. They are never closer than ``SHORTEST``."""
    around, found = SHORTEST - 1, []
    for start in range(SHORTEST, len(data), STRETCH):
        end = min(start + STRETCH, len(data))
        first, last = max(SEEN, start - around), min(len(data), end + around)           # places whose values count
        h = place_values(data[first - SEEN:last])[:last - first]
        h = np.concatenate([np.full(first - start + around, TOP), h, np.full(end + around - last, TOP)])
        least = _least_of(h, around)
        own = h[around:around + end - start]
        found += (start + np.flatnonzero((own < least[:end - start]) & (own <= least[around + 1:around + 1 + end - start]))).tolist()
    return found


def part_ends(content: bytes) -> list[int]:
    """Where the parts of a content end. Each has ``SHORTEST`` to ``LONGEST`` bytes; only the last may be shorter.

    Stretches without a natural cut, such as a short pattern repeated over and over, are cut after at most ``LONGEST`` bytes, at the last
    place with the smallest value: parts then start at the same point of the pattern everywhere.
    """
    data, ends, last = np.frombuffer(content, np.uint8), [], 0
    for cut in [*_natural_cuts(data), len(data)]:
        while cut - last > LONGEST:
            first = last + SHORTEST
            beyond = last + LONGEST + 1 if cut == len(data) else min(last + LONGEST, cut - SHORTEST) + 1
            h = place_values(data[first - SEEN:beyond - 1])
            last = beyond - 1 - int(np.argmin(h[::-1]))
            ends.append(last)
        ends.append(cut)
        last = cut
    return ends


def cut_contents(contents: DataFrame) -> DataFrame:
    """``sha256``, ``part_no``, ``start`` and ``part`` (its bytes) for every row of ``contents`` (``sha256``, ``body``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for digest, body in zip(batch["sha256"], batch["body"]):
                ends = part_ends(body)
                starts = [0, *ends[:-1]]
                for n in range(0, len(ends), LONGEST):
                    some = range(n, min(n + LONGEST, len(ends)))
                    yield pd.DataFrame({"sha256": digest, "part_no": some, "start": starts[n:n + LONGEST], "part": [body[starts[i]:ends[i]] for i in some]})
    return contents.select("sha256", "body").mapInPandas(run, "sha256 string, part_no int, start bigint, part binary")


def store_parts(fetches: DataFrame, out: str) -> DataFrame:
    """Store every distinct part of the downloaded contents once, and how each content is made up of them.

    Writes ``<out>/contents`` (``sha256``, ``part_no``, ``start``, ``bytes``, ``part_sha256``) and ``<out>/parts`` (``part_sha256``, ``part``,
    ``contents``: how many have it); returns the first with that number. A content's parts, joined in order, give the content.
    Bodies are cut where they are read, once for each table, and only single parts move. Empty contents are left out.
    """
    spark = fetches.sparkSession
    cut = cut_contents(succeeded_bodies(fetches)).withColumn("part_sha256", F.sha2("part", 256))
    wanted = latest_contents(fetches).select("sha256").distinct()
    places = cut.select("sha256", "part_no", "start", F.length("part").cast("bigint").alias("bytes"), "part_sha256")
    places.dropDuplicates(["sha256", "part_no"]).join(wanted, "sha256", "left_semi").write.parquet(f"{out}/contents")
    made_of = spark.read.parquet(f"{out}/contents")
    holders = made_of.select("part_sha256", "sha256").distinct().groupBy("part_sha256").agg(F.count("*").alias("contents"))
    cut.select("part_sha256", "part").dropDuplicates(["part_sha256"]).join(holders, "part_sha256").write.parquet(f"{out}/parts")
    return made_of.join(spark.read.parquet(f"{out}/parts").select("part_sha256", "contents"), "part_sha256")
