"""Document fingerprints by consistent weighted sampling.

A text is a bag of five-word runs weighted by how often they occur. For every run, gamma and uniform
numbers drawn from its hash give a value that also depends on its weight, and the run with the
smallest value is the sample. Two texts have the same sample with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.

Each of SLOTS slots has a sample of its own, drawn over all runs of the text. Likeness is the share of equal slots.

With total weight W, the smallest value of a slot is exponentially distributed with rate W. So only values that can be below
REACH / W are worked out: the first two numbers drawn for a run and slot give a lower bound that tells which. The
smallest value is missed with a probability of exp(-REACH), and the slot is then empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"
RUN = 5
SLOTS = 64
REACH = 20
DIGITS = 4                # hexadecimal digits of a slot in a fingerprint
EMPTY = "-" * DIGITS


def dealt_in_order(docs: DataFrame, order: str, buckets: int) -> DataFrame:
    """Add ``bucket``, so that buckets hold consecutive ranges of ``order`` with about as many rows each."""
    ends = docs.agg(F.percentile_approx(order, [i / buckets for i in range(1, buckets)], 10_000).alias("ends")).first().ends
    higher = F.array(*map(F.lit, sorted(set(ends or [])))).cast("array<bigint>")
    return docs.withColumn("bucket", F.size(F.filter(higher, lambda end: end < F.col(order))))


def with_next(rows: DataFrame, value: str, order: list[str]) -> DataFrame:
    """Add ``place`` (in the bucket, by descending ``order``) and ``next_value``, that of the next row; the last row gets the first's.

    Only the first value of every bucket leaves its bucket.
    """
    down = [F.desc(c) for c in order]
    inside = Window.partitionBy("bucket").orderBy(*down)
    heads = rows.groupBy("bucket").agg(F.max_by(value, F.struct(*order)).alias("head"))
    along = Window.orderBy(F.desc("bucket"))                     # one row a bucket
    after = heads.select(F.col("bucket").alias("of_bucket"), F.when(F.lead(F.lit(1)).over(along) == 1, F.lead("head").over(along)).otherwise(
        F.first("head").over(along)).alias("next_head"))
    placed = rows.select("*", F.row_number().over(inside).alias("place"), F.lead(value).over(inside).alias("next_value"),
                         F.lead(F.lit(1)).over(inside).alias("goes_on"))
    return placed.join(after, F.col("bucket") == F.col("of_bucket")).withColumn(
        "next_value", F.when(F.col("goes_on") == 1, F.col("next_value")).otherwise(F.col("next_head"))).drop("of_bucket", "next_head", "goes_on")


def _uniform(bits: Column, high: bool) -> Column:
    return (F.shiftrightunsigned(bits, 32 if high else 0).bitwiseAND(0xFFFFFFFF) + 0.5) / float(1 << 32)


def first_draw(run: Column, slot: Column) -> Column:
    """Uniform number from which a run's value at weight 1 follows."""
    return (F.shiftrightunsigned(F.xxhash64(run, slot), 11) + 0.5) / float(1 << 53)


def can_win(first: Column, more: Column, weight: Column, reach: Column) -> Column:
    """Whether the value may be below ``reach`` / weight: it is at least ``first`` at weight 1, else at least ``first`` * u / weight."""
    return first * F.when(weight == 1, 1.0).otherwise(_uniform(more, False)) < reach


def sample_value(first: Column, more: Column, weight: Column) -> Column:
    """The logarithm of a run's value: the smallest one is the sample.

    ``rate`` and ``size`` are gamma numbers with shape 2 and ``start`` is uniform, all independent. They are drawn by way of the
    value at weight 1, size * exp(-rate * (1 - start)), which is exponentially distributed.
    """
    at_one = -F.log1p(-first)
    growth = 1 - F.log(_uniform(more, True)) / at_one
    ahead = F.log(growth)                                        # rate * (1 - start)
    rate = ahead - F.log(_uniform(more, False))
    start = 1 - ahead / rate
    return F.log(at_one * growth) - rate * (F.floor(F.log(weight) / rate + start) - start + 1)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``fingerprint`` of ``text``; texts without words have none here.

    ``keys`` tell the rows apart. If ``texts`` is already dealt out by one of them, nothing is shuffled.
    """
    words = texts.select(*keys, F.transform(F.array_remove(F.split("text", SPACE), ""), lambda w: F.xxhash64(w)).alias("words"))
    last = F.greatest(F.size("words") - RUN, F.lit(0))
    runs = words.filter(F.size("words") > 0).select(*keys, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(RUN)])).alias("runs"))
    # steps of their own: inside a lambda, an expression would be worked out again for each element
    runs = runs.withColumn("repeats", F.size(F.array_distinct("runs")) < F.size("runs"))
    runs = runs.withColumn("runs", F.when(F.col("repeats"), F.sort_array("runs")).otherwise(F.col("runs")))
    opens = F.filter(F.sequence(F.lit(0), F.size("runs") - 1), lambda i: (i == 0) | (F.get("runs", i) != F.get("runs", i - 1)))
    runs = runs.withColumn("opens", F.when(F.col("repeats"), opens))
    weighted = F.when(F.col("repeats"), F.transform("opens", lambda i, j: F.struct(
        F.get("runs", i).alias("run"), (F.coalesce(F.get("opens", j + 1), F.size("runs")) - i).alias("weight")))).otherwise(
            F.transform("runs", lambda r: F.struct(r.alias("run"), F.lit(1).alias("weight"))))
    terms = runs.select(*keys, F.size("runs").alias("total"), F.inline(weighted)).withColumn("reach", REACH * F.col("weight") / F.col("total"))
    drawn = terms.select("*", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    first, more = first_draw(F.col("run"), F.col("slot")), F.xxhash64("slot", "run")
    samples = drawn.filter(can_win(first, more, F.col("weight"), F.col("reach"))).groupBy(*keys, "slot").agg(
        F.min(sample_value(first, more, F.col("weight"))).alias("value"))
    digits = F.lower(F.substring(F.lpad(F.hex(F.xxhash64("value")), 16, "0"), 1, DIGITS))
    filled = samples.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("slot", digits))).alias("slots"))
    return filled.select(*keys, F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.coalesce(F.try_element_at("slots", i), F.lit(EMPTY))), "").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two texts from their fingerprints; 1 if neither has words."""
    def slot(x: Column, i: Column) -> Column:
        return F.substring(x, i * DIGITS + 1, F.lit(DIGITS))
    counted = F.aggregate(F.sequence(F.lit(0), F.lit(SLOTS - 1)), F.struct(F.lit(0).alias("same"), F.lit(0).alias("filled")), lambda n, i: F.struct(
        (n["same"] + ((slot(a, i) == slot(b, i)) & (slot(a, i) != EMPTY)).cast("int")).alias("same"),
        (n["filled"] + ((slot(a, i) != EMPTY) | (slot(b, i) != EMPTY)).cast("int")).alias("filled")))
    return F.when(a == b, 1.0).otherwise(counted["same"] / counted["filled"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, whose last third is the start of the next document.

    The next document is the one with the next smaller id; the first follows the last. A null text is an empty
    one. Rows without an id come last; rows that share one follow each other by their text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = dealt_in_order(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")),
                           "doc_id", 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - third), F.substring(F.col("next_value"), F.lit(1), third))
    both = with_next(texts, "text", ["doc_id", "text"]).select("bucket", "place", "doc_id", "text", edited.alias("edited"))
    facts = both.select("bucket", "place", "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    prints = fingerprints(both.select("bucket", "place", F.explode(F.create_map(F.lit(False), "text", F.lit(True), "edited")).alias("is_edited", "text")),
                          ["bucket", "place", "is_edited"])
    pairs = prints.groupBy("bucket", "place").agg(F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
                                                  F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    none = F.lit(EMPTY * SLOTS)
    found = facts.join(pairs, ["bucket", "place"], "left").withColumns(
        {c: F.coalesce(c, none) for c in ("fingerprint", "edited_fingerprint")}).withColumnRenamed("place", "down").withColumn("up", -F.col("down")).checkpoint()
    return with_next(found, "fingerprint", ["up"]).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_value")).alias("near_next"))
