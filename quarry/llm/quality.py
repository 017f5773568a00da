"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Documents with too much junk are rejected: the worst of four signals (symbols, capitals, repeated lines,
repeated words), each measured against an amount that is rare in running text. The cutoff comes from labelled documents, for
each stratum (language) on its own: only cutoffs are allowed for which the exact binomial bound says that at most a
set share of good documents lies beyond them. Rejecting less is always allowed too, so one bound covers all
cutoffs, and the error rate is divided by the number of strata (Bonferroni). Among the allowed cutoffs the one that best
parts bad from good documents is taken; a stratum with too few labels for any guarantee gets no cutoff.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
SIGNALS = {"symbols": 0.05, "capitals": 0.15, "repeated_lines": 0.3, "repeated_words": 0.2}    # amounts that count as half junk
STEPS = 1000                # cutoffs are multiples of 1 / STEPS
FALSE_REJECTIONS = 0.02     # share of a stratum's good documents that the cutoff may reject
ERROR_RATE = 0.05           # probability that any stratum exceeds that
LEAST_WORDS = 10
REPEATED_PERCENT = 20
RUN = 5                     # words in a window of repeated text


def _covered(placed: Column) -> Column:
    """Words that lie in a window whose hash occurs again, given (hash, position) of all windows in order."""
    marked = F.transform(placed, lambda x, j: F.when(
        (x["h"] == F.get(placed, j - 1)["h"]) | (x["h"] == F.get(placed, j + 1)["h"]), x["i"]))
    return F.aggregate(F.sort_array(F.array_compact(marked)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, i: F.struct(
        (a["n"] + i + RUN - F.greatest(i, a["end"])).alias("n"), (i + RUN).alias("end")))["n"]


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and signals of every document; a null text has no words, and a null stratum is ''.

    Windows are compared by 64-bit hashes. All signals of a text without words are 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                        text.alias("text"), F.array_remove(F.split(text, SPACE + "+"), "").alias("words"))
    hashed = words.select(
        "doc_id", "stratum", F.size("words").cast("bigint").alias("n_words"), F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.size("hashes") >= RUN, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - RUN), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(RUN)])))
    counted = hashed.withColumn("windows", windows).withColumn("n_lines", F.size("lines")).withColumn(
        "n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")).drop("lines", "hashes")
    # columns of their own: inside a lambda, an expression would be worked out again for each element
    counted = counted.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    counted = counted.withColumn("n_repeat_words", F.coalesce(_covered(F.col("placed")), F.lit(0)).cast("bigint")).drop("placed")

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.select(
        "doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbols"), share("n_capitals", "word_chars").alias("capitals"),
        share("n_dup_lines", "n_lines").alias("repeated_lines"), share("n_repeat_words", "n_words").alias("repeated_words"))


def junk() -> Column:
    """From 0 to 1, by the worst signal."""
    return F.greatest(*[F.col(s) / (F.col(s) + half) for s, half in SIGNALS.items()])


def allowed_rejections(n: Column, share: float, error: Column) -> Column:
    """The most of ``n`` good documents that may lie beyond a cutoff, or -1.

    With k beyond it, the exact upper bound on the true share is ``share`` or less if
    P(Binomial(n, share) <= k) is ``error`` or less. Terms are summed from their logarithms.
    """
    start = F.struct((n * math.log1p(-share)).alias("log_term"), F.lit(0.0).alias("sum"), F.lit(-1).cast("bigint").alias("k"))

    def step(a: Column, i: Column) -> Column:
        total = a["sum"] + F.exp(a["log_term"])
        return F.struct((a["log_term"] + F.log((n - i) / (i + 1)) + math.log(share / (1 - share))).alias("log_term"),
                        total.alias("sum"), F.when(total <= error, i).otherwise(a["k"]).alias("k"))
    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), F.floor(n * share)), start, step)["k"]


def cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS,
            error_rate: float = ERROR_RATE) -> DataFrame:
    """``stratum`` and ``most_junk``: documents beyond it are rejected. Strata without a cutoff are left out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, others are ignored; a document with both is bad).
    """
    told = labels.filter("quality IN (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("quality"))
    levels = (measured.filter(f"n_words >= {LEAST_WORDS}").join(told, "doc_id").select("stratum", "quality", F.ceil(junk() * STEPS).alias("step"))
              .groupBy("stratum", "step").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    whole = Window.partitionBy("stratum")                          # at most STEPS + 1 rows each
    beyond = whole.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    for kind in ("good", "bad"):
        levels = levels.withColumn(f"n_{kind}", F.sum(kind).over(whole)).withColumn(f"lost_{kind}", F.coalesce(F.sum(kind).over(beyond), F.lit(0)))
    strata = levels.agg(F.count_distinct("stratum").alias("strata"))
    sizes = levels.groupBy("stratum").agg(F.max("n_good").alias("n")).crossJoin(F.broadcast(strata)).select(   # one row
        "stratum", allowed_rejections(F.col("n"), false_rejections, error_rate / F.col("strata")).alias("allowed"))
    gain = F.try_divide("lost_bad", "n_bad") - F.try_divide("lost_good", "n_good")
    return (levels.join(sizes, "stratum").filter("lost_good <= allowed").withColumn("gain", gain).filter("gain > 0")
            .groupBy("stratum").agg((F.max_by("step", F.struct("gain", "step")) / STEPS).alias("most_junk")))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Every document's counts, ``base_failed`` (too short, or too much repeated text) and ``kept``."""
    checkpoint_root(docs.sparkSession)
    measured = measure(docs, stratum).checkpoint()
    limits = cutoffs(measured, labels)                             # each of its strata has hundreds of labelled documents
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    beyond = F.coalesce(junk() > F.col("most_junk"), F.lit(False))
    return measured.join(F.broadcast(limits), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        (~(base | beyond)).alias("kept"), "stratum", *SIGNALS)
