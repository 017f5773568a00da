"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is a bag of sentences: it is toxic if at least one sentence is. Each sentence gets
a probability from its words, and a document's score is their noisy-or, 1 - (1-p1)(1-p2)... Sentences
without any learned term have none, so that a clean document's length doesn't count against it. The
weights are fitted so that this score explains the documents' labels, which tells the offending
sentences apart without any label of a sentence.

A word counts as itself and by its first 4, 5 and 6 letters, so that endings don't hide a stem.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_DOCS = 20_000      # labelled documents that a model is fitted on at most
PENALTY = 0.01              # on the squares of weights; labels are scarce in small languages, so weights have to be able to grow
LEAST_DOCS = 4              # toxic documents that a term has to occur in
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
WORDS_KEPT = 500_000


def terms_of(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) >= n)]


def sample_of(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents, at most ``limit``, chosen by a hash of their id.

    Rows without text or label teach nothing and are left out.
    """
    chosen = (labels.filter("toxic IN (0, 1)").select(F.col("doc_id").cast("bigint").alias("doc_id"), "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(sample: DataFrame) -> dict[str, float]:
    """Weights of terms; the term '' has the weight that every sentence with a term starts from.

    ``sample`` (``text``, ``toxic``) has to be of bounded size. Without toxic documents no term has a weight.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update({t for w in set(WORD.findall(text.lower())) for t in terms_of(w)})
                seen[int(toxic)][""] += 1
        for toxic, found in enumerate(seen):
            if found:
                yield pd.DataFrame({"term": list(found), "toxic": toxic, "n": list(found.values())})

    counts = (sample.mapInPandas(count, "term string, toxic int, n bigint").groupBy("term")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")).filter(F.col("bad") >= LEAST_DOCS))
    total = counts.filter("term = ''").first()
    if total is None:
        return {"": -20.0}
    more = F.log((F.col("bad") + 0.5) / (total.bad + 1)) - F.log((F.col("good") + 0.5) / (total.good + 1))
    told = counts.filter("term <> ''").withColumn("more", more).filter("more > 1")
    terms = [r.term for r in told.orderBy("term").collect()]       # of a bounded sample
    number = {t: i for i, t in enumerate(terms)}

    def bag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                sentences = [WORD.findall(s) for s in SENTENCE_END.split(text.lower())]
                found = [sorted({number[t] for w in s for t in terms_of(w) if t in number}) for s in sentences if s]
                told = [f for f in found if f]
                rows.append((int(toxic), [len(f) for f in told], [t for f in told for t in f]))
            yield pd.DataFrame(rows, columns=["toxic", "sizes", "terms"])

    bags = sample.mapInPandas(bag, "toxic int, sizes array<int>, terms array<int>").toPandas()
    return dict(zip(["", *terms], _descend(bags, len(terms)).tolist()))


def _descend(bags: pd.DataFrame, n_terms: int, steps: int = 400) -> np.ndarray:
    """Maximise the likelihood of the documents' labels under noisy-or, with a small penalty on weights."""
    toxic = bags["toxic"].to_numpy(float)
    sizes = np.concatenate([*bags["sizes"], []]).astype(np.int64)
    terms = np.concatenate([*bags["terms"], []]).astype(np.int64)
    doc = np.repeat(np.arange(len(bags)), bags["sizes"].map(len))
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    weights, mean, square = np.zeros(n_terms + 1), np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    weights[0] = -6.0
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-weights[0] - np.bincount(sentence, weights[terms + 1], len(sizes))))
        log_clean = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(bags))
        clean = np.exp(log_clean)
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        up = pull[doc] * p
        slope = np.concatenate([[up.sum()], np.bincount(terms, up[sentence], n_terms)])
        slope[1:] -= PENALTY * weights[1:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def score(docs: DataFrame, weights: dict[str, float], offending_from: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``offending``: sentences with that probability or more, in order.

    A text without learned terms, null included, scores 0; repeated rows each give their row. ``position`` counts the sentences that have words, from 0.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, known = weights[""], {}
        for batch in batches:
            if len(known) > WORDS_KEPT:
                known.clear()
            scores, offending = [], []
            for text in batch["text"]:
                text = text or ""
                lower = text.lower()
                words = set(WORD.findall(lower))
                for w in words.difference(known):
                    known[w] = [t for t in terms_of(w) if t in weights]
                told = {w for w in words if known[w]}
                log_clean, bad, position = 0.0, [], 0
                for s in SENTENCE_END.split(text) if told else ():
                    if own := set(WORD.findall(s.lower())):
                        if found := own & told:
                            z = start + sum(weights[t] for t in {t for w in found for t in known[w]})
                            p = 1 / (1 + np.exp(-z))
                            log_clean += np.log1p(-min(p, 1 - 1e-12))
                            if p >= offending_from:
                                bad.append({"position": position, "probability": float(p), "sentence": s.strip()})
                        position += 1
                scores.append(float(-np.expm1(log_clean)))
                offending.append(bad)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "offending": offending})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        run, "doc_id bigint, score double, offending array<struct<position:int,probability:double,sentence:string>>")
