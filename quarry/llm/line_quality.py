"""Good and bad lines of documents, by a linear-chain conditional random field, and the quality that follows for each document.

Every line with a word has a label, good or bad. What speaks for good is the sum of weights of its features, which are
steps of eight measures (symbols, capitals, repetition and so on) of the line, the one before and the one behind, and
labels of neighbours tend to agree. Probabilities of single lines come from the forward-backward algorithm; their mean, weighted by
the lines' lengths, is the document's score.

The field is a chain of 2 x 2 matrices. Products over all beginnings (and endings) of all documents of a batch are worked out
together, by doubling, so a text of a million lines takes 20 steps rather than a million.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import slices

TRAINING_DOCS = 5_000       # labelled documents that a model is fitted on at most
TRAINING_LINES = 2_000      # lines of a document that is learned from, at most
SHARES = (0.0, 0.005, 0.02, 0.05, 0.1, 0.2, 0.4)
STEPS = {                   # the limits between steps of each measure; a value belongs to the first limit that isn't below it
    "symbols": SHARES, "marks": SHARES, "capitals": SHARES, "digits": SHARES, "repeated_words": SHARES,
    "repeated_line": (0.0,), "words": (1, 2, 4, 9, 19, 49, 99), "word_length": (2, 3, 4, 5, 6, 8, 12)}
EDGE = 8                    # the step of a neighbour that doesn't exist
N_FEATURES = 3 * len(STEPS) * (EDGE + 1)
MARKS = "Po", "Pd", "Ps", "Pe", "Pi", "Pf"
PLAIN_MARKS = ".,;:!?'\"()-"


def _kind(character: str) -> int:
    """1 symbol, 2 mark, 3 capital, 4 digit, 5 white space, 0 all else."""
    category = unicodedata.category(character)
    if character.isspace():
        return 5
    if character in PLAIN_MARKS or (character > "\x7f" and category in MARKS):
        return 2
    return {"L": 3 if category in ("Lu", "Lt") else 0, "N": 4, "P": 1, "S": 1}.get(category[0], 0)


_kinds: list[np.ndarray] = []


def _character_kinds() -> np.ndarray:
    if not _kinds:
        _kinds.append(np.fromiter(map(_kind, map(chr, range(sys.maxunicode + 1))), np.uint8, sys.maxunicode + 1))
    return _kinds[0]


@dataclass(frozen=True)
class Lines:
    """Lines with a word, document by document: each line's document, length in characters and features."""
    doc: np.ndarray
    length: np.ndarray
    features: np.ndarray


def lines_of(texts: list[str]) -> Lines:
    """The lines of some texts with their features; white space at a line's ends counts neither for its length nor for anything else."""
    lines = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
    doc = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy())
    characters = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    kinds, ends = _character_kinds()[characters], np.flatnonzero(characters == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    counts = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)])
    visible = counts[:5].sum(axis=0)
    flat = lines.flatten()
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(flat))
    coded = words.flatten().dictionary_encode()
    n_words = np.where(visible > 0, words.value_lengths().to_numpy(), 0)
    line_of_word = np.repeat(np.arange(len(doc)), words.value_lengths().to_numpy())
    pairs = np.unique(line_of_word * (len(coded.dictionary) + 1) + coded.indices.to_numpy())
    distinct = np.bincount(pairs // (len(coded.dictionary) + 1), minlength=len(doc))
    full = visible > 0
    repeated = pd.Series(doc * (len(doc) + 1) + flat.dictionary_encode().indices.to_numpy()).duplicated().to_numpy()
    letters = np.maximum(counts[0] + counts[3], 1)
    some = np.maximum(visible, 1)
    measures = np.stack([counts[1] / some, counts[2] / some, counts[3] / letters, counts[4] / some, 1 - distinct / np.maximum(n_words, 1),
                         repeated, n_words, visible / np.maximum(n_words, 1)])[:, full]
    steps = np.stack([np.searchsorted(limits, m) for limits, m in zip(STEPS.values(), measures)]).astype(np.int64)
    doc = doc[full]
    before, behind = np.full_like(steps, EDGE), np.full_like(steps, EDGE)
    joined = np.flatnonzero(doc[1:] == doc[:-1])
    before[:, joined + 1], behind[:, joined] = steps[:, joined], steps[:, joined + 1]
    number = np.arange(3 * len(STEPS))[:, None] * (EDGE + 1) + np.concatenate([steps, before, behind])
    return Lines(doc, visible[full], number.T.astype(np.int16))


def _products(factors: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each line (last axis) the product of its document's 2 x 2 factors up to it, each scaled to a sum of 1."""
    found, step = factors / factors.sum(axis=(0, 1)), 1
    while len(at := np.flatnonzero(doc[step:] == doc[:-step]) + step):
        one, two = found[:, :, at - step], found[:, :, at]
        joined = one[:, :1] * two[:1] + one[:, 1:] * two[1:]
        found[:, :, at] = joined / joined.sum(axis=(0, 1))
        step *= 2
    return found


def marginals(good: np.ndarray, doc: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probabilities of (bad, good), and those of each pair of labels of the line before and it; lines on the last axis.

    ``good`` is what speaks for good over bad, ``stay`` what speaks for two bad and for two good lines in a row. Lines
    that open a document have no line before: their pairs are 0.
    """
    n = len(good)
    own = np.exp(np.stack([np.minimum(-good, 0), np.minimum(good, 0)]))
    factors = np.exp(np.diag(stay))[:, :, None] * own
    opens = np.append(True, doc[1:] != doc[:-1])[:n]
    factors[:, :, opens] = np.eye(2)[:, :, None] * own[:, opens]
    ahead = _products(factors, doc).sum(axis=0)
    # from behind, the factor between a line and the next is turned round
    back, inner = np.repeat(np.eye(2)[:, :, None], n, axis=2), np.flatnonzero(~opens)
    back[:, :, inner - 1] = factors[:, :, inner].transpose(1, 0, 2)
    behind = _products(back[:, :, ::-1], doc[::-1]).sum(axis=0)[:, ::-1]
    each, pairs = ahead * behind, np.zeros((2, 2, n))
    pairs[:, :, inner] = ahead[:, None, inner - 1] * factors[:, :, inner] * behind[None, :, inner]
    return each / each.sum(axis=0), pairs / np.maximum(pairs.sum(axis=(0, 1)), 1e-300)


def sample_of(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> DataFrame:
    """``text`` and ``quality`` of labelled documents, at most ``limit``, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored; a document with both is bad. Rows without text teach nothing.
    """
    chosen = (labels.filter("quality IN (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def fit(sample: DataFrame, steps: int = 150, penalty: float = 0.5) -> list[float]:
    """The field's weights: those of the features, then of two bad and of two good lines in a row.

    ``sample`` (``text``, ``quality``) has to be of bounded size. Lines have their document's label. Weights maximise the
    labels' likelihood, less a penalty on their squares. Without labelled lines all weights are 0.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            short = batch[batch["text"].str.count("\n") < TRAINING_LINES]
            lines = lines_of(short["text"].tolist())
            each = np.split(lines.features, np.cumsum(np.bincount(lines.doc, minlength=len(short)))[:-1]) if len(short) else []
            yield pd.DataFrame({"quality": short["quality"], "features": [x.astype("<i2").tobytes() for x in each]})
    rows = sample.mapInPandas(read, "quality int, features binary").toPandas()
    each = [np.frombuffer(x, "<i2").reshape(-1, 3 * len(STEPS)) for x in rows["features"]]
    sizes = np.array(list(map(len, each)), np.int64)
    weights = np.zeros(N_FEATURES + 2)
    if not sizes.sum():
        return weights.tolist()
    features, doc = np.concatenate(each).astype(np.int64), np.repeat(np.arange(len(each)), sizes)
    good = np.repeat(rows["quality"].to_numpy(float), sizes)
    inner = np.append(False, doc[1:] == doc[:-1])
    in_a_row = np.array([(inner & (good == 0)).sum(), (inner & (good == 1)).sum()])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        each_line, pairs = marginals(weights[:-2][features].sum(axis=1), doc, weights[-2:])
        off = np.repeat(good - each_line[1], features.shape[1])
        slope = np.append(np.bincount(features.ravel(), off, N_FEATURES), in_a_row - pairs.sum(axis=2).diagonal()) - penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights.tolist()


def score(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``doc_id``, ``score``, ``n_lines`` and ``bad_lines`` of every document.

    ``score`` (0 to 1) is the share of the text, by characters, that is likely good; a text without words, null included, has none and
    scores 0. ``bad_lines`` are the lines that are likelier bad than good, counted from 0 among those with words.
    Repeated rows each give their row.
    """
    known = np.array(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first, end in slices(texts):
                lines, n = lines_of(texts[first:end]), end - first
                good = marginals(known[:-2][lines.features].sum(axis=1), lines.doc, known[-2:])[0][1]
                length, sizes = np.bincount(lines.doc, lines.length, n), np.bincount(lines.doc, minlength=n)
                bad = np.flatnonzero(good < 0.5)
                at = bad - (np.cumsum(sizes) - sizes)[lines.doc[bad]]
                offsets = np.append(0, np.cumsum(np.bincount(lines.doc[bad], minlength=n))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, n),
                    "score": np.bincount(lines.doc, lines.length * good, n) / np.maximum(length, 1), "n_lines": sizes.astype(np.int64),
                    "bad_lines": pa.ListArray.from_arrays(pa.array(offsets), pa.array(at, pa.int64()))})
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, score double, n_lines bigint, bad_lines array<bigint>")
