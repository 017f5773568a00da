"""Byte-pair encoding with a SentencePiece model, worked out for many words side by side.

Every merge joins two neighbouring symbols into a piece of the model; the best-scored pair goes first, the
leftmost among equals. Words don't influence each other, as no piece goes on after a space mark has
ended its word. So the distinct words of a batch lie in one flat array of symbols, and each
round merges the best pair of every word at once, until no pair is left. Characters
that the model doesn't have become their UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import WordIds, gather, slices

SPACE = "▁"
WORDS_KEPT = 600_000
NO_PAIR = np.iinfo(np.int32).max
UNKNOWN = 1 << 24          # a character without a piece is this plus its code point


class PieceEncoder:
    """Encodes like the library does with the same model, for models that leave texts as they are but for spaces."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        n, lib = self.library.vocab_size(), self.library
        plain = [i for i in range(n) if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i) or lib.is_unused(i))]
        pieces = {lib.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) or lib.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
            raise ValueError("this model has pieces across words or changes its texts")
        self.bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)
        self.of_char = np.arange(UNKNOWN, UNKNOWN + 0x110000, dtype=np.int64)
        for p, i in pieces.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        scores = np.array([lib.get_score(i) for i in range(n)])
        rank = np.unique(-scores, return_inverse=True)[1]       # equal scores have equal ranks
        pairs = {}
        for p, i in pieces.items():
            for cut in range(1, len(p)):
                if p[:cut] in pieces and p[cut:] in pieces:
                    pairs[pieces[p[:cut]] << 32 | pieces[p[cut:]]] = i
        keys = np.array(sorted(pairs), np.int64)
        merged = np.array([pairs[k] for k in keys.tolist()], np.int64)
        # a piece whose own pairs all come later: its places in a word can all be merged in one round
        best = np.full(n, NO_PAIR)
        for side in (keys >> 32, keys & 0xFFFFFFFF):
            np.minimum.at(best, side, rank[merged])
        self.all_at_once = best > rank
        self.rank = rank.astype(np.int32)
        bits = max(8, (4 * len(keys)).bit_length())             # open addressing: a slot for each pair
        self.shift, self.slots, self.merged = np.uint64(64 - bits), np.full((1 << bits) + 64, -1, np.int64), np.zeros((1 << bits) + 64, np.int64)
        left, at = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.slots[at] == -1
            took, first = np.unique(at[free], return_index=True)
            self.slots[took], self.merged[took] = keys[left[free][first]], merged[left[free][first]]
            rest = self.slots[at] != keys[left]
            left, at = left[rest], at[rest] + 1
        self.words = WordIds()

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1."""
        keys, out = left << 32 | right, np.full(len(left), -1, np.int64)
        open_, at = np.arange(len(keys)), self._slot(keys)
        while len(open_):
            seen = self.slots[at]
            same = seen == keys[open_]
            out[open_[same]] = self.merged[at[same]]
            rest = ~same & (seen != -1)
            open_, at = open_[rest], at[rest] + 1
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that begin with their space marks, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        pair = np.full(len(symbols), -1, np.int64)              # what a symbol and the next one make
        inner = np.flatnonzero(word[1:] == word[:-1])
        pair[inner] = self._merges(symbols[inner], symbols[inner + 1])
        while len(symbols):
            ranks = np.where(pair >= 0, self.rank[pair], NO_PAIR)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(ranks, starts)
            active = np.repeat(best < NO_PAIR, lengths)
            if not active.all():                                # finished words leave
                done_symbols.append(symbols[~active])
                done_words.append(word[~active])
                symbols, word, pair, ranks = symbols[active], word[active], pair[active], ranks[active]
                best, lengths = best[best < NO_PAIR], lengths[best < NO_PAIR]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, lengths))
            first = np.diff(word[at], prepend=-1) != 0          # a word's leftmost best pair
            # of best pairs that overlap, every other one from the left is merged
            opens = np.append(True, np.diff(at) > 1) | first
            run_start = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
            at = at[first | self.all_at_once[pair[at]] & ((np.arange(len(at)) - run_start) % 2 == 0)]
            symbols[at] = pair[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            new = np.cumsum(keep)[at] - 1                       # where the merged symbols are now
            symbols, word, pair = symbols[keep], word[keep], pair[keep]
            pair[new] = -1
            changed = np.union1d(new, new[new > 0] - 1)
            changed = changed[changed < len(symbols) - 1]
            pair[changed] = -1
            changed = changed[word[changed] == word[changed + 1]]
            pair[changed] = self._merges(symbols[changed], symbols[changed + 1])
        symbols, word = np.concatenate([*done_symbols, np.zeros(0, np.int64)]), np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        if (strange := np.flatnonzero(symbols >= UNKNOWN)).size:
            spelt = [chr(c - UNKNOWN).encode("utf-8", "surrogatepass") for c in symbols[strange].tolist()]
            wide = np.ones(len(symbols), np.int64)
            wide[strange] = list(map(len, spelt))
            ends = np.cumsum(wide)
            symbols, word = np.repeat(symbols, wide), np.repeat(word, wide)
            symbols[gather(np.arange(len(symbols)), (ends - wide)[strange], wide[strange])] = self.bytes[np.frombuffer(b"".join(spelt), np.uint8)]
        return symbols.astype(np.uint32), np.bincount(word, minlength=len(words))

    @staticmethod
    def _cut(text: str) -> list[str]:
        """Words without their first space mark; the text itself is preceded by one."""
        if not text:
            return []
        if "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and how many each text has."""
        if len(self.words.known) > WORDS_KEPT:
            self.words = self.words.trimmed()
        cut = list(map(self._cut, texts))
        words = list(chain.from_iterable(cut))
        if new := list(set(words).difference(self.words.known)):
            self.words.add(new, *self.encode_words([SPACE + w for w in new]))
        return self.words.of_texts(words, np.arange(len(words)), np.fromiter(map(len, cut), np.int64, len(cut)))


_loaded: dict[str, PieceEncoder] = {}


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` with begin and end ids (little-endian, 4 bytes each) and the text ``decoded`` from them.

    A null text is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _loaded:
            _loaded[model_file] = PieceEncoder(model_file)
        encoder = _loaded[model_file]
        begin, end = encoder.library.bos_id(), encoder.library.eos_id()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                ids, lengths = encoder.encode(texts[a:b])
                stops = np.cumsum(lengths)
                each = [np.concatenate([[begin], ids[e - n:e], [end]]).astype("<u4") for e, n in zip(stops, lengths)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(a, b - a), "ids": pa.array([x.tobytes() for x in each], pa.binary()),
                    "decoded": pa.array([encoder.library.decode(x.tolist()) for x in each], pa.string())})
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids binary, decoded string")
