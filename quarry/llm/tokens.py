"""Token ids of many texts at once, each distinct word tokenized only once per worker.

Most words of a corpus repeat, and no token of the supported vocabularies spans
the space between two words. So texts are cut at spaces, distinct words are
handed to the tokenizer in long runs, and each text's ids are gathered from
the words' ids with numpy. The ids equal those of tokenizing the whole text. A text
that holds one of the vocabulary's special tokens is handed to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_KEPT = 800_000        # distinct words remembered per worker
RUN = 50                    # words handed to the tokenizer in one string; it gets slower with longer ones
CHARS_AT_ONCE = 2_000_000   # text worked on at a time
SEPARATORS = "×®°©€"
OPENS, HELD = "\U0010FFFE", "\U0010FFFF"    # mark the start of a text, and spaces that open no word; no characters of their own


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[start:start + length]``."""
    ends = np.cumsum(lengths)
    at = np.arange(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
    return values[at + np.repeat(starts - (ends - lengths), lengths)]


class WordIds:
    """The ids of each distinct word, one after the other in a growing array."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.empty(1 << 14, np.int64)
        self.lengths = np.empty(1 << 14, np.int64)
        self.uses = np.zeros(1 << 14, np.int64)

    def trimmed(self) -> "WordIds":
        """Only the words that were used more than once."""
        kept, often = WordIds(), self.uses[: len(self.known)] > 1
        starts, lengths = self.starts[: len(often)][often], self.lengths[: len(often)][often]
        kept.add(list(compress(self.known, often.tolist())), gather(self.ids, starts, lengths), lengths)
        return kept

    def add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first, end = len(self.known), self.used + len(ids)
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while first + len(words) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.empty_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.empty_like(self.lengths)])
            self.uses = np.concatenate([self.uses, np.zeros_like(self.uses)])
        self.ids[self.used:end] = ids
        self.lengths[first:first + len(words)] = lengths
        self.starts[first:first + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.used = end
        self.known.update(zip(words, range(first, first + len(words))))

    def of_texts(self, words: list[str], at: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts whose words stand in ``words`` at the places ``at``, and how many ids each text has."""
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[at]
        self.uses[: len(self.known)] += np.bincount(at, minlength=len(self.known))
        lengths = self.lengths[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(per_text)
        return gather(self.ids, self.starts[at], lengths), before[ends] - before[ends - per_text]


class TextTokenizer:
    """Ids by a file of the tokenizers library, without special tokens around a text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [OPENS, HELD, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        about = json.loads(self.tokenizer.to_str())
        splitter, model = about["pre_tokenizer"] or {}, about["model"]
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.words, self.kind = WordIds(), "whole"
        if any(re.search(r"\s", t) for t in self.special):
            return
        if about["normalizer"] is None and splitter.get("type") == "ByteLevel" and not splitter["add_prefix_space"]:
            self.kind = "space first"     # a word's first token starts with the space before the word
            self.opens = np.zeros(max(vocab.values()) + 1, bool)
            self.opens[[i for t, i in vocab.items() if t.startswith("Ġ")]] = True
        elif model.get("end_of_word_suffix") and splitter.get("type") == "Sequence":
            for mark in SEPARATORS:
                if len(ids := self._encode([mark])[0]) == 1:
                    self.kind, self.mark, self.mark_id = "no space", mark, ids[0]   # spaces are in no token
                    break

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Tokenize new words."""
        if self.kind == "space first":
            alone = [w for w in words if OPENS in w or HELD in w]
            joined = [w for w in words if not (OPENS in w or HELD in w)]
            runs = ["".join(" " + w for w in joined[i:i + RUN]) for i in range(0, len(joined), RUN)]
        else:
            alone = [w for w in words if self.mark in w]
            joined = [w for w in words if self.mark not in w]
            runs = [f" {self.mark} ".join([*joined[i:i + RUN], ""]) for i in range(0, len(joined), RUN)]
        if joined:
            ids = np.fromiter(chain.from_iterable(self._encode(runs)), np.uint32)
            if self.kind == "space first":
                lengths = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
            else:
                marks = np.flatnonzero(ids == self.mark_id)
                lengths = np.diff(marks, prepend=-1) - 1
                ids = np.delete(ids, marks)
            self.words.add(joined, ids, lengths)
        if alone:
            texts = alone if self.kind == "no space" else [(" " + w).replace(" " + OPENS, "").replace(HELD, " ") for w in alone]
            each = self._encode(texts)
            self.words.add(alone, np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64))

    def _marked(self, text: str) -> str:
        """The text with only those spaces left that open a word."""
        return text if self.kind == "no space" else OPENS + re.sub(r" (?!\S)", HELD, text)   # a run of white space leaves its last space to the next word

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and how many each text has."""
        found = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for whole, run in groupby(texts, self._needs_whole):
            found.append(self._by_text(list(run)) if whole else self._by_word(list(run)))
        ids, lengths = zip(*found)
        return np.concatenate(ids), np.concatenate(lengths)

    def _needs_whole(self, text: str) -> bool:
        return self.kind == "whole" or any(t in text for t in self.special)

    def _by_text(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = self._encode(texts)
        return np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64)

    def _by_word(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words.known) > WORDS_KEPT:
            self.words = self.words.trimmed()
        cut = pc.split_pattern(pa.array(map(self._marked, texts), pa.large_string()), " ")
        coded = cut.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in words if w not in self.words.known]:
            self._learn(new)
        return self.words.of_texts(words, coded.indices.to_numpy(), cut.value_lengths().to_numpy())


def slices(texts: list[str], chars: int = CHARS_AT_ONCE):
    """(first, end) of consecutive texts that together have about ``chars`` characters."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


_loaded: dict[str, TextTokenizer] = {}


def loaded(path: str) -> TextTokenizer:
    """This worker's tokenizer for a file; it keeps its words from task to task."""
    if path not in _loaded:
        _loaded[path] = TextTokenizer(path)
    return _loaded[path]
