import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing, pieces, token_store, tokens

BYTES, WORDS = tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("word_bpe_49k.json")


def plain_ids(path, texts):
    t = Tokenizer.from_file(path)
    return [e.ids for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_by_word_equal_ids_of_whole_texts(odd_texts, path):
    tokenizer, texts = tokens.TextTokenizer(path), [t or "" for t in odd_texts]
    assert tokenizer.kind != "whole"
    for _ in range(2):
        ids, lengths = tokenizer.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == plain_ids(path, texts)
        tokenizer.words = tokenizer.words.trimmed()


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(30)] + [0])
    lengths = token_store.code_lengths(counts, 8)
    assert lengths.max() == 8 and lengths[30] == 0 and (2.0 ** -lengths[:30]).sum() == 1
    with pytest.raises(ValueError):
        token_store.code_lengths(counts, 4)


def test_token_files_give_back_all_ids_in_order(spark, odd_docs):
    folder = tempfile.mkdtemp(prefix="quarry-tokens-")
    token_store.tokenize(odd_docs, BYTES, 2).write.parquet(f"{folder}/ids")
    token_store.write_tokens(spark.read.parquet(f"{folder}/ids"), f"{folder}/files", partitions=3)
    got = token_store.read_tokens(spark, f"{folder}/files").orderBy("start").collect()
    rows = odd_docs.collect()
    want = {r.doc_id: ids + [2] for r, ids in zip(rows, plain_ids(BYTES, [r.text for r in rows]))}
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))
    start = 0
    for r in got:
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id]
        start += len(want[r.doc_id])


def test_token_files_without_documents(spark, no_docs):
    folder = tempfile.mkdtemp(prefix="quarry-tokens-")
    token_store.tokenize(no_docs, BYTES, 2).write.parquet(f"{folder}/ids")
    token_store.write_tokens(spark.read.parquet(f"{folder}/ids"), f"{folder}/files")
    assert token_store.read_tokens(spark, f"{folder}/files").collect() == [] and os.listdir(f"{folder}/files")


def test_packing_places_every_id_once(odd_docs, no_docs):
    got = packing.pack(odd_docs, WORDS, 1, window=64).collect()
    rows = odd_docs.collect()
    want = sorted((str(r.doc_id), ids + [1]) for r, ids in zip(rows, plain_ids(WORDS, [r.text for r in rows])))
    windows, docs = {}, {}
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        windows.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
        docs.setdefault(r.doc_id, []).append((r.start, ids))
        assert ids
    for held in windows.values():
        size = sum(n for _, n in held)
        assert [o for o, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:i]) for i in range(len(held))]
        assert size == 64 or size & (size - 1) == 0
    twice = next(r.doc_id for r in rows if sum(x.doc_id == r.doc_id for x in rows) == 2)
    assert sorted((str(d), [i for _, ids in sorted(held) for i in ids]) for d, held in docs.items() if d != twice) == [
        w for w in want if w[0] != str(twice)]
    assert packing.pack(no_docs, WORDS, 1).collect() == []


def test_level_choice_has_the_smallest_sum_of_squares():
    packer, r = packing.Packer(40), np.random.default_rng(1)
    for _ in range(1500):
        n, sums = int(r.integers(1, 40)), {}
        for level in [0, *np.flatnonzero(packer.counts[: 41 - n]).tolist()]:
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + n] += level + n < 40
            sums[level] = int((after**2).sum())
        assert packer.level_for(n) == max(k for k, v in sums.items() if v == min(sums.values()))
        packer.add(1, np.arange(n))


def test_pieces_equal_those_of_the_library(odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor
    model = tokens.tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    rows = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = pieces.encode_and_decode(odd_docs, model).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        ids = library.encode(rows[r.doc_id], add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids)
    assert pieces.encode_and_decode(no_docs, model).collect() == []
