"""Phrases, periodic runs and line quality against plain versions that try everything."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import collocations, line_quality, queries, repetition


def plain_phrases(rows, best, least):
    counts, totals, out = {}, Counter(), []
    for text, lang in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals["und" if lang is None else lang] += len(words)
            own.update(tuple(words[i:i + m]) for i in range(len(words)) for m in range(1, 6) if i + m <= len(words))
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + m] for p, a in found.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if a >= found.get(p[i:i + m], a + 1)}
        scored = []
        for p in found.keys() - inside:
            score, k = min((1000 * found[p] * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def phrase_rows():
    r, rows = random.Random(2), [(None, "en"), ("", None), ("\t ., ", "x")]
    for i in range(300):
        text = " ".join(r.choices(["a", "b", "c", "The", "of", "é", "x\x0by"], weights=[9, 5, 3, 9, 9, 1, 1], k=r.randint(0, 60)))
        rows.append((text + (" foo bar baz qux end" + r.choice([".", " ", "\n"])) * (i % 3 == 0) + "\t\tof  the of" * (i % 5 == 0),
                     r.choice(["en", "en", "de", None, ""])))
    return rows + [rows[5]] * 2


@pytest.mark.parametrize("best, least, bits", [(5, 5, 26), (3, 3, 6), (1000, 2, 26)])
def test_phrases_equal_full_enumeration(spark, phrase_rows, best, least, bits):
    docs = spark.createDataFrame([(*row, "clash") for row in phrase_rows], "text string, lang string, word string").repartition(3)
    assert sorted(map(tuple, collocations.collocations(docs, best, least, bits).collect())) == plain_phrases(phrase_rows, best, least)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 10**12 + 7, 10**13 + 1, 10**12 + 9, 10**12 + 11
    row = spark.createDataFrame([(a, n, left, right)], "a bigint, n bigint, l bigint, r bigint").select(collocations._score("a", "n", "l", "r")).first()
    assert row[0] == 1000 * a * n // (left * right)


def test_no_phrases_without_documents(no_docs):
    assert collocations.collocations(no_docs).collect() == []


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            n = end - i + q
            if end > i and n >= max(6, 4 * q) and not any(words[i:i + n - d] == words[i + d:i + n] for d in range(1, q)):
                found.append((i, n, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_every_period(spark, odd_texts):
    r, texts = random.Random(1), [t for t in odd_texts if len(t or "") < 5000] + ["word " * 20000 + "end"]
    for _ in range(600):
        words = []
        for _ in range(r.randint(0, 6)):
            unit = r.choices("abcd"[:r.randint(1, 4)], k=r.randint(1, 9))
            words += (unit * r.randint(1, 7))[:r.randint(1, 60)]
        texts.append(r.choice([" ", "  ", "\n"]).join(words) + r.choice(["", " "]))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string").repartition(3)
    got = {row.doc_id: row for row in repetition.collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = plain_runs(words) if len(words) < 5000 else [(0, 20000, 1)]
        gone = {j for start, n, q in runs for j in range(start + q, start + n)}
        assert list(map(tuple, got[i].runs)) == runs and got[i].n_words == len(words)
        assert got[i].text == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert len(got) == len(texts)


def test_the_run_with_most_periods_is_reported(spark, no_docs):
    docs = spark.createDataFrame([(1, "x a b a b a b a b a b c c c c c c"), (2, None)], "doc_id bigint, text string")
    one, none = queries.periodic_runs(docs).orderBy("doc_id").collect()
    assert one[1:6] == (2, 11, 6, 1, 6000) and none[1:6] == (0, None, None, None, None)
    assert queries.periodic_runs(no_docs).collect() == []


def test_marginals_equal_the_sum_over_all_labellings():
    good, doc, stay = np.random.default_rng(0).normal(size=9) * 2, np.array([0, 0, 0, 0, 3, 4, 4, 4, 4]), np.array([0.7, 1.1])
    each, pairs = line_quality.marginals(good, doc, stay)
    for d in (0, 3, 4):
        lines, total = np.flatnonzero(doc == d), 0.0
        one, two = np.zeros((2, len(lines))), np.zeros((2, 2, len(lines)))
        for labels in itertools.product((0, 1), repeat=len(lines)):
            weight = np.exp(good[lines] @ labels + sum(stay[a] for a, b in zip(labels, labels[1:]) if a == b))
            total += weight
            one[labels, range(len(lines))] += weight
            two[labels[:-1], labels[1:], range(1, len(lines))] += weight
        assert np.allclose(one / total, each[:, lines]) and np.allclose(two / total, pairs[:, :, lines])


def test_line_quality_on_unseen_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    seen = queries.scored_quality(spark, root).filter("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted")).collect()
    share = dict(map(tuple, seen))
    assert share[1] >= 0.98 and share[0] <= 0.2


def test_line_quality_of_odd_rows(spark, odd_docs, no_docs):
    weights = line_quality.fit(spark.createDataFrame([("good text\nof words", 1), ("b$$ ###\n%%%", 0)], "text string, quality int"))
    got = line_quality.score(odd_docs, weights).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 and len(r.bad_lines) <= r.n_lines for r in got)
    assert {r.score for r in got if not r.n_lines} == {0.0}
    mixed = line_quality.score(spark.createDataFrame([(1, "\n".join(["fine words here"] * 9 + ["$$ ## %%"] * 9))], "doc_id int, text string"), weights).first()
    assert mixed.bad_lines == list(range(9, 18)) and 0.3 < mixed.score < 0.9
    assert line_quality.score(no_docs, weights).collect() == []
    assert set(line_quality.fit(spark.createDataFrame([], "text string, quality int"))) == {0.0}
