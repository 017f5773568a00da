"""Keyword sets, author ranks, run summaries and payload parts, against plain versions on rows made up for the tests."""

import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landed_rows import FETCH_SCHEMA, T0
from quarry.operators import networks, parts, summaries

PROJECT = "id bigint, repository_id int, title string, doi string, project_url string, run_id bigint"


def projects_df(spark, n, replaced=()):
    """Projects 0 to n - 1; those in ``replaced`` have a later version."""
    rows = [(i, 2, "t", f"d{i}", "", 1) for i in range(n)] + [(n + i, 2, "t", f"d{p}", "", 2) for i, p in enumerate(replaced)]
    return spark.createDataFrame(rows, PROJECT)


@pytest.mark.parametrize("one_in", [500, 12])
def test_keyword_sets_equal_full_enumeration(spark, one_in):
    r = random.Random(one_in)
    studies = [set(r.sample("abcdefg", r.randint(0, 5))) | ({"always"} if i % 9 else set()) for i in range(60)]
    shared = {f"long {i}" for i in range(40)}                       # too many for going through all of their subsets
    studies += [shared | {x} for x in "aab"]
    rows = [(i, f" {k.upper()} " if i % 3 else k) for i, s in enumerate(studies) for k in s] + [(0, " "), (1, ""), (5, "a"), (5, "A "), (999, "a")]
    studies[5] = studies[5] | {"a"}
    studies[7] = set()                                              # replaced by a version without keywords
    got = networks.keyword_sets(spark.createDataFrame(rows, "project_id bigint, keyword string"), projects_df(spark, len(studies), [7]), one_in=one_in).collect()
    told = [s for s in studies if s]
    least, want = max(3, math.ceil(len(told) / one_in)), {}
    for size in range(2, 9):
        for some in itertools.combinations(["a", "always", *"bcdefg"], size):
            having = [s for s in told if set(some) <= s]
            if len(having) >= least and set.intersection(*having) == set(some):
                want[some] = len(having)
    if least == 3:
        want[tuple(sorted(shared))] = 3
    assert {tuple(g.keywords): g.studies for g in got} == want and len(got) == len(want) > 10
    for g in got:
        chance = math.prod(sum(k in s for s in told) / len(told) for k in g.keywords)
        assert math.isclose(g.lift, g.studies / (len(told) * chance), rel_tol=1e-9)


def test_keyword_sets_of_nothing(spark):
    assert networks.keyword_sets(spark.createDataFrame([], "project_id bigint, keyword string"), projects_df(spark, 2)).count() == 0


def test_author_ranks_equal_the_dense_solution(spark):
    r = random.Random(8)
    links = {(r.randrange(40), f"N{int(r.random() ** 3 * 60)}, A") for _ in range(150)} | {(i, "Hub") for i in range(30)}
    links |= {(41, f"Only {i}") for i in range(50)} | {(42, "Alone"), (43, "twin a"), (43, "twin b"), (3, "twin a"), (3, "twin b")}
    rows = [(p, f" {n}," if p % 2 else n, "AUTHOR") for p, n in links] * 2 + [(1, "Editor", "EDITOR"), (2, " , ", "AUTHOR"), (900, "Gone", "AUTHOR")]
    got = {g.name: g["rank"] for g in networks.author_rank(spark.createDataFrame(rows, "project_id bigint, name string, role string"),
                                                           projects_df(spark, 44, [5])).collect()}
    links = {(p, n) for p, n in links if p != 5}
    names, held = sorted({n for _, n in links}), sorted({p for p, _ in links})
    b = np.zeros((len(names), len(held)))
    for p, n in links:
        b[names.index(n), held.index(p)] = 1
    step = (b / b.sum(axis=1, keepdims=True)) @ (b / b.sum(axis=0)).T
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step.T, np.full(len(names), 0.15 / len(names)))
    assert sorted(got) == names and math.isclose(sum(got.values()), 1, abs_tol=1e-7) and got["twin a"] == got["twin b"]
    assert max(abs(got[n] / e - 1) for n, e in zip(names, exact)) < 1e-4


def test_author_ranks_of_nobody(spark):
    assert networks.author_rank(spark.createDataFrame([], "project_id bigint, name string, role string"), projects_df(spark, 2)).count() == 0


def test_runs_are_counted_from_their_summaries_alone(spark, tmp_path):
    r, path = random.Random(2), str(tmp_path / "summaries")
    people = [(run, f"Name {r.randrange(run * 900)}", "AUTHOR") for run in range(1, 8) for _ in range(1500)] + [(9, "Lee, Ann", "EDITOR"), (9, " ,", "AUTHOR")]
    words = [(run, f"{' ' * r.randint(0, 2)}{r.choice(['Word', 'word'])} {r.randrange(30)}") for run in (2, 3, 11) for _ in range(60)]
    seen = set()
    for last in (4, 11):                                            # the second time adds the later runs only
        upto = [spark.createDataFrame([x for x in rows if x[0] <= last], schema) for rows, schema in (
            (people, "run_id bigint, name string, role string"), (words, "run_id bigint, keyword string"))]
        summaries.add_runs(*upto, path)
        files = {(f, os.path.getmtime(tmp_path / "summaries" / f)) for f in os.listdir(path) if f.startswith("part-")}
        assert seen < files
        seen = files
    stored = summaries.stored_summaries(spark, path)
    got = {g.run_id: g for g in summaries.distinct_so_far(stored).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 9, 11]

    def near(n, first, last, column):
        values = {v for run, v, role in people if first <= run <= last and role == "AUTHOR" and v.strip(" ,")} if column == "authors" else {
            v.strip().lower() for run, v in words if first <= run <= last}
        return abs(n - len(values)) <= max(1, 0.05 * len(values))
    for run, g in got.items():
        for c in ("authors", "keywords"):
            assert near(g[c], run, run, c) and near(g[f"{c}_so_far"], 0, run, c)
    some = summaries.distinct_between(stored, 3, 6).first()
    assert near(some.authors, 3, 6, "authors") and near(some.keywords, 3, 6, "keywords")


def pieces(content):
    ends = parts.part_ends(content)
    return [content[a:b] for a, b in zip([0, *ends], ends)]


def contents():
    r = np.random.default_rng(3)
    noise = r.bytes(60_000)
    yield from (b"x", noise[:256], noise[:257], noise, b"\0" * 30_000, b"abc, " * 9000, r.bytes(300) * 100, noise[:5000] + b"-" * 20_000 + noise[5000:9000])
    yield " ".join(r.choice(["care", "nurse", "youth", "study", "of"], 9000)).encode()


def test_parts_have_their_sizes_and_share_every_long_stretch():
    before = np.random.default_rng(4)
    for content in contents():
        cut = pieces(content)
        assert b"".join(cut) == content and all(256 <= len(p) <= 4096 for p in cut[:-1]) and 0 < len(cut[-1]) <= 4096
        for at in range(0, len(content) - 16_384, 7001):
            stretch = content[at:at + 16_384]
            other = set(pieces(before.bytes(int(before.integers(1, 3000))) + stretch + before.bytes(500)))
            assert any(p in other and p in stretch for p in cut)


def test_an_inserted_byte_changes_parts_nearby_only():
    content = np.random.default_rng(5).bytes(200_000)
    old, new = pieces(content), pieces(content[:100_000] + b"!" + content[100_000:])
    assert len(set(old) - set(new)) <= 3 and len(set(new) - set(old)) <= 3


def test_cuts_do_not_depend_on_how_much_is_read_at_once(monkeypatch):
    content = np.random.default_rng(6).bytes(50_000)
    whole = parts.part_ends(content)
    monkeypatch.setattr(parts, "STRETCH", 1000)
    assert parts.part_ends(content) == whole


def test_stored_parts_rebuild_every_content(spark, tmp_path):
    bodies = [b"PK" + c for c in contents()]
    rows = [(1, "Dryad", f"https://files.example/{i}", f"{i}.zip", "", 1, 200, f"https://files.example/{i}", "application/zip", None, bytearray(b), T0)
            for i, b in enumerate([*bodies, bodies[3], bodies[3] + b"end"])]
    rows += rows[:4] + [(1, "Dryad", "https://files.example/no", "no.zip", "", 1, 404, "", "", None, bytearray(b"PK gone"), T0)]
    got = parts.store_parts(spark.createDataFrame(rows, FETCH_SCHEMA), str(tmp_path)).collect()
    stored = {p.part_sha256: bytes(p.part) for p in spark.read.parquet(f"{tmp_path}/parts").collect()}
    assert len(stored) == spark.read.parquet(f"{tmp_path}/parts").count()
    rebuilt, holders = {}, {}
    for g in sorted(got, key=lambda g: g.part_no):
        assert g.start == len(rebuilt.get(g.sha256, b"")) and g.bytes == len(stored[g.part_sha256])
        rebuilt[g.sha256] = rebuilt.get(g.sha256, b"") + stored[g.part_sha256]
        holders.setdefault(g.part_sha256, set()).add(g.sha256)
    assert rebuilt == {hashlib.sha256(b).hexdigest(): b for b in [*bodies, bodies[3] + b"end"]}
    assert all(g.contents == len(holders[g.part_sha256]) for g in got) and max(g.contents for g in got) > 1


def test_steps_between_authors_send_no_table_to_the_driver(spark):
    linked = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b")], "project_id long, name string")
    sizes, shares = linked.groupBy("project_id").agg(F.count("*").alias("size")), spark.createDataFrame([("a", 1.0), ("b", 0.5)], "name string, share double")
    reached = networks.one_step(linked, sizes, shares)
    assert {r.name: r.reached for r in reached.collect()} == {"a": 0.75, "b": 1.25}
    assert "Broadcast" not in reached._jdf.queryExecution().executedPlan().toString()
