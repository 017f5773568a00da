"""Studies found by their words, statuses at a moment and outages, against plain versions on rows made up for the tests."""

import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from quarry.operators import studies, timeline

T0 = datetime(2025, 1, 6)
PROJECT = "id bigint, repository_id int, title string, description string, doi string, project_url string, run_id bigint"


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def test_same_studies_equal_comparing_all_pairs(spark):
    r, rows = random.Random(4), []
    for i in range(260):
        size = r.choice([1, 2, 3, 6, 9, 15, 16, 17, 24, 40])
        title = " ".join(r.choices([f"w{j}" for j in range(size)], k=size) + r.choices(["youth", "Study", "of"], k=r.randint(0, 2)))
        if i % 4 == 0:
            title = f"{title.upper()} ;; {' '.join(reversed(rows[-1][2].split())) if rows else ''} - ü{i % 8}"
        rows.append((i, r.choice([2, 11, 11, 0]), title, "", f"doi{i}", "", 1))
    people = [(i % 260, r.choice(["Lee, Ann", " Lee, Ann,", "Ray, Bo", ""]), r.choice(["AUTHOR", "UNKNOWN"])) for i in range(900)]
    got = studies.cross_source_match(
        spark.createDataFrame(rows, PROJECT), spark.createDataFrame(people, "project_id bigint, name string, role string"),
        spark.createDataFrame([(2,), (11,)], "repository_id int")).collect()
    authors, want = {}, {}
    for project, name, role in people:
        if role == "AUTHOR" and name.strip(" ,"):
            authors.setdefault(project, set()).add(name.strip(" ,"))
    pieces = {row[0]: [s for p in row[2].split(";") if (s := set(words(p)))] for row in rows}
    for a in rows:
        for b in rows:
            if a[1] == 2 and b[1] == 11:
                alike = max((len(x & y) / len(x | y) for x in pieces[a[0]] for y in pieces[b[0]]), default=0)
                if alike >= 0.5:
                    want[a[0], b[0]] = (alike, len(authors.get(a[0], set()) & authors.get(b[0], set())))
    assert len(want) > 300 and {(g.id_a, g.id_b): (g.similarity, g.shared_authors) for g in got} == want


def test_less_alike_titles_are_refused(spark):
    with pytest.raises(ValueError):
        studies.similar_titles(spark.createDataFrame([], "repository_id int, title string"), 0.4)


def test_search_scores_equal_the_formula(spark):
    r = random.Random(5)
    vocabulary = ["care", "Care", "nurse", "youth", "x1", "ä"]
    rows = [(i, 2, " ".join(r.choices(vocabulary, k=3)), None if i % 7 == 0 else " ".join(r.choices(vocabulary, k=r.randint(0, 30))), f"d{i // 2}", "", i % 2)
            for i in range(60)]
    tags = [(r.randrange(60), r.choice(vocabulary)) for _ in range(90)]
    terms = ["nurse care", "CARE care", "ä", "none", "--", None, "nurse care"]
    got = studies.project_search(spark.createDataFrame(rows, PROJECT), spark.createDataFrame(tags, "project_id bigint, keyword string"),
                                 spark.createDataFrame([(t,) for t in terms], "query string"), best=4).collect()
    texts = {row[0]: Counter(words(row[2]) + words(row[3]) + [w for p, k in tags if p == row[0] for w in words(k)]) for row in rows if row[0] % 2 == 1}
    mean, want = sum(sum(t.values()) for t in texts.values()) / len(texts), {}
    for term in set(terms) - {None}:
        scores = []
        for project, text in texts.items():
            total = 0
            for w in set(words(term)):
                n = sum(w in t for t in texts.values())
                total += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * text[w] / (text[w] + 1.2 * (0.25 + 0.75 * sum(text.values()) / mean))
            if total:
                scores.append((-round(total, 6), project))
        want |= {(term, i + 1): (p, -s) for i, (s, p) in enumerate(sorted(scores)[:4])}
    assert len(want) == 12 and {(g["query"], g["rank"]): (g.project_id, g.score) for g in got} == want


def test_statuses_at_the_time_of_each_attempt(spark):
    r = random.Random(6)
    hour = timedelta(hours=1)
    # one file has most of all rows; sequence and time disagree on purpose
    updates = [(r.choice([1, 1, 1, 2, 3]), i, r.choice([None, "PENDING", "SUCCEEDED", "succeeded"]), T0 + r.randint(0, 200) * hour) for i in range(300)]
    attempts = [(r.choice([1, 1, 1, 2, 4, 5]), i // 3, i % 3, T0 + r.randint(0, 200) * hour) for i in range(200)]
    files = [(1, "PENDING"), (2, None), (4, "FAILED_SERVER_UNRESPONSIVE")]
    got = timeline.status_as_of(
        spark.createDataFrame(attempts + attempts[:20], "file_id bigint, run_id bigint, attempt int, fetched_at timestamp"),
        spark.createDataFrame(updates + updates[:20], "file_id bigint, seq bigint, status string, updated_at timestamp"),
        spark.createDataFrame(files + files[:1], "id bigint, status string")).collect()
    want = []
    for file, run, n, at in attempts:
        known = max(((s, status) for f, s, status, t in updates if f == file and t <= at), key=lambda x: x[0], default=(None, dict(files).get(file)))
        want.append((file, run, n, *known, known[1] not in (None, "SUCCEEDED", "FAILED_LOGIN_REQUIRED", "FAILED_TOO_LARGE")))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def outages(spark, rows):
    requests = spark.createDataFrame([("h", T0 + timedelta(minutes=m), failed) for m, failed in rows], "host string, at timestamp, failed boolean")
    return [((o.started_at - T0).total_seconds() / 60, (o.ended_at - T0).total_seconds() / 60, o.failures)
            for o in timeline.host_outages(requests).orderBy("started_at").collect()]


@pytest.mark.parametrize("rows, want", [
    ([(0, True), (10, True), (20.001, True)], [(0, 10, 2)]),                                   # a gap of exactly ten minutes counts
    ([(0, True), (5, False), (6, True), (7, True)], [(6, 7, 2)]),                              # a working request ends an outage
    ([(0, True), (5, True), (5, False), (6, True)], [(0, 6, 3)]),                              # not at the very time of a failure
    ([(3, True), (3, True), (3, False)], [(3, 3, 2)]), ([(0, True)], []), ([(0, False)], []), ([], []),
    ([(m, True) for m in range(1435, 1446)], [(1435, 1445, 11)])])                             # over midnight
def test_outages(spark, rows, want):
    assert outages(spark, rows) == want == outages(spark, rows[::-1])
