import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import html_text, license_scan, quality, toxicity, url_filter, weighted_sampling

PAGE_SCHEMA = "page_id bigint, url string, html string, text string, rule string"


def test_article_without_the_parts_around_it(spark):
    # pages made up for the test
    page = """<html><head><title>T</title><script>var a="</p><p>no</p>";</script></head><body><header>Head</header>
      <nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We use cookies</div>%s<footer>&copy; 2020</footer>"""
    article = ("<article><h1>A  title</h1><p>First &amp; longest\n paragraph of <b>this</b> article, with some text.<p>Yes."
               "<div class='ad'>Buy</div><aside>Side</aside><form>Name <input></form><section id='comments'>I agree</section></article>")
    text = "A title\nFirst & longest paragraph of this article, with some text.\nYes."
    plain = "<div id='x'><h1>A title</h1><p>First &amp; longest paragraph of this article, with some text.</p><p>Yes.</p></div>"
    rows = [(1, "u", page % article, "x", "y"), (2, None, page % plain, None, None), (3, "u", None, None, None), (4, "u", "", None, None),
            (5, "u", "just text", None, None), (6, "u", "<p>" + "long " * 50000, None, None), (6, "u", "<<a <p", None, None)]
    got = html_text.extract_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    assert [r.text for r in got][:5] == [text, text, "", "", "just text"]
    assert len(got[5].text) == 249999 and len(got) == 7


def test_an_articles_own_header_stays_and_the_sites_goes():
    page = """<body><div class="site-header">Example site</div><article><header class="entry-header"><h1>A title</h1></header>
    <p>First paragraph of the article with enough words to count.</p><div class="entry-footer footer">Filed under news</div>
    <div id="comments"><p>A reader says hello.</p></div></article></body>"""
    assert html_text.main_text(page) == "A title\nFirst paragraph of the article with enough words to count."


def test_text_beside_the_longest_container_stays():
    body = "<p>A long paragraph of the body, with many words that all count as content.</p>" * 8
    page = f"<body><div id=content><h1>Title</h1><p>Intro.</p><div>{body}</div><p>The end.</p></div><div><a>Imprint</a></div></body>"
    lines = html_text.main_text(page).split("\n")
    assert lines[:2] == ["Title", "Intro."] and lines[-1] == "The end." and len(lines) == 11


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta name=a><body>%s</body></html>", "<body><p class=notice>Cookies<div>%s</div></body>",
    "<body><form action=x><div>%s</div></form></body>", "<body><main class='has-sidebar'>%s<div class=sidebar>Side</div></main></body>",
    "<body><main><article class='post comments-open'>%s<div id=comments><p>I agree</p></div></article></main></body>"])
def test_wrappers_and_open_elements_dont_swallow_the_article(page):
    article = "<h1>Title</h1><p>First paragraph of the article with enough words.</p><p>Second one.</p>"
    assert html_text.main_text(page % article) == "Title\nFirst paragraph of the article with enough words.\nSecond one."


def test_names_that_only_hint_at_menus_keep_prose():
    prose = "Some patients reported headaches and tiredness during the first two weeks of the treatment."
    page = f"""<body><article><h1>Title</h1><p>A word in <span class='nav'>the middle</span> of its sentence stays there.</p>
    <section id='side-effects'><p>{prose}</p></section><div class='social-science'><p>{prose}</p></div>
    <div class='nav-top'><a href=a>Home</a> <a href=b>News</a></div><div class='site-nav'><a href=a>Home</a></div></article></body>"""
    assert html_text.main_text(page) == f"Title\nA word in the middle of its sentence stays there.\n{prose}\n{prose}"


@pytest.mark.parametrize("page", ["<div><p>a" * 10_000, "<span></b>" * 10_000, "<a " * 10_000, "<div><span>" * 9000 + "</p></b></main>" * 9000])
def test_odd_markup_takes_no_longer(page):
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 3


def test_no_pages_and_very_long_hosts(spark):
    rules = [url_filter.Rule("block", "b.com"), url_filter.Rule("allow", "com")]
    none = spark.createDataFrame([], PAGE_SCHEMA)
    assert html_text.extract_text(none).count() == 0 and url_filter.judge(none, rules).count() == 0
    long = spark.createDataFrame([(i, f"http://{'a.' * 50_000}{host}/x", "", "", "") for i, host in enumerate(["b.com", "c.com", "net"])], PAGE_SCHEMA)
    assert [(g["rule"], g.verdict) for g in sorted(url_filter.judge(long, rules).collect())] == [("b.com/", "block"), ("com/", "allow"), (None, "allow")]


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "a.com", "/en/"), url_filter.Rule("allow", "www.a.com", "/en/"),
             url_filter.Rule("block", "net", "/es/")]
    r = random.Random(4)
    urls = [None, "", "a.com/en/", "http://", "http://a.com", "HTTP://WWW.A.Com/en/x?y#z", "x://b.net/es/://", "http://a.com?/en/", "http://..com/"]
    urls += [f"http://{'.'.join(r.choices(['a', 'www', 'b', 'com', 'net'], k=r.randint(1, 4)))}/{r.choice(['en/', 'es/', 'en', ''])}" for _ in range(400)]
    got = url_filter.judge(spark.createDataFrame([(i, u, "", "", "") for i, u in enumerate(urls)], PAGE_SCHEMA), rules).collect()
    assert len(got) == len(urls)
    for row in got:
        found = re.match(r".*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "", re.S)
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [x for x in rules if f".{host}".endswith("." + x.host) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best and best.host + best.path, best.verdict if best else "allow")


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20000).select(*[h.alias(n) for h, n in zip(url_filter.hashes(F.col("id").cast("string")), "ab")], (F.col("id") % 7 == 0).alias("listed"))
    cascade, rows = url_filter.Cascade.build(keys), keys.toPandas()
    assert len(cascade.levels) > 1
    assert (cascade.contains(rows["a"].to_numpy(), rows["b"].to_numpy()) == rows["listed"]).all()


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if w in often for k in range(5)}))


def test_quality_counts_and_empty_tables(spark, odd_docs, no_docs):
    r = random.Random(8)     # texts of a few words, so that windows repeat and overlap
    more = spark.createDataFrame([(5000 + i, "".join(r.choices(["a ", "b ", "#\n", "a b a b a\n"], k=r.randint(1, 60)))) for i in range(150)], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text", "lang").unionByName(more.withColumn("lang", F.lit("en")))
    texts, labels = {x.doc_id: x.text for x in docs.collect()}, spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    got = quality.judge(docs, labels).collect()
    assert len(got) == docs.count()
    for x in got:
        n, chars, symbols, lines, repeats = slow_counts(texts[x.doc_id])
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == (n, chars, symbols, lines, repeats)
        assert x.base_failed == (n < 10 or 100 * repeats > 20 * n) and x.kept == (not x.base_failed)
    assert quality.judge(no_docs, labels.limit(0)).collect() == []


def test_a_few_hundred_good_labels_are_enough_for_a_cutoff(spark):
    # texts made up for the test, in four languages with 300 good and 30 bad documents each
    rows = [(i, " ".join(f"w{i}x{k}" + "#$%" * (i % 11 == 0) for k in range(20)), f"l{i % 4}", int(i % 11 > 0)) for i in range(1320)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    kept = {x.doc_id: x.kept for x in quality.judge(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    assert kept == {i: bool(good) for i, _, _, good in rows}


@pytest.mark.parametrize("n, share, error", [(0, 0.01, 0.05), (100, 0.01, 0.05), (400, 0.01, 0.05), (3000, 0.02, 0.001)])
def test_allowed_rejections_keep_the_binomial_bound(spark, n, share, error):
    below = [sum(math.comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k + 1)) for k in range(60)]
    row = spark.range(1).select(quality.allowed_rejections(F.lit(n).cast("bigint"), share, F.lit(error)).alias("k")).first()
    assert row.k == sum(b <= error for b in below[: n + 1]) - 1


def test_licences_are_found_and_placed(spark, no_docs):
    long_notice = license_scan.NOTICES[2][0]
    texts = {1: "The MIT License, or mit-license. MIT\nLICENSE", 2: "mit é license apache  license", 3: None, 4: "",
             5: "see " + long_notice.replace("free software", "really free software", 1), 6: "Licensed under CC BY-NC 4.0.", 7: "general public\tlicense"}
    got = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    assert [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels, got[i].labels) for i in range(1, 8)] == [
        (8, 3, 1, 6, "mit", "mit"), (5, 1, 3, 3, "apache", "apache"), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (31, 1, 21, 21, "gpl", "gpl"), (7, 0, None, None, "", "cc-by-nc"), (3, 1, 0, 0, "gpl", "gpl")]
    assert license_scan.scan(no_docs).collect() == []


def test_creative_commons_licences_are_told_apart(spark):
    texts = [(i, form.format(x), f"cc-{short.lower()}") for i, (form, x, short) in enumerate(
        (form, x, short) for short, name in license_scan.CREATIVE_COMMONS.items() for form, x in (
            ("This is licensed under a Creative Commons {} 4.0 International License.", name), ("Licensed under CC {} 4.0", short)))]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, label string")
    assert {x.doc_id: x.labels for x in license_scan.scan(docs).collect()} == {i: label for i, _, label in texts}


def test_fingerprints_estimate_the_generalised_jaccard_similarity(spark, odd_docs, no_docs):
    r = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(r.choices(words, k=600)) for _ in range(60)]
    rows = [(i, t + " " + t[:500] * (i % 3)) for i, t in enumerate(texts)]
    got = {x.doc_id: x for x in weighted_sampling.compare_with_edits(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}

    def bag(text):
        w = text.split()
        return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))

    errors = []
    for i, text in rows:
        third, after = len(text) // 3, dict(rows)[(i - 1) % len(rows)]
        a, b = bag(text), bag(text[:len(text) - third] + after[:third])
        errors.append(got[i].near_edited - sum((a & b).values()) / sum((a | b).values()))
        assert got[i].n_chars == len(text) and got[i].near_next < 0.1
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.3
    odd = weighted_sampling.compare_with_edits(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(0 <= x.near_edited <= 1 and 0 <= x.near_next <= 1 for x in odd)
    assert weighted_sampling.compare_with_edits(no_docs).collect() == []


def test_a_line_repeated_many_times_counts_by_its_weight(spark):
    r = random.Random(9)
    plain, line = [[" ".join(f"{kind}{r.randrange(10**6)}" for _ in range(n)) for _ in range(40)] for kind, n in (("w", 644), ("x", 10))]
    texts = [(i, again, a + (" " + b) * 100 * again) for i, (a, b) in enumerate(zip(plain, line)) for again in (0, 1)]
    texts += [(100 + i, again, a + (" " + b) * (50 + 50 * again)) for i, (a, b) in enumerate(zip(plain, line)) for again in (0, 1)]
    prints = weighted_sampling.fingerprints(spark.createDataFrame(texts, "id int, again int, text string"), ["id", "again"])
    pairs = prints.groupBy("id").pivot("again", [0, 1]).agg(F.first("fingerprint"))
    found = {x.id: x.alike for x in pairs.select("id", weighted_sampling.likeness(F.col("0"), F.col("1")).alias("alike")).collect()}
    for first, low, high in ((0, 640, 1644), (100, 1144, 1644)):
        assert abs(sum(found[first + i] for i in range(40)) / 40 - low / high) < 0.04
    assert not any(weighted_sampling.EMPTY in x.fingerprint for x in prints.collect())


def test_toxic_sentences_are_located(spark, odd_docs, no_docs):
    r = random.Random(7)     # the insults are invented words

    def text(toxic):
        sentences = [" ".join(r.choices([f"w{c}{d}" for c in "abcdefgh" for d in "abcdefgh"], k=6)) for _ in range(r.randint(1, 12))]
        if toxic:
            sentences.insert(r.randrange(len(sentences) + 1), "you " + r.choice(["grobblen", "grobblish", "snarfo"]))
        return ". ".join(sentences)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    weights = toxicity.fit(docs.filter("doc_id < 400").select("text", "toxic"))
    got = toxicity.score(docs.filter("doc_id >= 400"), weights).collect()
    assert all((x.score >= 0.7) == (x.doc_id % 5 == 0) for x in got)
    assert all([s.sentence.split()[0] for s in x.offending] == ["you"] for x in got if x.doc_id % 5 == 0)
    long_text = spark.createDataFrame([(1, "wab wcd weh. " * 100_000)], "doc_id bigint, text string")
    assert toxicity.score(long_text, weights).first().score < 0.01
    assert all(0 <= x.score <= 1 for x in toxicity.score(odd_docs, weights).collect())
    assert toxicity.score(no_docs, toxicity.fit(docs.limit(0).select("text", "toxic"))).collect() == []
