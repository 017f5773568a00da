"""Finding studies by their words: the same study in two repositories, and the best studies for a search term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry import vocab
from quarry.operators.catalog import catalog_current_view

WORD = r"[\p{L}\p{N}]+"
COMMON_WORDS = 10_000       # words whose frequency is told apart; all others count as equally rare
LONG_TITLE = 16             # distinct words above which a title is looked up by single rare words
BEST_STUDIES = 10


def words_of(text: Column) -> Column:
    """Runs of letters and digits, lower-cased, in order and with repeats."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)


def author_name(name: Column) -> Column:
    """A person's name without white space and commas around it."""
    return F.regexp_replace(name, r"(?U)^[\s,]+|[\s,]+\z", "")


def _lookup_keys(words: Column) -> Column:
    """Keys of a title's words (rarest first), of which any two titles that are half alike have one in common.

    Two such titles share a third of their words in all. So for n words, the n // 2 + 1 rarest hold one that the other title has among its own,
    and the n // 2 + 2 rarest two. Pairs of words are used where that many are shared, as they are much rarer than single ones.
    Titles of one or two words, and long ones, go by single words; titles from half that length on have both kinds of keys.
    """
    n = F.size(words)
    rare = F.slice(words, 1, F.floor(n / 2).cast("int") + 2)
    pairs = F.flatten(F.transform(rare, lambda a, i: F.transform(F.slice(rare, i + 2, F.size(rare)), lambda b: F.concat(
        F.lit("2 "), F.least(a, b), F.lit(" "), F.greatest(a, b)))))
    single = F.transform(F.slice(words, 1, F.floor(n / 2).cast("int") + 1), lambda a: F.concat(F.lit("1 "), a))
    none = F.array().cast("array<string>")
    return F.concat(F.when((n > 1) & (n <= LONG_TITLE), pairs).otherwise(none),
                    F.when(n <= 2, F.transform(words, lambda a: F.concat(F.lit("0 "), a))).when(n >= LONG_TITLE // 2, single).otherwise(none))


def similar_titles(titles: DataFrame, least: float = 0.5) -> DataFrame:
    """``repository_a`` < ``repository_b``, ``title_a``, ``title_b`` and ``similarity`` of all titles that share ``least`` of their words or more.

    ``titles`` has distinct (``repository_id``, ``title``), a title being its distinct words in alphabetical order with single
    spaces. ``least`` has to be 0.5 or more.
    """
    if least < 0.5:
        raise ValueError("titles that share less than half of their words aren't found")
    places = titles.select("repository_id", "title", F.explode(F.split("title", " ")).alias("word"))
    common = places.groupBy("word").agg(F.count("*").alias("n")).filter("n > 1").orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    ranked = places.join(F.broadcast(common), "word", "left").groupBy("repository_id", "title").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("w"))
    keyed = ranked.select("repository_id", "title", F.explode(_lookup_keys(F.col("w.word"))).alias("key"))
    a, b = (keyed.select("key", F.col("repository_id").alias(f"repository_{s}"), F.col("title").alias(f"title_{s}")) for s in "ab")
    pairs = a.join(b, "key").filter("repository_a < repository_b").drop("key").distinct()
    shared = F.size(F.array_intersect(F.split("title_a", " "), F.split("title_b", " ")))
    both = F.size(F.split("title_a", " ")) + F.size(F.split("title_b", " ")) - shared
    return pairs.withColumn("similarity", shared / both).filter(F.col("similarity") >= least)


def cross_source_match(projects: DataFrame, person_role: DataFrame, repositories: DataFrame) -> DataFrame:
    """Current projects of different repositories whose titles are half alike or more, and how many authors they have in common.

    A title may hold translations, parted by ``;``: the most similar ones count. All pairs are found; only titles with rare words
    in common are compared.
    """
    current = catalog_current_view(projects).join(repositories.select("repository_id").distinct(), "repository_id", "left_semi")
    pieces = current.select("id", "repository_id", F.explode(F.split("title", ";")).alias("piece"))
    own = pieces.select("id", "repository_id", F.array_join(F.array_sort(F.array_distinct(words_of(F.col("piece")))), " ").alias("title")).filter(
        "title <> ''").distinct()
    found = similar_titles(own.select("repository_id", "title").distinct())
    for s in "ab":
        found = found.join(own.select(F.col("id").alias(f"id_{s}"), F.col("repository_id").alias(f"repository_{s}"), F.col("title").alias(f"title_{s}")),
                           [f"repository_{s}", f"title_{s}"])
    pairs = found.groupBy("id_a", "id_b").agg(F.max("similarity").alias("similarity"))
    authors = person_role.filter(F.col("role") == vocab.AUTHOR_ROLE).select("project_id", author_name(F.col("name")).alias("name")).filter("name <> ''").distinct()
    shared = (pairs.join(authors.withColumnRenamed("project_id", "id_a"), "id_a").join(authors.withColumnRenamed("project_id", "id_b"), ["id_b", "name"])
              .groupBy("id_a", "id_b").agg(F.count("*").alias("shared_authors")))
    return pairs.join(shared, ["id_a", "id_b"], "left").fillna(0, "shared_authors")


def project_search(projects: DataFrame, keywords: DataFrame, terms: DataFrame, best: int = BEST_STUDIES) -> DataFrame:
    """The ``best`` current projects for each distinct ``query`` of ``terms``, by BM25 over title, description and keywords.

    Projects without any of a query's words are left out. Equal scores (to 6 decimals) are ordered by project id.
    """
    asked = terms.filter("query IS NOT NULL").distinct().select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
    texts = projects.select(F.col("id").alias("project_id"), F.explode(F.array("title", "description")).alias("text")).unionByName(
        keywords.select("project_id", F.col("keyword").alias("text")))
    read = texts.select("project_id", words_of(F.col("text")).alias("words"))
    current = catalog_current_view(projects).select(F.col("id").alias("project_id"))
    lengths = read.groupBy("project_id").agg(F.sum(F.size("words")).alias("d")).join(current, "project_id")
    total, mean = lengths.agg(F.count("*")).scalar(), lengths.agg(F.avg("d")).scalar()
    # words that no one asks for are left out before anything is counted
    counts = (read.select("project_id", F.explode("words").alias("word")).join(asked.select("word").distinct(), "word", "left_semi")
              .groupBy("project_id", "word").agg(F.count("*").alias("f")).join(lengths, "project_id"))
    having = counts.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * 2.2 * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("d") / mean))
    scored = (counts.join(asked.join(having, "word"), "word").groupBy("query", "project_id").agg(F.round(F.sum(weight), 6).alias("score")).filter("score > 0"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "project_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select("query", "rank", "project_id", "score")


# Reference SQL (DuckDB dialect) over the catalog tables as views; titles are compared pair by pair.

_CURRENT_SQL = """k AS (SELECT *, coalesce(nullif(doi, ''), project_url) AS natural_key FROM projects),
c AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY repository_id, natural_key ORDER BY run_id DESC, id DESC) = 1)"""

SAME_STUDIES_SQL = f"""
WITH {_CURRENT_SQL},
t AS (SELECT id, repository_id, unnest(string_split(title, ';')) AS piece FROM c WHERE repository_id IN (SELECT repository_id FROM repositories)),
w AS (SELECT id, repository_id, list_distinct(list_transform(regexp_extract_all(piece, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x))) AS w FROM t),
p AS (SELECT a.id AS id_a, b.id AS id_b, max(len(list_intersect(a.w, b.w)) / len(list_distinct(list_concat(a.w, b.w)))) AS similarity
      FROM w a JOIN w b ON a.repository_id < b.repository_id WHERE len(a.w) > 0 AND len(b.w) > 0 GROUP BY 1, 2),
n AS (SELECT DISTINCT project_id, regexp_replace(name, '^[\\s,]+|[\\s,]+$', '', 'g') AS name FROM person_role WHERE role = 'AUTHOR')
SELECT id_a, id_b, similarity, (SELECT count(*) FROM n x JOIN n y USING (name) WHERE x.project_id = id_a AND y.project_id = id_b AND name <> '') AS shared_authors
FROM p WHERE similarity >= 0.5
"""

BEST_STUDIES_SQL = f"""
WITH {_CURRENT_SQL},
x AS (SELECT id, title AS text FROM c UNION ALL SELECT id, description FROM c UNION ALL SELECT c.id, keyword FROM keywords JOIN c ON c.id = project_id),
w AS (SELECT id, unnest(list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x))) AS word FROM x),
d AS (SELECT c.id, count(word) AS d FROM c LEFT JOIN w USING (id) GROUP BY 1),
f AS (SELECT id, word, count(*) AS f FROM w GROUP BY 1, 2), n AS (SELECT word, count(*) AS n FROM f GROUP BY 1),
q AS (SELECT DISTINCT keyword AS query, unnest(list_distinct(list_transform(regexp_extract_all(keyword, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x)))) AS word
      FROM responses WHERE keyword IS NOT NULL),
s AS (SELECT query, id AS project_id, round(sum(ln(1 + ((SELECT count(*) FROM c) - n + 0.5) / (n + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * d / (SELECT avg(d) FROM d)))), 6) AS score
      FROM q JOIN f USING (word) JOIN n USING (word) JOIN d USING (id) GROUP BY 1, 2)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, project_id) AS rank, project_id, score FROM s WHERE score > 0 QUALIFY rank <= 10
"""
