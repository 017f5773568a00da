"""How studies hang together: themes that are studied together, and authors by their place among shared studies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.text import py_strip
from quarry.operators.catalog import catalog_current_view
from quarry.operators.studies import author_name
from quarry.session import checkpoint_root

LEAST_STUDIES = 3
ONE_STUDY_IN = 500          # a set of keywords has to occur in one of so many studies
FOLLOW = 0.85               # chance of going on to an author of a common study instead of any author


def closed_sets(baskets: DataFrame, least: int) -> DataFrame:
    """``found`` (sorted) and ``n`` of all sets of items that ``least`` baskets or more share and that no further item always comes with.

    ``baskets`` has distinct non-empty strings in ``items``, sorted, and how often they occur as ``n``. Sets grow by one item per round, together
    with all items that always come with it. A set is reached by one way only: no item that joins may sort before the one that was added.
    Each round keeps only baskets that can still make a set grow, and of them only items that occur often enough beside it.
    """
    checkpoint_root(baskets.sparkSession)
    open_sets = baskets.select(F.array().cast("array<string>").alias("found"), F.lit("").alias("last"), "items", "n")
    levels = []
    while True:
        grown = open_sets.withColumn("added", F.explode(F.filter("items", lambda x: x > F.col("last"))))
        beside = grown.select("found", "added", "n", F.explode("items").alias("item")).groupBy("found", "added", "item").agg(F.sum("n").alias("n"))
        sets = beside.groupBy("found", "added").agg(F.max("n").alias("n"), F.collect_list(F.struct("item", "n")).alias("beside")).filter(F.col("n") >= least)
        always = F.filter("beside", lambda b: b["n"] == F.col("n"))["item"]
        often = F.filter("beside", lambda b: (b["n"] < F.col("n")) & (b["n"] >= least))["item"]
        level = (sets.select("found", "added", "n", always.alias("always"), often.alias("often")).filter(F.array_min("always") == F.col("added"))
                 .select("found", "added", "n", F.array_sort(F.concat("found", "always")).alias("whole"), "often").checkpoint())
        levels.append(level.select(F.col("whole").alias("found"), "n"))
        going_on = level.filter(F.exists("often", lambda x: x > F.col("added"))).drop("n")
        if going_on.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        left = grown.join(going_on, ["found", "added"]).select(
            F.col("whole").alias("found"), F.col("added").alias("last"), F.array_intersect("items", "often").alias("items"), "n")
        open_sets = left.filter(F.exists("items", lambda x: x > F.col("last"))).groupBy("found", "last", "items").agg(F.sum("n").alias("n")).checkpoint()


def keyword_sets(keywords: DataFrame, projects: DataFrame, least: int = LEAST_STUDIES, one_in: int = ONE_STUDY_IN) -> DataFrame:
    """Sets of two or more ``keywords`` that current ``studies`` share, and their ``lift`` over what independent keywords would give.

    A set is left out when a further keyword occurs in all of its studies.
    """
    checkpoint_root(keywords.sparkSession)
    current = catalog_current_view(projects).select(F.col("id").alias("project_id")).distinct()
    used = (keywords.select("project_id", F.lower(py_strip(F.col("keyword"))).alias("item")).filter("item <> ''").distinct()
            .join(current, "project_id", "left_semi").checkpoint())
    total = used.agg(F.count_distinct("project_id")).first()[0]
    least = max(least, -(-total // one_in))
    frequent = used.groupBy("item").agg(F.count("*").alias("of_item")).filter(F.col("of_item") >= least).checkpoint()
    baskets = used.join(frequent, "item").groupBy("project_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    sets = closed_sets(baskets.groupBy("items").agg(F.count("*").alias("n")), least).filter(F.size("found") > 1)
    rarity = sets.select("found", "n", F.explode("found").alias("item")).join(frequent, "item").groupBy("found", "n").agg(
        F.sum(F.log(F.lit(float(total)) / F.col("of_item"))).alias("rarity"))
    return rarity.select(F.col("found").alias("keywords"), F.col("n").alias("studies"), F.exp(F.log(F.col("n") / F.lit(float(total))) + F.col("rarity")).alias("lift"))


def one_step(linked: DataFrame, sizes: DataFrame, shares: DataFrame) -> DataFrame:
    """What has ``reached`` each author (``name``) when the ``share`` of every author went to each of their projects and on to its authors.

    The joins are merge joins: a broadcast one would send the authors or projects through the driver again in every round.
    """
    passed = linked.join(shares.hint("merge"), "name").groupBy("project_id").agg(F.sum("share").alias("share"))
    passed = passed.join(sizes.hint("merge"), "project_id").select("project_id", (F.col("share") / F.col("size")).alias("share"))
    return linked.join(passed.hint("merge"), "project_id").groupBy("name").agg(F.sum("share").alias("reached"))


def author_rank(person_role: DataFrame, projects: DataFrame, follow: float = FOLLOW, accuracy: float = 1e-5) -> DataFrame:
    """Share of steps (``rank``) that end at each author (``name``) of current projects on an endless walk over common projects.

    A step goes to one of the author's projects and on to one of its authors, or with a chance of 1 - ``follow`` to any author. The ranks solve
    a linear system whose eigenvalues lie between 1 - ``follow`` and 1, so Chebyshev's iteration needs about a dozen rounds where
    plain walking needs some sixty. It ends when every rank is proven to be within ``accuracy`` of its own size. Authors meet only through
    the sums of their projects; pairs of authors are never formed.
    """
    checkpoint_root(person_role.sparkSession)
    current = catalog_current_view(projects).select(F.col("id").alias("project_id")).distinct()
    linked = (person_role.filter(F.col("role") == vocab.AUTHOR_ROLE).select("project_id", author_name(F.col("name")).alias("name"))
              .filter("name <> ''").distinct().join(current.hint("merge"), "project_id", "left_semi").checkpoint())
    sizes = linked.groupBy("project_id").agg(F.count("*").alias("size"))
    middle, reach = 1 - follow / 2, follow / 2
    # x: rank so far, with a mean of 1; rest: what is missing on the right-hand side; step: next change of x
    state = linked.groupBy("name").agg(F.count("*").alias("degree")).select("name", "degree", F.lit(0.0).alias("x"), F.lit(1 - follow).alias("rest"),
                                                                            F.lit((1 - follow) / middle).alias("step")).checkpoint()
    ratio = reach / middle
    while True:
        reached = one_step(linked, sizes, state.select("name", (F.col("step") / F.col("degree")).alias("share")))
        following = 1 / (2 * middle / reach - ratio)
        rest = F.col("rest") - F.col("step") + follow * F.col("reached")
        state = state.join(reached.hint("merge"), "name").select("name", "degree", (F.col("x") + F.col("step")).alias("x"), rest.alias("rest"),
                                                   (following * ratio * F.col("step") + 2 * following / reach * rest).alias("step")).checkpoint()
        ratio = following
        # walking keeps the degrees in proportion, so no error exceeds its author's degree times the greatest rest per degree / (1 - follow)
        missing, smallest, total = state.agg(F.max(F.abs("rest") / F.col("degree")), F.min(F.col("x") / F.col("degree")), F.sum("x")).first()
        if total is None or missing <= accuracy * (1 - follow) * smallest:
            # authors with the same projects differ by the order of summing at most, which rounding removes
            return state.select("name", (F.round("x", 9) / F.lit(total or 1.0)).alias("rank"))
