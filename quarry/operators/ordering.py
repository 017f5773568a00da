"""Order-dependent building blocks: dense positions and contiguous page runs.

Neither uses a window over unpartitioned rows. Dense positions come from a
range-partitioned sort plus a table of per-partition counts, whose size is
bounded by the number of partitions; contiguous runs come from an anti-join
that finds the first missing page of each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path


def ordered_positions(df: DataFrame, order_cols: list[str], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the order of ``order_cols`` (dense, unique).

    The sorted rows are written as Parquet to the shared checkpoint folder, so both
    passes over them (counting and numbering) see the same partitions, even if
    an executor is lost and tasks rerun. Every later use of the numbered rows reads only the columns it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "ordered")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_rows.write.parquet(path)
    stable = spark.read.schema(sorted_rows.schema).parquet(path)
    counts = stable.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"), "_first").checkpoint()
    out = stable.join(F.broadcast(offsets), "_pid")
    pos = F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return out.withColumn(name, pos.cast("bigint")).drop("_pid", "_mid", "_before", "_first")


def contiguous_pages(pages: DataFrame, group_cols: list[str], start,
                     max_page: int | None = None, page_col: str = "page") -> DataFrame:
    """Rows of ``pages`` whose page lies in ``start..k`` where every page from ``start`` to ``k`` is present.

    ``pages`` holds one row per group and page. ``start`` is a number or an
    expression over the group columns (chains of different kinds start at
    different pages). The first missing page of a group is the smallest
    candidate (``start`` or a present page plus one) that is not present; pages
    before it form the run.
    """
    start = F.lit(start) if isinstance(start, int) else start
    p = pages.filter(F.col(page_col) >= start)
    if max_page is not None:
        p = p.filter(F.col(page_col) <= max_page)
    keys = p.select(*group_cols, page_col)
    cands = keys.select(*group_cols, (F.col(page_col) + 1).alias(page_col)).unionByName(
        keys.select(*group_cols).distinct().withColumn(page_col, start))
    gaps = (cands.join(keys, [*group_cols, page_col], "left_anti")
            .groupBy(*group_cols).agg(F.min(page_col).alias("_gap")))
    return p.join(gaps, group_cols).filter(F.col(page_col) < F.col("_gap")).drop("_gap")


def bounded_page_runs(pages: DataFrame, group_cols: list[str], start: int, max_page: int,
                      page_col: str = "page", carry: dict | None = None) -> DataFrame:
    """One row per group and page ``start..k``, where every page up to ``k`` is present and ``k <= max_page``.

    Each group's page set is capped at ``max_page - start + 1`` entries, so it
    is gathered with one partial aggregate; the first missing page is where the
    sorted set stops counting up from ``start``. ``carry`` maps output names to
    aggregate expressions kept per group (for example the term's rank).
    """
    carry = carry or {}
    p = pages.filter(F.col(page_col).between(start, max_page))
    g = p.groupBy(*group_cols).agg(F.array_sort(F.collect_set(page_col)).alias("_pages"),
                                   *[e.alias(n) for n, e in carry.items()])
    steps = F.zip_with(F.col("_pages"), F.sequence(F.lit(start), F.lit(start) + F.size("_pages") - 1),
                       lambda a, b: a == b)
    first_bad = F.array_position(steps, False)
    run_len = F.when(first_bad == 0, F.size("_pages")).otherwise(first_bad - 1)
    g = g.withColumn("_len", run_len).filter(F.col("_len") > 0)
    return g.select(*group_cols, *carry.keys(),
                    F.explode(F.sequence(F.lit(start), F.lit(start) + F.col("_len") - 1)).alias(page_col))


def running_max(rows: DataFrame, group: list[str], time: str, order: list[str], values: dict[str, Column], inclusive: bool = True,
                part: str = "DAY") -> DataFrame:
    """Add, for each name in ``values``, the greatest value so far in the row's group, in the order of ``time`` and ``order``.

    Without ``inclusive`` the row itself isn't counted. A group is worked on in parts of one ``part`` of time each, so that a
    group with most of all rows is spread over many tasks; between parts only one row each is passed on.
    """
    rows = rows.withColumn("_part", F.date_trunc(part, time)).withColumns({f"_{n}": v for n, v in values.items()})
    here = Window.partitionBy(*group, "_part").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*group, "_part").agg(*[F.max(f"_{n}").alias(f"_{n}") for n in values])
    parts = parts.select(*group, "_part", *[F.max(f"_{n}").over(before).alias(f"_{n}_before") for n in values])
    so_far = rows.withColumns({n: F.max(f"_{n}").over(here) for n in values}).drop(*[f"_{n}" for n in values])
    return so_far.join(parts, [*group, "_part"]).withColumns({n: F.greatest(n, f"_{n}_before") for n in values}).drop(
        "_part", *[f"_{n}_before" for n in values])
