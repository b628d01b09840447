"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.session import work_dir


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, so
    that losing an executor later costs no recomputation."""
    work_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def _followed(steps: DataFrame) -> DataFrame:
    """Each node's step, taken twice."""
    onward = steps.select(F.col("node").alias("up"), F.col("up").alias("next"))
    return steps.join(onward.hint("merge"), "up").select("node", F.col("next").alias("up"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long): root is the
    smallest node that can be reached.

    Each pass moves every node to the first of its neighbours in the order of a hash, up
    to four steps on, and keeps only the links between nodes that have not met.  The
    order is as good as random, so chains shrink as quickly as other graphs.  Rows with
    a null end are ignored.  Joins are merged, not broadcast: with a few of them in each
    pass, broadcasts would pile up in the driver's memory.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    open_, passes = both.where("a <> b"), []
    while not open_.isEmpty():
        first = open_.groupBy(F.col("a").alias("node")).agg(F.min_by("b", F.xxhash64("b")).alias("first"))
        onward = F.xxhash64("first") < F.xxhash64("node")
        steps = first.select("node", F.when(onward, F.col("first")).otherwise(F.col("node")).alias("up"))
        steps = saved(_followed(_followed(steps)))
        passes.append(steps)
        left, right = steps.toDF("a", "up_a"), steps.toDF("b", "up_b")
        open_ = saved(open_.join(left.hint("merge"), "a").join(right.hint("merge"), "b").where("up_a <> up_b")
                      .select(F.col("up_a").alias("a"), F.col("up_b").alias("b")).distinct())
    roots = both.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    for steps in passes:
        roots = roots.join(steps.toDF("root", "up").hint("merge"), "root", "left").select(
            "node", F.coalesce("up", "root").alias("root"))
    roots = saved(roots)
    least = roots.groupBy("root").agg(F.min("node").alias("least"))
    return roots.join(least.hint("merge"), "root").select("node", F.col("least").alias("root"))
