"""A manifest of a dataset as trees of digests, with a proof for every row.

Every row is a leaf.  Runs of consecutive leaves become the digest of their run, level
by level, until each tree has one node left; the trees' last nodes form one more tree,
whose last node is the digest of the whole dataset.  A row's proof is what the other
members of its runs were: with it, anyone can recompute the dataset's digest from the
row alone, and a row that was changed gives another digest.

Each level is an equijoin of its nodes with themselves, shifted to the places of their
siblings; the first node of a run then stands for the run on the next level.  No task
sees more than its share of a level, and every level is stored in the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.operators.ordinals import assign_dense_ids, running_totals
from wattsight.session import work_dir

# What a document's leaf covers, in this order.
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
# Levels that are joined in one job on the way down.
LEVELS_AT_ONCE = 4
_KEY = ["_tree", "_place"]


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, computed once, as a table in the shared folder.

    A checkpoint would do, but it passes on what the planner knows of its columns, and over
    many levels of joins that knowledge grows until planning takes minutes.
    """
    folder = f"{work_dir(frame.sparkSession)}/hash-trees-{uuid.uuid4().hex}"
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of the values: each with its UTF-8 length before it, so
    that no two rows read alike; a null is a dash."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Adds ``_others``: the digests of the other nodes of each node's run, joined in their
    order; empty if a run has one node, and null if the tree has no other node at all."""
    slot = F.col("_place") % fanout
    joined, found = nodes, []
    for shift in range(1, fanout):
        # In a binary tree this is the place with its last bit turned over.
        receiver = F.col("_place") - slot + (slot + shift) % fanout
        name = f"_sibling{shift}"
        shifted = nodes.select("_tree", receiver.alias("_place"), F.struct(slot.alias("slot"), "_digest").alias(name))
        joined, found = joined.join(shifted, _KEY, "left"), [*found, name]
    siblings = F.array_sort(F.array_compact(F.array(*found)))
    others = F.array_join(F.transform(siblings, lambda s: s["_digest"]), "")
    alone = (F.col("_place") == 0) & (others == "")
    return joined.withColumn("_others", F.when(~alone, others)).drop(*found)


def _whole(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor).cast("long"))


def _levels(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``leaves`` (_tree, _place, _digest and more), each with
    _others, and the single node that is left of every tree."""
    last = leaves.agg(F.max("_place")).first()[0] or 0
    levels, nodes = [], leaves
    while last or not levels:
        levels.append(saved(_with_siblings(nodes, fanout)))
        # A tree that has one node left keeps it as it is until the largest tree is done.
        parent = F.when(F.col("_others").isNull(), F.col("_digest")).otherwise(
            F.sha2(F.concat("_digest", "_others"), 256))
        nodes = levels[-1].where(F.col("_place") % fanout == 0).select(
            "_tree", _whole(F.col("_place"), fanout).alias("_place"), parent.alias("_digest"))
        last //= fanout
    return levels, nodes


def _descend(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Hands the steps (_path, _position, and what else ``above`` has) down to the leaves, which keep
    their _digest and other columns."""
    for depth, level in reversed(list(enumerate(levels))):
        # Long chains of joins take the planner too long, so the small upper levels are computed in steps.
        if depth and depth % LEVELS_AT_ONCE == 0:
            above = saved(above)
        above = above.withColumnRenamed("_place", "_run")
        joined = level.withColumn("_run", _whole(F.col("_place"), fanout)).join(above, ["_tree", "_run"])
        step = F.col("_others").isNotNull()
        above = joined.withColumns({
            "_path": F.when(step, F.concat(F.array("_others"), "_path")).otherwise(F.col("_path")),
            "_position": F.when(step, F.col("_position") * fanout + F.col("_place") % fanout)
                          .otherwise(F.col("_position")),
        }).drop("_run", "_others", *(["_digest"] if depth else []))
    return above


def manifest(rows: DataFrame, leaf: Column, tree: str, order: str, keep: list[str], fanout: int = 2) -> DataFrame:
    """One row per row of ``rows``: the columns ``keep``, then leaf, subroot, root, path
    (array of strings) and position (long).

    There is one tree per value of ``tree``, a null being a value of its own, and its
    leaves ascend by ``order`` (nulls first, ties by their digest; equal rows are
    interchangeable).  Trees are ordered by that value's UTF-8 bytes, null first.
    ``path`` has one entry for each run on the way to the root, the joined digests of its
    other members, and ``position`` holds the row's places in these runs as the digits of a
    number, for ``folded``.  An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("_tree"), F.col(order).alias("_order"), leaf.alias("_digest"),
                         F.struct(*keep).alias("_row"))
    placed = running_totals(leaves, ["_tree"], [F.col("_order"), F.col("_digest")], F.lit(1), "_place")
    levels, tops = _levels(saved(placed.select("_tree", (F.col("_place") - 1).alias("_place"), "_digest", "_row")),
                           fanout)
    ranked = assign_dense_ids(tops.select("_tree", "_digest"), [F.col("_tree")], "_place", 0)
    top_levels, top = _levels(saved(ranked.select(F.col("_tree").alias("_name"), F.lit("").alias("_tree"), "_place",
                                                  "_digest")), fanout)
    root = top.first()
    start = top.select(*_KEY, F.array().cast("array<string>").alias("_path"),
                       F.lit(0).cast("long").alias("_position"))
    trees = saved(_descend(top_levels, start, fanout).select(
        F.col("_name").alias("_tree"), F.lit(0).cast("long").alias("_place"), F.col("_digest").alias("subroot"),
        "_path", "_position"))
    return _descend(levels, trees, fanout).select(
        "_row.*", F.col("_digest").alias("leaf"), "subroot", F.lit(root and root["_digest"]).cast("string").alias("root"),
        F.col("_path").alias("path"), F.col("_position").alias("position"))


def folded(leaf: Column, path: Column, position: Column, fanout: int = 2) -> Column:
    """The dataset's digest that follows from a leaf and its proof."""
    def step(state: Column, others: Column) -> Column:
        before = (state["rest"] % fanout).cast("int") * 64
        joined = F.concat(F.substring(others, F.lit(1), before), state["digest"],
                          F.substring(others, before + 1, F.length(others)))
        return F.struct(F.sha2(joined, 256).alias("digest"), _whole(state["rest"], fanout).alias("rest"))

    start = F.struct(leaf.alias("digest"), position.alias("rest"))
    return F.aggregate(path, start, step, lambda state: state["digest"])


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the stored documents: one tree per language, in order of doc_id."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    leaf = row_digest(*[F.col(c) for c in DOCUMENT_COLUMNS])
    return manifest(documents, leaf, "lang", "doc_id", ["doc_id"])
