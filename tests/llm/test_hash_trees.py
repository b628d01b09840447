"""Manifests against a plain recursive version, for several run lengths and odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from wattsight.llm.hash_trees import folded, manifest, row_digest

SCHEMA = "doc_id long, lang string, text string, root string"
# Made-up rows: a null language, a language of one row, nulls, repeated rows, and a
# column named like one of the result's.
ROWS = ([(i, "en", f"text {i}", "x") for i in range(11)] + [(i, None, None, "x") for i in range(20, 23)]
        + [(50, "de", "", None), (None, "en", "no id", "x"), (3, "en", "text 3", "x"), (3, "en", "other", "x"),
           (60, "é", "long " * 20_000, "x"), (61, "é", "ü", "x")])


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def climb(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def expected(rows, fanout):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    subroots = {lang: climb([leaf for *_, leaf in sorted(leaves)], fanout) for lang, leaves in trees.items()}
    ordered = sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))
    return subroots, climb([subroots[lang] for lang in ordered], fanout)


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_every_proof_leads_to_the_root_of_a_plain_tree(spark, fanout):
    rows = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    made = manifest(rows.drop("root"), row_digest(F.col("doc_id"), F.col("lang"), F.col("text")), "lang", "doc_id",
                    ["doc_id", "lang"], fanout)
    found = made.withColumn("again", folded(F.col("leaf"), F.col("path"), F.col("position"), fanout)).collect()
    subroots, root = expected(ROWS, fanout)
    assert sorted(r["leaf"] for r in found) == sorted(map(leaf_of, ROWS))
    assert {r["lang"]: r["subroot"] for r in found} == subroots
    assert {r["root"] for r in found} == {root}
    assert all(r["again"] == root for r in found)


def test_a_changed_leaf_does_not_verify(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA).drop("root")
    made = manifest(rows, row_digest(F.col("text")), "lang", "doc_id", ["text"])
    changed = row_digest(F.concat("text", F.lit("!")))
    again = made.where("text IS NOT NULL").select((folded(changed, F.col("path"), F.col("position")) == F.col("root")))
    assert not any(r[0] for r in again.collect())


def test_small_tables(spark):
    one = manifest(spark.createDataFrame(ROWS[:1], SCHEMA).drop("root"), F.lit("ab"), "lang", "doc_id",
                   ["doc_id"]).first()
    assert (one["subroot"], one["root"], one["path"], one["position"]) == ("ab", "ab", [], 0)
    empty = manifest(spark.createDataFrame([], SCHEMA).drop("root"), F.lit("ab"), "lang", "doc_id", ["doc_id"])
    assert empty.count() == 0
    assert empty.columns == ["doc_id", "leaf", "subroot", "root", "path", "position"]
