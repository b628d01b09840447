"""Benchmark passages in training documents, found with a positional index.

The index holds, for every word that is needed to find a passage, the documents
and positions it stands at.  A passage is looked up from its rarest word: the
positions of that word, shifted to where the passage would begin, are intersected
with the shifted positions of its second-rarest word, and the few that remain are
compared word for word.  All steps are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.graph import saved
from wattsight.operators.joins import join_small

PASSAGE_WORDS = 10
# ASCII characters that separate words; letters, digits and all others make them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The index ends each document with this entry, whose position is its word count.
END = ""


def words(text: str) -> Column:
    """The text's words with A-Z lowered; none for null."""
    # lower() is much faster than translate() and agrees with it on ASCII texts.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def passages(items: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """(item_id, passage, phrase): every run of ``length`` words of each item.

    A shorter item is one passage; one without words has none.  ``passage`` is a
    hash of the phrase.  Rows without an item_id are left out.
    """
    own = items.where("item_id IS NOT NULL").select("item_id", words("text").alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    phrase = F.explode(F.transform(starts, lambda start: F.slice("w", start, length)))
    return own.select("item_id", phrase.alias("phrase")).distinct().select(
        "item_id", F.xxhash64("phrase").alias("passage"), "phrase")


def postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The index of ``terms``: (doc_id, body, term, position), positions from 0.

    ``body`` tells apart texts that share a doc_id.  Each document also has an END
    entry.
    """
    entries = documents.select(
        "doc_id", F.xxhash64("text").alias("body"),
        F.posexplode(F.array_append(words("text"), F.lit(END))).alias("position", "term"))
    wanted = terms.select("term").union(terms.sparkSession.range(1).select(F.lit(END)))
    return join_small(entries, wanted.distinct(), ["term"], "left_semi")


def anchors(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per passage, its two words that are rarest in the documents and their offsets:
    (passage, length, term, offset, next_term, next_offset).

    A passage with a word that no document has is left out: it occurs nowhere.  A
    passage of one word has no next term.
    """
    placed = phrases.select("passage", F.size("phrase").alias("length"),
                            F.posexplode("phrase").alias("offset", "term"))
    vocabulary = placed.select("term").distinct()
    used = documents.select(F.explode(words("text")).alias("term"))
    frequency = saved(join_small(used, vocabulary, ["term"], "left_semi").groupBy("term").count())
    # A passage has at most as many words as a phrase, so its list is short.
    rarest = (placed.join(frequency, "term").groupBy("passage", "length")
              .agg(F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("by_count"))
              .where(F.size("by_count") == F.col("length")))
    first, second = F.get("by_count", F.lit(0)), F.get("by_count", F.lit(1))
    return rarest.select("passage", "length", first["term"].alias("term"), first["offset"].alias("offset"),
                         second["term"].alias("next_term"), second["offset"].alias("next_offset"))


def intersected(index: DataFrame, lookups: DataFrame, slack: int = 0) -> DataFrame:
    """(doc_id, body, passage, length, start): places where a passage's two rarest
    words stand as far apart as in the passage, give or take ``slack`` words.

    With a slack these are proximity matches of the two words.
    """
    begun = (join_small(index, lookups, ["term"])
             .withColumn("start", F.col("position") - F.col("offset")).where("start >= 0")
             .select("doc_id", "body", "passage", "length", "start", "next_term",
                     F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("shift"), "next_offset"))
    expected = begun.select("doc_id", "body", "passage", "length", "start", F.col("next_term").alias("term"),
                            (F.col("start") + F.col("next_offset") + F.col("shift")).alias("position"))
    met = expected.join(index, ["doc_id", "body", "term", "position"], "left_semi")
    alone = expected.where("term IS NULL")
    columns = ["doc_id", "body", "passage", "length", "start"]
    return met.select(columns).union(alone.select(columns)).distinct()


def exact(documents: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, body, found): the places of each document at which the whole passage
    stands, as an array of (start, length, passage)."""
    listed = places.groupBy("doc_id", "body").agg(
        F.collect_list(F.struct("start", "length", "passage")).alias("places"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("body"), "text")
    checked = join_small(texts, listed, ["doc_id", "body"]).select(
        "doc_id", "body", "places", words("text").alias("w"))
    found = F.filter("places", lambda p: F.xxhash64(F.slice("w", p["start"] + 1, p["length"])) == p["passage"])
    return checked.select("doc_id", "body", found.alias("found")).where("size(found) > 0").distinct()


def contamination(documents: DataFrame, items: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """One row per document: how much of it repeats passages of ``items``.

    Returns doc_id, n_words, n_hit (words inside a passage that occurs), n_items,
    items_sha256 (of the sorted item ids as text, comma-joined) and contaminated.
    Rows without a doc_id are left out; a null text has no words.
    """
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    runs = saved(passages(items, length))
    lookups = saved(anchors(documents, runs.select("passage", "phrase").distinct()))
    terms = lookups.select("term").union(lookups.select("next_term").where("next_term IS NOT NULL")).distinct()
    index = saved(postings(documents, terms))
    found = saved(exact(documents, intersected(index.where(F.col("term") != END), lookups)))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "found", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))))
    hits = found.select("doc_id", "body", covered.cast("long").alias("n_hit"))
    named = (found.select("doc_id", "body", F.explode("found.passage").alias("passage")).distinct()
             .join(runs.select("passage", F.col("item_id").cast("string").alias("item")), "passage")
             .groupBy("doc_id", "body").agg(F.sort_array(F.collect_set("item")).alias("items")))
    sizes = index.where(F.col("term") == END).select(
        "doc_id", "body", F.col("position").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    item_list = F.coalesce("items", F.array().cast("array<string>"))
    return (sizes.join(hits.join(named, ["doc_id", "body"]), ["doc_id", "body"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(item_list).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_list, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated")))


def without_contaminated(documents: DataFrame, items: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """The documents that repeat no passage of ``items``, with their columns as they are.

    Rows without a doc_id are not searched and stay.
    """
    found = contamination(documents, items, length).where("contaminated").select("doc_id").distinct()
    return join_small(documents, found, ["doc_id"], "left_anti").select(documents.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every stored document."""
    return contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
