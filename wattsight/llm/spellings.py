"""Grouping words that are likely misspellings of more frequent ones.

Two words are near if one edited character turns one into the other.  All near pairs are
what the vocabulary's acceptor accepts when it is composed with a transducer for one edit
and with itself again.  That machine is too large for one task, so it is run from many
initial states: a pair of near words shares the beginning up to the edit or the end after
it, and words that share such a half are compared from the state the half leads to.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.llm.graph import saved
from wattsight.llm.texts import LARGE_SLICE_BYTES, as_array, slices, split_words
from wattsight.operators.joins import join_small

LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word is a misspelling of a near word that is so many times as frequent.
FORM_RATIO = 5
# Words that are composed from one initial state at a time; larger groups are divided.
GROUP_WORDS = 50_000
_PARTITION = ["least", "head", "tail", "below", "shared"]


def word_counts(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): words of the texts with so many characters and occurrences at least.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), with A-Z lowered; a
    null text has none.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, max_bytes=LARGE_SLICE_BYTES):
            letters = pc.replace_substring_regex(as_array(rows.column("text")), "[^A-Za-z\u00C0-\u00FF]+", " ")
            words = split_words(letters)
            counts = pa.array(np.bincount(words.codes, minlength=len(words.vocabulary)))
            found = pa.RecordBatch.from_arrays([words.vocabulary, counts], ["word", "n"])
            yield found.filter(pc.greater_equal(pc.utf8_length(words.vocabulary), least_length))

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _halved(rows: DataFrame) -> DataFrame:
    """Divides each word's open middle, where the edit may be: once the first half is shared too
    (the edit comes later), once the second half (the edit comes before the first half ends)."""
    half = F.call_function("div", F.col("least") - F.col("head") - F.col("tail"), F.lit(2)).cast("int")
    later = F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail"), F.col("below").alias("below"))
    sooner = F.struct(F.col("head").alias("head"), (F.col("tail") + half).alias("tail"),
                      (F.col("head") + half).alias("below"))
    return (rows.withColumn("side", F.explode(F.array(later, sooner)))
            .select("word", "n", "least", "side.*").withColumn("shared", F.concat(
                F.substring("word", F.lit(1), F.col("head")), F.lit(" "),
                F.substring("word", F.char_length("word") - F.col("tail") + 1, F.col("tail")))))


def partitions(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """The words (word, n) with the initial states that they are composed from.

    ``least`` is the length of a pair's shorter word, so every word is there for its own
    length and for the one below.  Words of a partition share ``head`` characters in front
    and ``tail`` at the end, and their edit lies before the character ``below``; that way
    each pair meets in exactly one partition.  Partitions above ``group_words`` are
    halved again, down to a single open character if need be.
    """
    length = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("least"), F.lit(0).alias("head"),
                        F.lit(0).alias("tail")).withColumn("below", F.col("least") + 1)
    rows, done = saved(_halved(rows)), []
    while True:
        large = saved(rows.where("least - head - tail > 1").groupBy(*_PARTITION).count()
                      .where(F.col("count") > group_words).drop("count"))
        if large.isEmpty():
            break
        done.append(join_small(rows, large, _PARTITION, "left_anti", ["word"]))
        rows = saved(_halved(join_small(rows, large, _PARTITION, "left_semi", ["word"])))
    for part in done:
        rows = rows.unionByName(part)
    return rows


class Acceptor:
    """A minimal acceptor: states are numbers, and states that accept the same endings are one.

    Every set of words that is added has words of one length, so all endings of a state have the
    same length.
    """

    def __init__(self) -> None:
        self.steps: list[dict[str, int]] = [{}]
        self.known: dict[frozenset, int] = {frozenset(): 0}

    def add(self, words: list[str]) -> int | None:
        """The initial state for these words; None without words."""
        states = dict.fromkeys(words, 0)
        for _ in range(len(words[0]) if words else 0):
            steps = defaultdict(dict)
            for word, state in states.items():
                steps[word[:-1]][word[-1]] = state
            states = {}
            for start, step in steps.items():
                state = self.known.setdefault(frozenset(step.items()), len(self.steps))
                if state == len(self.steps):
                    self.steps.append(step)
                states[start] = state
        return next(iter(states.values()), None)


def one_edit_pairs(longer: list[str], shorter: list[str], before: int) -> Iterator[tuple[str, str]]:
    """Pairs that differ by one edit at a place below ``before``: two of ``shorter``, or one of
    ``longer`` and one of ``shorter``, which are one character apart in length.

    It walks the composed machine: two states of the acceptor and whether the edit is done.
    An inserted character counts at the last of equal neighbours, so that each pair has one path.
    """
    acceptor = Acceptor()
    short, long, steps = acceptor.add(shorter), acceptor.add(longer), acceptor.steps
    if short is None or before < 1:
        return
    todo = [(state, short, "") for state in (short, long) if state is not None]
    edited = []
    while todo:
        left, right, text = todo.pop()
        same = left == right
        for a, left_next in steps[left].items():
            right_next = steps[right].get(a)
            if right_next is not None and len(text) + 1 < before:
                todo.append((left_next, right_next, text + a))
            if same:
                edited += [(left_next, after, text + a, text + b, "") for b, after in steps[right].items() if a < b]
            else:
                edited.append((left_next, right, text + a, text, a))
        while edited:
            one, other, x, y, removed = edited.pop()
            if not one and not other:
                yield x, y
            after = steps[other]
            edited += [(state, after[c], x + c, y + c, "") for c, state in steps[one].items()
                       if c in after and c != removed]


def near_pairs(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, n, near, near_n): every pair of near words, once in each direction.

    ``words`` has distinct words of two characters at least, with counts n.
    """
    def compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in
                                                          [*_PARTITION, "word", "n"]]))
        found = []
        for (least, head, tail, below, _), members in groupby(rows, key=lambda row: row[:5]):
            counts = {row[5]: row[6] for row in members}
            if len(counts) > 1:
                sides = [{w[head:len(w) - tail]: w for w in counts if len(w) == n} for n in (least + 1, least)]
                for x, y in one_edit_pairs(*map(list, sides), below - head):
                    x, y = sides[len(x) == least - head - tail][x], sides[1][y]
                    found += [(x, counts[x], y, counts[y]), (y, counts[y], x, counts[x])]
            if len(found) > 50_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    rows = partitions(words, group_words).select(*_PARTITION, "word", "n")
    ordered = rows.repartition("shared", "least").sortWithinPartitions(*_PARTITION)
    return ordered.mapInArrow(compose, "word string, n long, near string, near_n long")


def _pairs(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n", "near", "near_n"])


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): where the forms (word, form) lead to after up to ``steps`` of them."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    for _ in range(max(steps - 1, 0).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_groups(words: DataFrame, ratio: int = FORM_RATIO, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of (word, n).

    ``form`` is the near word with the largest count (of equal ones the first in code-point
    order) if that is at least ``ratio`` times the word's, else null; ``root`` is the last
    word that forms lead to, the word itself without a form.  Rows of the same word are
    added up; null words are ignored; an empty table gives no rows.
    """
    words = saved(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_pairs(words, group_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")))
    # Counts grow by the ratio with every form, which bounds the steps to a root.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = math.ceil(math.log(max(most / max(least, 1), 1), ratio)) if most else 0
    roots = _roots(found.where("form IS NOT NULL"), steps)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
