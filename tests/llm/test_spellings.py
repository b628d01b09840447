"""Near words and spelling groups against a comparison of all words."""

import random

from wattsight.llm import spellings


def is_near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(counts):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            forms[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.append((word, form, root, n, len(near[word]), counts.get(form)))
    return sorted(rows)


def made_up_counts():
    """Short words over three letters, so that many are near, in chains of growing counts."""
    rng = random.Random(7)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 8))) for _ in range(900)}
    words |= {"a" * n for n in range(6, 14)} | {"b" * 3000, "b" * 2999, "b" * 1500 + "a" + "b" * 1499}
    return {word: 5 ** rng.randint(1, 6) for word in sorted(words)}


def test_groups_equal_a_comparison_of_all_words(spark):
    counts = made_up_counts()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    found = spellings.spelling_groups(words)
    assert sorted(map(tuple, found.collect())) == expected(counts)


def test_divided_partitions_give_the_same_groups(spark):
    counts = made_up_counts()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert spellings.partitions(words, 15).groupBy("least", "head", "tail", "below", "shared").count().where(
        "count > 15 AND least - head - tail > 1").isEmpty()
    assert sorted(map(tuple, spellings.spelling_groups(words, group_words=15).collect())) == expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße STRASSE straße9straße", None, "", "ÀÉ" * 3, "kitten kitten-kitten_kittenĀkitten", "short"]
    documents = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = dict(map(tuple, spellings.word_counts(documents, 6, 1).collect()))
    assert found == {"straße": 3, "strasse": 1, "ÀÉÀÉÀÉ": 1, "kitten": 5}


def test_odd_tables(spark):
    schema = "word string, n long, form string"
    assert spellings.spelling_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [("letters", 4, "x"), ("letters", 6, "y"), (None, 3, "x"), ("leters", 2, None)]
    found = sorted(map(tuple, spellings.spelling_groups(spark.createDataFrame(rows, schema)).collect()))
    assert found == [("leters", "letters", "letters", 2, 1, 10), ("letters", None, "letters", 10, 1, None)]
