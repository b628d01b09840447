"""Encoding and decoding by distinct words against the tokenizer on whole texts."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattsight.llm import word_tables
from wattsight.llm.tokens import vocabulary_path

# Made-up texts: special tokens as text in both cases, marks in a row, other white space,
# characters that change length when lowered, and one very long text.
TEXTS = ["Hello, world. It's 3.5 ... a,b c,. d.", "x<|endoftext|>y, <|ENDOFTEXT|> .", "", None, "  \t\n ", "İstanbul Σίσυφος",
         "a b c\u0085d", "é ́e", "the " * 50_000, "Hello, world. It's 3.5 ... a,b c,. d.",
         "\x00 \x1f\x0b x", "🙂🙂 ok🙂."]


@pytest.fixture()
def documents(spark):
    rows = [(i if i != 5 else None, text, "kept out") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").coalesce(2)


@pytest.mark.parametrize("slice_bytes", [40, word_tables.SLICE_BYTES])
def test_ids_and_texts_equal_the_tokenizers(documents, monkeypatch, slice_bytes):
    monkeypatch.setattr(word_tables, "SLICE_BYTES", slice_bytes)
    tokenizer = Tokenizer.from_file(vocabulary_path())
    wanted = []
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        wanted.append((i if i != 5 else None, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    found = [tuple(r) for r in word_tables.decode(word_tables.encode(documents)).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_each_distinct_word_is_encoded_once(spark):
    """Words of several slices meet, and their ids come back to each of them."""
    words = ["one", "two", "unusualword"]
    rows = spark.createDataFrame([(s, p, w) for s in range(50) for p, w in enumerate(words)],
                                 "slice long, position int, word string")
    ids = {}
    for row in word_tables.encoded_words(rows, vocabulary_path()).collect():
        flat, start = np.frombuffer(row["ids"], "<u2"), 0
        for position, length in zip(*[np.frombuffer(row[c], "<u4") for c in ("positions", "lengths")]):
            ids[row["slice"], int(position)] = flat[start:start + length].tolist()
            start += length
    tokenizer = Tokenizer.from_file(vocabulary_path())
    assert ids == {(s, p): tokenizer.encode(w).ids for s in range(50) for p, w in enumerate(words)}


def test_texts_that_change_between_readings_are_an_error(spark):
    texts = word_tables.slice_texts(spark.createDataFrame([(1, "one two")], "doc_id long, text string"))
    words = word_tables.slice_words(spark.createDataFrame([("two one",)], "text string"))
    back = word_tables._joined_back("<u2")
    with pytest.raises(ValueError, match="changed"):
        back((0,), texts.toArrow(), word_tables.encoded_words(words, vocabulary_path()).toArrow())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert word_tables.decode(word_tables.encode(empty)).count() == 0
