"""Turning Arrow batches of texts into flat word arrays.

Spark hands a task its rows as Arrow batches.  The helpers here cut a batch
into slices of bounded size, however long its texts are, and split the texts
into words without a Python loop over words: each distinct word of a slice is
stored once and every occurrence is a number pointing at it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that a task works on at a time; larger slices repeat fewer words and take more memory.
SLICE_BYTES = 4 << 20
LARGE_SLICE_BYTES = 12 << 20
PART_BYTES = 2 << 20
# Arrow's own pools keep what a slice took; the system's gives it back, so that a process that
# waits for later tasks stays small.
pa.set_memory_pool(pa.system_memory_pool())
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


@dataclass
class Words:
    """The words of several texts: text i has codes[offsets[i]:offsets[i + 1]],
    and each code is a position in ``vocabulary``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text (one row at least).

    Memory that a slice took goes back before the next one comes: the process is kept for
    later tasks, beside those of other steps.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [batch.num_rows]])
        for start, end in zip(starts[:-1], starts[1:]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words are runs of anything but ASCII white space; A-Z may be lowered first.

    A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = as_array(lists.flatten())
    # White space at a text's ends leaves empty strings, which are not words.
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = flat.filter(real).dictionary_encode()
    return Words(before[offsets - offsets[0]], encoded.indices.to_numpy(zero_copy_only=False),
                 encoded.dictionary)


def split_parts(texts: pa.Array, split: Callable[[pa.Array], Words] = split_words) -> Words:
    """What ``split`` gives for all texts, with one vocabulary, but a part at a time: splitting takes
    several times a text's memory."""
    rows = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [split(part.column("text")) for part in slices([rows], max_bytes=PART_BYTES)] or [split(texts)]
    coded = pa.chunked_array([pa.DictionaryArray.from_arrays(pa.array(w.codes, pa.int32()), w.vocabulary)
                              for w in parts]).unify_dictionaries()
    counts = np.concatenate([w.counts for w in parts])
    return Words(np.concatenate([[0], np.cumsum(counts)]),
                 np.concatenate([chunk.indices.to_numpy() for chunk in coded.chunks]), coded.chunk(0).dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(s) for s in strings.cast(pa.binary()).to_pylist()),
                       dtype=np.uint64, count=len(strings))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of theirs."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for a text without any."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def fold(doc_id: str | Column, folds: int) -> Column:
    """A row's fold from 0 to folds - 1: crc32 of its id as text; null without an id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, label: str, keep: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids as (doc_id, label), the same on every run.

    Ids are ranked by hash, so the sample is spread evenly over the table.
    An id labelled more than once takes the larger label.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & keep)
    merged = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return merged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
