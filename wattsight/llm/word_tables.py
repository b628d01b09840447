"""Token ids of texts by way of a table of their distinct words, and texts from ids.

The vocabulary never joins characters across white space, so a text's ids are the ids of
its words in a row, and a corpus has far fewer distinct words than words.  Texts are cut
into words in slices of bounded size; a slice keeps each of its distinct words once and
its texts as positions in that list.  Only the words travel: those of all slices meet
sorted, each distinct word is encoded once, and the ids go back to the slice and position
they came from.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattsight.llm.texts import Words, as_array, hash_strings, mix, slices, split_parts
from wattsight.llm.tokens import cut_words, laid_out, vocabulary_path

# Text of one slice.  Larger slices repeat fewer words; one takes several times its text in memory.
SLICE_BYTES = 32 << 20
# Tokens decoded at a time.
DECODED_TOKENS = 2_000_000


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, Words]]:
    """Numbered slices; the numbers are the same whenever the partition is computed from the same rows."""
    first = TaskContext.get().partitionId() << 32
    for number, rows in enumerate(slices(batches, max_bytes=SLICE_BYTES)):
        yield first + number, rows, split_parts(as_array(rows.column("text")), partial(cut_words, lower=False))


def _checksum(words: pa.Array, positions: np.ndarray) -> int:
    """Tells whether words stand at the same positions as before; sums of parts add up."""
    return int(mix(hash_strings(words) + positions.astype(np.uint64)).sum().astype(np.int64))


def slice_words(documents: DataFrame) -> DataFrame:
    """(slice, position, word): the distinct words of every slice."""
    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, found in _slices(batches):
            size = len(found.vocabulary)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, number)), pa.array(np.arange(size, dtype=np.int32)), found.vocabulary],
                ["slice", "position", "word"])

    return documents.select("text").mapInArrow(words, "slice long, position int, word string")


def slice_texts(documents: DataFrame) -> DataFrame:
    """(slice, doc_ids, sizes, positions, checksum): a row for each slice, its texts as packed positions of words."""
    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows, found in _slices(batches):
            # One byte plane after another: the upper ones are nearly constant.
            planes = found.codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([found.counts], pa.list_(pa.int64())), pa.array([zstandard.compress(planes, 1)], pa.binary()),
                pa.array([_checksum(found.vocabulary, np.arange(len(found.vocabulary)))])],
                ["slice", "doc_ids", "sizes", "positions", "checksum"])

    return documents.select("doc_id", "text").mapInArrow(
        texts, "slice long, doc_ids array<long>, sizes array<long>, positions binary, checksum long")


def encoded_words(words: DataFrame, vocabulary: str) -> DataFrame:
    """(slice, positions, lengths, ids, checksum): the ids of the words (slice, position, word), with
    many words of a slice packed into one row.  Each distinct word is encoded once."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last = _tokenizer(vocabulary), (None, None)
        for rows in batches:
            found = rows.column("word").dictionary_encode()
            distinct = found.dictionary.to_pylist()
            # Rows are sorted by word, so only the first one may have been in the batch before.
            known = [last[1]] if distinct and distinct[0] == last[0] else []
            encoded = tokenizer.encode_batch_fast(distinct[len(known):], add_special_tokens=False)
            ids = known + [np.array(e.ids, dtype=id_type(tokenizer)) for e in encoded]
            if ids:
                last = (distinct[-1], ids[-1])
            yield _packed(rows, found.indices.to_numpy(), ids)

    return words.repartition("word").sortWithinPartitions("word").mapInArrow(
        encode, "slice long, positions binary, lengths binary, ids binary, checksum long")


def id_type(tokenizer: Tokenizer) -> str:
    """The smallest unsigned type that holds the vocabulary's ids."""
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _packed(rows: pa.RecordBatch, codes: np.ndarray, ids: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each slice of the batch; row i has the ids of the word codes[i]."""
    slice_of, positions = rows.column("slice").to_numpy(), rows.column("position").to_numpy()
    order, packed = np.argsort(slice_of, kind="stable"), []
    for part in np.split(order, np.flatnonzero(np.diff(slice_of[order])) + 1):
        if len(part):
            values = [ids[code] for code in codes[part]]
            lengths = np.fromiter(map(len, values), dtype="<u4", count=len(values))
            packed.append((slice_of[part[0]], positions[part].astype("<u4").tobytes(), lengths.tobytes(),
                           b"".join(v.tobytes() for v in values),
                           _checksum(rows.column("word").take(pa.array(part)), positions[part])))
    columns = list(zip(*packed)) or [[]] * 5
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["slice", "positions", "lengths", "ids", "checksum"])


def _joined_back(kind: str) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Puts the words' ids where the words stood in the texts of one slice."""
    def joined(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        if np.sum(words.column("checksum").to_numpy(), dtype=np.int64) != row["checksum"]:
            raise ValueError("the documents changed between two readings; store them before they are encoded")
        positions, lengths, flat = (np.frombuffer(b"".join(words.column(name).to_pylist()), dtype=t)
                                    for name, t in (("positions", "<u4"), ("lengths", "<u4"), ("ids", kind)))
        starts, sizes = np.zeros(len(positions), dtype=np.int64), np.zeros(len(positions), dtype=np.int64)
        starts[positions], sizes[positions] = np.cumsum(lengths, dtype=np.int64) - lengths, lengths
        planes = np.frombuffer(zstandard.decompress(row["positions"]), dtype=np.uint8)
        codes = np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()
        ends, ids = laid_out(flat, starts, sizes, codes)
        offsets = pa.array(ends[np.cumsum([0, *row["sizes"]])], pa.int32())
        return pa.table([pa.array(row["doc_ids"], pa.int64()),
                         pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])

    return joined


def encode(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, ids): one row per document, with the ids that the vocabulary gives its whole
    text, without special tokens added.

    A null text is an empty one, which has no ids.  Repeated rows and null doc_ids stay as
    they are; other columns are not read.  The documents are read twice, so they must be
    stored or otherwise come out the same each time; a difference raises an error.
    """
    path = vocabulary or vocabulary_path()
    words = encoded_words(slice_words(documents), path)
    return slice_texts(documents).groupBy("slice").cogroup(words.groupBy("slice")).applyInArrow(
        _joined_back(id_type(_tokenizer(path))), "doc_id long, ids array<int>")


@lru_cache(maxsize=2)
def piece_table(path: str) -> pa.Array:
    """The vocabulary's pieces, each at the place of its id."""
    tokenizer = _tokenizer(path)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], pa.string())


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Adds ``decoded`` to rows with ``ids``: the pieces that the ids name, special ones
    included, with a space between two.

    The join of ids to pieces runs inside each task: the pieces are an array in order of
    their ids, as long as the vocabulary, and an id is a place in it.  Null or no ids give
    an empty text; an id that the vocabulary lacks is an error.
    """
    path = vocabulary or vocabulary_path()

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(path)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy().astype(np.int64)
            for rows, counts in _portions(batch, sizes, DECODED_TOKENS):
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pieces.take(rows.column("ids").flatten()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pc.binary_join(lists, " ")],
                                                 [*rows.schema.names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(join, f"{schema}, decoded string")


def _portions(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batch in runs of rows whose sizes come to about ``most`` (one row at least)."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        if end > start:
            yield batch.slice(start, end - start), sizes[start:end]


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all stored documents and decode them again; digests stand for ids and texts."""
    decoded = decode(encode(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
