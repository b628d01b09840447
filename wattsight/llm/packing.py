"""Packing documents into training sequences that all have the corpus's mixture.

Each source is a queue of tokens.  Round by round, every queue adds its share of
one sequence; what a share leaves below one token is carried on as a deficit, so
after r rounds a queue has given exactly the whole part of r times its share.
That makes any token's place a formula of its queue and its position in it, and
tasks can place their own documents without running the rounds before theirs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.llm.graph import saved
from wattsight.llm.texts import LARGE_SLICE_BYTES, as_array, slices
from wattsight.llm.tokens import encoder, vocabulary_path
from wattsight.operators.joins import join_small
from wattsight.session import temporary_settings

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
# A task remembers the ids of a word for every so many bytes that it encodes at a time.
BYTES_PER_KEPT_WORD = 24
# Ids placed at a time; placing takes many times their memory.
PLACED_BYTES = 1 << 20
# Sources with a queue of their own, largest first; all smaller ones share one more.
QUEUES = 1000


def queued_tokens(documents: DataFrame, vocabulary: str, slice_bytes: int = LARGE_SLICE_BYTES) -> DataFrame:
    """(doc_id, source, part, before, size, ids): each document's ids with the end
    id, and how many tokens of its source come before it in its part of the table."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, queue = TaskContext.get().partitionId(), defaultdict(int)
        words = encoder(vocabulary, slice_bytes // BYTES_PER_KEPT_WORD)
        for rows in slices(batches, max_bytes=slice_bytes):
            offsets, ids = words.encode(as_array(rows.column("text")), END_OF_TEXT)
            kind = np.uint16 if words.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
            ids, sizes, before = ids.astype(kind), np.diff(offsets), []
            for source, size in zip(rows.column("source").to_pylist(), sizes.tolist()):
                before.append(queue[source])
                queue[source] += size
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("source"), pa.array([part] * len(sizes), pa.int32()),
                pa.array(before, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                ["doc_id", "source", "part", "before", "size", "ids"])

    return documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(
        encode, "doc_id long, source string, part int, before long, size long, ids binary")


def sequence_ends(total: int, length: int) -> list[int]:
    """Where the sequences after the last full one end: the rest of the tokens is cut
    at powers of two, largest first, so that it needs no padding."""
    ends, place = [], total - total % length
    for power in reversed(range(length.bit_length())):
        if (total % length) >> power & 1:
            place += 1 << power
            ends.append(place)
    return ends


def _placer(totals: list[int], length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    total = sum(totals)
    rounds = -(-total // length)
    full, ends = total - total % length, np.array(sequence_ends(total, length), dtype=np.int64)
    # Products of two round counts pass 64 bits beyond this many.
    whole = np.int64 if rounds < 3_000_000_000 else object
    shares = np.array(totals, dtype=object)
    steps, rests = (shares // rounds).astype(whole), (shares % rounds).astype(whole)

    def given(r: np.ndarray) -> np.ndarray:
        """Tokens that each queue has given before each of the rounds r."""
        r = r.astype(whole)[:, None]
        return (r * steps + r * rests // rounds).astype(np.int64)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text="ids", max_bytes=PLACED_BYTES):
            sizes, queues = rows.column("size").to_numpy(), rows.column("queue").to_numpy()
            firsts = rows.column("first").to_numpy()
            kind = np.uint16 if rows.column("ids")[0].as_buffer().size == 2 * sizes[0] else np.uint32
            ids = np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in rows.column("ids")])
            starts = np.cumsum(sizes) - sizes
            doc = np.repeat(np.arange(len(sizes)), sizes)
            within = np.arange(len(ids)) - starts[doc]
            # The round of queue position x is ((x + 1) * rounds - 1) // tokens of the queue.
            begun = [divmod((int(x) + 1) * rounds - 1, totals[q]) for x, q in zip(firsts, queues)]
            base = np.array([b[0] for b in begun], dtype=np.int64)
            rest = np.array([b[1] for b in begun], dtype=np.int64)
            owned = np.array([totals[q] for q in queues], dtype=np.int64)
            turn = base[doc] + (rest[doc] + within * rounds) // owned[doc]
            cut = np.flatnonzero((np.diff(turn) != 0) | (np.diff(doc) != 0)) + 1
            heads = np.concatenate([[0], cut])
            turns, which = np.unique(turn[heads], return_inverse=True)
            before, after = given(turns), given(turns + 1)
            ahead = np.cumsum(after - before, axis=1) - (after - before)
            queue = queues[doc[heads]]
            into = firsts[doc[heads]] + within[heads] - before[which, queue]
            place_of_head = before.sum(axis=1)[which] + ahead[which, queue] + into
            runs = np.diff(np.concatenate([heads, [len(ids)]]))
            place = np.repeat(place_of_head - heads, runs) + np.arange(len(ids))
            sequence = place // length
            tail = place >= full
            sequence[tail] = full // length + np.searchsorted(ends, place[tail], side="right")
            heads = np.unique(np.concatenate([heads, np.flatnonzero(np.diff(sequence)) + 1]))
            limits = np.concatenate([heads, [len(ids)]])
            numbers = sequence[heads]
            opened = np.concatenate([[full], ends])[np.maximum(numbers - full // length, 0)]
            opened = np.where(numbers < full // length, numbers * length, opened)
            values, document = ids.astype("<u4"), pa.array(doc[heads])
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").take(document), pa.array(within[heads]), pa.array(np.diff(limits)),
                rows.column("size").take(document), pa.array(numbers), pa.array(place[heads] - opened),
                pa.array([values[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:])], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return place


def pack(documents: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_TOKENS,
         slice_bytes: int = LARGE_SLICE_BYTES) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens,
    sequence_id, offset and ids (unsigned 32-bit, little-endian).

    ``slice_bytes`` is the text encoded at a time, and decides how many words' ids a task
    remembers: less takes less memory and more time.
    ``length`` is a power of two.  Every sequence is full, and each holds its
    sources' tokens in the proportions of the whole corpus, to within a token per
    source and round.  A null text is an empty one, which still has its end id; a
    null source is a source of its own; an empty table gives no rows.
    """
    spark = documents.sparkSession
    # Spark and the encoding process both hold a batch as a whole, so it is no larger than a slice.
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(slice_bytes)}):
        tokens = saved(queued_tokens(documents, vocabulary or vocabulary_path(), slice_bytes))
    parts = saved(tokens.groupBy("part", "source").agg(F.sum("size").alias("tokens")))
    largest = (parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
               .orderBy(F.desc("tokens"), "source").limit(QUEUES).collect())
    totals = [row["tokens"] for row in largest]
    numbers = spark.createDataFrame([(row["source"], i) for i, row in enumerate(largest)],
                                    "source string, queue int")
    queued = parts.join(F.broadcast(numbers), "source", "left").withColumn(
        "queue", F.coalesce("queue", F.lit(len(largest))))
    others = queued.where(F.col("queue") == len(largest)).agg(F.sum("tokens")).first()[0]
    totals += [others] if others else []
    order = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    queued = queued.select("part", "source", "queue", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("base"))
    placed = join_small(tokens, queued, ["part", "source"]).select(
        "doc_id", "queue", (F.col("base") + F.col("before")).alias("first"), "size", "ids")
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    if not totals:
        return spark.createDataFrame([], schema)
    return placed.mapInArrow(_placer(totals, length), schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all stored documents; ids_crc32 stands for each piece's ids."""
    packed = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
