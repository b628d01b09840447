"""Scoring documents by a word-frequency baseline and by mixed context models.

Both learn from all documents outside the held-out fold.  Counts of words and of
contexts stay tables that grow with the documents: the most frequent words and contexts
go to every task, and all others are joined to the texts that have them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.context_mixing import CONTEXTS, END_BYTE, GATES, Mixture, add_up, context_keys
from wattsight.llm.graph import saved
from wattsight.llm.texts import as_array, fold, hash_strings, slices, split_words, sum_by_text
from wattsight.session import work_dir

HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2
# Words whose counts every task gets; the counts of all others are joined.
SHARED_WORDS = 200_000
# Contexts whose counts every task gets, likewise.
SHARED_CONTEXTS = 200_000
# Texts are dealt into groups of about so many bytes, and into a few groups at least.
GROUP_BYTES, LEAST_GROUPS = 8 << 20, 8
SLICE_BYTES = 1 << 20
# Cells that a task adds up before it hands them on.
HELD_CELLS = 2_000_000
_WORD, _BYTE, _CELL = 0, 1, 2


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of the texts with A-Z lowered and an end byte after each."""
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    closed = as_array(pc.binary_join_element_wise(lowered, pa.scalar(""), chr(END_BYTE)))
    sizes = pc.binary_length(closed).to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(closed.cast(pa.binary()).to_pylist()), dtype=np.uint8)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), data


def corpus_counts(documents: DataFrame) -> DataFrame:
    """(context, kind, key, count) over all documents: words by hash, bytes, and cells of
    contexts.  Only cells have a context; the others have their key in its place."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            keys = keys.astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys >> 8 if kind == _CELL else keys), pa.array(np.full(len(keys), kind, dtype=np.int32)),
                 pa.array(keys), pa.array(counts.astype(np.int64))], ["context", "kind", "key", "count"])

        def cell_rows() -> Iterator[pa.RecordBatch]:
            for start in range(0, len(held[0]), 100_000):
                yield rows(_CELL, held[0][start:start + 100_000], held[1][start:start + 100_000])

        held = none = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for part in slices(batches, max_bytes=4 * SLICE_BYTES):
            words = split_words(part.column("text"))
            yield rows(_WORD, hash_strings(words.vocabulary).view(np.int64),
                       np.bincount(words.codes, minlength=len(words.vocabulary)))
            offsets, data = text_bytes(part.column("text"))
            yield rows(_BYTE, *add_up(data.astype(np.int64)))
            # Cells are added up over slices, so that few of them leave the task twice.
            found = [held, *(add_up(keys << 8 | data) for keys in context_keys(data, offsets))]
            held = add_up(*(np.concatenate(column) for column in zip(*found)))
            if len(held[0]) > HELD_CELLS:
                yield from cell_rows()
                held = none
        yield from cell_rows()

    return (documents.select("text").mapInArrow(count, "context long, kind int, key long, count long")
            .repartition(_parts(documents.sparkSession), "context")
            .groupBy("context", "kind", "key").agg(F.sum("count").alias("count")))


def _parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def by_context(counts: DataFrame) -> DataFrame:
    """The same counts, stored in buckets by context: what reads or joins them by context
    does not shuffle them again."""
    spark = counts.sparkSession
    name = f"corpus_counts_{uuid4().hex}"
    (counts.write.bucketBy(_parts(spark), "context").sortBy("context", "key")
     .option("path", f"{work_dir(spark)}/{name}").saveAsTable(name))
    stored = spark.table(name)
    # Only the name goes; the files stay as long as other checkpoints.
    spark.sql(f"DROP TABLE {name}")
    return stored


def context_cells(counts: DataFrame) -> DataFrame:
    """(context, cell, seen) of all contexts."""
    return counts.where(F.col("kind") == _CELL).select(
        "context", F.col("key").alias("cell"), F.col("count").alias("seen"))


def frequent_contexts(counts: DataFrame) -> Mixture:
    """A mixture that knows the SHARED_CONTEXTS most frequent contexts."""
    cells = context_cells(counts)
    frequent = (cells.groupBy("context").agg(F.sum("seen").alias("total"))
                .orderBy(F.desc("total"), "context").limit(SHARED_CONTEXTS).select("context"))
    # At most SHARED_CONTEXTS numbers.
    shared = cells.join(F.broadcast(frequent), "context", "left_semi").select("cell", "seen").toArrow()
    single = counts.where(F.col("kind") == _BYTE).select("key", "count").toArrow()
    seen = np.zeros(256, dtype=np.int64)
    seen[single.column("key").to_numpy()] = single.column("count").to_numpy()
    return Mixture(seen, shared.column("cell").to_numpy(), shared.column("seen").to_numpy())


def with_contexts(texts: DataFrame, counts: DataFrame, mixture: Broadcast):
    """Groups of texts, each with the cells of its contexts that are not frequent."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(LEAST_GROUPS, size // GROUP_BYTES + 1)))
    dealt = texts.select(group.alias("group"), "doc_id", "text")

    def ask(key: tuple, part: pa.Table) -> pa.Table:
        found = [mixture.value.missing(data, offsets) for offsets, data in
                 (text_bytes(some.column("text")) for some in slices(part.to_batches(), max_bytes=SLICE_BYTES))]
        contexts = np.unique(np.concatenate(found))
        return pa.table({"group": np.full(len(contexts), key[0].as_py()), "context": contexts})

    asked = dealt.groupBy("group").applyInArrow(ask, "group long, context long")
    cells = asked.join(context_cells(counts).hint("merge"), "context").select("group", "cell", "seen")
    return dealt.groupBy("group").cogroup(cells.groupBy("group"))


def fit_weights(counts: DataFrame, documents: DataFrame, mixture: Broadcast) -> np.ndarray:
    """Starting weights from all documents.

    Each group of texts is predicted from what all others have counted, as a new text
    would be, and the weights that the groups arrive at are averaged by size.
    """
    def learn(_key: tuple, part: pa.Table, cells: pa.Table) -> pa.Table:
        texts = [text_bytes(some.column("text")) for some in slices(part.to_batches(), max_bytes=SLICE_BYTES)]
        own = [add_up((context_keys(data, offsets) << 8 | data).ravel()) for offsets, data in texts]
        predictor = mixture.value.predictor(
            np.concatenate([cells.column("cell").to_numpy(), *(c for c, _ in own)]),
            np.concatenate([cells.column("seen").to_numpy(), *(-n for _, n in own)]))
        for offsets, data in texts:
            predictor.bits(data, offsets, learn=True)
        size = sum(len(data) for _, data in texts)
        return pa.table({"place": np.arange(CONTEXTS * GATES), "size": np.full(CONTEXTS * GATES, size),
                         "weight": predictor.weights.ravel().astype(np.float64)})

    learnt = (with_contexts(documents, counts, mixture).applyInArrow(learn, "place long, size long, weight double")
              .groupBy("place").agg((F.sum(F.col("weight") * F.col("size")) / F.sum("size")).alias("weight")).collect())
    weights = mixture.value.weights.copy()
    for row in learnt:
        weights.flat[row["place"]] = row["weight"]
    return weights


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score
    and bits_per_byte.

    Tokens are words and one end per document.  base_score is the sum of their log10
    add-one frequencies in ``training``; score is the log10 probability of the text's
    bytes under the mixture.  A null text is an empty one.
    """
    counts = by_context(corpus_counts(training))
    words = counts.where(F.col("kind") == _WORD).select("key", "count")
    ends = training.count()
    size = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = size[0] + ends, size[1] + (ends > 0)
    shared = words.orderBy(F.desc("count"), "key").limit(SHARED_WORDS).toArrow()
    order = np.argsort(shared.column("key").to_numpy())
    frequent, often = (np.concatenate([shared.column(c).to_numpy()[order], [0]]) for c in ("key", "count"))
    context = documents.sparkSession.sparkContext
    mixture = context.broadcast(frequent_contexts(counts))
    model = context.broadcast((fit_weights(counts, training, mixture), frequent, often))

    def score(key: tuple, texts: pa.Table, cells: pa.Table) -> pa.Table:
        weights, keys, seen = model.value
        predictor = mixture.value.predictor(cells.column("cell").to_numpy(), cells.column("seen").to_numpy())
        predictor.weights = weights
        row, scored = key[0].as_py() << 32, []
        for part in slices(texts.to_batches(), max_bytes=SLICE_BYTES):
            words = split_words(part.column("text"))
            hashes = hash_strings(words.vocabulary).view(np.int64)
            at = np.searchsorted(keys[:-1], hashes)
            shared = keys[at] == hashes if len(keys) > 1 else np.zeros(len(hashes), dtype=bool)
            shared &= at < len(keys) - 1
            common = shared[words.codes]
            logs = np.where(shared, np.log10(seen[at] + 1), 0.0)[words.codes]
            rare = np.concatenate([[0], np.cumsum(~common)])[words.offsets]
            offsets, data = text_bytes(part.column("text"))
            bits = predictor.bits(data, offsets)
            n = part.num_rows
            scored.append(pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + n)), part.column("doc_id"), pa.array(words.counts + 1),
                pa.array(sum_by_text(common, words.offsets).astype(np.int64)), pa.array(sum_by_text(logs, words.offsets)),
                pa.array(-bits * np.log10(2)), pa.array(bits / np.diff(offsets)),
                pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[words.codes[~common]]))],
                ["row", "doc_id", "n_tokens", "n_common", "logs", "score", "bits_per_byte", "rare"]))
            row += n
        return pa.Table.from_batches(scored)

    scored = saved(with_contexts(documents, counts, mixture).applyInArrow(
        score, "row long, doc_id long, n_tokens long, n_common long, logs double, score double, "
               "bits_per_byte double, rare array<long>"))
    rest = (scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").count()
            .join(words.withColumnRenamed("count", "seen"), "key").groupBy("row")
            .agg(F.sum("count").alias("n_rare"), F.sum(F.col("count") * F.log10(F.col("seen") + 1)).alias("rare_logs")))
    end_known = int(ends > 0)
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + end_known
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.lit(float(np.log10(ends + 1)))
    base = logs - F.col("n_tokens") * F.lit(float(np.log10(max(total + distinct + 1, 1))))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", known.cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score", "bits_per_byte")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document, learning from those outside the held-out fold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT_FOLD, F.lit(False))
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
