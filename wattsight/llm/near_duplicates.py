"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of band keys are computed per document, and a table key is
any pair of one key from each.  Two collections of n band keys thus serve n x n
tables, and a pair of documents is a candidate when it shares a key of both
collections.  With 7 keys each, texts of similarity 0.85 are missed about once in
four thousand pairs, texts of 0.9 once in fifty thousand.  Links below 0.85 take 9
keys each, which miss texts of similarity 0.8 about once in five thousand pairs.

Documents with equal shingle sets are treated as one.  Candidates form groups,
and within a group every pair is compared on its full shingle sets, in blocks,
so that a large group is spread over many tasks and no list of pairs is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.graph import components, saved
from wattsight.llm.texts import as_array, hash_strings, mix, slices, split_words
from wattsight.operators.joins import join_small

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
# Band keys in each collection, for links of SIMILARITY_PERCENT and more and for others.
SIDE, WIDE_SIDE = 7, 9
BAND_ROWS = 2
# Band keys that two documents must share, of both collections, to be put into one group;
# at similarity 0.85 ten of 14 are expected, and fewer than three happen once in 100,000.
SHARED_BANDS = 3
BLOCK_SHINGLES = 250_000

_random = np.random.default_rng(2024)
_PLACES = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASHES = (_random.integers(0, 2**63, 2 * WIDE_SIDE * BAND_ROWS, dtype=np.uint64)
           * np.uint64(2) + np.uint64(1))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes): each text's distinct shingles as sorted 64-bit hashes.

    A text of fewer words than a shingle has its whole word sequence as its only
    one; a text without words has none.
    """
    words = split_words(texts)
    hashes = mix(hash_strings(words.vocabulary))[words.codes]
    width, count = SHINGLE_WORDS, words.counts
    rolled = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
    for place in range(width):
        rolled += hashes[place:place + len(rolled)] * _PLACES[place]
    rolled = mix(rolled)
    sets = []
    for start, n in zip(words.offsets[:-1].tolist(), count.tolist()):
        if n >= width:
            own = np.sort(rolled[start:start + n - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif n:
            whole = (hashes[start:start + n] * _PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(rolled[:0])
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return offsets, np.concatenate(sets) if sets else rolled[:0]


def set_digests(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set that is not empty, whatever its order."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    if not len(starts):
        return hashes[:0]
    return mix(np.add.reduceat(mix(hashes ^ _HASHES[0]), starts))


def band_names(percent: int) -> list[str]:
    """Columns of the band keys that links of ``percent`` take: first one collection's,
    then the other's."""
    return [f"band{i}" for i in range(2 * (SIDE if percent >= SIMILARITY_PERCENT else WIDE_SIDE))]


def band_keys(offsets: np.ndarray, hashes: np.ndarray, bands: int) -> list[np.ndarray]:
    """Band keys of each set that is not empty: BAND_ROWS minhashes make one key."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    keys = []
    for band in range(bands):
        key = np.full(len(starts), band, dtype=np.uint64)
        for row in range(BAND_ROWS):
            if len(starts):
                least = np.minimum.reduceat(hashes * _HASHES[band * BAND_ROWS + row], starts)
                key = mix(key + least * _PLACES[row])
        keys.append(key)
    return keys


def signatures(documents: DataFrame, bands: list[str]) -> DataFrame:
    """(doc_id, n_shingles, node, band0 ...): node is the digest of the shingle set;
    it and the bands are null where the set is empty."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            offsets, hashes = shingle_sets(as_array(part.column("text")))
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            columns = [part.column("doc_id"), pa.array(sizes)]
            for values in (set_digests(offsets, hashes), *band_keys(offsets, hashes, len(bands))):
                spread = np.zeros(len(sizes), dtype=np.int64)
                spread[full] = values.view(np.int64)
                columns.append(pa.array(spread, mask=sizes == 0))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", *bands])

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, node long, " + ", ".join(f"{b} long" for b in bands))


def candidate_links(sets: DataFrame, bands: list[str]) -> DataFrame:
    """(a, b): every set tied to one other set of each table bucket it is in.

    ``sets`` has one row per node.  A bucket's other sets are tied to its smallest
    node, so a hot bucket needs no more than a minimum, and the buckets of one large
    group mostly share a few leaders.
    """
    # Only sets that share a band key on both sides can share a table key.
    side = len(bands) // 2
    keyed = sets.select("node", F.posexplode(F.array(*bands)).alias("band", "key"))
    common = (keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("key"))
    sharing = (keyed.join(common.hint("merge"), "key", "left_semi").groupBy("node")
               .agg(F.min("band").alias("first"), F.max("band").alias("last"))
               .where((F.col("first") < side) & (F.col("last") >= side)).select("node"))
    sharing = saved(sets.join(sharing.hint("merge"), "node", "left_semi").select("node", *bands))
    tables = F.array(*[F.xxhash64(left, right) for left in bands[:side] for right in bands[side:]])
    keys = sharing.select("node", F.explode(tables).alias("key"))
    leaders = saved(keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
                    .where("leader < last").select("key", "leader"))
    pairs = (keys.join(leaders.hint("merge"), "key").where("node <> leader")
             .select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct())
    one = sharing.select(F.col("node").alias("a"), *[F.col(b).alias(f"a_{b}") for b in bands])
    other = sharing.select(F.col("node").alias("b"), *[F.col(b).alias(f"b_{b}") for b in bands])
    shared = sum((F.col(f"a_{b}") == F.col(f"b_{b}")).cast("int") for b in bands)
    return pairs.join(one.hint("merge"), "a").join(other.hint("merge"), "b").where(shared >= SHARED_BANDS).select("a", "b")


def _link_block(percent: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def link(_key: tuple, block: pa.Table) -> pa.Table:
        """Links that join the block's similar sets: a spanning forest of them all."""
        ids, first = np.unique(block.column("node").to_numpy(), return_index=True)
        stored = block.column("shingles")
        sets = [np.frombuffer(stored[int(i)].as_py(), dtype=np.uint64) for i in first]
        sizes = np.array([len(s) for s in sets])
        _, columns = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        present = np.zeros(columns.max() + 1, dtype=bool)
        root, links = np.arange(len(ids)), []
        for i in range(len(ids) - 1):
            if (root == root[0]).all():
                break
            own = columns[starts[i]:starts[i + 1]]
            present[own] = True
            met = np.add.reduceat(present[columns[starts[i + 1]:]].astype(np.int64),
                                  starts[i + 1:-1] - starts[i + 1])
            present[own] = False
            similar = 100 * met >= percent * (sizes[i] + sizes[i + 1:] - met)
            for j in np.flatnonzero(similar) + i + 1:
                if root[j] != root[i]:
                    root[root == root[j]] = root[i]
                    links.append((ids[i], ids[j]))
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return link


def confirmed_links(documents: DataFrame, sets: DataFrame, groups: DataFrame,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(a, b): links that hold on full shingle sets and connect all similar sets.

    ``groups`` has the candidate group (root) of each node.  A group is cut into
    blocks by its number of shingles, and each pair of blocks is one task's work.
    """
    members = groups.join(sets.select("node", "doc_id", "n_shingles"), "node")
    blocks = members.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(saved(blocks).hint("merge"), "root").select(
        "doc_id", "node", "root", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            offsets, hashes = shingle_sets(as_array(part.column("text")))
            node = part.column("node").to_numpy()
            found = np.zeros(len(node), dtype=np.int64)
            found[np.diff(offsets) > 0] = set_digests(offsets, hashes).view(np.int64)
            blocks, block = part.column("blocks").to_numpy(), part.column("block").to_numpy()
            # An id may belong to several texts: keep the one that was grouped.
            rows = np.flatnonzero(found == node)
            copies = np.repeat(rows, blocks[rows])
            partner = np.arange(len(copies)) - np.repeat(
                np.cumsum(blocks[rows]) - blocks[rows], blocks[rows])
            for some in np.array_split(np.arange(len(copies)), len(copies) // 2000 + 1):
                at = copies[some]
                yield pa.RecordBatch.from_arrays([
                    part.column("root").take(pa.array(at)),
                    pa.array(np.minimum(block[at], partner[some]).astype(np.int32)),
                    pa.array(np.maximum(block[at], partner[some]).astype(np.int32)),
                    pa.array(node[at]),
                    pa.array([hashes[offsets[i]:offsets[i + 1]].tobytes() for i in at], pa.binary())],
                    ["root", "low", "high", "node", "shingles"])

    dealt = join_small(documents.select("doc_id", "text"), members, ["doc_id"]).mapInArrow(
        deal, "root long, low int, high int, node long, shingles binary")
    return dealt.groupBy("root", "low", "high").applyInArrow(_link_block(percent), "a long, b long")


def near_duplicate_components(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``documents``.

    Documents are linked when their 5-word shingle sets have a Jaccard similarity
    of ``percent`` or more; component_id is the smallest doc_id reachable over
    links, and ``kept`` marks the document that has it.  A text that is null or
    without words is linked with nothing.  Rows without a doc_id are left out.
    """
    bands = band_names(percent)
    signed = saved(signatures(documents.where("doc_id IS NOT NULL"), bands))
    sets = saved(signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"),
        *[F.min(b).alias(b) for b in bands]))
    groups = components(candidate_links(sets, bands))
    roots = components(confirmed_links(documents, sets, groups, percent))
    rooted = sets.select("node", "doc_id").join(roots.hint("merge"), "node", "left").select(
        "node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    known = saved(rooted.join(least.hint("merge"), "root").select("node", "component_id"))
    found = signed.select("doc_id", "n_shingles", "node").join(known.hint("merge"), "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))


def without_near_duplicates(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents with one of each near-duplicate group, the smallest doc_id's.

    Columns stay as they are.  Of rows that repeat a doc_id one stays.  Texts without
    words and rows without a doc_id are no duplicates, so they stay.
    """
    found = saved(near_duplicate_components(documents, percent))
    surplus = found.where(~F.col("kept")).select("doc_id").distinct()
    repeated = saved(found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("kept").alias("kept"))
                     .where("rows > 1 AND kept").select("doc_id"))
    single = join_small(documents, surplus.union(repeated), ["doc_id"], "left_anti")
    if repeated.isEmpty():
        return single.select(documents.columns)
    firsts = join_small(documents, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id"])
    return single.select(documents.columns).unionByName(firsts.select(documents.columns))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every stored document."""
    return near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
