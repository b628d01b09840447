"""Corpus operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wattsight.llm import (archives, contamination, context_mixing, edited_tokens, language_model, near_duplicates,
                           neighbours, packing, quality, secrets, toxicity)
from wattsight.llm.automata import Automaton
from wattsight.llm.graph import components
from wattsight.llm.tokens import vocabulary_path

DOCUMENT = "doc_id long, text string, source string, n_chars long, node string"
SYLLABLES = ["ta", "ro", "mi", "ne", "lu", "ka", "so", "vi", "del", "por"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: null, empty, blank, one word, very long, copies and near copies,
    a repeated row and a row without an id.  ``node`` clashes with names used inside."""
    base = prose(1, 200)
    near = base.split()
    near[50] = "changed"
    texts = [None, "", " \n\t ", "alone", prose(2, 30_000), base, base.upper(), " ".join(near), prose(3, 100),
             prose(4, 60) + " Été ÉTÉ, it's 3.5% of it.", prose(5, 9), base + " " + prose(6, 300)]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, None if t is None else len(t), "x") for i, t in enumerate(texts)]
    rows += [rows[8], (None, prose(7, 20), None, 5, None)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(500, 500), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}, 500: 500}


def test_near_duplicates_match_brute_force(spark, documents):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    rows = [r for r in documents.collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text) for r in rows}
    least = {i: min([i] + [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])])
             for i in sets}
    found = near_duplicates.near_duplicate_components(documents).collect()
    assert len(found) == len(rows)
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least[r.doc_id], least[r.doc_id] == r.doc_id)
               for r in found)
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i in least if least[i] == i)
    assert near_duplicates.near_duplicate_components(empty(spark)).count() == 0


def test_training_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = prose(11, 200).split()
    changed = [f"changed{i}" if i in (30, 70, 110, 150) else word for i, word in enumerate(words)]
    # 176 of 216 shingles are common to both.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, prose(12, 200))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_distinct(spark, docs, "").collect()) == [1, 3]


def test_contamination_matches_brute_force(spark, documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect() if r.doc_id is not None}
    items = [(1, " ".join(texts[5].split()[20:45])), (2, "alone"), (3, None), (4, prose(99, 20)), (None, texts[8]),
             (5, texts[10].upper()), (1, "")]
    cut = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = [(i, w[k:k + 10]) for i, t in items if i is not None for w in [cut.findall((t or "").lower())]
               for k in range(max(1, len(w) - 9)) if w]
    found = contamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(texts)
    for row in found:
        words, hit, names = cut.findall(texts[row.doc_id].lower()), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    names.add(str(item))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(names), digest)
    assert contamination.contamination(empty(spark), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_packing_is_a_round_trip_without_padding(spark, documents):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    documents = documents.dropDuplicates(["doc_id"])
    pieces = packing.pack(documents, length=256).orderBy("sequence_id", "offset").collect()
    want = sorted(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (1,)
                  for r in documents.collect())
    joined = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id or -1, p.start)):
        if joined.setdefault(p.doc_id, {}).get(p.start) is None:
            joined[p.doc_id][p.start] = np.frombuffer(p.ids, dtype="<u4").tolist()
    assert sorted(tuple(sum(parts.values(), [])) for parts in joined.values()) == want
    ends = {}
    for p in pieces:
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert all(n == 256 or n & (n - 1) == 0 for n in ends.values())
    assert packing.pack(empty(spark)).count() == 0


def test_packing_encodes_in_batches_no_larger_than_a_slice(spark, documents, monkeypatch):
    key, sizes = "spark.sql.execution.arrow.maxBytesPerBatch", []

    def save(frame, real=packing.saved):
        sizes.append(spark.conf.get(key, None))
        return real(frame)

    own = spark.conf.get(key, None)
    monkeypatch.setattr(packing, "saved", save)
    packing.pack(documents, slice_bytes=1 << 20)
    assert sizes == [str(1 << 20), own] and spark.conf.get(key, None) == own


def test_secrets_of_known_and_inferred_forms(spark):
    # The credentials below are made up for the test.
    pick = random.Random(3)
    keys = ["".join(pick.choices("0123456789abcdef", k=20)) for _ in range(300)]
    texts = [f"so password={key} é" for key in keys[:-1]] + [f"é see {keys[-1]} here", None, "", "token=abc api-key: 'ABCDEFG1'",
                                                           "AKIA" + "B7" * 8 + " mail hsr.29@mail5.example.com 4041894974608795",
                                                           f"It is {keys[-1]}. client_key={keys[-1]}, a file_name.2024.tar.gz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    automata = secrets.infer_formats(docs)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secrets.find_secrets(docs, automata).collect()}
    assert found[0] == [("assign", 3, 32)]
    assert found[299] == [("format", 6, 26)]
    assert found[300] == found[301] == found[302] == []
    assert found[303] == [("access", 0, 20)]
    assert found[304] == [("format", 6, 26), ("format", 39, 59)]
    assert [m[0] for m in secrets.candidates("see Ab1.Cd2-Ef3.Gh4-Ij5. No")] == ["Ab1.Cd2-Ef3.Gh4-Ij5"]
    clean = {r.doc_id: r.text for r in secrets.redact(docs, automata).collect()}
    assert clean[0] == f"so {secrets.REPLACEMENT} é" and clean[300] is None
    assert secrets.find_secrets(empty(spark), secrets.infer_formats(empty(spark))).count() == 0


def test_automaton_learns_length_and_letters():
    pick = random.Random(1)
    automaton = Automaton(["".join(pick.choices("0123456789abcdef", k=18)) for _ in range(300)])
    assert automaton.score("0a1b2c3d4e5f6a7b8c") >= automaton.floor
    assert automaton.score("0a1b2c3d4e5f6a7b") < automaton.floor
    assert automaton.score("0a1b2c3d4e5f6a7bzz") < automaton.floor


def test_classifiers_on_held_out_rows(spark):
    rows, labels = [], []
    for i in range(400):
        good, toxic = i % 3 > 0, i % 4 == 0
        words = prose(i, 80).split()
        words = words if good else [w + "!!" for w in words]
        if toxic:
            words[10:12] = ["vilest", "scum"]
        rows.append((i, " ".join(words)))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(None, 1, 1), (950, None, None)], "doc_id long, quality int, toxic int")
    held = {i for i, *_ in labels if zlib.crc32(str(i).encode()) % 4 == 2}
    score = quality.quality_score(quality.train(docs, marks))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", score("text").alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in held]) > 0.95 and 0 <= scores[900] <= 1
    held = {i for i, *_ in labels if zlib.crc32(str(i).encode()) % 5 == 0}
    find = toxicity.toxicity(toxicity.train(docs, marks))
    found = {r.doc_id: r.t for r in docs.select("doc_id", find("text").alias("t")).collect()}
    assert np.mean([(found[i].score >= 0.5) == (i % 4 == 0) for i in held]) > 0.95
    assert found[900].passages == [] and any(p.start <= 10 < p.end for p in found[0].passages)
    none = quality.train(empty(spark), marks.limit(0))
    assert docs.select(quality.quality_score(none)("text").alias("s")).where("s BETWEEN 0 AND 1").count() == 402


def test_maximal_segments_are_the_best_ones():
    pick = np.random.default_rng(0)
    for _ in range(200):
        scores = pick.integers(-5, 5, pick.integers(1, 25)).astype(float)
        found = toxicity.maximal_segments(scores)
        sums = [scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        assert max([s for s, _, _ in found], default=0) == max(max(sums), 0)
        assert all(s == scores[a:b].sum() and (np.cumsum(scores[a:b]) > 0).all() for s, a, b in found)
        assert all(x[2] <= y[1] for x, y in zip(found, found[1:]))


def test_edited_counts_match_a_fresh_encoding(spark):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    pick = random.Random(5)
    for seed in range(30):
        text = prose(seed, pick.choice([0, 1, 100, 400]))
        tree_leaves = edited_tokens.cut_leaves(text)
        counts = edited_tokens.count_tokens(tree_leaves, vocabulary_path())
        tree = edited_tokens.TokenTree(np.column_stack([[len(x) for x in tree_leaves], counts]).astype(np.int64).reshape(-1, 2))
        edits = [{"start": pick.randint(0, 2000), "end": pick.randint(0, 2000), "text": pick.choice(["", "x", " new words ", None])}
                 for _ in range(5)]
        after, touched = edited_tokens.apply_edits(text, tree, edits)
        for leaf, region in touched.items():
            tree.set(leaf, len(region), len(tokenizer.encode(region, add_special_tokens=False).ids))
        assert tree.tokens == len(tokenizer.encode(after, add_special_tokens=False).ids)
        assert tree.sums[1, 0] == len(after)


def test_likelihoods_add_up_and_match_counts(spark, documents):
    scored = language_model.score_texts(documents, documents).collect()
    assert len(scored) == documents.count()
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in scored)
    assert language_model.score_texts(empty(spark), empty(spark)).count() == 0
    offsets, data = language_model.text_bytes(pa.array(["Ab", None]))
    assert offsets.tolist() == [0, 3, 4] and bytes(data) == b"ab\0\0"


def test_likelihood_keeps_what_it_learnt_from_a_text_when_more_texts_come(spark, monkeypatch):
    # Made-up letters without any order: nearly every five-letter context occurs once.
    pick = random.Random(5)
    rows = [(i, "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))) for i in range(31)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(language_model, "SHARED_CONTEXTS", 5000)
    scored = language_model.score_texts(texts.where("doc_id IN (0, 30)"), texts.where("doc_id < 30")).collect()
    bits = {r.doc_id: r.bits_per_byte for r in scored}
    assert bits[0] < 1 and bits[30] > 4


def test_stored_counts_are_complete_and_not_shuffled_again(spark, documents, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_CELLS", 500)
    stored = language_model.by_context(language_model.corpus_counts(documents))
    cells = language_model.context_cells(stored)
    by_context = cells.groupBy("context").agg(F.sum("seen"))
    assert "Exchange" not in by_context._jdf.queryExecution().executedPlan().toString()
    offsets, data = language_model.text_bytes(documents.select("text").toArrow().column("text").combine_chunks())
    expected = Counter((context_mixing.context_keys(data, offsets) << 8 | data).ravel().tolist())
    assert {r.cell: r.seen for r in cells.collect()} == expected and cells.count() == len(expected)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("corpus_counts")]


def test_contexts_against_plain_slices():
    # Made-up bytes with many spaces, and texts shorter than a context.
    pick = random.Random(3)
    texts = [bytes(pick.choices([9, 32, 33, 97, 127, 128, 255], weights=[1, 2, 3, 9, 3, 3, 3], k=n)) + b"\0"
             for n in (0, 1, 4, 5, 6, 7, 300)]
    offsets = np.cumsum([0, *map(len, texts)])
    found = context_mixing.context_keys(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets)
    expected = []
    for text in texts:
        for end in range(len(text)):
            word = re.search(rb"[^\x00-\x20]*$", text[:end])[0]
            expected.append([int.from_bytes(part) | kind << 48 for kind, part in
                             enumerate((text[max(0, end - 3):end], text[max(0, end - 5):end], word[-6:]))])
    assert found.T.tolist() == expected


def test_weights_are_learnt_from_whole_texts(spark):
    texts = spark.createDataFrame([(i, prose(i, 6000)) for i in range(12)], "doc_id long, text string")
    counts = language_model.saved(language_model.corpus_counts(texts))
    mixture = spark.sparkContext.broadcast(language_model.frequent_contexts(counts))
    short = texts.withColumn("text", F.substring("text", 1, 20_000))
    whole, part = (language_model.fit_weights(counts, rows, mixture) for rows in (texts, short))
    assert not np.allclose(whole, part)


def test_neighbours_against_all_pairs(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 8))
    vectors[700:1200] = vectors[3]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [None] + [1.0] * 7), (5003, [float("nan")] * 8), (5004, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    asked = neighbours.usable_vectors(table).where("vec_id % 20 = 0")
    found = {}
    for r in neighbours.nearest(table, asked).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = []
    for q in range(0, 1500, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits.append(len(set(np.lexsort((np.arange(1500), -scores))[:20]) & {i for i, _ in found[q]}) / 20)
        assert all(abs(s - vectors[i] @ vectors[q]) < 1e-9 for i, s in found[q])
    assert len(found) == 75 and np.mean(hits) >= 0.9
    assert neighbours.nearest(table.limit(0), asked.limit(0)).count() == 0


def test_neighbours_in_clusters_are_found_in_few_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ENTRIES", 150)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 60)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(40, 16))
    vectors = (centres / np.linalg.norm(centres, axis=1)[:, None])[pick.integers(40, size=3000)]
    vectors[:400] = vectors[7]
    vectors = vectors + pick.normal(size=vectors.shape) * 0.03
    index = neighbours.train_index(vectors, len(vectors))
    share = neighbours.needed_share(index, vectors, 20)
    sizes = np.bincount(index.cells(vectors), minlength=len(index.first) * len(index.second))
    visited = index.visits(vectors[0], sizes.tolist(), share * len(vectors))
    assert share < 0.3 and sizes[visited].sum() < 0.5 * len(vectors) and sizes.max() > neighbours.SHARD_ENTRIES
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = neighbours.usable_vectors(table).where("vec_id % 20 = 0")
    found = neighbours.nearest(table, asked).groupBy("query_id").agg({"vec_id": "collect_set"}).collect()
    hits = []
    for q, ids in found:
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits.append(len(set(np.argsort(-scores)[:20]) & set(ids)) / 20)
    assert len(found) == 150 and np.mean(hits) >= 0.9


def test_archive_derivatives_refer_to_their_source(spark):
    page = "<title>A &amp; b</title><script>var t='</p>'</script><p>One <b>two</b><br>three <a href='/x?a=1&amp;b=2'>four</a>"
    rows = [("urn:uuid:1", "http://a.example/", page, "sha256:aa"), (None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, payload string, payload_digest string") \
        .selectExpr("*", "timestamp'2024-01-02 03:04:05' AS date", "'HTTP/1.1 200 OK' AS http_headers")
    found = {(r.refers_to, r.record_type): r for r in archives.derivatives(responses).collect()}
    assert len(found) == 4
    assert found["urn:uuid:1", "conversion"].block == "One two\nthree four"
    assert found["urn:uuid:1", "metadata"].block == "title: A & b\r\noutlink: /x?a=1&b=2"
    assert found["urn:uuid:1", "metadata"].source_digest == "sha256:aa"


EDITED = "doc_id long, text string, edits " + edited_tokens.EDITS + ", tokens_before string"


def test_edits_are_counted_from_stored_leaves(spark):
    """Nulls, edits beyond the text, a repeated row, a clashing column, and a second batch of edits
    that encodes only what it touches."""
    tokenizer = Tokenizer.from_file(vocabulary_path())
    long = prose(8, 20_000)
    rows = [(1, long, [(50, 60, "made up"), (10 ** 6, 10 ** 6, " end"), (55, 90_000, None)], "x"), (2, None, [(0, 5, "new")], "x"),
            (3, "", None, "x"), (3, "", None, "x"), (None, "one two", [(None, None, None)], None)]
    first = edited_tokens.counted_edits(spark.createDataFrame(rows, EDITED)).toPandas()
    assert len(first) == 5
    texts = dict(zip(first["text"], first["tokens_after"]))
    assert all(n == len(tokenizer.encode(t, add_special_tokens=False).ids) for t, n in texts.items())
    changed = long[:50] + "made up" + long[60:] + " end"
    assert set(texts) == {changed[:55] + changed[90_000:], "new", "", "one two"}
    stored = edited_tokens.counted_edits(spark.createDataFrame(rows, EDITED)).withColumn(
        "edits", F.expr(f"CAST(array(struct(10, 12, 'again')) AS {edited_tokens.EDITS})"))
    second = edited_tokens.counted_edits(stored).toPandas()
    assert all(n == len(tokenizer.encode(t, add_special_tokens=False).ids)
               for t, n in zip(second["text"], second["tokens_after"]))
    assert second["characters_encoded"].max() < 1000
    assert edited_tokens.counted_edits(spark.createDataFrame([], EDITED)).count() == 0


@pytest.mark.parametrize("open_tag", ["<a ", "<!--", "<template ", "<title>", "<p ", '<a href="'])
def test_pages_with_open_tags_take_time_in_proportion(open_tag):
    start = time.monotonic()
    archives.read_page(open_tag * (1_000_000 // len(open_tag)))
    assert time.monotonic() - start < 5


def test_long_rows_of_marks_hold_no_secrets():
    automaton = Automaton(["Zx81kQp0Lm73RtYv55Ba", "Qw72hTr5Nb90PoIu31Cd"])  # made up
    start = time.monotonic()
    assert secrets.scan("." * 1_000_000 + "a." * 100_000, {"access": automaton}) == []
    assert time.monotonic() - start < 5
