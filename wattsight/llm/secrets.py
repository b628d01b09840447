"""Secrets in texts: known forms, and strings that are built like known secrets.

Strings found by three exact forms are the labelled credentials.  A probabilistic
automaton is inferred from each form's examples, and every candidate string of the
texts is scored by them: a candidate outside the known forms counts as a secret
when an automaton finds it as likely as the examples it was inferred from.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattsight.llm.automata import Automaton
from wattsight.llm.graph import saved
from wattsight.llm.texts import as_array, slices

# The exact forms, in the order in which spans with the same start are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "format"]
ASSIGN_LETTERS = 6
# A string that may be a secret of another form: both letters and digits, 16 or more.
# It may have dots inside and follow a name and "="; dots after it end a sentence.
# The whole string is taken first and looked at once, so that long rows of marks cost no more.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])(?<![A-Za-z0-9+/_-]\.)"
                  r"[A-Za-z0-9+/_-]++(?:\.++[A-Za-z0-9+/_-]++)*+=*+(?![A-Za-z0-9+/_-])")
_LETTER, _DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
CANDIDATE_LETTERS = 16
# Cheap tests that a text must pass to be worth an exact search.
_MAY_ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]"
_MAY_HOLD = r"[0-9][A-Za-z0-9+/_.=-]{7}|[A-Za-z0-9+/_.=-]{7}[0-9]|AKIA[A-Z]{16}|[a-f]{24}"
EXAMPLES = 400
REPLACEMENT = "[secret]"

FOUND = "array<struct<kind: string, start: int, end: int, value: string, score: double>>"
_FOUND_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("value", pa.string()), ("score", pa.float64())]))


def known_spans(text: str) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, credential) of the exact forms, leftmost first per kind.

    Positions are code points and ``end`` is exclusive.  The credential of an
    assignment is the value assigned.
    """
    spans = [(m.start(), "assign", m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LETTERS]
    spans += [(m.start(), "access", m.end(), m[0]) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), "hex", m.end(), m[0]) for m in HEX.finditer(text)]


def candidates(text: str) -> Iterator[re.Match]:
    """The strings of a text that may be secrets of another form."""
    for match in _RUN.finditer(text):
        if len(match[0]) >= CANDIDATE_LETTERS and _LETTER.search(match[0]) and _DIGIT.search(match[0]):
            yield match


def scan(text: str, automata: dict[str, Automaton]) -> list[dict]:
    """All secrets of a text, by start and then kind, each with its format's score.

    Spans of the exact forms always count; other candidates count when they do not
    overlap one and an automaton gives them at least its examples' likelihood.
    """
    found = []
    for start, kind, end, value in known_spans(text):
        found.append((start, kind, end, value, automata[kind].score(value) if kind in automata else None))
    taken = [(f[0], f[2]) for f in found]
    for match in candidates(text) if automata else ():
        if any(match.start() < end and start < match.end() for start, end in taken):
            continue
        likely = [score for a in automata.values() if (score := a.score(match[0])) >= a.floor]
        if likely:
            found.append((match.start(), "format", match.end(), match[0], max(likely)))
    found.sort(key=lambda f: (f[0], KINDS.index(f[1])))
    return [dict(zip(("start", "kind", "end", "value", "score"), f)) for f in found]


def find_secrets(documents: DataFrame, automata: dict[str, Automaton]) -> DataFrame:
    """(doc_id, text, found) for every document; ``found`` lists its secrets.

    A null text has none and stays null.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = as_array(part.column("text"))
            likely = pc.or_(pc.match_substring_regex(texts, _MAY_ASSIGN), pc.match_substring_regex(texts, _MAY_HOLD))
            found = [scan(t.as_py(), automata) if maybe else [] for t, maybe in zip(texts, likely.to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), texts, pa.array(found, _FOUND_ARROW)],
                                             ["doc_id", "text", "found"])

    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id long, text string, found {FOUND}")


def infer_formats(documents: DataFrame, examples: int = EXAMPLES) -> dict[str, Automaton]:
    """One automaton per exact form, from at most ``examples`` different credentials.

    The examples are those with the smallest hashes among all of the form's
    credentials in the documents.  A form without examples has no automaton.
    """
    labelled = (find_secrets(documents, {}).select(F.explode("found").alias("f")).select("f.kind", "f.value"))
    by_hash = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    chosen = (saved(labelled.distinct()).withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= examples).orderBy("kind", "place").collect())
    return {kind: Automaton([row["value"] for row in chosen if row["kind"] == kind])
            for kind in sorted({row["kind"] for row in chosen})}


def redact(documents: DataFrame, automata: dict[str, Automaton]) -> DataFrame:
    """The same documents and columns, with each secret replaced by REPLACEMENT.

    ``n_chars``, where the documents have it, counts the new text.
    """
    def one(text: str | None) -> str | None:
        if text is None:
            return None
        kept, place = [], 0
        for secret in scan(text, automata):
            if secret["start"] >= place:
                kept += [text[place:secret["start"]], REPLACEMENT]
            place = max(place, secret["end"])
        return "".join(kept) + text[place:] if kept else text

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], ["text"])])
        cleaned = [pa.array(map(one, part.column("text").to_pylist()), pa.string()) for part in parts]
        return pa.concat_arrays(cleaned) if cleaned else texts

    may_hold = F.col("text").rlike(f"{_MAY_ASSIGN}|(?-i:{_MAY_HOLD})")
    cleaned = documents.withColumn("text", F.when(may_hold, clean("text")).otherwise(F.col("text")))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in cleaned.columns else cleaned


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every stored document: counts per exact form, a digest of the exact
    spans, and all spans as kind:start:end."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(documents, infer_formats(documents))

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    exact = F.filter("found", lambda s: s["kind"] != "format")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed("found").alias("spans"))
