"""Token counts that follow edits without encoding whole texts again.

A text is cut at white space into leaves, and a segment tree over them holds the
characters and tokens below each node.  An edit finds its leaves by descending the
tree, encodes only those again, together with a neighbour that it ran into, and
corrects the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.llm.texts import as_array, slices
from wattsight.llm.tokens import encoder, vocabulary_path

LEAF_CHARACTERS = 256
_SPACE = " \t\n\r\v\f"
# A leaf ends with white space, so no token reaches into the next one.
_LEAF = re.compile(rf"[\s\S]{{{LEAF_CHARACTERS}}}[^{_SPACE}]*[{_SPACE}]+|[\s\S]+")
LEAVES = "array<struct<characters: bigint, tokens: bigint>>"
EDITS = "array<struct<start: int, end: int, text: string>>"


class TokenTree:
    """Sums of (characters, tokens) over leaves; node i has children 2i and 2i + 1."""

    def __init__(self, leaves: np.ndarray):
        self.width = 1 << max(len(leaves) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)
        self.sums[self.width:self.width + len(leaves)] = leaves
        level = self.width
        while level > 1:
            below = self.sums[level:2 * level]
            self.sums[level // 2:level] = below[0::2] + below[1::2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """(leaf, characters before it) of the leaf that holds a character position; past
        the end, the last leaf with characters."""
        position = max(min(position, int(self.sums[1, 0]) - 1), 0)
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if position >= before + self.sums[node, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.width, before

    def set(self, leaf: int, characters: int, tokens: int) -> None:
        """Replace a leaf's sums and correct those above it."""
        node = leaf + self.width
        change = np.array([characters, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def cut_leaves(text: str) -> list[str]:
    return _LEAF.findall(text)


def count_tokens(texts: list[str], vocabulary: str) -> np.ndarray:
    """How many tokens each text has; equal words are encoded once."""
    return encoder(vocabulary).counts(pa.array(texts, pa.string()))


def apply_edits(text: str, tree: TokenTree, edits: list[dict]) -> tuple[str, dict[int, str]]:
    """The text after the edits, and the new texts of the leaves that they touched.

    The tree gets the leaves' new characters; their tokens stay 0 until the caller has
    counted them.  Each edit replaces characters start to end (exclusive) of the text as
    the edit before it left it; positions beyond the text mean its end.  A null text
    inserts nothing.
    """
    touched: dict[int, str] = {}
    for edit in edits:
        start = min(max(edit["start"] or 0, 0), len(text))
        end = min(max(edit["end"] or 0, start), len(text))
        first, begin = tree.find(start)
        last, before_last = tree.find(max(end - 1, start))
        stop = before_last + int(tree.sums[tree.width + last, 0])
        region = text[begin:start] + (edit["text"] or "") + text[end:stop]
        # Without white space at its end, the region runs into the next leaf.
        while stop < len(text) and (not region or region[-1] not in _SPACE):
            last, before_last = tree.find(stop)
            following = before_last + int(tree.sums[tree.width + last, 0])
            region, stop = region + text[stop:following], following
        text = text[:begin] + region + text[stop:]
        for leaf in range(first + 1, last + 1):
            tree.set(leaf, 0, 0)
            touched.pop(leaf, None)
        tree.set(first, len(region), 0)
        touched[first] = region
    return text, touched


def counted_edits(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, text, tokens_before, tokens_after, characters_encoded, leaves) per document.

    ``documents`` has doc_id, text and edits (EDITS).  ``text`` is the edited text, and
    ``leaves`` (LEAVES) the characters and tokens of its parts.  Stored with the text and
    given back as a column of ``documents``, they spare the next edits the first encoding;
    without them, or where they are null, the whole text is encoded once.
    ``characters_encoded`` says how much was encoded, the first time included.  A null text
    is an empty one; null edits are none.
    """
    path = vocabulary or vocabulary_path()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            known = as_array(part.column("leaves")).to_pylist()
            new = [cut_leaves(text) if own is None else [] for text, own in zip(texts, known)]
            flat = [leaf for own in new for leaf in own]
            fresh, place = np.column_stack([[len(leaf) for leaf in flat], count_tokens(flat, path)]).astype(np.int64), 0
            trees, befores, edited, places, regions = [], [], [], [], []
            for i, (text, own, edits) in enumerate(zip(texts, known, as_array(part.column("edits")).to_pylist())):
                stored = np.array([(leaf["characters"], leaf["tokens"]) for leaf in own or []], dtype=np.int64)
                trees.append(TokenTree(fresh[place:place + len(new[i])] if own is None else stored.reshape(-1, 2)))
                place += len(new[i])
                befores.append(trees[-1].tokens)
                text, touched = apply_edits(text, trees[-1], edits or [])
                edited.append(text)
                places += [(i, leaf) for leaf in touched]
                regions += touched.values()
            encoded = [sum(map(len, own)) for own in new]
            for (i, leaf), region, tokens in zip(places, regions, count_tokens(regions, path).tolist()):
                trees[i].set(leaf, len(region), tokens)
                encoded[i] += len(region)
            leaves = [tree.sums[tree.width:][tree.sums[tree.width:, 0] > 0] for tree in trees]
            offsets = np.cumsum([0, *map(len, leaves)])
            sums = np.concatenate(leaves)
            pairs = pa.StructArray.from_arrays([pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["characters", "tokens"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(edited, pa.string()), pa.array(befores, pa.int64()),
                 pa.array([tree.tokens for tree in trees], pa.int64()), pa.array(encoded, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
                ["doc_id", "text", "tokens_before", "tokens_after", "characters_encoded", "leaves"])

    leaves = F.col("leaves") if "leaves" in documents.columns else F.lit(None)
    return documents.select("doc_id", "text", F.col("edits").cast(EDITS).alias("edits"),
                            leaves.cast(LEAVES).alias("leaves")).mapInArrow(
        count, "doc_id long, text string, tokens_before long, tokens_after long, characters_encoded long, "
               f"leaves {LEAVES}")
