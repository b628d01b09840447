"""Token ids of texts under a public BPE vocabulary.

The vocabulary never joins characters across white space, so a text's ids are the
ids of its words in a row.  Each distinct word is encoded once per task and then
looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattsight.llm.texts import Words, split_parts, split_words, sum_by_text

VOCABULARY_FILE = "word_bpe_49k.json"
# Words kept per task between batches; beyond it, only those of the present batch stay.
KEPT_WORDS = 500_000
# Lower-case Latin letters only: such a word is one piece for the vocabulary as it stands.
_PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
# Words whose ids are put in place at a time.
LAID_WORDS = 250_000


def vocabulary_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def cut_words(texts: pa.Array, lower: bool = True) -> Words:
    """The texts' words; a comma or full stop that ends a word after a letter is a word of its
    own, as it is for the vocabulary, so that fewer distinct words remain."""
    return split_words(pc.replace_substring_regex(texts, r"([A-Za-z])([,.])(\s|$)", r"\1 \2\3"), lower)


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        self.tokenizer = Tokenizer.from_file(path)
        # The same merges without a search for special tokens, cases and word limits.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as unsigned 32-bit numbers."""
        missing = [word for word in words if word not in self.known]
        if len(self.known) + len(missing) > self.kept_words:
            self.known = {word: self.known[word] for word in words if word in self.known}
        plain = [word for word in missing if _PLAIN(word)]
        other = [word for word in missing if not _PLAIN(word)]
        for tokenizer, some in ((self.plain, plain), (self.tokenizer, other)):
            encoded = tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(some, encoded))
        return [self.known[word] for word in words]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        words = split_parts(texts, cut_words)
        pool = self.word_ids(words.vocabulary.to_pylist())
        sizes = np.fromiter(map(len, pool), dtype=np.int64, count=len(pool)) // 4
        return sum_by_text(sizes[words.codes], words.offsets).astype(np.int64)

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids) of the texts; ``end``, if given, follows each text's ids."""
        words = split_parts(texts, cut_words)
        pool = self.word_ids(words.vocabulary.to_pylist())
        codes, offsets = words.codes, words.offsets
        if end is not None:
            codes = np.insert(codes, offsets[1:], len(pool))
            offsets = offsets + np.arange(len(offsets))
            pool.append(array("I", [end]).tobytes())
        sizes = np.fromiter(map(len, pool), dtype=np.int64, count=len(pool)) // 4
        ends, ids = laid_out(np.frombuffer(b"".join(pool), dtype=np.uint32), np.cumsum(sizes) - sizes, sizes, codes)
        return ends[offsets], ids


def laid_out(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ends, ids): the ids of the words ``codes`` in a row, and where each word's ids begin, with the
    end last.  Word c has flat[starts[c]:starts[c] + sizes[c]]."""
    ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    ids = np.empty(ends[-1], dtype=flat.dtype)
    for at in range(0, len(codes), LAID_WORDS):
        some, own = codes[at:at + LAID_WORDS], ends[at:at + LAID_WORDS + 1]
        ids[own[0]:own[-1]] = flat[np.repeat(starts[some] - own[:-1], sizes[some]) + np.arange(own[0], own[-1])]
    return ends, ids


@lru_cache(maxsize=2)
def encoder(path: str, kept_words: int = KEPT_WORDS) -> WordEncoder:
    """One encoder per Python process, vocabulary and number of words kept."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path, kept_words)
