"""The probability of texts under mixed context models.

Each byte is coded as a few yes-or-no decisions.  Several predictors, each with some of
the bytes before it as its context, give odds for every decision.  A gated set of
weights adds the odds up, and the weights follow the text: after each stretch of it they
move towards what would have predicted that stretch better.

A context is kept as a number that holds its predictor and all its bytes, so no two
contexts share their statistics.  A cell is a context and the byte that follows it.
"""

from __future__ import annotations

import heapq

import numpy as np

CONTEXTS = 3
GATES = 8
STRETCH_BYTES = 512
# Work is done on so many bytes or stretches at a time, which a processor's cache holds.
BLOCK_BYTES, BLOCK_STRETCHES = 1 << 15, 32
BLOCK_ROWS = 1 << 11
END_BYTE = 0
# Most contexts are found by a look at one of 2 ** SLOT_BITS slots.
SLOT_BITS = 20
# Odds are kept as whole sixteenths in one byte.
_STEP = 16.0
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# The same byte seven times: its lower bits, what lifts 33 to 128, and its top bit.
_LOW_BITS, _PAST_SPACE, _TOP_BITS = (int.from_bytes(bytes([b] * 7)) for b in (0x7F, 0x5F, 0x80))


class Code:
    """A binary code for bytes: frequent ones take few decisions."""

    def __init__(self, counts: np.ndarray):
        self.right = np.zeros((256, 256), dtype=np.float32)
        self.below = np.zeros((256, 256), dtype=np.float32)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        heap = [(int(c) + 1, i, [i]) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        for node in range(255):
            (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, symbols in enumerate((left, right)):
                for symbol in symbols:
                    paths[symbol].append((node, bit))
                    self.below[symbol, node], self.right[symbol, node] = 1, bit
            heapq.heappush(heap, (a + b, 256 + node, left + right))
        flat = [(node, bit, depth) for path in paths for depth, (node, bit) in enumerate(reversed(path))]
        self.nodes, self.bits, depths = (np.array(c, dtype=np.int64) for c in zip(*flat))
        self.signs = (2 * self.bits - 1).astype(np.float32)
        self.gates = np.minimum(depths, GATES - 1)
        self.lengths = np.array([len(p) for p in paths], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths


def context_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each predictor's context at every byte of several texts: the last three and five
    bytes, and the current word so far (its last six bytes)."""
    padded = np.concatenate([np.zeros(8, dtype=np.uint8), data])
    # The eight bytes before each byte as one number, the nearest in its lowest digits.
    before = np.ndarray(len(data), dtype=">i8", buffer=padded, strides=(1,))
    last = before.astype(np.int64)
    last &= (1 << 48) - 1
    # A text's first bytes have fewer before them.
    for place in range(6):
        last[offsets[:-1][np.diff(offsets) > place] + place] &= (1 << 8 * place) - 1
    keys = np.empty((CONTEXTS, len(data)), dtype=np.int64)
    for start in range(0, len(data), BLOCK_BYTES):
        some = last[start:start + BLOCK_BYTES]
        keys[0, start:start + BLOCK_BYTES] = some & ((1 << 24) - 1)
        keys[1, start:start + BLOCK_BYTES] = some & ((1 << 40) - 1)
        # The top bit of each byte tells whether it is white space (32 or less), which ends a word.
        space = ~((some & _LOW_BITS) + _PAST_SPACE | some) & _TOP_BITS
        keys[2, start:start + BLOCK_BYTES] = some & (((space & -space) >> 7) - 1)
    keys |= np.arange(CONTEXTS)[:, None] << 48
    return keys


def add_up(cells: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells in order, and the sum of each one's counts (or its number)."""
    if counts is None:
        cells = np.sort(cells)
    else:
        order = np.argsort(cells)
        cells, counts = cells[order], counts[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    if counts is None:
        return cells[starts], np.diff(np.append(starts, len(cells)))
    return cells[starts], np.add.reduceat(counts, starts) if len(starts) else counts


class Contexts:
    """The contexts of some cells, which are in order; each has a row, its rank."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        starts = np.flatnonzero(np.diff(cells >> 8, prepend=-1))
        self.size = len(starts)
        # The last row is that of all contexts that are not known.
        self.known = np.append(cells[starts] >> 8, np.iinfo(np.int64).max)
        # Of contexts with the same slot the most frequent has it; the others are searched for.
        often = np.argsort(np.add.reduceat(counts, starts), kind="stable") if self.size else starts
        self.slots = np.full(1 << SLOT_BITS, self.size, dtype=np.int32)
        self.slots[self._slot(self.known[often])] = often

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _SPREAD >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of each context."""
        rows = np.empty(len(keys), dtype=np.int64)
        for start in range(0, len(keys), BLOCK_BYTES):
            some = keys[start:start + BLOCK_BYTES]
            found = self.slots.take(self._slot(some))
            other = np.flatnonzero(self.known.take(found) != some)
            at = np.searchsorted(self.known, some[other])
            found[other] = np.where(self.known[at] == some[other], at, self.size)
            rows[start:start + BLOCK_BYTES] = found
        return rows


class Mixture:
    """The byte code, the cells of frequent contexts, and the weights that every text
    starts from."""

    def __init__(self, byte_counts: np.ndarray, cells: np.ndarray, counts: np.ndarray):
        self.code = Code(byte_counts)
        self.cells, self.counts = add_up(cells, counts)
        self.contexts = Contexts(self.cells, self.counts)
        self.weights = np.full((CONTEXTS, GATES), 1.2 / CONTEXTS, dtype=np.float32)

    def missing(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The texts' contexts that are not among the frequent ones."""
        keys = context_keys(data, offsets).ravel()
        return np.unique(keys[self.contexts.rows(keys) == self.contexts.size])

    def predictor(self, cells: np.ndarray, counts: np.ndarray) -> Predictor:
        """A predictor that also knows these cells.  Counts may be negative, to leave out
        what the frequent contexts have counted."""
        return Predictor(self, *add_up(np.concatenate([self.cells, cells]), np.concatenate([self.counts, counts])))


class Predictor:
    """Odds after all contexts that some texts need."""

    def __init__(self, mixture: Mixture, cells: np.ndarray, counts: np.ndarray):
        cells, counts = cells[counts > 0], counts[counts > 0]
        self.code, self.weights = mixture.code, mixture.weights.copy()
        self.contexts = Contexts(cells, counts)
        code, width = self.code, BLOCK_ROWS * 256
        rows = np.cumsum(np.diff(cells >> 8, prepend=-1) != 0) - 1
        odds = np.zeros((self.contexts.size + 1) * 256, dtype=np.int8)
        edges = np.searchsorted(rows, np.arange(0, self.contexts.size + BLOCK_ROWS, BLOCK_ROWS))
        for block, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            symbols = cells[a:b] & 255
            sizes = code.lengths[symbols]
            cell = np.repeat(np.arange(b - a), sizes)
            at = np.arange(len(cell)) + (code.starts[symbols] - np.cumsum(sizes) + sizes)[cell]
            place = ((rows[a:b] - block * BLOCK_ROWS) * 256)[cell] + code.nodes[at]
            seen = counts[a:b][cell]
            total = np.bincount(place, weights=seen, minlength=width)
            ones = np.bincount(place, weights=seen * code.bits[at], minlength=width)
            used = np.flatnonzero(total)
            log_odds = np.log((ones[used] + 0.2) / (total[used] - ones[used] + 0.2))
            odds[block * width + used] = np.clip(np.rint(log_odds * _STEP), -127, 127)
        self.odds = odds

    def bits(self, data: np.ndarray, offsets: np.ndarray, rate: float = 0.4, learn: bool = False) -> np.ndarray:
        """Bits that each text takes.

        A decision's weights are those of its gate, plus a correction that each text
        learns from its own stretches so far; ``learn`` also improves the gates' weights.
        """
        texts, code = len(offsets) - 1, self.code
        owner = np.repeat(np.arange(texts), np.diff(offsets))
        turn = (np.arange(len(data)) - offsets[owner]) // STRETCH_BYTES
        order = np.argsort(turn, kind="stable")
        rows = [self.contexts.rows(keys)[order] * 256 for keys in context_keys(data, offsets)]
        data, owner, turn = data[order], owner[order], turn[order]
        # Stretches of one turn belong to different texts, so they can be cut into blocks.
        stretches = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(turn, prepend=-1) != 0))
        turns = turn[stretches]
        within = np.arange(len(turns)) - np.searchsorted(turns, turns)
        edges = np.append(stretches[within % BLOCK_STRETCHES == 0], len(data))
        correction, total = np.zeros((CONTEXTS, texts), dtype=np.float32), np.zeros(texts)
        # Odds count for the decision that was taken, so a positive sum is a good guess.
        signs = code.signs * np.float32(1 / _STEP)
        for a, b in zip(edges[:-1], edges[1:]):
            sizes = code.lengths.take(data[a:b])
            ends = np.cumsum(sizes)
            byte = np.repeat(np.arange(b - a), sizes)
            at = (code.starts.take(data[a:b]) - ends + sizes).take(byte)
            at += np.arange(ends[-1])
            node, sign = code.nodes.take(at), signs.take(at)
            first = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
            own, begun = owner[a:b][first], (ends - sizes)[first]
            seen = np.diff(np.append(begun, ends[-1]))
            margin, inputs = np.zeros(len(at), dtype=np.float32), []
            for row, gated, text in zip(rows, self.weights, correction):
                cell = row[a:b].take(byte)
                cell += node
                inputs.append(self.odds.take(cell) * sign)
                weight = gated[code.gates].take(at)
                weight += np.repeat(text[own], seen)
                weight *= inputs[-1]
                margin += weight
            against = np.exp(-np.clip(margin, -15, 15))
            total[own] += np.add.reduceat(np.log1p(against), begun) / np.log(2)
            miss = against / (1 + against)
            for k, x in enumerate(inputs):
                x *= miss
                correction[k, own] += rate * np.add.reduceat(x, begun) / (seen + 100)
                if learn:
                    gate = code.gates.take(at)
                    count = np.bincount(gate, minlength=GATES)
                    self.weights[k] += rate * np.bincount(gate, weights=x, minlength=GATES) / (count + 100)
        return total
