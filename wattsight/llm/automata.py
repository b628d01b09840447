"""Probabilistic automata inferred from example strings.

The examples become a prefix tree whose states count how often they are passed,
left by each kind of character, and ended in.  States whose counts are
statistically compatible, along with those of the states after them, are merged,
which turns the tree into a small automaton with loops.  It gives any string a
likelihood.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

# Kinds of characters and how many characters each has.
_KINDS = [("0123456789abcdef", "x"), ("ghijklmnopqrstuvwxyz", "l"), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "U"),
          ("+/_.=-", "s")]
KIND_OF = {character: kind for characters, kind in _KINDS for character in characters}
SIZE_OF = {kind: len(characters) for characters, kind in _KINDS}
END = ""


@dataclass
class State:
    """How many examples left by each kind of character, or ended (END), here."""

    counts: dict[str, int] = field(default_factory=dict)
    next: dict[str, int] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return sum(self.counts.values())


def prefix_tree(examples: list[str]) -> list[State]:
    states = [State()]
    for example in examples:
        at = states[0]
        for character in example:
            kind = KIND_OF.get(character, "s")
            at.counts[kind] = at.counts.get(kind, 0) + 1
            if kind not in at.next:
                at.next[kind] = len(states)
                states.append(State())
            at = states[at.next[kind]]
        at.counts[END] = at.counts.get(END, 0) + 1
    return states


class Automaton:
    """A deterministic automaton with transition and end probabilities."""

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.states = prefix_tree(examples)
        self._margin = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        scores = sorted(self.score(e) for e in examples)
        # All but the least likely hundredth of the examples pass.
        self.floor = scores[len(scores) // 100] if scores else math.inf

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the counts of both states, and of all states after them, may come
        from the same probabilities (Hoeffding bound)."""
        waiting = [(a, b)]
        while waiting:
            left, right = (self.states[i] for i in waiting.pop())
            n, m = left.total, right.total
            if not n or not m:
                continue
            bound = self._margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for kind in left.counts.keys() | right.counts.keys():
                if abs(left.counts.get(kind, 0) / n - right.counts.get(kind, 0) / m) > bound:
                    return False
            waiting += [(left.next[k], right.next[k]) for k in left.next.keys() & right.next.keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states that it is merged with."""
        waiting = [(into, tree)]
        while waiting:
            target, source = (self.states[i] for i in waiting.pop())
            for kind, count in source.counts.items():
                target.counts[kind] = target.counts.get(kind, 0) + count
            for kind, follower in source.next.items():
                if kind in target.next:
                    waiting.append((target.next[kind], follower))
                else:
                    target.next[kind] = follower

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            known = set(settled)
            open_ = [(state, kind, after) for state in settled
                     for kind, after in self.states[state].next.items() if after not in known]
            if not open_:
                return
            state, kind, after = max(open_, key=lambda x: self.states[x[2]].total)
            match = next((s for s in settled if self._compatible(s, after)), None)
            if match is None:
                settled.append(after)
            else:
                self.states[state].next[kind] = match
                self._fold(match, after)

    def score(self, text: str) -> float:
        """Mean log-likelihood per character, its end included; -inf if impossible."""
        at, total = self.states[0], 0.0
        for character in text:
            kind = KIND_OF.get(character, "s")
            if kind not in at.next:
                return -math.inf
            total += math.log(at.counts[kind] / at.total / SIZE_OF[kind])
            at = self.states[at.next[kind]]
        ended = at.counts.get(END, 0)
        return (total + math.log(ended / at.total)) / (len(text) + 1) if ended else -math.inf
