"""Probabilistic automata of text formats, inferred from examples by merging states."""

from __future__ import annotations

import math
from collections import Counter, deque

# Characters a candidate may hold, for the share that unseen ones get.
ALPHABET = 67
_UNSEEN = 0.02


class FormatAutomaton:
    """How likely strings of one format are.

    The examples' prefix tree is merged from the root: a state joins an earlier one when
    the shares of strings that end there, and that go on with each character, are
    compatible by Hoeffding's bound, and so are the states they lead to.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self._next: list[dict[str, int]] = [{}]
        self._count: list[Counter] = [Counter()]  # "" counts the strings that end in a state
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            self._insert(example)
        self._merge_states()

    def _insert(self, example: str) -> None:
        state = 0
        for char in example:
            self._count[state][char] += 1
            if char not in self._next[state]:
                self._next[state][char] = len(self._next)
                self._next.append({})
                self._count.append(Counter())
            state = self._next[state][char]
        self._count[state][""] += 1

    def _merge_states(self) -> None:
        settled = [0]
        waiting = deque((0, char) for char in self._next[0])
        while waiting:
            parent, char = waiting.popleft()
            state = self._next[parent][char]
            if state in settled:
                continue
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
                waiting.extend((state, c) for c in self._next[state])
                continue
            self._next[parent][char] = match
            self._fold(match, state)
            waiting.extend((s, c) for s in settled for c, to in self._next[s].items() if to not in settled and (s, c) not in waiting)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            first, second = self._count[a], self._count[b]
            n, m = first.total(), second.total()
            if not n or not m:
                continue
            limit = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(first[c] / n - second[c] / m) > limit for c in first.keys() | second.keys()):
                return False
            pairs.extend((self._next[a][c], self._next[b][c]) for c in self._next[a].keys() & self._next[b].keys())
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds a state that is still a tree to another one, with all it leads to."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self._count[into].update(self._count[state])
            for char, to in self._next[state].items():
                if char in self._next[into]:
                    pairs.append((self._next[into][char], to))
                else:
                    self._next[into][char] = to

    @property
    def states(self) -> int:
        """States that can be reached."""
        seen, waiting = {0}, [0]
        while waiting:
            new = set(self._next[waiting.pop()].values()) - seen
            seen |= new
            waiting.extend(new)
        return len(seen)

    def log_likelihood(self, text: str) -> float:
        """Log chance of ``text``, with a small share for characters not seen in a state."""
        state, total = 0, 0.0
        for char in [*text, ""]:
            counts = self._count[state]
            total += math.log((counts[char] + _UNSEEN) / (counts.total() + _UNSEEN * (ALPHABET + 1)))
            state = self._next[state].get(char, state)
        return total
