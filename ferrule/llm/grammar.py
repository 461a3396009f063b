"""Probabilistic automata inferred from example strings.

The examples form a prefix tree whose states count how often each symbol follows. States
whose outgoing frequencies don't differ by more than chance are merged, breadth first,
until the tree has folded into a small automaton.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

#: Symbols are classes of characters: digits, a-f, g-z, A-F, G-Z, then each mark by itself.
_CLASSES = {c: i for i, group in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+", "/", "_", ".", "=", "-")) for c in group}
SYMBOLS = 11
SIZES = np.array([10, 6, 20, 6, 20, 1, 1, 1, 1, 1, 1])
STOP = SYMBOLS


def symbols(text: str) -> list[int]:
    return [_CLASSES[c] for c in text]


class Automaton:
    """States with symbol counts and successors; ``start`` is state 0."""

    def __init__(self, examples: Counter[tuple[int, ...]], certainty: float = 0.05):
        self.counts: list[list[int]] = [[0] * (SYMBOLS + 1)]
        self.next: list[dict[int, int]] = [{}]
        for word, n in sorted(examples.items()):
            state = 0
            for symbol in word:
                self.counts[state][symbol] += n
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append([0] * (SYMBOLS + 1))
                state = self.next[state][symbol]
            self.counts[state][STOP] += n
        self._merge(math.sqrt(0.5 * math.log(2 / certainty)))
        total = np.array([[c + 0.02 for c in own] for own in self.counts])
        self._cost = np.log(total / total.sum(axis=1, keepdims=True)).tolist()

    def _alike(self, a: int, b: int, bound: float) -> bool:
        """Hoeffding's bound on every symbol's frequency, for two states and all below them."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            m, n = sum(self.counts[a]), sum(self.counts[b])
            if not m or not n:
                continue
            most = bound * (m**-0.5 + n**-0.5)
            if any(abs(x / m - y / n) > most for x, y in zip(self.counts[a], self.counts[b], strict=True)):
                return False
            pairs += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a] and self.next[a][s] != t and min(m, n) > bound**2]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below b to a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a] = [x + y for x, y in zip(self.counts[a], self.counts[b], strict=True)]
            for s, t in self.next[b].items():
                if s in self.next[a]:
                    pairs.append((self.next[a][s], t))
                else:
                    self.next[a][s] = t

    def _merge(self, bound: float) -> None:
        settled = [0]
        seen = {0}
        edge = [(0, s) for s in sorted(self.next[0])]
        while edge:
            state, symbol = edge.pop(0)
            new = self.next[state][symbol]
            if new in seen:
                continue
            twin = next((old for old in settled if self._alike(old, new, bound)), None)
            if twin is None:
                settled.append(new)
                seen.add(new)
                edge += [(new, s) for s in sorted(self.next[new])]
            else:
                self.next[state][symbol] = twin
                self._fold(twin, new)
                edge += [(old, s) for old in settled for s in sorted(self.next[old]) if self.next[old][s] not in seen and (old, s) not in edge]

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a character of ``text``; a character within its class is equally likely."""
        state, total = 0, 0.0
        for symbol in symbols(text):
            total += self._cost[state][symbol] - math.log(SIZES[symbol])
            state = self.next[state].get(symbol, 0)
        return total / max(1, len(text))
