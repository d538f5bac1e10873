"""A lexicon of words with numbers, as a minimal acyclic transducer.

Words that end alike share their last states, which keeps the automaton small.
Every transition carries a number; the sum along a word's path is the word's
place in the sorted lexicon. The tables are plain arrays that tasks map into
memory, and many words are looked up side by side.
"""

from __future__ import annotations

import numpy as np


class _State:
    __slots__ = ("arcs", "final", "words", "number")

    def __init__(self) -> None:
        self.arcs: dict[int, _State] = {}
        self.final = False

    def signature(self) -> tuple:
        return (self.final, *((byte, id(target)) for byte, target in self.arcs.items()))


def compile_lexicon(words: list[bytes]) -> dict[str, np.ndarray]:
    """Tables of the smallest automaton that accepts ``words`` (sorted, distinct)."""
    root, known = _State(), {}
    path: list[tuple[_State, int, _State]] = []

    def settle(depth: int) -> None:
        """Replace finished states by equal ones seen before."""
        while len(path) > depth:
            parent, byte, state = path.pop()
            parent.arcs[byte] = known.setdefault(state.signature(), state)

    previous = b""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        settle(common)
        state = path[-1][2] if path else root
        for byte in word[common:]:
            state.arcs[byte] = new = _State()
            path.append((state, byte, new))
            state = new
        state.final = True
        previous = word
    settle(0)

    # States registered earlier never lead to later ones, so words are counted in that order.
    states = [*known.values(), root]
    for number, state in enumerate(states):
        state.number = number
        state.words = state.final + sum(target.words for target in state.arcs.values())
    arcs = []
    for state in states:
        passed = int(state.final)
        for byte, target in sorted(state.arcs.items()):
            arcs.append((state.number << 8 | byte, target.number, passed))
            passed += target.words
    arcs = np.array(arcs, np.int64).reshape(-1, 3)
    return {"arcs": arcs[:, 0].copy(), "targets": arcs[:, 1].copy(), "numbers": arcs[:, 2].copy(), "final": np.array([s.final for s in states])}


def look_up(tables: dict[str, np.ndarray], data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of each word ``data[bounds[i]:bounds[i + 1]]`` in the lexicon, or -1."""
    arcs, targets, numbers, final = (tables[k] for k in ("arcs", "targets", "numbers", "final"))
    found = np.full(len(bounds) - 1, -1)
    live, state, total = np.arange(len(found)), np.full(len(found), len(final) - 1), np.zeros(len(found), np.int64)
    step = 0
    while len(live):
        done = bounds[live] + step == bounds[live + 1]
        ended = done & final[state]
        found[live[ended]] = total[ended]
        live, state, total = live[~done], state[~done], total[~done]
        if not len(live) or not len(arcs):
            break
        key = state << 8 | data[bounds[live] + step]
        at = np.minimum(np.searchsorted(arcs, key), len(arcs) - 1)
        on = arcs[at] == key
        live, state, total = live[on], targets[at[on]], total[on] + numbers[at[on]]
        step += 1
    return found
