"""A trie of number sequences, packed in two arrays."""

from __future__ import annotations

import itertools

import numpy as np

_FREE = -1
# Places tried for a cell's children among earlier ones, before they go behind all others.
_TRIES = 64


class DoubleArray:
    """The child of cell s by number t is the cell BASE[s] + t, if CHECK there holds s.

    Cell 0 is the root. Sequences hold dense numbers from 1 on.
    """

    def __init__(self, sequences: list[list[int]]) -> None:
        self._base, self._check, self._next_free = [0], [0], [1]
        ordered = sorted(sequences)
        open_ = [(0, 0, len(ordered), 0)]
        while open_:
            cell, low, high, depth = open_.pop()
            while low < high and len(ordered[low]) == depth:
                low += 1
            runs = [(t, len(list(run))) for t, run in itertools.groupby(s[depth] for s in ordered[low:high])]
            if not runs:
                continue
            self._base[cell] = base = self._place([t for t, _ in runs])
            for t, size in runs:
                self._take(base + t, cell)
                open_.append((base + t, low, low + size, depth + 1))
                low += size
        self.base, self.check = np.array(self._base), np.array(self._check)

    def _free_from(self, cell: int) -> int:
        """The first free cell from `cell` on."""
        seen = []
        while cell < len(self._check) and self._check[cell] != _FREE:
            seen.append(cell)
            cell = self._next_free[cell]
        for s in seen:
            self._next_free[s] = cell
        return cell

    def _place(self, children: list[int]) -> int:
        """A base for which the cells of all children are free."""
        cell = self._free_from(children[0])
        for _ in range(_TRIES):
            base = cell - children[0]
            if all(base + t >= len(self._check) or self._check[base + t] == _FREE for t in children):
                return base
            cell = self._free_from(cell + 1)
        return max(0, len(self._check) - children[0])

    def _take(self, cell: int, parent: int) -> None:
        more = cell + 1 - len(self._check)
        if more > 0:
            self._next_free.extend(range(len(self._check) + 1, cell + 2))
            self._base.extend([0] * more)
            self._check.extend([_FREE] * more)
        self._check[cell], self._next_free[cell] = parent, cell + 1

    def walk(self, cells: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The children of `cells` by `numbers`, all of which must exist."""
        after = self.base[cells] + numbers
        if (self.check[after] != cells).any():
            raise KeyError("A sequence is not in the trie")
        return after
