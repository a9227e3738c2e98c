"""Search many regular expressions in one pass over the bytes of a text.

Each expression becomes a deterministic automaton by subset construction. Their product, with
equal states merged, is one table of transitions, so every byte costs one step however many
expressions there are. The steps are taken for many stretches of the text at a time.

Expressions are written with literals, `[...]`, `(...)`, `|`, `?`, `*`, `+`, `{n}` and `\\xNN`.
Once a match is complete, more bytes may only make it longer; the constructor checks this.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

# No UTF-8 text holds this byte, so it ends every match.
BREAK = 0xFF
# Bytes scanned together.
CHUNK_BYTES = 1 << 20
_FEW_LANES = 8


class Expression:
    """The places of an expression that take a byte, and which places may follow which."""

    def __init__(self, pattern: str, any_case: bool = False) -> None:
        self.takes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        self._pattern, self._any_case, self._at = pattern, any_case, 0
        empty, self.first, self.last = self._choice()
        if empty or self._at != len(pattern):
            raise ValueError(f"Cannot search for {pattern!r}")
        self.before = [{p for p, after in enumerate(self.follow) if q in after} for q in range(len(self.takes))]

    def _next(self) -> str:
        return self._pattern[self._at : self._at + 1]

    def _choice(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = self._sequence()
        while self._next() == "|":
            self._at += 1
            other = self._sequence()
            empty, first, last = empty or other[0], first | other[1], last | other[2]
        return empty, first, last

    def _sequence(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        while self._next() not in ("", "|", ")"):
            for part in self._repeated():
                self._link(last, part[1])
                first = first | part[1] if empty else first
                last = last | part[2] if part[0] else part[2]
                empty = empty and part[0]
        return empty, first, last

    def _repeated(self) -> list[tuple[bool, set[int], set[int]]]:
        start = self._at
        empty, first, last = self._atom()
        sign = self._next()
        if sign == "{":
            stop = self._pattern.index("}", self._at)
            parts = [(empty, first, last)]
            for _ in range(int(self._pattern[self._at + 1 : stop]) - 1):
                self._at = start
                parts.append(self._atom())
            self._at = stop + 1
            return parts
        if sign and sign in "?*+":
            self._at += 1
            if sign != "?":
                self._link(last, first)
            empty = empty or sign != "+"
        return [(empty, first, last)]

    def _link(self, before: set[int], after: set[int]) -> None:
        for p in before:
            self.follow[p] |= after

    def _atom(self) -> tuple[bool, set[int], set[int]]:
        sign = self._next()
        if sign == "(":
            self._at += 1
            inner = self._choice()
            self._at += 1
            return inner
        if sign == "[":
            stop = self._pattern.index("]", self._at + 1)
            self._at += 1
            chars: set[int] = set()
            while self._at < stop:
                low = high = self._char()
                if self._next() == "-" and self._at + 1 < stop:
                    self._at += 1
                    high = self._char()
                chars |= set(range(low, high + 1))
            self._at += 1
        else:
            chars = {self._char()}
        if self._any_case:
            chars |= {ord(other) for c in chars for other in (chr(c).lower(), chr(c).upper())}
        self.takes.append(frozenset(chars))
        self.follow.append(set())
        place = {len(self.takes) - 1}
        return False, place, place

    def _char(self) -> int:
        sign = self._next()
        self._at += 1
        if sign != "\\":
            return ord(sign)
        self._at += 1
        if self._pattern[self._at - 1] != "x":
            return ord(self._pattern[self._at - 1])
        self._at += 2
        return int(self._pattern[self._at - 2 : self._at], 16)

    def step(self, state: tuple[frozenset[int], ...], byte: int) -> tuple[frozenset[int], ...]:
        """The possible matches under way after `byte`, those that start first in front.

        A complete match hides later ones until it ends.
        """
        complete = bool(state) and not self.last.isdisjoint(state[0])
        under_way = []
        for places in state:
            after = frozenset(q for p in places for q in self.follow[p] if byte in self.takes[q])
            if after and after not in under_way:
                under_way.append(after)
        if complete and under_way:
            if self.last.isdisjoint(under_way[0]):
                raise ValueError(f"A match of {self._pattern!r} can stop being complete")
            return (under_way[0],)
        new = frozenset(q for q in self.first if byte in self.takes[q])
        if new and new not in under_way:
            under_way.append(new)
        done = [not self.last.isdisjoint(places) for places in under_way]
        if any(done):
            if complete or not done[0]:
                raise ValueError(f"Matches of {self._pattern!r} can touch or overlap")
            return (under_way[0],)
        return tuple(under_way)


def _explore(start: object, step: callable, symbols: int) -> tuple[list, np.ndarray]:
    """All states reached from `start`, and for each the number of the next state by symbol."""
    numbers, states, rows = {start: 0}, [start], []
    for state in states:
        row = []
        for symbol in range(symbols):
            after = step(state, symbol)
            if after not in numbers:
                numbers[after] = len(states)
                states.append(after)
            row.append(numbers[after])
        rows.append(row)
    return states, np.array(rows)


class Automaton:
    """One table of transitions for several expressions.

    `least` says how many bytes the matches of each must have, counted from the one that makes
    them complete. Shorter ones are dropped, but still hide what lies within them.
    """

    def __init__(self, expressions: list[Expression], least: list[int]) -> None:
        self.expressions, self.least = expressions, least
        sets = sorted({takes for e in expressions for takes in e.takes}, key=sorted)
        kinds = np.array([[byte in chars for chars in sets] for byte in range(256)])
        _, sample, kind = np.unique(kinds, axis=0, return_index=True, return_inverse=True)
        self.kind = kind.reshape(-1).astype(np.uint8)
        sample = sample.tolist()
        single = []
        for e in expressions:
            states, after = _explore((), lambda state, symbol, e=e: e.step(state, sample[symbol]), len(sample))
            single.append(([bool(s) and not e.last.isdisjoint(s[0]) for s in states], after.tolist()))
        states, after = _explore(
            (0,) * len(single), lambda state, symbol: tuple(t[s][symbol] for s, (_, t) in zip(state, single, strict=True)), len(sample)
        )
        complete = np.array([sum(done[s] << i for i, (s, (done, _)) in enumerate(zip(state, single, strict=True))) for state in states])
        self._minimize(complete, after)

    def _minimize(self, complete: np.ndarray, after: np.ndarray) -> None:
        """Merge states that no text tells apart."""
        _, block = np.unique(complete, return_inverse=True)
        while True:
            rows, finer = np.unique(np.column_stack([block, block[after]]), axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if len(rows) == block.max() + 1:
                break
            block = finer
        _, sample = np.unique(block, return_index=True)
        self.start = int(block[0])
        self.complete = complete[sample].astype(np.uint16)
        self.after = block[after[sample]].astype(np.int32)
        # Pairs of bytes after which nothing is under way, whatever came before.
        twice = self.after[self.after]
        self.settles = (twice == self.start).all(axis=0)

    def settled(self, data: np.ndarray) -> np.ndarray:
        """Places in `data` before which no match is under way."""
        kind = self.kind[data]
        return np.flatnonzero(self.settles[kind[:-1], kind[1:]]) + 2

    def _complete_at(self, data: np.ndarray) -> np.ndarray:
        """For each byte, the set of expressions (as bits) of which a match is complete there."""
        kind, found = self.kind[data], np.zeros(len(data), np.uint16)
        cuts = self.settled(data)
        goals = np.arange(0, len(data), max(64, int(len(data) ** 0.5)))[1:]
        at = np.searchsorted(cuts, goals)
        starts = np.unique(np.concatenate([[0], cuts[at[at < len(cuts)]]]))
        lengths = np.diff(np.append(starts, len(data)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state = np.full(len(starts), self.start, np.int32)
        flat, width, lanes = self.after.reshape(-1), self.after.shape[1], len(starts)
        done = 0
        while True:
            while lanes and lengths[lanes - 1] <= done:
                lanes -= 1
            if lanes <= _FEW_LANES:
                break
            at = starts[:lanes] + done
            state = flat[state[:lanes] * width + kind[at]]
            found[at] = self.complete[state]
            done += 1
        # A few long stretches are left; steps of single numbers are faster for these.
        table, complete = self.after.tolist() if lanes else [], self.complete.tolist()
        for lane in range(lanes):
            now, at = int(state[lane]), int(starts[lane])
            for place, symbol in enumerate(kind[at + done : at + int(lengths[lane])].tobytes(), at + done):
                now = table[now][symbol]
                if complete[now]:
                    found[place] = complete[now]
        return found

    def _start_of(self, expression: Expression, data: np.ndarray, end: int, least: int) -> int:
        """Where the longest match that ends with the byte at `end` starts, not before `least`."""
        places = {p for p in expression.last if data[end] in expression.takes[p]}
        start = at = end
        while places:
            if not expression.first.isdisjoint(places):
                start = at
            at -= 1
            if at < least:
                break
            places = {p for q in places for p in expression.before[q] if data[at] in expression.takes[p]}
        return start

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(expression, start, end) of all matches, leftmost first; those of one expression don't overlap."""
        found = self._complete_at(data)
        hits = np.flatnonzero(found)
        for i, expression in enumerate(self.expressions):
            own = hits[(found[hits] >> i) & 1 == 1]
            breaks = np.flatnonzero(np.diff(own) > 1)
            first, end = own[np.append(0, breaks + 1)[: len(own)]], own[np.append(breaks, len(own) - 1)[: len(own)]] + 1
            for n in np.flatnonzero(end - first >= self.least[i]).tolist():
                yield i, self._start_of(expression, data, int(first[n]), int(end[n - 1]) if n else 0), int(end[n])

    def _parts(self, texts: list[str | None]) -> Iterator[tuple[int, int, bytes]]:
        """(text, code points before, bytes) of the texts; long ones are cut where no match is under way."""
        for i, text in enumerate(texts):
            raw, at, before = (text or "").encode(), 0, 0
            while len(raw) - at > CHUNK_BYTES:
                size = CHUNK_BYTES
                while not len(cuts := self.settled(np.frombuffer(raw, np.uint8, min(size, len(raw) - at), at))) and size < len(raw) - at:
                    size *= 2
                if not len(cuts):
                    break
                part = raw[at : at + int(cuts[-1])]
                yield i, before, part
                before += int(np.count_nonzero(np.frombuffer(part, np.uint8) & 0xC0 != 0x80))
                at += len(part)
            yield i, before, raw[at:]

    def search(self, texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
        """For each text the matches(), in code points."""
        results: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        size, group = 0, []

        def scan(parts: list[tuple[int, int, bytes]]) -> None:
            data = np.frombuffer(bytes([BREAK]).join([b"", *(p[2] for p in parts), b""]), np.uint8)
            starts = np.array(list(itertools.accumulate((len(p[2]) + 1 for p in parts), initial=1)))
            points = None
            for i, *places in self.matches(data):
                if points is None:
                    # A break counts as a code point too, so differences within one part hold.
                    points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)])
                part = int(np.searchsorted(starts, places[0], "right")) - 1
                text, before, _ = parts[part]
                shift = before - int(points[starts[part]])
                results[text].append((i, *(int(points[p]) + shift for p in places)))

        for part in self._parts(texts):
            if group and size + len(part[2]) > CHUNK_BYTES:
                scan(group)
                size, group = 0, []
            group.append(part)
            size += len(part[2]) + 1
        if group:
            scan(group)
        return results
