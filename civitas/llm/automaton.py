"""Many regular expressions as one deterministic automaton over bytes.

The accepted syntax is the regular core: literals, ``\\x20`` escapes, classes,
groups, ``|``, ``? * +`` and ``{n}``.  Rules become one nondeterministic
automaton, subset construction makes it deterministic, and merging equivalent
states makes it small.  The result is a flat transition array, so a scan does
one addition and one lookup a byte, however many rules there are.
"""

from __future__ import annotations

from collections import defaultdict


class _Parser:
    """Builds state fragments; ``edges`` has (state, bytes, target), ``jumps`` the empty moves."""

    def __init__(self):
        self.edges: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.jumps: dict[int, list[int]] = defaultdict(list)
        self.size = 0

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def parse(self, pattern: str, backwards: bool) -> tuple[int, int]:
        self.pattern, self.at, self.backwards = pattern, 0, backwards
        start, end = self._either()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return start, end

    def _peek(self) -> str:
        return self.pattern[self.at:self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def _either(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            first, last = self._sequence()
            self.jumps[start].append(first)
            self.jumps[last].append(end)
            if self._peek() != "|":
                return start, end
            self._take()

    def _sequence(self) -> tuple[int, int]:
        parts = []
        while self._peek() not in ("", "|", ")"):
            parts.append(self._repeated())
        parts = parts[::-1] if self.backwards else parts
        start = end = self.state()
        for first, last in parts:
            self.jumps[end].append(first)
            end = last
        return start, end

    def _repeated(self) -> tuple[int, int]:
        began = self.at
        first, last = self._atom()
        mark = self._peek()
        if mark and mark in "?*+":
            self._take()
            start, end = self.state(), self.state()
            self.jumps[start].append(first)
            self.jumps[last].append(end)
            if mark in "?*":
                self.jumps[start].append(end)
            if mark in "*+":
                self.jumps[last].append(first)
            return start, end
        if mark == "{":
            close = self.pattern.index("}", self.at)
            times = int(self.pattern[self.at + 1:close])
            for _ in range(times - 1):
                self.at = began
                following, end = self._atom()
                self.jumps[last].append(following)
                last = end
            self.at = close + 1
        return first, last

    def _atom(self) -> tuple[int, int]:
        if self._peek() == "(":
            self._take()
            inner = self._either()
            if self._peek() != ")":
                raise ValueError(f"unclosed group in {self.pattern!r}")
            self._take()
            return inner
        allowed = self._set() if self._peek() == "[" else frozenset({self._byte()})
        start, end = self.state(), self.state()
        self.edges[start].append((allowed, end))
        return start, end

    def _byte(self) -> int:
        char = self._take()
        if char == "\\":
            char = self._take()
            if char == "x":
                self.at += 2
                return int(self.pattern[self.at - 2:self.at], 16)
        if ord(char) > 127:
            raise ValueError("rules are written in ASCII")
        return ord(char)

    def _set(self) -> frozenset[int]:
        self._take()
        found: set[int] = set()
        while self._peek() != "]":
            low = high = self._byte()
            if self._peek() == "-" and self.pattern[self.at + 1] != "]":
                self._take()
                high = self._byte()
            found.update(range(low, high + 1))
        self._take()
        return frozenset(found)


class Automaton:
    """``step[state + byte]`` is the next state; states are multiples of 256.

    States from ``accepting`` on end a match of the rules in ``rules[state]``.
    No match leaves the state ``dead`` (-1 if there is no such state).
    """

    def __init__(self, rows: list[list[int]], accepts: list[tuple[int, ...]]):
        order = sorted(range(len(rows)), key=lambda i: (bool(accepts[i]), i))
        place = {old: new * 256 for new, old in enumerate(order)}
        self.step = [place[target] for old in order for target in rows[old]]
        self.start = place[0]
        self.rules = {place[i]: rules for i, rules in enumerate(accepts) if rules}
        self.accepting = min(self.rules)
        self.dead = next((place[i] for i, row in enumerate(rows) if not accepts[i] and set(row) == {i}), -1)

    def linked_rows(self) -> tuple[dict[int, list], list]:
        """The transitions as rows that hold the next row for each byte, and at 256 their state.

        Every move into an accepting state leads to the second result, a row
        that nothing leaves.  A scan then needs no test for each byte: whether
        any match ended among some bytes shows after the last of them.
        """
        matched: list = []
        matched.extend([matched] * 256)
        rows: dict[int, list] = {state: [] for state in range(0, len(self.step), 256)}
        for state, row in rows.items():
            row.extend(matched if t >= self.accepting else rows[t] for t in self.step[state:state + 256])
            row.append(state)
        return rows, matched


def compile_rules(patterns: list[str], *, detect: bool = False, backwards: bool = False) -> Automaton:
    """One automaton for all patterns.

    Matches begin at the first byte scanned and grow as long as they can.
    With ``detect`` they begin anywhere and end at their first accepted byte.
    ``backwards`` accepts the mirrored texts.
    """
    nfa, starts, ends = _Parser(), [], {}
    for rule, pattern in enumerate(patterns):
        start, end = nfa.parse(pattern, backwards)
        starts.append(start)
        ends[end] = rule
    closures: dict[int, frozenset[int]] = {}

    def closed(state: int) -> frozenset[int]:
        if state not in closures:
            found, todo = {state}, [state]
            while todo:
                fresh = [t for t in nfa.jumps[todo.pop()] if t not in found]
                found.update(fresh)
                todo.extend(fresh)
            ended = found & ends.keys()
            closures[state] = frozenset(ended if detect and ended else (s for s in found if s in ends or nfa.edges[s]))
        return closures[state]

    first = frozenset().union(*map(closed, starts))
    index, todo, rows = {first: 0}, [first], []
    for states in todo:  # grows while subsets turn up
        reached: dict[int, set[int]] = defaultdict(set)
        for allowed, target in (edge for state in states for edge in nfa.edges[state]):
            for byte in allowed:
                reached[byte] |= closed(target)
        row = []
        for byte in range(256):
            found = frozenset(reached.get(byte, ())) | (first if detect else frozenset())
            if found not in index:
                index[found] = len(index)
                todo.append(found)
            row.append(index[found])
        rows.append(row)
    return Automaton(*_merged(rows, [tuple(sorted(ends[s] for s in states if s in ends)) for states in index]))


def _merged(rows: list[list[int]], accepts: list[tuple[int, ...]]) -> tuple[list[list[int]], list[tuple[int, ...]]]:
    """Merge states that no continuation tells apart: split groups until they are stable."""
    groups: dict = {}
    group = [groups.setdefault(rules, len(groups)) for rules in accepts]
    while True:
        finer: dict = {}
        split = [finer.setdefault((group[i], *(group[t] for t in row)), len(finer)) for i, row in enumerate(rows)]
        if len(finer) == len(groups):
            break
        groups, group = finer, split
    member = {g: i for i, g in reversed(list(enumerate(split)))}
    return [[split[t] for t in rows[member[g]]] for g in range(len(member))], [accepts[member[g]] for g in range(len(member))]
