"""Credentials left in texts, found by one automaton in a single pass.

A detector automaton holds all rules at once and reads every byte of a text
once.  Where it reports that some rule matches, two small automata settle the
span: one reads backwards to the match's first byte, one forwards to its last.
Matches of one rule never overlap: the leftmost counts, as long as it can be.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.llm.automaton import Automaton, compile_rules


# Bytes read before looking whether a match ended among them.
BLOCK = 256


@dataclass(frozen=True)
class SecretRule:
    """``value`` names the pattern's last part if ``least`` counts only that; else ``least`` counts the whole match."""

    kind: str
    pattern: str
    least: int
    value: str = ""


def _either_case(words: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in words)


# A value assigned to a telling name, an access key id, and a long hexadecimal run.
BASE_RULES = (
    SecretRule("assign", f"({_either_case('password|passwd|secret|token|api_?key')})" + r"""["']?\x20*[:=]\x20*["']?""",
               12, "[A-Za-z0-9+/_.=-]+"),
    SecretRule("access", "AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "[0-9a-f]{16}[0-9a-f]*", 16),
)
# What parts the lines of a key, also where it stands in source code, quoted or with escaped line ends.
_BREAK = r"""([\x09\x0a\x0d\x20"',>#*|;]|\\[nrt\x0a\x0d])"""
_LINE = "[A-Za-z0-9+/=]{20}[A-Za-z0-9+/=]*"
# A private key up to its END line.  Without one it goes on to the end of its body: long
# lines of base64, maybe after header fields, and a shorter last one.
_KEY = ("-----BEGIN [A-Z ]*PRIVATE KEY-----("
        + r"""(-?[A-Za-z0-9+/=\x09\x0a\x0d\x20"',>#*|;:\\])*-----END [A-Z ]*PRIVATE KEY-----|"""
        + rf"({_BREAK}+[A-Z][A-Za-z-]+:\x20[A-Za-z0-9,-]+)*{_BREAK}*{_LINE}({_BREAK}+{_LINE})*({_BREAK}+[A-Za-z0-9+/=]+)?)?")
# Published formats of widely used services' tokens, and private keys.
FORMAT_RULES = (
    SecretRule("code_host_token", "gh(p|o|u|s|r)_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", "xox(a|b|p|r|s)-[A-Za-z0-9-]+", 15),
    SecretRule("cloud_api_key", "AIza[A-Za-z0-9_-]+", 39),
    SecretRule("payment_key", "(s|r)k_live_[A-Za-z0-9]+", 24),
    SecretRule("private_key", _KEY, 1),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Finds the spans of ``rules`` in one text."""

    def __init__(self, rules: tuple[SecretRule, ...] = RULES):
        self.rules = rules
        patterns = [rule.pattern + rule.value for rule in rules]
        self.detector = compile_rules(patterns, detect=True)
        self.quiet, self.matched = self.detector.linked_rows()
        self.forwards = [compile_rules([p]) for p in patterns]
        self.backwards = [compile_rules([p], backwards=True) for p in patterns]
        self.heads = [compile_rules([rule.pattern]) if rule.value else None for rule in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule number) in bytes, by start and then rule."""
        row, done, found = self.quiet[self.detector.start], [0] * len(self.rules), []
        for block in range(0, len(data), BLOCK):
            before = row
            for byte in data[block:block + BLOCK]:
                row = row[byte]
            if row is self.matched:
                row = self.quiet[self._settle(data, block, before[256], done, found)]
        return sorted(found, key=lambda span: (span[0], span[2]))

    def _settle(self, data: bytes, block: int, state: int, done: list[int], found: list[tuple[int, int, int]]) -> int:
        """Find the matches that end in one block; gives the state after it."""
        step, accepting = self.detector.step, self.detector.accepting
        for at in range(block, min(block + BLOCK, len(data))):
            state = step[state + data[at]]
            if state >= accepting:
                for rule in self.detector.rules[state]:
                    if at < done[rule]:
                        continue
                    start = _reach_back(self.backwards[rule], data, at + 1, done[rule])
                    if start < 0:  # it began inside the match before
                        continue
                    end = done[rule] = _reach(self.forwards[rule], data, start)
                    if self._long_enough(rule, data, start, end):
                        found.append((start, end, rule))
        return state

    def _long_enough(self, rule: int, data: bytes, start: int, end: int) -> bool:
        """Whether the match, or its value if the rule has one, has the least length."""
        head = self.heads[rule]
        return end - (_reach(head, data, start, end - 1) if head else start) >= self.rules[rule].least


def _reach(automaton: Automaton, data: bytes, start: int, most: int | None = None) -> int:
    """End of the longest match that begins at ``start`` and ends at ``most`` or before."""
    step, state, end = automaton.step, automaton.start, -1
    for at in range(start, len(data) if most is None else most):
        state = step[state + data[at]]
        if state >= automaton.accepting:
            end = at + 1
        elif state == automaton.dead:
            break
    return end


def _reach_back(automaton: Automaton, data: bytes, end: int, least: int) -> int:
    """Start of the longest match that ends at ``end``, not before ``least``; -1 if there is none."""
    step, state, start = automaton.step, automaton.start, -1
    for at in range(end - 1, least - 1, -1):
        state = step[state + data[at]]
        if state >= automaton.accepting:
            start = at
        elif state == automaton.dead:
            break
    return start


def code_points(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Byte offsets as offsets in code points; matches hold ASCII only, so their lengths stay."""
    found, at, points = [], 0, 0
    for start, end, rule in spans:
        points += len(data[at:start].decode("utf-8"))
        at = start
        found.append((points, points + end - start, rule))
    return found


SPANS = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=4)
def _scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    """Compiled once in each task process."""
    return SecretScanner(rules)


def find_secrets(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Spans of secrets in a text column, by start and then in the order of ``rules``.

    Offsets count code points and the end is exclusive.  A NULL or empty text
    has an empty array.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _scanner(rules)
        found, lengths = [], [0]
        for text in texts.cast(pa.binary()):
            data = text.as_py() or b""
            found += code_points(data, scanner.spans(data))
            lengths.append(len(found))
        starts, ends, kinds = zip(*found) if found else ((), (), ())
        spans = pa.StructArray.from_arrays(
            [pa.array([rules[k].kind for k in kinds], pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
            ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), spans)

    return scan(text)


def redact_secrets(text: Column, mask: str = "[secret]", rules: tuple[SecretRule, ...] = RULES) -> Column:
    """The text with ``mask`` in place of every secret; spans that overlap share one mask.

    NULL stays NULL and a text without secrets stays as it is.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        scanner = _scanner(rules)
        return pa.array([_masked(t.as_py(), scanner, mask.encode()) for t in texts.cast(pa.binary())],
                        pa.binary()).cast(pa.string())

    return redacted(text)


def _masked(data: bytes | None, scanner: SecretScanner, mask: bytes) -> bytes | None:
    spans = scanner.spans(data) if data else []
    if not spans:
        return data
    kept, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            kept += [data[at:start], mask]
        at = max(at, end)
    return b"".join([*kept, data[at:]])
