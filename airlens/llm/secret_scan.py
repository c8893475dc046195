"""Credentials left in texts, found by rules behind a trigram index.

Every match of a rule holds certain runs of three characters. They follow from
the rule's regular expression as a Boolean query: ``(secret|token)=`` asks for
the trigrams of ``secret`` or those of ``token``. The texts of a task are
indexed batch by batch (for each trigram that any rule asks for, the sorted
numbers of the texts that hold it), the query intersects and unites these
postings, and only the texts that it finds are searched with the expression.
A rule without such trigrams, as one for long hexadecimal numbers, reads all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of credential: what it looks like, and how long (the last group, or the match) it is at least."""

    kind: str
    pattern: str
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    # A run of these characters is one match, so shorter runs can be passed over at once.
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Credentials that their issuers mark by a prefix, and passwords within addresses.
RULES = (
    *BASE_RULES,
    Rule("code_host", r"(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_service", r"(?<![A-Za-z0-9])xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_api", r"(?<![A-Za-z0-9_-])AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("address", r"://[^\s/:@]+:([^\s/@]+)@", 6),
)

#: An index query: a trigram, or ("all" or "any", queries). ALL_TEXTS asks for nothing.
Query = int | tuple[str, tuple]
ALL_TEXTS: Query = ("all", ())
_MOST_STRINGS = 64
_CHUNK = 1 << 20
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def _all(parts: list[Query]) -> Query:
    flat = [q for part in parts for q in (part[1] if isinstance(part, tuple) and part[0] == "all" else (part,))]
    flat = list(dict.fromkeys(flat))
    return flat[0] if len(flat) == 1 else ("all", tuple(flat))


def _any(parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    return ALL_TEXTS if ALL_TEXTS in parts else parts[0] if len(parts) == 1 else ("any", tuple(parts))


def _holding(strings: set[str]) -> Query:
    """Texts that hold one of the strings, as far as trigrams tell; A-Z count as a-z."""
    folded = [_FOLD[np.frombuffer(s.encode(), np.uint8)].tolist() for s in sorted(strings)]
    needs = {frozenset(a << 16 | b << 8 | c for a, b, c in zip(s, s[1:], s[2:])) for s in folded}
    # Whoever needs less finds the texts of those that need the same and more.
    return _any([_all(sorted(need)) for need in sorted(needs, key=sorted) if not any(other < need for other in needs)])


def _step(kind, arg) -> tuple[set[str] | None, Query]:
    """All strings that one element of an expression matches, or None if they are many, and what they hold."""
    if kind == op.LITERAL:
        return {chr(arg)}, ALL_TEXTS
    if kind == op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in arg):
        ranges = [(a, a) if k == op.LITERAL else a for k, a in arg]
        if sum(last - first + 1 for first, last in ranges) <= _MOST_STRINGS // 4:
            return {chr(c) for first, last in ranges for c in range(first, last + 1)}, ALL_TEXTS
    if kind == op.SUBPATTERN:
        return _sequence(arg[-1])
    if kind == op.BRANCH:
        found = [_sequence(branch) for branch in arg[1]]
        if all(strings is not None for strings, _ in found):
            return set().union(*(strings for strings, _ in found)), ALL_TEXTS
        return None, _any([query if strings is None else _holding(strings) for strings, query in found])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = arg
        strings, query = _sequence(inner)
        if strings is not None and most == 1:
            return strings | {""} if least == 0 else strings, ALL_TEXTS
        return None, ALL_TEXTS if least == 0 else query if strings is None else _holding(strings)
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, ALL_TEXTS
    return None, ALL_TEXTS


def _sequence(parsed) -> tuple[set[str] | None, Query]:
    """As ``_step``, for elements one after the other: strings grow until they are too many or unknown."""
    strings, parts, whole = {""}, [], True
    for kind, arg in parsed:
        more, query = _step(kind, arg)
        if more is not None and len(strings) * len(more) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
            continue
        parts += [_holding(strings), query]
        strings, whole = more or {""}, False
    return (strings, ALL_TEXTS) if whole else (None, _all([*parts, _holding(strings)]))


def trigram_query(pattern: str) -> Query:
    """The trigrams that every text with a match of a regular expression holds, A-Z read as a-z."""
    strings, query = _sequence(_parser.parse(pattern, re.ASCII))
    return query if strings is None else _holding(strings)


def _trigrams(query: Query) -> set[int]:
    return {query} if isinstance(query, int) else set().union(*map(_trigrams, query[1]))


class Scanner:
    """The rules with their index queries."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.wanted = sorted(set().union(*(_trigrams(query) for _, _, query in self.rules)))
        self._numbers = np.zeros(1 << 24, np.uint16)
        self._numbers[self.wanted] = np.arange(1, len(self.wanted) + 1)

    def postings(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """For each wanted trigram the sorted numbers of the texts that hold it."""
        found = [np.zeros(0, np.int64)]
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
        octets = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        for at in range(int(ends[0]), int(ends[-1]) - 2, _CHUNK):
            chunk = _FOLD[octets[at : min(at + _CHUNK + 2, int(ends[-1]))]].astype(np.int32)
            numbers = self._numbers[chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]]
            places = np.flatnonzero(numbers)
            rows = np.searchsorted(ends, places + at, side="right") - 1
            inside = places + at + 2 < ends[rows + 1]
            found.append(np.unique(numbers[places[inside]].astype(np.int64) * len(texts) + rows[inside]))
        number, rows = np.divmod(np.unique(np.concatenate(found)), max(len(texts), 1))
        cuts = np.searchsorted(number, np.arange(1, len(self.wanted) + 2))
        return {trigram: rows[cuts[i] : cuts[i + 1]] for i, trigram in enumerate(self.wanted)}

    def candidates(self, query: Query, postings: dict[int, np.ndarray], texts: int) -> np.ndarray:
        """Numbers of the texts that a query finds."""
        if isinstance(query, int):
            return postings[query]
        if query == ALL_TEXTS:
            return np.arange(texts)
        found = [self.candidates(part, postings, texts) for part in query[1]]
        return reduce(np.intersect1d if query[0] == "all" else np.union1d, found)

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """The spans (kind, start, end) in each text, by start, then by the order of the rules."""
        postings = self.postings(texts)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        searched: dict[int, list[int]] = {}
        for number, (_, _, query) in enumerate(self.rules):
            for row in self.candidates(query, postings, len(texts)).tolist():
                searched.setdefault(row, []).append(number)
        for row, numbers in searched.items():
            text = texts[row].as_py()
            for number in numbers:
                rule, pattern, _ = self.rules[number]
                for match in pattern.finditer(text):
                    if len(match[pattern.groups]) >= rule.least:
                        found[row].append((match.start(), number, match.end()))
        return [[(self.rules[n][0].kind, start, end) for start, n, end in sorted(spans)] for spans in found]


@lru_cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The scanner of some rules, made once in each process."""
    return Scanner(rules)


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Columns (doc_id, spans), a row for each row of ``docs(doc_id, text)``.

    ``spans`` lists kind, start and end (in characters, end exclusive) of every
    credential: the leftmost matches of each rule that do not overlap, less
    those that are too short, by start and then by the order of ``rules``.
    Matches of different rules can overlap. A NULL text counts as empty and
    has no spans; rows without doc_id and repeated rows are searched like any
    other; no rows give no rows. Letters outside A-Z have no second case.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = scanner(rules)
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in search.spans(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(run, f"doc_id bigint, spans {SPANS}")
