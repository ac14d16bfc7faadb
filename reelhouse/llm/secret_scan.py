"""Secrets in texts: fixed patterns, and literals assigned to sensitive names.

Patterns find the usual spellings. For the rest, source code and configuration
is read as pairs of a name and its value: ``name = "…"``, ``name: …``,
``"name" => "…"``, ``<name>…</name>``, ``--name …``. A value may be joined from
literals and other names, so a name stands for the literals that its latest
value was made of, and they count when that name is passed on to a sensitive
one. Each literal is scored by how sensitive the names are that it reaches and
by how little it looks like a word or a placeholder.

Places are code points, the end exclusive. Null and empty texts hold no
secrets. Reading takes time in proportion to a text, however long it is.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.texts import add_columns, strings

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
# a run too short for its kind holds no longer one
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")

#: Parts of names and how sensitive they make them.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 1.0,
    "credential": 1.0, "credentials": 1.0, "authorization": 1.0, "apikey": 1.0, "key": 0.6, "auth": 0.6, "bearer": 0.8,
    "signature": 0.5, "salt": 0.6, "cookie": 0.5, "pin": 0.5,
}
#: What may stand before ``key`` to make it as sensitive as a password.
SECRET_KEYS = {"api", "access", "private", "secret", "signing", "encryption", "master", "service", "account", "storage"}
#: Last parts of names whose value only describes a secret.
DESCRIBES = {
    "name", "id", "file", "path", "url", "uri", "type", "length", "len", "size", "count", "hint", "label", "field", "format",
    "policy", "prefix", "suffix", "pattern", "regex", "header", "expiry", "expires", "ttl", "timeout", "version", "algorithm",
}
PLACEHOLDER = re.compile(
    r"example|sample|dummy|change|placeholder|redacted|your|insert|enter|\*\*|xxx|\.\.\.|[<>]|\$\{|\{\{|%\(|^\$|null|none|undefined|true|false",
    re.IGNORECASE,
)
#: Without one of these, a text has no sensitive name.
STEMS = ("pass", "pwd", "secret", "token", "cred", "auth", "key", "bearer", "signature", "salt", "cookie", "pin")
PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: A name and what assigns to it: an operator, the end of a tag, or the space after an option.
TARGET = re.compile(
    r"""(?<![\w$.@-])(?:
        (?P<option>--[A-Za-z][\w-]*+)(?:=|\x20+)
      | <(?P<tag>[A-Za-z][\w.:-]*+)>
      | (?P<name>[A-Za-z_$@][\w$.@-]*+)["'`]?\]?\x20*(?:<-|:=|=>|=(?![=~])|:(?![:/]))
    )\x20*""",
    re.VERBOSE | re.ASCII,
)
QUOTED = re.compile(r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`""")
BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>=&?]++=*+""")
JOINS = re.compile(r"\x20*(?:\+|\.\.?|\|\||\?\?)\x20*(?:\\?\n\s*)?")
ENOUGH = 0.4

Span = tuple[int, int, int]


def holds(text: str, parts: tuple[str, ...]) -> bool:
    """Whether a part stands in the text in any case, which is much faster than a pattern."""
    low = text.lower()
    return any(part in low for part in parts)


def patterns(text: str) -> list[Span]:
    """``(kind, start, end)`` of all spans in the usual spelling, by place."""
    named = ASSIGN.finditer(text) if holds(text, ASSIGNED_NAMES) else ()
    found = [(0, *m.span()) for m in named if m.end() - m.start(1) >= 6]
    found += [(k, *m.span()) for k, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def sensitivity(name: str) -> float:
    """How likely the name's value is a secret, from 0 to 1."""
    parts = [p.lower() for p in PARTS.findall(name)]
    if not parts or parts[-1] in DESCRIBES:
        return 0.0
    keys = any(b == "key" and a in SECRET_KEYS for a, b in zip(parts, parts[1:]))
    return max(1.0 if keys else 0.0, *(SENSITIVE.get(p, 0.0) for p in parts))


def strength(literal: str, quoted: bool) -> float:
    """How much the literal looks like a secret, from 0 to 1."""
    kinds = sum(any(map(test, literal)) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    if len(literal) < 6 or re.search(r"\s", literal) or PLACEHOLDER.search(literal):
        return 0.0
    if not quoted and not (re.search("[0-9]", literal) and re.search("[A-Za-z]", literal)):
        return 0.0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / 40) * (1.0 if kinds > 1 else 0.5)


class Value:
    """What a name was set to: the places of literals, and the values of other names."""

    def __init__(self) -> None:
        self.literals: list[tuple[int, int, bool]] = []
        self.others: list[Value] = []
        #: The most sensitive name that this value has reached, and its sensitivity.
        self.reached, self.name = 0.0, ""

    def reach(self, name: str, score: float) -> None:
        """Pass the name on to all values that this one is made of."""
        waiting = [self]
        while waiting:
            value = waiting.pop()
            if score > value.reached:
                value.reached, value.name = score, name
                waiting += value.others


def read_value(text: str, at: int, values: dict[str, Value], tag: bool) -> tuple[Value, int]:
    """The value written at a place, and where to look for the next name: behind a bare word, but within quotes."""
    value, start, beyond = Value(), at, at
    while True:
        if found := QUOTED.match(text, at):
            value.literals.append((at + 1, found.end() - 1, True))
        elif found := BARE.match(text, at):
            beyond = found.end() if at == start else beyond
            word, after = found[0], text[found.end() : found.end() + 1]
            if word.lower() in ("bearer", "basic", "token") and after == " ":
                at = found.end() + 1
                continue
            # a plus may join names, but also stand in a key
            known = [values[p] for p in word.split("+") if p in values]
            if known:
                value.others += known
            elif after not in ("(", "["):
                value.literals.append((at, found.end(), tag))
        else:
            return value, beyond
        joint = JOINS.match(text, found.end())
        if not joint:
            return value, beyond
        at = joint.end()


def assigned(text: str) -> list[tuple[int, int, str, float]]:
    """``(start, end, name, score)`` of the literals that reach a sensitive name, by place."""
    latest: dict[str, Value] = {}
    every: list[Value] = []
    chain: list[str] = []
    at = 0 if holds(text, STEMS) else len(text)
    while found := TARGET.search(text, at):
        at = found.end()
        chain.append(found[found.lastgroup].rstrip("-"))
        # in "a: type = value" and "a = b = value" all names get the value
        following = TARGET.match(text, at)
        if following and following.lastgroup == "name":
            continue
        value, at = read_value(text, at, latest, found.lastgroup == "tag")
        every.append(value)
        for name in chain:
            latest[name] = value
            value.reach(name, sensitivity(name))
        chain = []
    scored = {}
    for value in every:
        for start, end, quoted in value.literals if value.reached else ():
            score = value.reached * strength(text[start:end], quoted)
            if score >= ENOUGH:
                scored[start, end] = value.name, round(score, 3)
    return [(*place, *what) for place, what in sorted(scored.items())]


def secrets(text: str) -> tuple[list[Span], list[tuple[int, int, str, float]]]:
    """The spans of patterns, and the assigned literals that touch none of them."""
    base = patterns(text)
    edges = [(a, b) for _, a, b in base]
    found, k, reach = [], 0, 0
    for literal in assigned(text):
        while k < len(edges) and edges[k][0] < literal[1]:
            reach = max(reach, edges[k][1])
            k += 1
        if literal[0] >= reach:
            found.append(literal)
    return base, found


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base``, (kind, start, end) of the patterns' spans with numbers for ``KINDS``,
    and ``assigned``, further literals with the sensitive ``name`` they reach and a ``score``."""

    def start():
        def compute(piece: pa.RecordBatch) -> list:
            both = [secrets(t) for t in strings(piece, text)]
            names = ("start", "end", "name", "score")
            return [[[list(s) for s in base] for base, _ in both], [[dict(zip(names, x)) for x in found] for _, found in both]]

        return compute

    return add_columns(
        docs, text, "base array<array<int>>, assigned array<struct<start: int, end: int, name: string, score: double>>", start
    )
