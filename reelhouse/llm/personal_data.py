"""Personal data in texts: exact patterns, and a character network for other spellings.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
written the usual way. A bidirectional LSTM over the characters, with a
conditional random field on top, adds those written another way (a card with
dots, a phone number with ``00``). It is trained in numpy on labelled spans:
what the patterns find in a bounded sample, as it stands and re-spelled.

All kinds contain a digit or an ``@``, so the network reads the surroundings
of those characters. It reads overlapping windows; where they overlap, a
character's scores are averaged, and one best path over the whole stretch
settles the spans. Spans found by a pattern always stay as they are; a span
of the network must not touch one, and must hold what its kind requires. Each
kind has a begin and an inside, so neighbours of one kind stay apart.

Places are code points, the end exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import bisect
import random
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.chains import best_path, chain_probabilities, move_gradient
from reelhouse.llm.texts import add_columns, once_per_worker, slices, strings

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a match always ends with its run of digits, so the next one starts with a run
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANCHOR = re.compile("[0-9@]")

WINDOW, STRIDE, AROUND = 80, 40, 24
HIDDEN = 16
#: Printable ASCII characters each have a number; all other letters share one, and so do other signs.
SYMBOLS = 98

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fits(kind: int, text: str) -> bool:
    """Whether a span holds what its kind requires, in whatever spelling."""
    digits = re.sub("[^0-9]", "", text)
    if kind == 0:
        return "@" in text and "." in text
    if kind == 1:
        parts = [p.lstrip("0") for p in re.findall("[0-9]+", text)]
        return len(parts) == 4 and all(len(p) < 4 and int(p or 0) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, each looked for around its ``@`` only."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def patterns(text: str) -> list[Span]:
    """``(kind, start, end)`` of all spans in the usual spelling, by kind and place."""
    if not ANCHOR.search(text):
        return []
    spans = [(0, a, b) for a, b in emails(text)]
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if fits(kind, m[0])]
    return spans


def cards_in_rows(text: str) -> list[Span]:
    """Cards side by side, which read as one number too long for a card: valid cards fill the run, or are written in one piece."""
    found = []
    for m in CARD.finditer(text):
        if m.end() - m.start() < 27:
            continue
        groups = [g.span() for g in re.finditer("[0-9]+", m[0])]
        # for each group, the one after the card that starts there, if cards fill the rest of the run
        after = [0] * len(groups) + [len(groups)]
        for i in range(len(groups) - 1, -1, -1):
            digits, odd = "", 99
            for j in range(i, len(groups)):
                if len(digits) + groups[j][1] - groups[j][0] > 19:
                    break
                digits += m[0][slice(*groups[j])]
                # sixteen digits are the usual length
                if after[j + 1] and abs(len(digits) - 16) < odd and fits(2, digits):
                    after[i], odd = j + 1, abs(len(digits) - 16)
        if not after[0]:
            found += [(2, m.start() + a, m.start() + b) for a, b in groups if b - a > 12 and fits(2, m[0][a:b])]
            continue
        i = 0
        while i < len(groups):
            found.append((2, m.start() + groups[i][0], m.start() + groups[after[i] - 1][1]))
            i = after[i]
    return found


def neighbours(text: str, base: list[Span]) -> list[Span]:
    """Usual spellings that the patterns miss as they run into the next: cards in rows, phones before an IP or card."""
    found = cards_in_rows(text)
    starts = sorted(a for k, a, _ in base + found if k in (1, 2))
    for m in PHONE.finditer(text) if starts else ():
        at = bisect.bisect_right(starts, m.start() + 1)
        if at < len(starts) and starts[at] < m.end() and not fits(3, m[0]):
            part = text[m.start() : starts[at]].rstrip(" ().-")
            if fits(3, part):
                found.append((3, m.start(), m.start() + len(part)))
    return found


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return np.where(codes < 127, np.maximum(codes - 31, 0), np.where(codes < 0x2000, 96, 97))


@dataclass
class Network:
    """One direction's weights are ``(input, recurrent)``; gates stand in the order in, forget, out, new."""

    forward: tuple[np.ndarray, np.ndarray]
    backward: tuple[np.ndarray, np.ndarray]
    output: np.ndarray
    moves: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [*self.forward, *self.backward, self.output, self.moves]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def read(weights: tuple[np.ndarray, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, list]:
    """The hidden states over windows of symbols, and what the gradient needs."""
    given, recurrent = weights
    hidden = cell = np.zeros((len(rows), HIDDEN))
    states, tape = np.empty((*rows.shape, HIDDEN)), []
    for k in range(rows.shape[1]):
        gates = given[rows[:, k]] + hidden @ recurrent
        switch, new = sigmoid(gates[:, : 3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN :])
        take, keep, show = np.split(switch, 3, axis=1)
        before, cell = cell, keep * cell + take * new
        shown = np.tanh(cell)
        tape.append((hidden, before, switch, new, shown))
        states[:, k] = hidden = show * shown
    return states, tape


def unread(weights: tuple[np.ndarray, np.ndarray], rows: np.ndarray, tape: list, error: np.ndarray) -> list[np.ndarray]:
    """The gradient of both weights for the error of the hidden states."""
    recurrent = weights[1]
    of_given, of_recurrent = np.zeros_like(weights[0]), np.zeros_like(recurrent)
    of_hidden = of_cell = np.zeros((len(rows), HIDDEN))
    for k in range(rows.shape[1] - 1, -1, -1):
        hidden, before, switch, new, shown = tape[k]
        take, keep, show = np.split(switch, 3, axis=1)
        of_hidden = of_hidden + error[:, k]
        of_cell = of_cell + of_hidden * show * (1 - shown**2)
        slope = np.concatenate([of_cell * new, of_cell * before, of_hidden * shown], axis=1) * switch * (1 - switch)
        gates = np.concatenate([slope, of_cell * take * (1 - new**2)], axis=1)
        np.add.at(of_given, rows[:, k], gates)
        of_recurrent += hidden.T @ gates
        of_hidden, of_cell = gates @ recurrent.T, of_cell * keep
    return [of_given, of_recurrent]


def scores(network: Network, rows: np.ndarray) -> np.ndarray:
    """Each character's score for no kind, and for the begin and the inside of each kind."""
    ahead, back = read(network.forward, rows)[0], read(network.backward, rows[:, ::-1])[0][:, ::-1]
    return np.concatenate([ahead, back, np.ones((*rows.shape, 1))], axis=2) @ network.output


def respelled(kind: int, text: str, chance: random.Random) -> str:
    """The same data in a spelling that the patterns miss."""
    if kind == 0:
        return text.replace("@", chance.choice([" @ ", "@ ", " @"]))
    if kind == 1:
        return text.replace(".", chance.choice([" . ", ", ", "-"]))
    if kind == 2:
        digits = re.sub("[^0-9]", "", text)
        return chance.choice([".", "/", "_", "  "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return chance.choice(["00", "", "tel:"]) + text[1:]


def fit(examples: list[tuple[str, list[Span]]], steps: int = 240, batch: int = 48, seed: int = 4) -> Network | None:
    """Train on texts with labelled spans, half of them re-spelled; some cards and phones get a neighbour."""
    examples = sorted(examples)
    labelled = [x for x in examples if x[1]]
    if not labelled:
        return None
    by_kind = [[x for x in labelled if any(s[0] == k for s in x[1])] for k in range(len(KINDS))]
    pools = [p for p in [examples, *by_kind] if p]
    numerals = [[t[a:b] for t, spans in labelled for k, a, b in spans if k == kind] for kind in (2, 3)]
    chance, numbers = random.Random(seed), np.random.default_rng(seed)
    n_states = 2 * len(KINDS) + 1
    direction = lambda: (numbers.normal(0, 0.3, (SYMBOLS, 4 * HIDDEN)), numbers.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)))
    network = Network(
        direction(), direction(), numbers.normal(0, 0.2, (2 * HIDDEN + 1, n_states)), np.zeros((n_states, n_states))
    )
    mean, square = ([np.zeros_like(a) for a in network.arrays()] for _ in range(2))
    for step in range(1, steps + 1):
        rows, truth = np.ones((batch, WINDOW), dtype=np.int64), np.zeros((batch, WINDOW), dtype=np.int64)
        for i in range(batch):
            text, spans = chance.choice(chance.choice(pools))
            marks, parts, done = [], [], 0
            for kind, a, b in sorted(spans, key=lambda s: s[1]):
                if a >= done:
                    parts.append(text[done:a])
                    marks += [0] * (a - done)
                    row = [text[a:b]]
                    if kind > 1 and chance.random() < 0.2:
                        row.append(chance.choice(numerals[kind - 2]))
                    for k, data in enumerate(row):
                        new = respelled(kind, data, chance) if chance.random() < 0.5 else data
                        parts += [" "] * (k > 0) + [new]
                        marks += [0] * (k > 0) + [2 * kind + 1] + [2 * kind + 2] * (len(new) - 1)
                    done = b
            line, marks = "".join([*parts, text[done:]]), marks + [0] * (len(text) - done)
            at = chance.randrange(max(1, len(line) - WINDOW + 1))
            found = symbols(line[at : at + WINDOW])
            rows[i, : len(found)], truth[i, : len(found)] = found, marks[at : at + WINDOW]
        ahead, ahead_tape = read(network.forward, rows)
        back, back_tape = read(network.backward, rows[:, ::-1])
        states = np.concatenate([ahead, back[:, ::-1], np.ones((batch, WINDOW, 1))], axis=2)
        flat = states.reshape(-1, states.shape[2])
        given, sizes = flat @ network.output, np.full(batch, WINDOW)
        rest = np.empty_like(given)
        shares = chain_probabilities(np.exp(network.moves), np.exp(given - given.max(axis=1, keepdims=True)), sizes, rest)
        error = -shares
        error[np.arange(len(error)), truth.ravel()] += 1
        to_states = (error @ network.output.T).reshape(states.shape)
        gradient = [
            *unread(network.forward, rows, ahead_tape, to_states[:, :, :HIDDEN]),
            *unread(network.backward, rows[:, ::-1], back_tape, to_states[:, ::-1, HIDDEN : 2 * HIDDEN]),
            flat.T @ error,
            move_gradient(network.moves, shares, rest, truth.ravel(), sizes),
        ]
        for array, g, m, s in zip(network.arrays(), gradient, mean, square):
            g = g / batch
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            array += 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return network


def stretches(text: str) -> list[tuple[int, int]]:
    """The surroundings of digits and ``@`` signs, joined where they meet."""
    found: list[tuple[int, int]] = []
    for m in re.finditer("[0-9@]+", text):
        a, b = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if found and a <= found[-1][1]:
            a = found.pop()[0]
        found.append((a, b))
    return found


def read_texts(network: Network, texts: list[str]) -> list[list[Span]]:
    """The spans that the network sees in each text."""
    places, rows = [], []
    for i, text in enumerate(texts):
        for a, b in stretches(text) if ANCHOR.search(text) else ():
            codes = symbols(text[a:b])
            starts = range(0, max(1, len(codes) - WINDOW + STRIDE), STRIDE)
            places.append((i, a, len(codes), len(starts)))
            padded = np.ones(starts[-1] + WINDOW, dtype=np.int64)
            padded[: len(codes)] = codes
            rows += [padded[s : s + WINDOW] for s in starts]
    found: list[list[Span]] = [[] for _ in texts]
    if not rows:
        return found
    seen = np.concatenate([scores(network, np.array(rows[i : i + 1024])) for i in range(0, len(rows), 1024)])
    at = 0
    for i, start, size, n in places:
        total, count = np.zeros(((n - 1) * STRIDE + WINDOW, seen.shape[2])), np.zeros(((n - 1) * STRIDE + WINDOW, 1))
        for k in range(n):
            total[k * STRIDE : k * STRIDE + WINDOW] += seen[at + k]
            count[k * STRIDE : k * STRIDE + WINDOW] += 1
        at += n
        path = best_path(network.moves, (total / count)[:size])
        # begins are odd; a span ends where the kind changes or another begins
        kinds = (path + 1) // 2
        edges = np.flatnonzero(np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (path[1:] % 2 == 1), [True]]))
        found[i] += [(int(kinds[a]) - 1, start + int(a), start + int(b)) for a, b in zip(edges, edges[1:]) if kinds[a]]
    return found


class Taken:
    """Places that spans cover; none of them overlap after merging."""

    def __init__(self, spans: list[tuple[int, int]]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for a, b in sorted(spans):
            if self.ends and a < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], b)
            else:
                self.starts.append(a)
                self.ends.append(b)

    def free(self, a: int, b: int) -> bool:
        """Whether no span touches the places from ``a`` to ``b``."""
        before = bisect.bisect_left(self.starts, b)
        return not before or self.ends[before - 1] <= a


def spans_of(text: str, seen: list[Span]) -> tuple[list[Span], list[Span]]:
    """The pattern's spans, and all spans: those, their neighbours and what the network adds."""
    base = patterns(text)
    taken = Taken([(a, b) for _, a, b in base])
    added = [(k, a, b) for k, a, b in neighbours(text, base) if taken.free(a, b)]
    # the network's own spans never overlap each other
    taken = Taken([(a, b) for _, a, b in base + added])
    for kind, a, b in seen:
        while a < b and not text[a].isalnum() and text[a] != "+":
            a += 1
        while a < b and not text[b - 1].isalnum():
            b -= 1
        if a < b and taken.free(a, b) and fits(kind, text[a:b]):
            added.append((kind, a, b))
    return base, sorted(base + added)


def train(docs: DataFrame, text: str = "text", sample_docs: int = 20_000, per_doc: int = 2) -> Network | None:
    """Fit on the surroundings of digits and ``@`` signs in about ``sample_docs`` documents."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                rows = []
                for t in strings(piece, text):
                    for a, b in stretches(t)[:per_doc] if ANCHOR.search(t) else ():
                        part = t[a : min(b, a + 4 * WINDOW)]
                        base = patterns(part)
                        rows.append((part, [list(s) for s in base + neighbours(part, base)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.list_(pa.int32())))],
                    names=["part", "spans"],
                )

    texts = docs.select(text)
    sample = texts.sample(min(1.0, sample_docs / max(1, texts.count())), seed=9)
    found = sample.mapInArrow(examples, "part string, spans array<array<int>>").collect()
    return fit([(r.part, [tuple(s) for s in r.spans]) for r in found])


def with_personal_data(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Add ``base`` and ``spans``, arrays of (kind, start, end); the kinds are numbers in ``KINDS``."""
    shared, key = docs.sparkSession.sparkContext.broadcast(network), uuid.uuid4().hex

    def start():
        own = once_per_worker(key, lambda: (shared.value,))[0]

        def compute(piece: pa.RecordBatch) -> list:
            texts = strings(piece, text)
            seen = read_texts(own, texts) if own else [[] for _ in texts]
            both = [spans_of(t, s) for t, s in zip(texts, seen)]
            return [[[list(s) for s in b] for b, _ in both], [[list(s) for s in a] for _, a in both]]

        return compute

    return add_columns(docs, text, "base array<array<int>>, spans array<array<int>>", start)
