"""Language of every word, and of the document, by a linear-chain conditional random field.

A word's score for each language is the sum of learned weights of its
prefixes, suffixes, inner letter groups and lexicon entry; learned transitions
tie neighbouring words together. The forward-backward algorithm over the whole
text gives each word's probabilities, so a text may switch languages. The
document's language is the one with the most probability over all its words.

The model is fitted in numpy on a sample of labelled documents that is bounded
for each language. Training chains join snippets of several documents, so that
the transitions see switches as well.

Words are runs of letters; longer ones are taken in pieces of ``PIECE``
letters. Texts without a letter, null ones included, get ``und`` with score 0.
Without labelled rows every text does.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.chains import chain_probabilities, move_gradient
from reelhouse.llm.texts import add_columns, once_per_worker, strings

PIECE = 24
WORDS = regex.compile(r"\p{L}{1,%d}" % PIECE)
FEATURES = 1 << 16
#: Words whose scores a worker remembers.
REMEMBERED = 200_000
UNKNOWN = "und"


def features(words: list[str]) -> np.ndarray:
    """Hashed feature numbers of each word, 0 where a word is too short to have one."""
    letters = np.array(words, dtype=f"<U{PIECE}").view("<u4").reshape(len(words), PIECE).astype(np.uint64)
    size = (letters > 0).sum(axis=1)
    rows = np.arange(len(words))

    def number(kind: int, key: np.ndarray, there: np.ndarray) -> np.ndarray:
        key = (key + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return np.where(there, (key >> np.uint64(40)) % np.uint64(FEATURES - 1) + np.uint64(1), 0)

    found, group = [], letters
    shift = np.uint64(0x100000001B3)
    for n in (1, 2, 3):
        at = np.maximum(size - n, 0)
        found.append(number(n, group[:, 0], size >= n)[:, None])
        found.append(number(10 + n, group[rows, at], size >= n)[:, None])
        if n > 1:
            there = np.arange(group.shape[1])[None, :] + n <= size[:, None]
            found.append(number(20 + n, group, there)[:, : int(size.max())])
        group = group[:, :-1] * shift + letters[:, n:]
    whole = np.zeros(len(words), dtype=np.uint64)
    for k in range(int(size.max())):
        whole = np.where(k < size, whole * shift + letters[:, k], whole)
    found.append(number(40, whole, size > 0)[:, None])
    return np.concatenate(found, axis=1).astype(np.int32)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    table: np.ndarray | None = field(default=None, repr=False)

    def scores(self, words: list[str]) -> np.ndarray:
        """Each word's score for each language."""
        out = np.empty((len(words), len(self.languages)), dtype=np.float32)
        for i in range(0, len(words), 4096):
            out[i : i + 4096] = self.weights[features(words[i : i + 4096])].sum(axis=1)
        return out

    def potentials(self, words: list[str]) -> np.ndarray:
        """``exp`` of the scores, scaled to at most 1; remembered by word."""
        known = self.known
        new = list(dict.fromkeys([w for w in words if w not in known]))
        if self.table is None or len(known) + len(new) > len(self.table):
            known.clear()
            new = list(dict.fromkeys(words))
            self.table = np.empty((max(REMEMBERED, len(new)), len(self.languages)), dtype=np.float32)
        if new:
            scores = self.scores(new)
            self.table[len(known) : len(known) + len(new)] = np.exp(scores - scores.max(axis=1, keepdims=True))
            known.update(zip(new, range(len(known), len(known) + len(new))))
        return self.table[[known[w] for w in words]]


def fit(texts: list[tuple[str, str]], steps: int = 300, chains: int = 64, seed: int = 3) -> Model | None:
    """Fit a model on ``(text, language)`` pairs by stochastic gradient ascent on the likelihood."""
    labelled = [(WORDS.findall(t.lower()), lang) for t, lang in sorted(texts)]
    labelled = [(words, lang) for words, lang in labelled if words]
    languages = sorted({lang for _, lang in labelled})
    if not languages:
        return None
    number = {lang: k for k, lang in enumerate(languages)}
    by_language = [[w for w, lang in labelled if number[lang] == k] for k in range(len(languages))]
    chance = np.random.default_rng(seed)
    weights = np.zeros((FEATURES, len(languages)))
    moves = np.zeros((len(languages), len(languages)))
    seen_weights, seen_moves = np.full_like(weights, 1e-2), np.full_like(moves, 1e-2)
    for _ in range(steps):
        words, states, sizes = [], [], []
        for _ in range(chains):
            size = 0
            for _ in range(chance.integers(1, 4)):
                k = int(chance.integers(len(languages)))
                own = by_language[k][chance.integers(len(by_language[k]))]
                at = int(chance.integers(len(own)))
                part = own[at : at + int(chance.integers(1, 16))]
                words += part
                states += [k] * len(part)
                size += len(part)
            sizes.append(size)
        marks, truth = features(words), np.array(states)
        scores = weights[marks].sum(axis=1)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        ahead = np.empty_like(potentials)
        shares = chain_probabilities(np.exp(moves), potentials, np.array(sizes), ahead)
        error = -shares
        error[np.arange(len(truth)), truth] += 1
        change = move_gradient(moves, shares, ahead, truth, np.array(sizes)) - 0.1 * moves
        flat = marks.ravel()
        gradient = np.stack(
            [np.bincount(flat, np.repeat(error[:, k], marks.shape[1]), FEATURES) for k in range(len(languages))], axis=1
        ) - 1e-3 * weights
        seen_weights += gradient**2
        weights += 0.3 * gradient / np.sqrt(seen_weights)
        weights[0] = 0
        seen_moves += change**2
        moves += 0.1 * change / np.sqrt(seen_moves)
    return Model(languages, weights.astype(np.float32), np.exp(moves))


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    per_language: int = 400,
    sample_chars: int = 4_000,
    seed: int = 1,
) -> Model | None:
    """Fit on about ``per_language`` documents of each language.

    Of each sampled document, at most ``sample_chars`` characters from a
    random place reach the driver.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return None
    begin = F.floor(F.rand(seed) * F.greatest(F.length(text) - sample_chars, F.lit(0))).cast("int") + 1
    sample = rows.sampleBy(lang, {k: min(1.0, per_language / n) for k, n in counts.items()}, seed)
    return fit([(r[0], r[1]) for r in sample.select(F.substring(text, begin, F.lit(sample_chars)), lang).collect()])


def with_language(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's mean probability over the words."""
    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def start():
        own = once_per_worker(key, lambda: Model(shared.value.languages, shared.value.weights, shared.value.moves))

        def compute(piece: pa.RecordBatch) -> list:
            chains = [WORDS.findall(t.lower()) for t in strings(piece, text)]
            sizes = np.array([len(c) for c in chains])
            names, scores = [UNKNOWN] * len(chains), np.zeros(len(chains))
            full = np.flatnonzero(sizes)
            if len(full):
                sizes = sizes[full]
                shares = chain_probabilities(own.moves, own.potentials([w for c in chains for w in c]), sizes)
                mean = np.add.reduceat(shares, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
                best = mean.argmax(axis=1)
                scores[full] = np.minimum(mean[np.arange(len(full)), best], 1.0)
                for i, k in zip(full, best):
                    names[i] = own.languages[k]
            return [names, scores]

        return compute

    return add_columns(docs, text, "lang_pred string, score double", start)


def word_languages(model: Model, text: str) -> list[tuple[str, str]]:
    """Each word of one text with its most probable language."""
    words = WORDS.findall(text.lower())
    if not words:
        return []
    shares = chain_probabilities(model.moves, model.potentials(words), np.array([len(words)]))
    return [(w, model.languages[k]) for w, k in zip(words, shares.argmax(axis=1))]
