"""Byte-pair encoding by one decision per prefix, and decoding.

The encoding of a text's prefix always ends in one certain token, and the rest
of it is the encoding of a shorter prefix. So for each prefix of a word the
candidates are the vocabulary's tokens that end there, which a suffix
automaton of the vocabulary lists longest first, and the right one is the
first that the merges leave standing beside the last token of the prefix
before it. Following these last tokens backwards gives the exact ids, without
replaying any merges.

The vocabulary file is the JSON of a byte-level BPE model with word ends that
drops white space, as the ``tokenizers`` library reads it. Null and empty
texts have no tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
import uuid

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelhouse.llm.texts import Recent, add_columns, once_per_worker, strings

#: What the split pattern keeps: contractions, letters, single digits, other signs.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
)
SPACES = regex.compile(r"\p{White_Space}+")
#: ``str.split`` also splits at these, which are no white space to the tokenizer.
SEPARATORS = regex.compile("[\x1c-\x1f]")
END = "</w>"
#: The last of the Latin letters.
LATIN = "\u024f"
#: Letters of a word whose decisions are kept for the next word that starts alike.
HEAD = 5
#: Bytes that a worker spends on remembering the ids of words, and of texts between white space.
REMEMBERED = 220 << 20
#: Token pairs whose border is known, and word beginnings whose decisions are.
KNOWN_PAIRS, KNOWN_HEADS = 400_000, 100_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable Latin-1 itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(rest)}


class Codec:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, content: str, remembered: int = REMEMBERED) -> None:
        data = json.loads(content)
        model = data["model"]
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.token = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.letters = byte_letters()
        # the library's own splitting, for scripts whose letters depend on the Unicode version
        self.rules = Tokenizer.from_str(
            json.dumps(data | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: (left id, right id) -> rank of the merge
        self.rank = {(ids[a], ids[b]): k for k, (a, b) in enumerate(pairs)}
        #: merged id -> (rank, left id, right id)
        self.parts: dict[int, tuple[int, int, int]] = {}
        for k, (a, b) in enumerate(pairs):
            self.parts.setdefault(ids[a + b], (k, ids[a], ids[b]))
        self.beside: dict[tuple[int, int], bool] = {}
        self.heads: dict[str, tuple[tuple, int, int]] = {}
        self.words, self.chunks = Recent(remembered // 2, 12), Recent(remembered // 2, 12)
        usable = {i for t, i in ids.items() if len(t) == 1 or (len(t) == 5 and t.endswith(END))} | self.parts.keys()
        self._index({t: i for t, i in ids.items() if i in usable})

    @staticmethod
    def symbols(token: str) -> str:
        """The token with its word end folded into its last letter."""
        if token.endswith(END) and len(token) > len(END):
            return token[: -len(END) - 1] + chr(ord(token[-len(END) - 1]) + 0x1000)
        return token

    def _index(self, vocab: dict[str, int]) -> None:
        """Build the suffix automaton of all tokens; each state knows the tokens that end in it."""
        moves, link, length = [{}], [-1], [0]

        def split(state: int, letter: str, target: int) -> int:
            if length[target] == length[state] + 1:
                return target
            moves.append(dict(moves[target]))
            link.append(link[target])
            length.append(length[state] + 1)
            copy = len(link) - 1
            link[target] = copy
            while state >= 0 and moves[state].get(letter) == target:
                moves[state][letter] = copy
                state = link[state]
            return copy

        tokens = {self.symbols(t): i for t, i in vocab.items()}
        for token in tokens:
            last = 0
            for letter in token:
                if letter in moves[last]:
                    last = split(last, letter, moves[last][letter])
                    continue
                moves.append({})
                link.append(0)
                length.append(length[last] + 1)
                new = len(link) - 1
                while last >= 0 and letter not in moves[last]:
                    moves[last][letter] = new
                    last = link[last]
                if last >= 0:
                    link[new] = split(last, letter, moves[last][letter])
                last = new
        whole: list[tuple] = [()] * len(link)
        for token, i in tokens.items():
            state = 0
            for letter in token:
                state = moves[state][letter]
            whole[state] += ((len(token), i),)
        # tokens ending in a state, longest first, then those of its suffixes
        self.ending: list[tuple] = [()] * len(link)
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            own = tuple(sorted(whole[state], reverse=True))
            self.ending[state] = own + self.ending[link[state]] if own else self.ending[link[state]]
        self.moves, self.link, self.length = moves, link, length

    def stands(self, left: int, right: int) -> bool:
        """Whether the merges keep ``left`` and ``right`` apart when they meet.

        Each token grows merge by merge. Going back from both whole tokens,
        the pieces that touched at the border are compared: had a merge for
        them come before either was used up, the border would be gone.
        """
        known = self.beside.get((left, right))
        if known is None:
            known = self.beside[left, right] = self._stands(left, right)
        return known

    def _stands(self, left: int, right: int) -> bool:
        never = len(self.rank)
        left_until = right_until = never
        while True:
            merge = self.rank.get((left, right), never)
            # at equal rank the leftmost pair merges first
            if merge < left_until and merge <= right_until and merge < never:
                return False
            left_since = self.parts[left][0] if left in self.parts else -1
            right_since = self.parts[right][0] if right in self.parts else -1
            if left_since < 0 and right_since < 0:
                return True
            if left_since > right_since:
                left_until, left = left_since, self.parts[left][2]
            else:
                right_until, right = right_since, self.parts[right][1]

    def encode_word(self, text: str) -> tuple[int, ...]:
        """The ids of one piece that the split pattern keeps."""
        return self.encode_letters(text.encode("utf-8", "replace").decode("latin-1").translate(self.letters))

    def encode_letters(self, word: str) -> tuple[int, ...]:
        """The same for a piece whose bytes are given as letters."""
        word = word[:-1] + chr(ord(word[-1]) + 0x1000)
        moves, link, length, ending, beside = self.moves, self.link, self.length, self.ending, self.beside
        head = word[:HEAD]
        last, state, matched = self.heads.get(head, (((0, -1),), 0, 0))
        last = list(last)
        for end in range(len(last), len(word) + 1):
            letter = word[end - 1]
            to = moves[state].get(letter)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = moves[state].get(letter)
            if to is None:
                raise ValueError(f"the vocabulary has no token for {letter!r}")
            state = to
            matched += 1
            for size, token in ending[state]:
                if size > matched:
                    continue
                before = last[end - size][1]
                if end == size or (
                    self.stands(before, token) if (ok := beside.get((before, token))) is None else ok
                ):
                    last.append((size, token))
                    break
            if end == HEAD:
                self.heads[head] = tuple(last), state, matched
        ids, at = [], len(word)
        while at:
            size, token = last[at]
            ids.append(token)
            at -= size
        return tuple(reversed(ids))

    def encode_chunk(self, chunk: str) -> list[int]:
        """The ids of a text without white space."""
        ids: list[int] = []
        for part in self.specials.split(chunk) if self.specials and "<|" in chunk else (chunk,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii() and max(part) > LATIN:
                plain = self.rules.normalizer.normalize_str(part)
                for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self.encode_letters(piece)
                continue
            plain = unicodedata.normalize("NFC", part).lower()
            for piece in PIECES.findall(plain):
                ids += self.words.get(piece, self.encode_word)
        return ids

    def chunk(self, chunk: str) -> tuple[bytes, str]:
        """The ids of a text without white space as 32-bit numbers, and what they decode to."""
        for known, most in ((self.beside, KNOWN_PAIRS), (self.heads, KNOWN_HEADS)):
            if len(known) >= most:
                known.clear()
        ids = self.encode_chunk(chunk)
        return np.array(ids, dtype=np.int32).tobytes(), self.decode(ids)

    def split(self, text: str) -> list[str]:
        return SPACES.split(text) if SEPARATORS.search(text) else text.split()

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join([self.chunks.get(c, self.chunk)[0] for c in self.split(text)]), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, which is how a vocabulary without a decoder reads."""
        token = self.token
        return " ".join([token[i] for i in ids])


def with_tokens(
    docs: DataFrame, text: str = "text", vocabulary: str | None = None, remembered: int = REMEMBERED
) -> DataFrame:
    """Add ``ids`` (array<int>) and ``decoded``, the text they decode to.

    ``vocabulary`` is a file that the driver can read; its content (a few
    megabytes) is sent to the executors. ``remembered`` bounds what each Python
    worker keeps of earlier words, in bytes; less memory costs some time.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    key = uuid.uuid4().hex

    def start():
        codec = once_per_worker(key, lambda: Codec(content.value, remembered))

        def compute(piece: pa.RecordBatch) -> list:
            ids, texts = [], []
            get, make = codec.chunks.get, codec.chunk
            for t in strings(piece, text):
                found = [get(c, make) for c in codec.split(t)]
                ids.append(b"".join([own for own, _ in found]))
                texts.append(" ".join([x for _, x in found if x]))
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            numbers = pa.array(np.frombuffer(b"".join(ids), np.int32))
            return [pa.ListArray.from_arrays(pa.array(ends), numbers), texts]

        return compute

    return add_columns(docs, text, "ids array<int>, decoded string", start)
