"""Made-up documents for the tests: random words, copies, odd and long texts."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "Ko", "li", "né", "ta", "ru", "si") for b in ("", "mo", "Den", "gü", "r1", "lt")]
ODD = [None, "", " ", "\n", "\n\n x \n", "a", "漢字かな交じり文", "!!! ???", "Tab\tand\x0bfeed\x0c", "  ", "😀 é İ ẞ"]


def documents(n: int = 120, seed: int = 5) -> list[tuple[int, str | None]]:
    """``(doc_id, text)`` with gaps between the ids."""
    chance = random.Random(seed)
    line = lambda size: " ".join(chance.choice(WORDS) for _ in range(size))
    common = [line(12) for _ in range(3)]
    texts: list[str | None] = [*ODD]
    while len(texts) < n:
        kind = chance.random()
        if kind < 0.2:
            texts.append(chance.choice(texts))
        elif kind < 0.4 and (copy := chance.choice(texts)):
            words = copy.split(" ")
            words[chance.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        else:
            lines = [line(chance.randrange(1, 40)) for _ in range(chance.randrange(1, 6))]
            texts.append("\n".join(lines + chance.sample(common, chance.randrange(3))))
    texts.append("\n".join(line(30) for _ in range(400)))
    return [(3 * k + 1, t) for k, t in enumerate(texts)]


def frame(spark, rows, partitions: int = 3):
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(partitions)
