"""Made-up texts for the tests, and small frames with odd rows."""

from __future__ import annotations

import random

WORDS = ("river stone light paper window garden music train letter winter summer market bridge doctor story "
         "mountain kitchen morning evening forest teacher island copper silver thunder harbour engine village").split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def edited(rng: random.Random, text: str, changes: int) -> str:
    """``text`` with some words replaced."""
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def with_odd_rows(texts: list[str | None]) -> list[tuple[int, str | None]]:
    """Numbered texts, followed by null, empty, blank, short, repeated and very long ones."""
    odd = [None, "", " \t\n ", "one", "one", "ONE", "two words", "Two  Words", "tab\tand\u00a0space", "long " * 50_000, "long " * 50_000, None]
    return list(enumerate([*texts, *odd]))
