"""Made-up prose for the tests."""

from __future__ import annotations

import random

SYLLABLES = "ba de fi go lu ma ne po ri su ta vo".split()


def prose(seed: int, words: int) -> str:
    """Made-up text of a number of words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))
