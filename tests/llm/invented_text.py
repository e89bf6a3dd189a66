"""Invented prose for the tests."""

from __future__ import annotations

import random

SYLLABLES = ["an", "bo", "ce", "di", "fu", "ga", "he", "il", "jo", "ka", "lu", "mi"]


def prose(seed: int, words: int) -> str:
    """Invented words in a random order that depends only on ``seed``."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))
