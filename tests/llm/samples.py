"""Made-up texts for the tests."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ti") for b in ("", "n", "ra", "so", "ve", "xu")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))
