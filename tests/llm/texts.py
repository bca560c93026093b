"""Synthetic text generators for tests."""

import random

SYLLABLES = "ba co di fu ga hé ki lo mu na ör pe ra si tu vo 語".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edit(rng: random.Random, text: str, alphabet: str = "xyzé") -> str:
    """Return `text` with one character randomly inserted, deleted or replaced."""
    position = rng.randint(0, len(text))
    inserted, num_deleted = rng.choice(
        [(rng.choice(alphabet), 0), ("", 1), (rng.choice(alphabet), 1)]
    )
    return text[:position] + inserted + text[position + num_deleted :]
