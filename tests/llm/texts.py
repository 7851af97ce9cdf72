"""Texts for the corpus tests, all made up."""

from __future__ import annotations

import random


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    pick, letters = random.Random(seed), str.maketrans("0123456789", "aeioubdfgk")
    return " ".join(f"w{pick.randrange(vocabulary)}".translate(letters) for _ in range(words))


def odd_texts() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, runs of one word, and missing, blank and very long texts."""
    base, passage = prose(1, 220), prose(2, 70)
    words = base.split()
    near = " ".join([*words[:110], "changed", *words[111:]])
    return [
        (1, base),
        (2, prose(3, 60) + " " + passage + " " + prose(4, 90)),
        (3, base),
        (4, near),
        (5, None),
        (6, ""),
        (7, " \t\n "),
        (8, passage + "\n" + prose(5, 55)),
        (9, "x " * 130),
        (10, "y " + "x " * 75 + "z"),
        (11, "One"),
        (12, "ONE"),
        (13, prose(6, 40_000, 5_000)),
        (14, "é漢字 😀  ▁ " + prose(7, 52)),
        (15, prose(5, 55) + "\r\n" + passage.upper()),
        (16, ""),
    ]
