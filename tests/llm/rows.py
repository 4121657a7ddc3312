"""Small document tables that tests build; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, first=0):
    rows = [(first + i, t, "en", sources[i] if sources else "a", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(n: int, seed: int) -> str:
    """``n`` random words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8))) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "one", "é\x1fü x \x0b y", "a b c d e a b c d e\n\na b c d e\n x \n x ", "x" * 70000,
             prose(3000, 1), "same line\nsame line\n\n\nsame line", "In. " * 40]
