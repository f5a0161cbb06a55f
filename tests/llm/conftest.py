"""Small document tables for the corpus operators; all texts are made up."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, digest string, kept string"


def sentence(seed: int, n: int) -> list[str]:
    """``n`` made-up words."""
    pick = random.Random(seed)
    return ["".join(pick.choice(["ba", "to", "ri", "men", "sol", "ki"]) for _ in range(pick.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids from 1 on and columns named like an operator's own."""

    def make(texts: list[str | None], ids: list[int | None] | None = None):
        ids = ids or list(range(1, len(texts) + 1))
        rows = [(i, t, None if i is None else "en", "web", len(t or ""), "x", "y") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return make
