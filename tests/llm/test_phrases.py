"""Collocations against counting every phrase of small texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from matchtrip.llm import phrases
from tests.llm.conftest import sentence

LEAST = 3


def _plain(rows: list[tuple[str | None, str | None]], best: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        scored = []
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= LEAST}
        inside = {(p[i : i + k], a) for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        for phrase, a in frequent.items():
            if (phrase, a) not in inside:
                cuts = [(1000 * a * total // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.mark.parametrize("chunk", [phrases.CHUNK, 16])
def test_collocations_equal_counting_all_phrases(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    rows = [("en", None), (None, ""), ("en", " \t.,"), ("en", "a a a a a a a a"), ("fr", "Été à LA plage, été à la plage\nété à la")]
    for i in range(60):
        words = sentence(i, 40)
        words[5:9] = ["One", "rare", "long", "phrase"] if i % 3 else ["one", "rare"]
        words[20] += ".;"[i % 2]
        rows.append((["en", "de", None][i % 3], "\t ".join(words)))
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows + rows[:9]], "lang string, text string, n int, phrase string")
    got = phrases.collocations(docs, least=LEAST, best=40).collect()
    want = _plain(rows + rows[:9], 40)
    assert len(want) > 30 and {tuple(r) for r in got} == want and len(got) == len(want)


def test_long_texts_are_cut_where_pieces_end(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 16)
    text = "one two three, four five six seven eight nine. ten;" * 5 + "a" * 50
    blocks = list(phrases._blocks(text))
    assert b"".join(blocks).decode() == text and len(blocks) > 5
    assert all(block[-1:] in b",.;" for block in blocks[:-1])


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
